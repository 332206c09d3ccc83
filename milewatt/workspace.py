"""Shared scratch space and small helpers for running jobs.

Intermediate results are written to the folder configured in ``spark.checkpoint.dir``. They survive executor loss, so
only the tasks that were running on a lost executor need to be retried.
"""

import json
import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from milewatt.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 250_000

_ROWS_WORTH_A_TASK = 6000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="milewatt-")).as_uri()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Size scans and shuffles inside the block to about one partition per ``ROWS_PER_TASK`` rows of a stored table.

    Spark sizes partitions by compressed bytes and core count. Highly compressed data can yield millions of rows per
    task, which need far more memory when sorted or grouped. Explicit session settings take precedence.
    """
    spark = rows.sparkSession
    num_partitions = rows.count() // ROWS_PER_TASK + 1
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_partitions),
        _INITIAL_PARTITIONS: str(max(num_partitions, get_shuffle_parallelism(spark))),
        # Clean up shuffle files after each step, so that they don't accumulate during a large job.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with default_settings(
        spark,
        settings if num_partitions > spark.sparkContext.defaultParallelism else {},
    ):
        yield


def resolve_output_folder(spark: SparkSession, target: str | None, job: str) -> str:
    """Return ``target`` if given, otherwise a unique path in the shared folder, named after the job."""
    folder = target or f"{get_shared_folder(spark)}/{job}-{uuid4().hex}"
    logger.info("Writing %s to %s", job, folder)
    return folder


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize the rows as a temporary Parquet table that lasts until the ``scratch_scope`` or application ends.

    Downstream steps benefit from column pruning, and the planner can pick a join strategy from the actual table size.
    With ``partition_by``, filters on that column also benefit from partition pruning.
    """
    spark = rows.sparkSession
    parent = get_shared_folder(spark)
    folder = _scope_folder.get() or FileSystem(spark, parent).make_temporary_folder(
        parent
    )
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that streams and loads leave no temporary files."""
    parent = get_shared_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the available cores, ahead of expensive per-row work.

    The scan is unchanged if it has enough partitions, or too few rows to justify more tasks and output files.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if 2 * num_partitions > num_cores:
        return rows
    target_partitions = min(num_cores, rows.count() // _ROWS_WORTH_A_TASK)
    return (
        rows.repartition(target_partitions)
        if target_partitions > num_partitions
        else rows
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run a few independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single constant from nested lists and dictionaries; ``lit`` would build an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Build a DataFrame from a few rows of parameters. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{ddl}>>"))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )
