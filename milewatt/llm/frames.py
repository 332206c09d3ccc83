"""Shared Spark helpers for the text operators: text sanitization, batched Arrow UDFs and materialization."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from milewatt.llm.arrays import to_ragged_bytes, chunk_rows
from milewatt.operators.joins import broadcast_if_small
from milewatt.workspace import default_settings, materialize

BLOCK_BYTES = 8 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of sanitized texts, producing one value per text.

    Each block holds at most ``block_bytes``, or a single text that exceeds the limit.
    """

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_rows(to_ragged_bytes(texts)[1], block_bytes):
                yield func(texts[start:end])
                pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it otherwise stops the optimizer from re-evaluating it at every reference.
    return map_blocks.asNondeterministic()(sanitize_text(text))


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files so they don't accumulate on disk during a job."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate as one file per core to avoid writing a tiny file per shuffle partition."""
    return materialize_and_cleanup(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    )


def row_key() -> Column:
    """Build a document key that handles null and duplicate ids. Rows with the same id and text share a key."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the ``key`` column of ``rejected``, preserving all columns."""
    key_column = unique_column_name(docs, "rejected")
    rejected_keys = materialize_and_cleanup(
        rejected.select(col("key").alias(key_column))
    )
    return docs.join(
        broadcast_if_small(rejected_keys), row_key() == col(key_column), "left_anti"
    )
