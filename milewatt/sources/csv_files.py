"""Read CSV files as numbered lines for the loaders. Multiline records are not supported."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
)

from milewatt.operators.joins import broadcast_or_salted_join, labelled_union
from milewatt.sources.schemas import SERIES_TABLES, SURVEY_TABLES, TableSchema
from milewatt.workspace import materialize

# Delivery paths have the form <prefix>/<delivery id>/<table>.csv, with an optional compression suffix.
_DELIVERY_PATH_PATTERN = r"/([0-9]+)/([^/.]+)\.csv[^/]*$"
DELIVERY_FILE_GLOB = "[0-9]*/*.csv*"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text source with its file path, block offset and a monotonically increasing ID."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )


def _with_line_numbers(scan: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add ``line_no``, the position of each line within its file.

    Spark splits a large file into blocks across tasks, and ``serial`` is consecutive within a block. Adding a line's
    position in its block to the row count of the preceding blocks avoids processing a whole file in a single task.
    """
    lines = materialize(scan, partition_by="dataset")
    block_keys = [*file_keys, "path", "block"]
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(*file_keys, "path").orderBy("block")
    )
    offsets = materialize(
        lines.groupBy(*block_keys).agg(
            (cumulative_count - F.max("serial")).alias("shift")
        )
    )
    lines_with_offsets = broadcast_or_salted_join(
        lines, offsets, block_keys, ["serial"]
    )
    return lines_with_offsets.select(
        *file_keys, (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def _read_table_files(
    spark: SparkSession, files: Mapping[str, str], tables: Sequence[TableSchema]
) -> DataFrame:
    table_names = [table.name for table in tables]
    if not files or files.keys() - table_names:
        raise ValueError(
            f"Expected files for some of {table_names}, not for {list(files)}"
        )
    scans = {
        dataset: _with_file_metadata(spark.read.text(path))
        for dataset, path in files.items()
    }
    for dataset, scan in scans.items():
        if len(scan.inputFiles()) > 1:
            raise ValueError(f"{files[dataset]} is more than one file")
    return _with_line_numbers(labelled_union(scans, "dataset"), ["dataset"])


def read_energy_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read energy files as numbered lines. ``files`` maps each series table to a single file path."""
    return _read_table_files(spark, files, SERIES_TABLES)


def read_survey_files(
    spark: SparkSession, files: Mapping[str, str], delivery_id: int = 1
) -> DataFrame:
    """Read one survey delivery as numbered lines. ``files`` maps each travel table to a single file path."""
    return _read_table_files(spark, files, SURVEY_TABLES).select(
        lit(delivery_id).cast("bigint").alias("delivery_id"), "*"
    )


def _to_delivery_lines(text_df: DataFrame) -> DataFrame:
    delivery_id = regexp_extract("path", _DELIVERY_PATH_PATTERN, 1).try_cast("bigint")
    path_error = raise_error(
        concat(lit("Not a <delivery id>/<table>.csv path: "), col("path"))
    )
    file_columns = {
        "delivery_id": coalesce(delivery_id, path_error),
        "dataset": regexp_extract("path", _DELIVERY_PATH_PATTERN, 2),
    }
    return _with_line_numbers(
        _with_file_metadata(text_df).withColumns(file_columns), list(file_columns)
    )


def read_delivered_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read survey files as numbered lines. Paths must end in ``<delivery id>/<table>.csv``."""
    return _to_delivery_lines(spark.read.text(list(paths)))


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all CSV files under ``input_dir`` as numbered lines. Paths must end in ``<delivery id>/<table>.csv``."""
    return _to_delivery_lines(
        spark.read.text(input_dir, pathGlobFilter="*.csv*", recursiveFileLookup=True)
    )
