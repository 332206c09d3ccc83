"""A common primary key format for the four travel tables, and deduplication by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from milewatt.ingest.headers import lookup_table_attribute
from milewatt.operators.joins import labelled_union, salted_join
from milewatt.sources.schemas import SCHEMAS

# The fields of a composite key, in order. Shorter keys are padded with ''.
KEY_FIELDS = ["key_1", "key_2", "key_3"]
RECORD_KEY = [*KEY_FIELDS, "dataset"]

REPEATED_KEY = "repeated_key"


def key_length() -> Column:
    """Return the number of ``KEY_FIELDS`` used by the row's dataset."""
    return lookup_table_attribute(lambda table: len(table.key), "int")


def format_record_key() -> Column:
    """Format the row's key as a human-readable, '|'-delimited string."""
    return array_join(F.slice(array(*KEY_FIELDS), 1, key_length()), "|").alias(
        "record_key"
    )


def get_stored_keys(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Return the ``RECORD_KEY`` of every travel table row, plus extra ``columns``, which must exist in every table."""

    def get_key_fields(table: str) -> list[Column]:
        key = SCHEMAS[table].key
        return [
            (col(key[i]) if i < len(key) else lit("")).alias(name)
            for i, name in enumerate(KEY_FIELDS)
        ]

    return labelled_union(
        {
            name: df.select(*get_key_fields(name), *columns)
            for name, df in tables.items()
        },
        "dataset",
    )


def flag_duplicates(
    lines: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_last: bool = False,
) -> DataFrame:
    """Set ``reason`` to ``REPEATED_KEY`` on all but the first (or last) line per key, ignoring already rejected lines.

    The line to keep is selected by aggregation, so a hot key with millions of lines shuffles only one row per task.
    Only duplicated keys are joined back.
    """
    sort_key = struct(*order_by)
    duplicate_keys = (
        lines.filter(col("reason").isNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("lines"),
            (F.max if keep_last else F.min)(sort_key).alias("winner"),
        )
        .filter(col("lines") > 1)
        .drop("lines")
    )
    reason = coalesce("reason", when(sort_key != col("winner"), REPEATED_KEY))
    return (
        salted_join(lines, duplicate_keys, keys, order_by, "left")
        .withColumn("reason", reason)
        .select(*lines.columns)
    )
