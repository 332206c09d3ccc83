"""Parse, validate and merge energy files. Each line holds one series value and that series' description."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, length, struct, when

from milewatt.functions.text import (
    NUMBER_PATTERN,
    csv_fields,
    integer_or_null,
    number_or_null,
)
from milewatt.ingest.keys import flag_duplicates
from milewatt.operators.series import series_values
from milewatt.sources.schemas import ENERGY_CATALOG, SERIES_TABLES, SERIES_VALUE_TYPE
from milewatt.workspace import materialize

# Field names, in file order.
FIELDS = ("msn", "yyyymm", "value", "column_order", "description", "unit")
SERIES_MONTH_KEY = ["dataset", "msn", "yyyymm"]


def text_rows(lines: DataFrame) -> DataFrame:
    """Parse data lines into the ``FIELDS`` string columns. All are null unless the line has exactly six CSV fields."""
    fields = col("fields")
    is_well_formed = array_size(fields) == len(FIELDS)
    data_lines = lines.filter(col("line_no") > 1).withColumn(
        "fields", csv_fields(col("line_text"))
    )
    return data_lines.withColumns(
        {name: when(is_well_formed, fields[i]) for i, name in enumerate(FIELDS)}
    ).drop("fields")


def _fits_column_width(name: str) -> Column:
    return length(name) <= ENERGY_CATALOG.field(name).width


def overflows(value: Column) -> Column:
    """Check whether the string is numeric but overflows ``SERIES_VALUE_TYPE``."""
    return (
        value.rlike(NUMBER_PATTERN) & number_or_null(value, SERIES_VALUE_TYPE).isNull()
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed series values, with a ``reason`` for rejected lines. The result is materialized.

    Non-numeric values such as 'Not Available' become null and are not errors. If several lines have the same
    series-month key, the first is accepted and the rest are flagged as duplicates.
    """
    value = number_or_null(col("value"), SERIES_VALUE_TYPE)
    month = integer_or_null(col("yyyymm"))
    reason = (
        when(
            ~col("dataset").isin([table.name for table in SERIES_TABLES]),
            "unknown_dataset",
        )
        .when(col("msn").isNull(), "malformed")
        .when(~_fits_column_width("msn"), "msn_too_long")
        .when(month.isNull(), "bad_month")
        .when(overflows(col("value")), "overflow")
    )
    typed_rows = text_rows(lines).select(
        "dataset",
        "line_no",
        "msn",
        month.alias("yyyymm"),
        value.alias("value"),
        reason.alias("reason"),
        "line_text",
    )
    return materialize(
        flag_duplicates(materialize(typed_rows), SERIES_MONTH_KEY, ["line_no"])
    )


def get_valid_values(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted ``value`` for each dataset, series and month."""
    return validated_lines.filter(col("reason").isNull()).select(
        *SERIES_MONTH_KEY, "value"
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their dataset, line number and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        "dataset", "line_no", "reason", "line_text"
    )


def split_series_tables(values: DataFrame) -> dict[str, DataFrame]:
    """Split the values into the three series tables by ``dataset``."""
    return {
        table.name: values.filter(col("dataset") == table.name).select(*table.columns)
        for table in SERIES_TABLES
    }


def build_catalog(lines: DataFrame) -> DataFrame:
    """Return the first (code, description, unit) entry that fits the column widths, per file and ``column_order``."""
    entry = struct("line_no", "msn", "description", "unit")
    first_valid = F.min(
        when(
            _fits_column_width("msn")
            & _fits_column_width("description")
            & _fits_column_width("unit"),
            entry,
        )
    )
    grouped = text_rows(lines).groupBy(
        "dataset", integer_or_null(col("column_order")).alias("column_order")
    )
    entries = grouped.agg(first_valid.alias("entry")).dropna()
    return entries.select(
        "dataset", "column_order", "entry.msn", "entry.description", "entry.unit"
    )


def merge_release(
    stored_tables: Mapping[str, DataFrame], release: DataFrame
) -> DataFrame:
    """Upsert a release into the stored series, returning ``old_value``, ``value`` and ``outcome`` per series-month.

    Release rows take precedence, even when their value is null. No rows are deleted.
    """
    existing = series_values(stored_tables).select(
        *SERIES_MONTH_KEY, struct("value").alias("old")
    )
    incoming = release.select(*SERIES_MONTH_KEY, struct("value").alias("new"))
    outcome = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "kept")
        .when(col("old.value").eqNullSafe(col("new.value")), "unchanged")
        .otherwise("revised")
    )
    return existing.join(incoming, SERIES_MONTH_KEY, "full").select(
        *SERIES_MONTH_KEY,
        col("old.value").alias("old_value"),
        coalesce("new", "old")["value"].alias("value"),
        outcome.alias("outcome"),
    )
