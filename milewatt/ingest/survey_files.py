"""Parse delivered survey files, validate them against the table schemas, and cast them to typed tables.

The first pass keeps only each line's validation result and key, and all key checks run on that narrow table. The second
pass filters out the few rejected lines by line number and casts the rest. Wide rows therefore go from scan to write
without a shuffle, regardless of how the lines are distributed across files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    rtrim,
    struct,
    when,
)

from milewatt.functions.text import csv_fields
from milewatt.ingest import fields
from milewatt.ingest.headers import FILE_KEY, LINE_KEY, get_file_layouts
from milewatt.ingest.keys import (
    KEY_FIELDS,
    RECORD_KEY,
    key_length,
    format_record_key,
    get_stored_keys,
)
from milewatt.operators.joins import broadcast_or_salted_join, sparse_join
from milewatt.sources.schemas import SURVEY_TABLES, TableSchema
from milewatt.workspace import materialize, repartition_if_needed

MISSING_HEADER = "missing_header"
UNUSABLE_HEADER = "unusable_header"
MALFORMED = "malformed"

# Lineage columns that identify a row's source. Also the sort order for deduplication.
PROVENANCE = ["delivery_id", "line_no"]
QUARANTINE_COLUMNS = [*LINE_KEY, "reason", "column_name", "line_text"]


def _line_error(reason: str) -> Column:
    """Build a line-level error with the same schema as ``fields.field_errors``."""
    error = struct(
        lit(None).alias("column_name"),
        lit(reason).alias("problem"),
        lit(None).alias("raw_value"),
    )
    return array(error)


def _validation_errors() -> Column:
    return (
        when(~col("has_header"), _line_error(MISSING_HEADER))
        .when(~col("usable"), _line_error(UNUSABLE_HEADER))
        .when(fields.is_malformed(), _line_error(MALFORMED))
        .otherwise(fields.field_errors())
    )


def _key_fields() -> list[Column]:
    """Extract the key fields from a line joined to its file layout. Key columns come first in every schema."""
    return [
        when(key_length() > position, rtrim(expr(fields.field_sql(position))))
        .otherwise("")
        .alias(name)
        for position, name in enumerate(KEY_FIELDS)
    ]


def quarantine(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their file, line number, reason, first failing column and, if invalid, text."""
    return validated.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


class SurveyFiles:
    """Parser and validator for CSV files given as ``lines`` of (delivery_id, dataset, line_no, line_text).

    Attributes:
        layouts: The result of ``get_file_layouts`` for all files. Computed from the lines if not provided.
    """

    def __init__(self, lines: DataFrame, layouts: DataFrame | None = None) -> None:
        self.layouts = materialize(
            get_file_layouts(lines) if layouts is None else layouts
        )
        data_lines = repartition_if_needed(lines.filter(col("line_no") > 1))
        lines_with_layout = broadcast_or_salted_join(
            data_lines, self.layouts, FILE_KEY, ["line_no"]
        )
        self._lines = lines_with_layout.withColumn(
            "fields", csv_fields(col("line_text"))
        )

    def field_errors(self) -> DataFrame:
        """Return every field that fails type validation, and every malformed line, in files with a usable header."""
        # Spark would infer a filter before a plain ``inline``, which would validate every line two more times.
        errors = (
            self._lines.filter("usable")
            .withColumn("errors", _validation_errors())
            .select(*LINE_KEY, inline_outer("errors"))
        )
        return errors.filter(col("problem").isNotNull()).fillna({"column_name": ""})

    def verdicts(self) -> DataFrame:
        """Return each data line's key and ``QUARANTINE_COLUMNS``. ``reason`` is null if line-level validation passes."""
        return self._lines.withColumn("fault", get(_validation_errors(), 0)).select(
            *LINE_KEY,
            *_key_fields(),
            col("fault.problem").alias("reason"),
            "fault.column_name",
            when(col("fault").isNotNull(), col("line_text")).alias("line_text"),
        )

    def text_rows(self, table: TableSchema) -> DataFrame:
        """Parse well-formed lines from a table's usable files into raw string columns. Missing columns are null."""
        return fields.parse_text_columns(
            self._lines.filter(col("usable") & ~fields.is_malformed()),
            table,
            PROVENANCE,
        )

    def text_tables(self, rejected: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the four tables as raw strings, excluding ``rejected``, a persisted table of all invalid lines."""
        lines = self._lines.filter("usable")
        if rejected is not None:
            rejected_line_keys = rejected.filter(
                ~col("reason").isin(MISSING_HEADER, UNUSABLE_HEADER)
            ).select(*LINE_KEY)
            lines = sparse_join(lines, rejected_line_keys, LINE_KEY, "left_anti")
        return {
            table.name: fields.parse_text_columns(lines, table, PROVENANCE)
            for table in SURVEY_TABLES
        }

    def typed_tables(
        self, rejected: DataFrame | None = None, provenance: bool = False
    ) -> dict[str, DataFrame]:
        """Return the ``text_tables`` cast to their schemas.

        With ``provenance``, each row also includes its source ``delivery_id`` and ``line_no``.
        """
        raw_tables = self.text_tables(rejected)
        extra_columns = PROVENANCE if provenance else []
        return {
            table.name: fields.cast_to_schema(
                raw_tables[table.name], table, extra_columns
            )
            for table in SURVEY_TABLES
        }

    def key_conflicts(self, stored: Mapping[str, DataFrame]) -> DataFrame:
        """Find primary key violations for an append to ``stored``: duplicate, partly empty or existing keys."""
        # Drop lines through an empty generator, since a filter would parse each line a second time.
        key = when(~fields.is_malformed(), array(struct(*_key_fields())))
        delivered_keys = materialize(
            self._lines.filter("keyed")
            .select(*FILE_KEY, inline(key))
            .groupBy(*RECORD_KEY)
            .agg(
                count("*").alias("lines"),
                count_distinct("delivery_id").alias("deliveries"),
            )
        )
        existing_keys = sparse_join(
            get_stored_keys(stored),
            delivered_keys.select(*RECORD_KEY),
            RECORD_KEY,
            "left_semi",
        )
        key_checks = delivered_keys.join(
            existing_keys.withColumn("taken", lit(True)), RECORD_KEY, "left"
        ).select(
            "dataset",
            format_record_key(),
            "lines",
            "deliveries",
            col("taken").isNotNull().alias("already_stored"),
            array_position(array(*KEY_FIELDS), "")
            .between(1, key_length())
            .alias("has_empty_field"),
        )
        return key_checks.filter(
            (col("lines") > 1) | col("already_stored") | col("has_empty_field")
        )
