"""Parse and validate survey file headers. Column names may appear in any order and are case-insensitive."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    lower,
    size,
    sort_array,
    transform,
    trim,
    try_element_at,
    when,
)

from milewatt.functions.text import csv_fields
from milewatt.sources.schemas import SURVEY_TABLES, TableSchema
from milewatt.workspace import nested_literal

FILE_KEY = ["delivery_id", "dataset"]
LINE_KEY = [*FILE_KEY, "line_no"]


def lookup_table_attribute(
    getter: Callable[[TableSchema], Any], data_type: str
) -> Column:
    """Look up a table schema attribute by the row's ``dataset``. Returns null for unknown datasets."""
    attribute_map = nested_literal(
        {table.name: getter(table) for table in SURVEY_TABLES},
        f"map<string, {data_type}>",
    )
    return try_element_at(attribute_map, col("dataset"))


def _compare_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the header's ``names``, the schema's ``columns``, and their differences."""
    empty_array = array().cast("array<string>")
    names = transform(csv_fields(col("line_text")), lambda name: lower(trim(name)))
    first_lines = collect_set(when(col("line_no") == 1, col("line_text")))
    headers = (
        lines.groupBy(*FILE_KEY)
        .agg(array_max(first_lines).alias("line_text"))
        .select(
            *FILE_KEY,
            col("line_text").isNotNull().alias("has_header"),
            coalesce(names, empty_array).alias("names"),
            coalesce(
                lookup_table_attribute(lambda table: table.columns, "array<string>"),
                empty_array,
            ).alias("columns"),
            coalesce(
                lookup_table_attribute(lambda table: table.key, "array<string>"),
                empty_array,
            ).alias("key"),
        )
    )
    differences = {
        "unknown_names": array_except("names", "columns"),
        "repeated_names": F.filter(
            "names", lambda name, index: array_position("names", name) <= index
        ),
        "missing_keys": array_except("key", "names"),
        "absent_columns": array_except("columns", concat("names", "key")),
    }
    is_usable = (size("columns") > 0) & (
        size(concat("unknown_names", "repeated_names", "missing_keys")) == 0
    )
    return headers.withColumns(differences).withColumn("usable", is_usable)


def validate_headers(lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the table schema, and whether the file can be loaded."""
    diff_columns = ("unknown_names", "repeated_names", "missing_keys", "absent_columns")
    return _compare_headers(lines).select(
        *FILE_KEY,
        size("names").alias("header_fields"),
        *[
            array_join(sort_array(array_distinct(name)), ",").alias(name)
            for name in diff_columns
        ],
        "usable",
    )


def get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the metadata needed to parse each file's data lines (about 600 bytes per file).

    Columns:
        has_header, usable: Whether the file has a header, and whether it is valid for loading.
        keyed: Whether the header contains each key column exactly once.
        field_count: The number of header fields.
        positions: The zero-based field index of each schema column, or -1 if it is missing.
    """
    return _compare_headers(lines).select(
        *FILE_KEY,
        "has_header",
        "usable",
        (
            (size("key") > 0)
            & ~arrays_overlap("key", concat("missing_keys", "repeated_names"))
        ).alias("keyed"),
        size("names").alias("field_count"),
        transform(
            "columns", lambda column: array_position("names", column).cast("int") - 1
        ).alias("positions"),
    )
