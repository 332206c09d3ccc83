"""Validate and cast the fields of lines that have been joined to their file's layout.

Each line has its ``fields`` in file order. The layout supplies the expected ``field_count`` and the ``positions`` of
the schema columns.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    length,
    rtrim,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from milewatt.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, castable
from milewatt.ingest.headers import lookup_table_attribute
from milewatt.sources.schemas import SURVEY_TABLES, Field, TableSchema

_NUMBER_TYPES = sorted(
    {
        field.data_type
        for table in SURVEY_TABLES
        for field in table.fields
        if not field.is_text
    }
)
_MAX_COLUMNS = max(len(table.fields) for table in SURVEY_TABLES)


def is_malformed() -> Column:
    """Check whether the line is invalid CSV or its field count differs from the header's."""
    return ~array_size("fields").eqNullSafe(col("field_count"))


def field_sql(index: int) -> str:
    """Build a SQL expression for the raw value of the schema column at ``index`` (null if the file lacks it)."""
    return f"get(fields, get(positions, {index}))"


def _fast_path_pattern(field: Field) -> str:
    """Build a regex that matches only values guaranteed to be valid for the field."""
    if field.is_text:
        return f".{{0,{field.width}}}+ *+"
    if field.data_type == "smallint":
        return r"-?+\d{1,4}+"
    if field.data_type == "double":
        return r"-?+\d{1,99}+(?:\.\d++)?+"
    precision, scale = map(int, re.findall(r"\d+", field.data_type))
    # Rounding can only cause an overflow when the integer part is all nines.
    return rf"-?+(?!9{{{precision - scale}}})\d{{1,{precision - scale}}}+(?:\.\d++)?+"


def _matches_fast_path() -> Column:
    """Check whether all fields match their fast-path patterns, using one regex over the fields in schema order."""
    values_sql = ", ".join(
        f"coalesce({field_sql(index)}, '0')" for index in range(_MAX_COLUMNS)
    )
    patterns = [
        "\n".join(
            [
                table.name,
                *map(_fast_path_pattern, table.fields),
                *["0"] * (_MAX_COLUMNS - len(table.fields)),
            ]
        )
        for table in SURVEY_TABLES
    ]
    return expr(f"concat_ws(chr(10), dataset, {values_sql})").rlike(
        rf"^(?:{'|'.join(patterns)})\z"
    )


def _field_error(raw_value: Column, rule: Column) -> Column:
    """Return an error code if the value violates the rule's ``data_type`` or ``width``; null if it is valid or null."""
    data_type = rule["data_type"]
    is_well_formed = when(
        data_type == "smallint", raw_value.rlike(INTEGER_PATTERN)
    ).otherwise(raw_value.rlike(NUMBER_PATTERN))
    number = castable(raw_value)
    overflows = coalesce(
        *[
            when(data_type == name, number.try_cast(name).isNull())
            for name in _NUMBER_TYPES
        ]
    )
    return (
        when(
            data_type == "string",
            when(length(rtrim(raw_value)) > rule["width"], "too_long"),
        )
        .when(is_well_formed, when(overflows, "overflow"))
        .when(trim(raw_value) == "", "empty_number")
        .when(raw_value.isNotNull(), "not_a_number")
    )


def field_errors() -> Column:
    """Return an array with the ``column_name``, ``problem`` and ``raw_value`` of each invalid field.

    Per-field validation costs several times as much as splitting a line, so fast-path lines skip it and return null.
    """
    rules = lookup_table_attribute(
        lambda table: [vars(field) for field in table.fields],
        "array<struct<name string, data_type string, width int>>",
    )

    def validate_field(position: Column, rule: Column) -> Column:
        raw_value = get("fields", position)
        error = _field_error(raw_value, rule)
        return struct(
            rule["name"].alias("column_name"),
            error.alias("problem"),
            raw_value.alias("raw_value"),
        )

    errors = F.filter(
        zip_with("positions", rules, validate_field),
        lambda result: result["problem"].isNotNull(),
    )
    return when(~_matches_fast_path(), errors)


def parse_text_columns(
    lines: DataFrame, table: TableSchema, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract a table's schema columns from its lines as raw strings, followed by ``extra_columns``."""
    columns = [
        f"{field_sql(index)} AS `{name}`" for index, name in enumerate(table.columns)
    ]
    return lines.filter(col("dataset") == table.name).selectExpr(
        *columns, *extra_columns
    )


def cast_to_schema(
    text_rows: DataFrame, table: TableSchema, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the table's schema, followed by ``extra_columns``. Rows must have no ``field_errors``."""
    numeric_columns = [field.name for field in table.fields if not field.is_text]
    cast_exprs = [
        (
            f"rtrim(`{field.name}`) AS `{field.name}`"
            if field.is_text
            else f"try_cast(_numbers[{numeric_columns.index(field.name)}] AS {field.data_type}) AS `{field.name}`"
        )
        for field in table.fields
    ]
    numeric_strings = transform(expr(f"array({', '.join(numeric_columns)})"), castable)
    return text_rows.withColumn("_numbers", numeric_strings).selectExpr(
        *cast_exprs, *extra_columns
    )
