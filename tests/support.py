"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milewatt.sources.schemas import SCHEMAS, Field

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _build_arrow_column(field: Field, values: list) -> pa.Array:
    if not field.data_type.startswith("decimal"):
        return pa.array(values, _ARROW_TYPES[field.data_type])
    precision, scale = map(
        int, field.data_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    decimals = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(decimals, pa.decimal128(precision, scale))


def build_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the table's declared schema, filling missing values with null."""
    schema = SCHEMAS[table_name]
    assert all(row.keys() <= set(schema.columns) for row in rows[:100])
    columns = [
        _build_arrow_column(field, [row.get(field.name) for row in rows])
        for field in schema.fields
    ]
    return pa.table(columns, names=schema.columns)


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Return the result of ``build_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name].ddl
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every declared table as Parquet and return the directory. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def make_file_lines(
    dataset: str, lines: Iterable[str], first_line_no: int = 1, **file_metadata
) -> list[dict]:
    """Build one record per line of a source file."""
    return [
        {**file_metadata, "dataset": dataset, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line_no)
    ]


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each declared table found in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _order(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so rounding differences don't misalign compared rows."""
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(
    result: DataFrame | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=_order)


def _values_match(left, right) -> bool:
    if (
        left is not None
        and right is not None
        and (isinstance(left, float) or isinstance(right, float))
    ):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``query`` on the tables in ``data_dir``."""
    cursor = create_duckdb_connection(data_dir).execute(query)
    sql_dtypes = [(column[0], str(column[1]).lower()) for column in cursor.description]
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ], f"{df.dtypes} {sql_dtypes}"
    assert_same_rows(df, cursor.fetchall())
