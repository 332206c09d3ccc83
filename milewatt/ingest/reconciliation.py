"""Column-level reconciliation of loaded survey tables against their source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, regexp_extract, when

from milewatt.functions.text import decimal_places
from milewatt.ingest.load import SURVEY_QUARANTINE, load
from milewatt.ingest.survey_files import SurveyFiles
from milewatt.operators.joins import labelled_union
from milewatt.sources.schemas import SCHEMAS, SURVEY_TABLES
from milewatt.sources.store import Store
from milewatt.workspace import literal_table, scratch_scope

RECONCILIATION = "reconciliation"

_COLUMN_KEY = ["dataset", "place"]


def _value_counts(
    tables: Mapping[str, DataFrame], column_metadata: DataFrame
) -> DataFrame:
    """Count each column's values as strings. Most columns have low cardinality, so later checks run on few rows."""
    cast_exprs = {
        name: ", ".join(f"string(`{column}`)" for column in SCHEMAS[name].columns)
        for name in tables
    }
    unpivoted = {
        name: df.selectExpr(f"posexplode(array({cast_exprs[name]}))")
        for name, df in tables.items()
    }
    counts = (
        labelled_union(unpivoted, "dataset")
        .toDF(*_COLUMN_KEY, "value")
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    return counts.join(broadcast(column_metadata), _COLUMN_KEY)


def reconcile(
    delivered: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of metrics per schema column, from the raw text of the loaded lines and the resulting tables.

    Columns, besides ``dataset`` and ``column_name``:
        stored_rows: The table's row count.
        delivered_fields: The number of rows whose source file includes the column.
        altered_fields: The number of strings with trailing spaces trimmed, or decimals that were rounded.
        stored_values: The number of non-null values.
        value_sum: The exact sum, for smallint and decimal columns.
        characters, least_text, greatest_text: The total length, minimum and maximum, for string columns.
    """
    columns = [
        {
            "dataset": table.name,
            "place": position,
            "column_name": field.name,
            "data_type": field.data_type,
        }
        for table in SURVEY_TABLES
        for position, field in enumerate(table.fields)
    ]
    spark = next(iter(stored.values())).sparkSession
    column_metadata = literal_table(
        spark,
        columns,
        "dataset string, place int, column_name string, data_type string",
    )
    value = col("value")
    count = col("count")
    data_type = col("data_type")
    string_value = when(data_type == "string", value)
    numeric_value = when(~data_type.isin("string", "double"), value).cast(
        "decimal(14,5)"
    )
    scale = regexp_extract(data_type, r",(\d+)\)", 1).try_cast("int")
    is_altered = when(scale.isNotNull(), decimal_places(value) > scale).otherwise(
        string_value.endswith(" ")
    )
    delivered_stats = (
        _value_counts(delivered, column_metadata)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(when(value.isNotNull(), count)).alias("delivered_fields"),
            F.sum(when(is_altered, count)).alias("altered_fields"),
        )
    )
    stored_stats = (
        _value_counts(stored, column_metadata)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(count).alias("stored_rows"),
            F.sum(when(value.isNotNull(), count)).alias("stored_values"),
            F.sum(numeric_value * count).alias("value_sum"),
            F.sum(length(string_value) * count).alias("characters"),
            F.min(string_value).alias("least_text"),
            F.max(string_value).alias("greatest_text"),
        )
    )
    count_columns = [
        "stored_rows",
        "delivered_fields",
        "altered_fields",
        "stored_values",
    ]
    joined = (
        column_metadata.join(delivered_stats, _COLUMN_KEY, "left")
        .join(stored_stats, _COLUMN_KEY, "left")
        .fillna(0, count_columns)
    )
    return joined.select(
        "dataset",
        "column_name",
        *count_columns,
        "value_sum",
        "characters",
        "least_text",
        "greatest_text",
    )


def load_and_reconcile(lines: DataFrame, target: str) -> Store:
    """Load survey files, and publish their ``RECONCILIATION`` together with the tables."""
    store = load(target, survey_lines=lines, publish=False)
    with scratch_scope(store.spark):
        delivered = SurveyFiles(lines).text_tables(store.read(SURVEY_QUARANTINE))
        store.write(
            RECONCILIATION,
            reconcile(delivered, {name: store.read(name) for name in delivered}),
        )
    store.publish()
    return store
