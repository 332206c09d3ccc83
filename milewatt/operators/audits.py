"""Data quality checks for the stored travel tables, which are denormalized and have no foreign key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, get, inline, lit, struct, when

from milewatt.functions import codes
from milewatt.functions.text import number_or_null
from milewatt.operators.joins import labelled_union, salted_join, union_all
from milewatt.workspace import nested_literal, literal_table

_DENORMALIZED_CODE_COLUMNS = ("tdaydate", "hhstate")
_DENORMALIZED_COUNT_COLUMNS = ("hhsize", "numadlt", "drvrcnt", "wrkcount", "hhvehcnt")
_DENORMALIZED_COLUMNS = (*_DENORMALIZED_CODE_COLUMNS, *_DENORMALIZED_COUNT_COLUMNS)

_VALUE_CATEGORIES = ["null_rows", "empty_rows", *codes.MISSING_CODES, "answered_rows"]


def orphan_audit(
    households: DataFrame, vehicles: DataFrame, persons: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count the rows that violate referential integrity, per ``problem``, household and member.

    Each row is exploded into its foreign key references, which are aggregated and then checked against all parent
    records in a single join.
    """
    empty_member_id = lit("")
    null_month = lit(None).cast("string")

    def build_ref(
        target: str, member_id: Column = empty_member_id, month: Column = null_month
    ) -> Column:
        return struct(
            lit(target).alias("target"),
            member_id.alias("member_id"),
            month.alias("month"),
        )

    def explode_refs(df: DataFrame, *refs: Column) -> DataFrame:
        return df.select("houseid", inline(array(*refs))).filter(
            col("target").isNotNull()
        )

    household_ref = build_ref("household")
    person_ref = build_ref("person", col("personid"))
    vehicle_ref = build_ref("vehicle", col("vehid"), col("tdaydate"))
    sources = {
        "vehicle": explode_refs(vehicles, household_ref),
        "person": explode_refs(persons, household_ref),
        "trip": explode_refs(
            trips,
            household_ref,
            person_ref,
            when(codes.is_answered(col("vehid")), vehicle_ref),
        ),
    }
    join_keys = ["target", "houseid", "member_id"]
    ref_counts = (
        labelled_union(sources, "source").groupBy(*join_keys, "source", "month").count()
    )
    parents = union_all(
        [
            explode_refs(households, household_ref),
            explode_refs(persons, person_ref),
            explode_refs(vehicles, vehicle_ref),
        ]
    )
    parent_lookup = parents.select(*join_keys, struct("month").alias("found"))
    months_match = codes.or_false(col("month") == col("found.month"))
    violation = when(
        col("found").isNull(), concat_ws("_without_", "source", "target")
    ).when((col("target") == "vehicle") & ~months_match, "trip_vehicle_month")
    return (
        ref_counts.join(parent_lookup, join_keys, "left")
        .withColumn("problem", violation)
        .filter(col("problem").isNotNull())
        .groupBy("problem", "houseid", "member_id")
        .agg(F.sum("count").alias("affected_rows"))
    )


def _sum_counts_by_column(
    counts: DataFrame,
    columns: Mapping[str, Sequence[str]],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Sum ``metrics`` per table and column, filling in zeros for any of ``columns`` absent from ``counts``."""
    column_rows = [
        {"table_name": table, "column_name": name}
        for table, names in columns.items()
        for name in names
    ]
    all_columns = literal_table(
        counts.sparkSession, column_rows, "table_name string, column_name string"
    )
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            *[
                codes.or_zero(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )


def _select_household_attributes(df: DataFrame) -> DataFrame:
    """Cast the denormalized count columns so that their types match across tables."""
    dtypes = dict(df.dtypes)
    count_columns = [
        (
            number_or_null(col(name))
            if dtypes[name] == "string"
            else col(name).cast("double")
        ).alias(name)
        for name in _DENORMALIZED_COUNT_COLUMNS
    ]
    return df.select(
        *[name for name in df.columns if name not in _DENORMALIZED_COUNT_COLUMNS],
        *count_columns,
    )


def count_attribute_conflicts(
    households: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count mismatches between denormalized household attributes and ``households``, per table and column.

    A household's rows nearly always share the same attribute values, so they are pre-aggregated before the join.
    """
    attribute_counts = labelled_union(
        {
            name: _select_household_attributes(
                df.groupBy("houseid", *_DENORMALIZED_COLUMNS).count()
            )
            for name, df in child_tables.items()
        },
        "table_name",
    )
    expected = _select_household_attributes(households).select(
        "houseid", struct(*_DENORMALIZED_COLUMNS).alias("own")
    )

    def count_conflicts(name: str) -> Column:
        differs = col(name) != col("own")[name]
        return struct(
            lit(name).alias("column_name"),
            F.sum(when(differs.isNotNull(), col("count"))).alias("compared"),
            F.sum(when(differs, col("count"))).alias("conflicting"),
        )

    household_ids = union_all(df.select("houseid") for df in child_tables.values())
    per_household = (
        salted_join(
            attribute_counts,
            expected,
            ["houseid"],
            _DENORMALIZED_COLUMNS,
            probe=household_ids,
        )
        .groupBy("table_name", "houseid")
        .agg(array(*map(count_conflicts, _DENORMALIZED_COLUMNS)).alias("comparisons"))
        .select("table_name", inline("comparisons"))
    )
    metrics = {
        "compared_rows": col("compared"),
        "conflicting_rows": col("conflicting"),
        "conflicting_households": when(col("conflicting") > 0, 1),
    }
    return _sum_counts_by_column(
        per_household, dict.fromkeys(child_tables, _DENORMALIZED_COLUMNS), metrics
    )


def _count_value_categories(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Cast ``columns`` to ``data_type`` and count their values per ``column_name`` and ``_VALUE_CATEGORIES`` index.

    Unpivoting the columns keeps the generated code small however wide the table is, and partial aggregation reduces
    each task's rows to a few counts per column before the shuffle.
    """
    cell = col("cell")
    sentinels = (
        {**codes.MISSING_CODES, "empty_rows": ""}
        if data_type == "string"
        else codes.MISSING_CODES
    )
    category = when(cell.isNull(), _VALUE_CATEGORIES.index("null_rows"))
    for name, sentinel in sentinels.items():
        category = category.when(
            cell == lit(sentinel).cast(data_type), _VALUE_CATEGORIES.index(name)
        )
    cast_exprs = ", ".join(f"cast(`{name}` AS {data_type})" for name in columns)
    return (
        df.selectExpr(f"posexplode(array({cast_exprs})) AS (place, cell)")
        .groupBy(
            "place",
            category.otherwise(_VALUE_CATEGORIES.index("answered_rows")).alias("kind"),
        )
        .count()
        .select(
            get(nested_literal(columns, "array<string>"), "place").alias("column_name"),
            "kind",
            "count",
        )
    )


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, empty strings, each missing-value code and answered values in every string or numeric column."""
    counts = {}
    for table, df in tables.items():
        by_type: dict[str, list[str]] = {}
        for name, data_type in df.dtypes:
            by_type.setdefault(
                "string" if data_type == "string" else "double", []
            ).append(name)
        counts[table] = union_all(
            _count_value_categories(df, names, data_type)
            for data_type, names in by_type.items()
        )
    metrics = {
        name: when(col("kind") == index, col("count"))
        for index, name in enumerate(_VALUE_CATEGORIES)
    }
    columns = {table: df.columns for table, df in tables.items()}
    return _sum_counts_by_column(
        labelled_union(counts, "table_name"),
        columns,
        {"total_rows": col("count"), **metrics},
    )
