"""Test that slicing large groups and salting hot keys reduce skew without changing results."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    reverse,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from milewatt.operators import joins, ordered
from milewatt.operators.ordered import OrderedGroups
from milewatt.plans.catalog import JOBS, get_job_sql
from milewatt.workspace import materialize
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where two keys, one of them null, each account for about a third of the rows."""
    rng = random.Random(1)
    row_count = 3000
    columns = {
        "key": [
            rng.choice(["hot", None, f"cold{rng.randrange(300)}"])
            for _ in range(row_count)
        ],
        "rank": [
            rng.choice([None, "", 'é"\\', "a", "b", str(rng.random())])
            for _ in range(row_count)
        ],
        "id": rng.sample(range(row_count), row_count),
        "amount": [rng.choice([None, 0, 1, 7]) for _ in range(row_count)],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def tiny_slices(monkeypatch, small_slices):
    monkeypatch.setattr(ordered, "SLICES_PER_TASK", 100)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_groups_match_native_window_functions(rows, keys, small_slices):
    groups = OrderedGroups(rows, keys, ["rank", "id"])
    assert groups.cut_count > 20
    window = Window.partitionBy(*keys).orderBy("rank", "id")
    preceding_sum = coalesce(
        F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    row_struct = struct("id", "amount")
    group_total, group_size = (
        aggregate.over(Window.partitionBy(*keys))
        for aggregate in (F.sum("amount"), count("*"))
    )
    assert_same_rows(
        groups.with_totals(col("amount"), "before"),
        rows.select("*", preceding_sum, zeroifnull(group_total)),
    )
    assert_same_rows(
        groups.with_position("place"),
        rows.select("*", row_number().over(window) - 1, group_size),
    )
    lag_lead_df = rows.select(
        "*", lag(row_struct).over(window), lead(row_struct, 3).over(window)
    )
    assert_same_rows(
        groups.with_neighbours(["id", "amount"], {"previous": -1, "third": 3}),
        lag_lead_df,
    )


def test_small_groups_are_not_sliced(rows, small_slices):
    assert OrderedGroups(rows, ["id"], ["rank"]).cut_count == 0


def largest_task_share(spark, df, column):
    """Return the fraction of rows in the largest partition when computing ``column`` with 64 shuffle partitions."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        partition_ids = [
            row[0] for row in df.select(spark_partition_id(), column).collect()
        ]
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_slicing_spreads_large_groups_across_partitions(spark, rows, small_slices):
    ranked_df = OrderedGroups(rows, ["key"], ["rank", "id"]).with_position("place")
    assert largest_task_share(spark, ranked_df, "place") < 0.12


@pytest.fixture
def labels(rows, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    return (
        rows.select("key")
        .distinct()
        .filter("key NOT LIKE '%1'")
        .withColumn("label", reverse("key"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, labels, how):
    assert_same_rows(
        joins.salted_join(rows, labels, ["key"], ["id"], how),
        rows.join(labels, "key", how),
    )


def test_salting_spreads_hot_keys_across_partitions(spark, rows, labels):
    assert largest_task_share(spark, rows.join(labels, "key", "left"), "label") > 0.3
    assert (
        largest_task_share(
            spark, joins.salted_join(rows, labels, ["key"], ["id"], "left"), "label"
        )
        < 0.12
    )


def test_table_above_size_threshold_is_not_broadcast(rows, labels, capsys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.broadcast_or_salted_join(rows, labels, ["key"], ["id"])
    assert_same_rows(joined_df, rows.join(labels, "key"))
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_shuffles_only_candidate_rows(
    spark, rows, how, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup_df = materialize(
        spark.range(0, 6000, 100).withColumn("label", col("id") + 1)
    )
    joined_df = joins.sparse_join(rows, lookup_df, ["id"], how)
    assert_same_rows(joined_df, rows.join(lookup_df, "id", how))
    joined_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert sorted(map(float, shuffle_row_counts)) == [30, 60]


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(rows, labels):
    with pytest.raises(ValueError):
        joins.salted_join(rows, labels, ["key"], ["id"], "full")


@pytest.mark.parametrize(
    "job",
    [
        "home_tours",
        "trip_sequence_check",
        "emission_deciles",
        "range_needed_by_state",
        "household_vehicle_reassignment",
        "trip_version_history",
    ],
)
def test_jobs_match_sql_with_sliced_groups(spark, awkward, job, tiny_slices):
    assert_matches_sql(JOBS[job](spark, awkward), get_job_sql(job), awkward)


@pytest.mark.parametrize(
    "job",
    [
        "trip_co2",
        "survey_ingest",
        "trip_updates_merge",
        "survey_delivery_upsert",
        "household_attribute_conflicts",
        "misfiled_trip_linkage",
    ],
)
def test_jobs_match_sql_with_salted_keys(spark, awkward, job, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(JOBS[job](spark, awkward), get_job_sql(job), awkward)
