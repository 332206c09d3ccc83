"""Tests that merges are atomic, idempotent and can be applied incrementally."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from milewatt import Tables
from milewatt.ingest import corrections, fuel_totals, merges
from milewatt.plans import merging, study
from milewatt.sources.store import Store, publish_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_file_lines,
    make_records,
    collect_sorted_rows,
    table,
    write_tables,
)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, empty, target, stopped):
    households = table(
        spark,
        "households",
        make_records("houseid hhstate hhsize", ("A", "AA", 1), ("B", "BB", 2)),
    )
    publish_tables(Tables(spark, empty).survey() | {"households": households}, target)
    first_delivery = make_file_lines(
        "households", ["houseid,hhsize", "B,3", "C,4"], delivery_id=1
    )
    second_delivery = make_file_lines(
        "households", ["houseid,hhsize", "B,5", "B,six"], delivery_id=2
    )
    lines = table(spark, "survey_lines", first_delivery + second_delivery)

    with stopped(after_publishing=True):
        merges.upsert_deliveries(lines, Tables(spark, target).survey(), target)
    first_result = Tables(spark, target)["households"]
    assert collect_sorted_rows(first_result, "houseid", "hhstate", "hhsize") == [
        ("A", "AA", 1),
        ("B", None, 5),
        ("C", None, 4),
    ]
    second_result = merges.upsert_deliveries(
        lines, Tables(spark, target).survey(), target
    ).read("households")
    assert second_result.dtypes == households.dtypes
    assert_same_rows(second_result, first_result)


def test_energy_release_merge_is_idempotent(spark, awkward, target):
    tables = Tables(spark, awkward)
    first_store = merges.merge_energy_release(
        tables["energy_lines"], tables.series(), target
    )
    second_store = merges.merge_energy_release(
        tables["energy_lines"], Tables(spark, target).series(), target
    )
    assert first_store.read(merges.ENERGY_REVISIONS).count() > 0
    assert second_store.read(merges.ENERGY_REVISIONS).count() == 0
    assert_same_rows(second_store.read("generation"), first_store.read("generation"))


def test_trip_updates_preserve_other_columns_and_publish_atomically(
    spark, target, stopped
):
    columns = "houseid personid tdtrpnum trpmiles whyto"
    trips = table(
        spark,
        "trips",
        make_records(
            columns,
            *[("H", "01", trip_num, 1, "11") for trip_num in ("01", "02", "03")],
        ),
    )
    edited_at = datetime(2008, 5, 1)
    update_records = make_records(
        "update_id edited_at op houseid personid tdtrpnum trpmiles",
        (1, edited_at, "put", "H", "01", "01", 5),
        (2, edited_at, "put", "H", "01", "01", None),
        (3, edited_at, "delete", "H", "01", "02", None),
        (4, edited_at, "put", "H", "01", "04", 7),
        (5, edited_at, "delete", "H", "01", "09", None),
    )
    updates = table(spark, "trip_updates", update_records)
    publish_tables({"trips": trips}, target)
    with stopped():
        corrections.merge_trip_updates(Tables(spark, target)["trips"], updates, target)
    assert_same_rows(Tables(spark, target)["trips"], trips)

    for _ in range(2):
        merged = corrections.merge_trip_updates(
            Tables(spark, target)["trips"], updates, target
        ).read("trips")
        assert merged.dtypes == trips.dtypes
        expected = [
            ("01", None, "11"),
            ("03", Decimal(1), "11"),
            ("04", Decimal(7), None),
        ]
        assert collect_sorted_rows(merged, "tdtrpnum", "trpmiles", "whyto") == expected


def test_fuel_totals_refresh_with_overlapping_batches_matches_full_recompute(
    spark, awkward, target
):
    tables = Tables(spark, awkward)
    updates = tables["trip_updates"]
    for batch in (
        updates.filter(col("update_id") > 180),
        updates.filter(col("update_id").between(80, 220)),
        updates,
        updates,
    ):
        store = fuel_totals.refresh_fuel_totals(
            tables["trips"], batch, tables["vehicles"], target
        )
    assert_matches_sql(
        fuel_totals.refresh_report(store), merging.MONTHLY_FUEL_REFRESH_SQL, awkward
    )
    applied_updates = store.read(fuel_totals.APPLIED_UPDATES)
    assert (
        applied_updates.count()
        == applied_updates.select("update_id").distinct().count()
    )


def test_restatement_publishes_atomically_and_can_be_retried(
    spark, awkward, target, stopped
):
    with stopped():
        merging.study_restatement(spark, awkward, target)
    assert Store(spark, target).version == 0
    assert_matches_sql(
        merging.study_restatement(spark, awkward, target),
        merging.STUDY_RESTATEMENT_SQL,
        awkward,
    )
    assert_same_rows(
        Store(spark, target).read("daily_distance_cdf"),
        study.daily_distance_cdf(spark, target),
    )


def test_restatement_rewrites_trips_once_and_matches_sequential_merges(
    spark, tmp_path, monkeypatch
):
    existing_trips = make_records(
        "houseid personid tdtrpnum trpmiles whyto",
        *[("H", "01", str(trip_num), 1, "11") for trip_num in range(100)],
    )
    lines = [
        "houseid,personid,tdtrpnum,trpmiles,whyto",
        *[f"H,01,{trip_num},2,41" for trip_num in (1, 2, 3, 101, 102, 103)],
    ]
    operations = {
        2: "put",
        3: "delete",
        4: "put",
        5: "delete",
        102: "put",
        103: "delete",
        104: "put",
        105: "delete",
    }
    update_records = make_records(
        "update_id edited_at op houseid personid tdtrpnum trpmiles",
        *[
            (trip_num, datetime(2008, 5, 1), op, "H", "01", str(trip_num), 3)
            for trip_num, op in operations.items()
        ],
    )
    inputs = {
        "trips": existing_trips,
        "survey_lines": make_file_lines("trips", lines, delivery_id=1),
        "trip_updates": update_records,
    }
    location = write_tables(tmp_path / "inputs", inputs)
    tables = Tables(spark, location)
    upserted = merges.build_upserted_tables(tables["survey_lines"], tables.survey())[
        "trips"
    ]
    expected = corrections.merge_trip_updates(
        upserted, tables["trip_updates"], str(tmp_path / "in_turn")
    ).read("trips")
    original_write = DataFrameWriter.parquet
    rewritten_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        written_df = spark.read.parquet(path)
        if "whyto" in written_df.columns:
            rewritten_counts.append(written_df.filter("whyto = '11'").count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    merging.study_restatement(spark, location, str(tmp_path / "restated"))
    restated = Store(spark, str(tmp_path / "restated")).read("trips")
    assert restated.dtypes == expected.dtypes
    assert_same_rows(restated, expected)
    assert sum(rewritten_counts) == 96
