"""Tests for physical plans, assuming tables that grow with the data are too large to broadcast."""

import re

import pytest

from milewatt import Tables
from milewatt.ingest.load import load
from milewatt.ingest.survey_files import SurveyFiles
from milewatt.operators import joins
from milewatt.plans.catalog import JOBS
from milewatt.sources.csv_files import read_survey_files
from milewatt.workspace import materialize
from tests.support import make_file_lines, table

ONE_PASS_JOBS = [
    "daily_distance_cdf",
    "mpg_by_trip_length",
    "household_co2_baseline",
    "transport_co2_share",
    "plugin_hybrid_scenario",
    "battery_ev_scenario",
    "generation_mix_scenario",
    "scenario_ranking",
    "range_sweep",
    "grid_year_scenario",
    "shared_ride_overcount",
    "charging_demand_by_hour",
    "parking_windows",
    "household_co2_footprint",
    "household_fuel_standard_error",
    "weighted_distance_cdf",
    "electric_share_bootstrap",
    "orphan_audit",
]


@pytest.fixture
def plan_of(spark, sample, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def explain(job: str) -> list[str]:
        JOBS[job](spark, sample).explain()
        return capsys.readouterr().out.splitlines()

    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_trips_are_scanned_once_with_column_pruning_and_partial_aggregation(
    plan_of, job
):
    plan = plan_of(job)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", "\n".join(plan))
    (scan_index,) = [
        index for index, line in enumerate(plan) if "trips.parquet" in line
    ]
    assert plan[scan_index].partition("ReadSchema")[2].count(":") <= 8
    next_operator = next(
        line
        for line in reversed(plan[:scan_index])
        if re.search("Aggregate|Exchange|Join", line)
    )
    assert "HashAggregate" in next_operator and "partial_" in next_operator


def test_month_and_mileage_filters_are_pushed_down(plan_of):
    (scan,) = [
        line for line in plan_of("household_co2_baseline") if "trips.parquet" in line
    ]
    pushed_filters = scan.partition("PushedFilters")[2]
    assert "In(tdaydate" in pushed_filters and "GreaterThan(trpmiles" in pushed_filters


@pytest.mark.usefixtures("plan_of")
def test_long_keys_are_not_broadcast(spark, empty, capsys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    for key_length, expect_broadcast in ((8, True), (4000, False)):
        lines = make_file_lines(
            "households",
            ["houseid", *(str(key).zfill(key_length) for key in range(100))],
            delivery_id=1,
        )
        SurveyFiles(table(spark, "survey_lines", lines)).key_conflicts(
            Tables(spark, empty).survey()
        ).explain()
        assert (
            bool(re.search(r"BroadcastHashJoin .*\[key_1", capsys.readouterr().out))
            == expect_broadcast
        )


def test_load_scans_lines_for_headers_validation_and_once_per_table(
    spark, awkward, target
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = materialize(
        Tables(spark, awkward)["survey_lines"].repartition(
            spark.sparkContext.defaultParallelism
        )
    )
    load(target, survey_lines=lines.mapInArrow(count_rows, lines.schema))
    assert rows_read.value == (2 + 4) * lines.count()


def test_typed_tables_use_partition_pruning_on_staged_lines(spark, tmp_path, capsys):
    for name in ("households", "vehicles"):
        (tmp_path / f"{name}.csv").write_text("houseid\nH\n")
    lines = read_survey_files(
        spark,
        {name: str(tmp_path / f"{name}.csv") for name in ("households", "vehicles")},
    )
    SurveyFiles(lines).typed_tables()["households"].explain()
    assert re.search(r"PartitionFilters: \[[^\]]*= households", capsys.readouterr().out)
