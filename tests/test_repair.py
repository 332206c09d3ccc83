"""Tests for trip diary repair. The invalid records are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    pmod,
    spark_partition_id,
    when,
)

from milewatt import Tables, workspace
from milewatt.operators import repair, rides
from milewatt.operators.diaries import find_sequence_breaks
from milewatt.operators.repair import repair_diaries
from milewatt.plans.quality import repaired_co2_baseline, trip_diary_repair
from milewatt.sources.schemas import TRIPS
from milewatt.workspace import materialize
from tests.support import assert_same_rows, make_records, write_tables

DIARIES = make_records(
    "houseid personid tdtrpnum vehid drvr_flg strttime endtime trvlcmin whyfrom whyto trpmiles",
    ("sound", "01", "01", "01", "01", "0800", "0830", 30, "01", "11", 15),
    ("times", "01", "01", "-1", "01", "1275", "0830", 30, "01", "11", 15),
    ("times", "01", "02", "-1", "01", "0820", "0850", 30, "11", "41", 15),
    ("times", "01", "03", "-1", "01", "0815", "0845", 30, "41", "50", 15),
    ("times", "01", "04", "-1", "01", "2345", "", 30, "50", "80", 15),
    ("times", "01", "06", "-1", "01", "2400", "0030", 30, "60", "01", 15),
    ("places", "01", "01", "-1", "01", "0800", "0830", 30, "01", "-8", 15),
    ("places", "01", "02", "-1", "01", "0900", "0930", 30, "11", "41", 15),
    ("places", "01", "03", "-1", "01", "1000", "1030", 30, "80", "01", 15),
    ("ride", "01", "01", "01", "02", "0800", "0830", 30, "01", "41", 7.5),
    ("ride", "02", "01", "01", "01", "0800", "0830", 30, "01", "41", 30),
    ("ride", "03", "01", "1", "02", "-9", "0830", 30, "01", "41", -9),
    ("miles", "01", "01", "-1", "01", "0800", "0830", 30, "01", "11", 15),
    ("miles", "01", "02", "-1", "01", "1700", "1750", 50, "11", "01", -8),
    ("miles", "01", "03", "-1", "01", "1900", "1910", 10, "01", "50", 0),
    ("lost", "01", "01", None, None, None, "", None, None, "", None),
)
DIARIES += make_records(
    "houseid personid tdtrpnum strttime endtime trvlcmin dweltime trpmiles",
    ("clock", "01", "01", "2000", "2030", 30, 60, 15),
    ("clock", "01", "02", "0935", "2400", 30, 240, 15),
    ("clock", "01", "03", "1400", "1430", 30, 30, 15),
    ("clock", "01", "04", "0305", "0335", 30, 15, 15),
    ("clock", "01", "05", "1550", "1620", 30, 60, 15),
    ("clock", "01", "06", "1720", "1750", 30, 30, 15),
    ("clock", "01", "07", "1625", "1655", 30, -9, 15),
)
DIARIES += make_records(
    "houseid personid tdtrpnum vehid whodrove strttime endtime",
    ("code", "01", "01", "XX", "01", "0800", "0830"),
    ("code", "02", "01", "01", "01", "0800", "0830"),
    ("code", "03", "01", None, "03", "0800", "0830"),
)
DIARIES += make_records(
    "houseid personid tdtrpnum vehid drvr_flg whodrove strttime endtime whyfrom whyto trpmiles vmt_mile",
    ("near", "01", "01", "01", "01", "01", "0800", "0830", "01", "41", 15, 15),
    ("near", "02", "01", "01", "02", "01", "0805", "0830", "01", "-8", 14, -1),
    ("near", "03", "01", "-1", "02", "-1", "0740", "0802", "01", "50", 1, -1),
    ("near", "03", "02", "01", "02", "01", "0803", "0830", "50", "41", 14, -1),
    ("near", "04", "01", "01", "02", "01", "0811", "0830", "01", "41", 9, -1),
    ("near", "05", "01", "01", "02", "07", "0801", "0830", "01", "41", 9, -1),
    ("fast", "01", "01", "01", "01", "01", "0800", "0830", "01", "41", 150, 15),
    ("fast", "01", "03", "01", "01", "01", "1000", "1010", "50", "60", 500, 500),
)


@pytest.fixture(scope="module")
def diaries(tmp_path_factory):
    tables = {
        "households": make_records("houseid tdaydate", ("ride", "200810")),
        "vehicles": make_records(
            "houseid vehid tdaydate epatmpg",
            ("sound", "01", "200810", 15),
            ("ride", "01", "200810", 30),
            ("code", "01", "200810", 20),
            ("near", "01", "200810", None),
        ),
        "persons": make_records("houseid personid driver", ("ride", "01", "01")),
        "trips": [
            trip
            | {"tdaydate": "200810", "trptrans": "02" if "vmt_mile" in trip else "01"}
            for trip in DIARIES
        ],
    }
    return write_tables(tmp_path_factory.mktemp("diaries"), tables)


@pytest.fixture(scope="module")
def mended(spark, diaries):
    rows = sorted(trip_diary_repair(spark, diaries).collect())
    return lambda houseid, *columns: [
        tuple(row[name] for name in columns) for row in rows if row.houseid == houseid
    ]


def test_valid_trip_is_unchanged(mended):
    assert mended(
        "sound", "vehicle_miles", "miles_source", "changed", "unresolved"
    ) == [(15, "reported", "", "")]


def test_invalid_times_are_inferred_and_overlaps_resolved_or_flagged(mended):
    assert mended("times", "strttime", "endtime", "changed", "unresolved") == [
        ("0800", "0830", "strttime", ""),
        ("0830", "0850", "strttime", ""),
        ("0815", "0845", "", "overlap"),
        ("2345", "0015", "endtime", ""),
        ("0000", "0030", "strttime", ""),
    ]


def test_wrong_hours_are_corrected_without_changing_adjacent_trips(mended):
    assert mended("clock", "strttime", "endtime", "changed") == [
        ("0800", "0830", "strttime,endtime"),
        ("0935", "1005", "endtime"),
        ("1400", "1430", ""),
        ("1505", "1535", "strttime,endtime"),
        ("1550", "1620", ""),
        ("1720", "1750", ""),
        ("1825", "1855", "strttime,endtime"),
    ]
    assert not any("overlap" in flags for (flags,) in mended("clock", "unresolved"))


def test_invalid_vehicle_id_is_filled_from_shared_ride(mended):
    assert mended("code", "vehid", "ride_reports") == [("01", 2), ("01", 2), (None, 1)]


def test_trip_origin_matches_previous_destination(mended):
    expected = [("01", "11", "whyto"), ("11", "41", ""), ("41", "01", "whyfrom")]
    assert mended("places", "whyfrom", "whyto", "changed") == expected


def test_shared_ride_uses_driver_miles_and_is_counted_once(mended):
    assert mended(
        "ride", "vehid", "trpmiles", "ride_reports", "vehicle_miles", "changed"
    ) == [
        ("01", 30, 3, None, "trpmiles"),
        ("01", 30, 3, 30, ""),
        ("01", 30, 3, None, "vehid,strttime,trpmiles"),
    ]


def test_passenger_trip_matches_driver_ride_within_time_tolerance(mended):
    assert mended(
        "near",
        "strttime",
        "whyto",
        "trpmiles",
        "ride_reports",
        "vehicle_miles",
        "unresolved",
    ) == [
        ("0802", "41", 15, 3, 15, ""),
        ("0802", "41", 15, 3, None, ""),
        ("0740", "50", 1, 1, None, ""),
        ("0802", "41", 15, 3, None, "ride_place"),
        ("0811", "41", 9, 1, 9, ""),
        ("0801", "41", 9, 1, 9, ""),
    ]


def test_miles_inconsistent_with_duration_are_replaced(mended):
    from_vmt_mile, from_duration = mended(
        "fast", "trpmiles", "miles_source", "changed", "unresolved"
    )
    assert from_vmt_mile == (15, "vmt_mile", "trpmiles", "")
    assert from_duration[0] < 10 and from_duration[1:] == ("duration", "trpmiles", "")


def test_missing_miles_are_imputed_from_outbound_leg_or_duration(mended):
    assert mended("miles", "trpmiles", "miles_source") == [
        (15, "reported"),
        (15, "return_leg"),
        (5, "duration"),
    ]


def test_unrepairable_fields_are_flagged_as_unresolved(mended):
    assert mended("lost", "trpmiles", "changed", "unresolved") == [
        (None, "", "time,place,miles")
    ]


def test_repaired_baseline_counts_shared_ride_once(spark, diaries):
    mt_per_gallon = 8.887e-9 * 117538000 * 30
    reported_gallons = 15 / 15 + (7.5 + 30) / 30
    repaired_gallons = 15 / 15 + 30 / 30 + 15 / 20
    expected = [
        (
            200810,
            reported_gallons * mt_per_gallon,
            repaired_gallons * mt_per_gallon,
            100 * (repaired_gallons / reported_gallons - 1),
        )
    ]
    assert_same_rows(repaired_co2_baseline(spark, diaries), expected)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_repaired_diaries_are_complete_and_consistent(spark, request, tables):
    location = request.getfixturevalue(tables)
    repaired = materialize(trip_diary_repair(spark, location))
    assert_same_rows(
        repaired.select(*TRIPS.key), Tables(spark, location)["trips"].select(*TRIPS.key)
    )

    shared_rides = repaired.filter("ride_reports > 1").groupBy(
        "houseid", "vehid", "tdaydate", "strttime", "endtime"
    )
    ride_counts = shared_rides.agg(
        count_distinct("trpmiles").alias("distances"),
        count("vehicle_miles").alias("counted"),
    )
    assert ride_counts.filter("distances > 1 OR counted <> distances").count() == 0

    previous_trips = repaired.select(
        "houseid", "personid", col("tdtrpnum").alias("previous_trip"), "tdaydate"
    )
    breaks = (
        find_sequence_breaks(repaired)
        .join(repaired, list(TRIPS.key))
        .join(previous_trips, previous_trips.columns)
    )
    adjacent_breaks = breaks.filter(
        "NOT number_gap AND concat(previous_trip, ',', tdtrpnum) RLIKE '^[0-9]+,[0-9]+$'"
    )
    assert (
        adjacent_breaks.filter(
            "place_break OR (time_reversed AND unresolved NOT LIKE '%overlap%')"
        ).count()
        == 0
    )


def test_repair_materializes_all_trips_once_and_flags_impossible_speeds(
    spark, sample, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in (repair, rides):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    repaired = trip_diary_repair(spark, sample)
    trips = Tables(spark, sample)["trips"]
    assert sum(df.count() > trips.count() / 4 for df in materialized_dfs) == 1
    trips_with_duration = repaired.join(
        trips.select(*TRIPS.key, "trvlcmin"), list(TRIPS.key)
    ).filter("trvlcmin > 0")
    assert (
        trips_with_duration.filter(
            "vehicle_miles * 60 > 150 * trvlcmin AND unresolved NOT LIKE '%speed%'"
        ).count()
        == 0
    )


def test_most_time_and_place_breaks_are_repaired(spark, sample):
    # Household 99999999 concatenates unrelated diaries, so the breaks between them are not errors to repair.
    within_diary = "NOT number_gap AND houseid <> '99999999'"
    before, after = (
        find_sequence_breaks(trips)
        .filter(within_diary)
        .agg(count_if("time_reversed"), count_if("place_break"))
        for trips in (
            Tables(spark, sample)["trips"],
            materialize(trip_diary_repair(spark, sample)),
        )
    )
    assert all(
        count_after < 0.25 * count_before
        for count_before, count_after in zip(before.first(), after.first())
    )


def test_masked_miles_are_recovered(spark, sample):
    tables = Tables(spark, sample)
    is_masked = (pmod(F.hash(*TRIPS.key), lit(20)) == 0) & (col("trpmiles") > 0)
    masked_columns = {
        name: when(is_masked, -9).otherwise(col(name))
        for name in ("trpmiles", "vmt_mile")
    }
    repaired = repair_diaries(
        tables["trips"].withColumns(masked_columns),
        tables["persons"],
        tables["vehicles"],
    )
    ground_truth = (
        tables["trips"]
        .filter(is_masked)
        .select(*TRIPS.key, col("trpmiles").alias("truth"))
    )
    log_error = F.abs(log(col("trpmiles") / col("truth")))
    fill_rate, log_mae = (
        repaired.join(ground_truth, list(TRIPS.key))
        .agg(count(log_error) / count("*"), avg(log_error))
        .first()
    )
    assert fill_rate > 0.98 and log_mae < 0.3


@pytest.fixture
def many_diaries(spark, tmp_path, monkeypatch):
    """Yield the path to a dataset of 4,000 single-trip households, with ROWS_PER_TASK set to 100."""
    households = [
        {"houseid": f"{index:08d}", "tdaydate": "200803"} for index in range(4000)
    ]
    trip = {
        "personid": "01",
        "tdtrpnum": "01",
        "vehid": "01",
        "strttime": "0800",
        "endtime": "0830",
        "trpmiles": 9,
    }
    tables = {
        "households": households,
        "persons": [
            household | {"personid": "01", "driver": "01"} for household in households
        ],
        "vehicles": [
            household | {"vehid": "01", "epatmpg": 30} for household in households
        ],
        "trips": [household | trip for household in households],
    }
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    with workspace.default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield write_tables(tmp_path, tables)


def test_repair_bounds_partition_size_and_does_not_broadcast_persons_or_vehicles(
    spark, many_diaries, monkeypatch, capsys
):
    partition_sizes = []

    def materialize_spy(df):
        df.explain()
        materialized_df = materialize(df.withColumn("task", spark_partition_id()))
        partition_sizes.extend(
            row["count"] for row in materialized_df.groupBy("task").count().collect()
        )
        return materialized_df.drop("task")

    monkeypatch.setattr(repair, "materialize", materialize_spy)
    assert (
        trip_diary_repair(spark, many_diaries).filter("vehicle_miles = 9").count()
        == 4000
    )
    assert not re.search(r"BroadcastHashJoin \[houseid", capsys.readouterr().out)
    assert max(partition_sizes) < 200
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_repaired_baseline_shuffle_parallelism_scales_with_trip_count(
    spark, many_diaries, monkeypatch
):
    parallelism_by_column = {}

    def materialize_spy(df):
        parallelism_by_column.update(
            dict.fromkeys(df.columns, workspace.get_shuffle_parallelism(spark))
        )
        return materialize(df)

    monkeypatch.setattr(repair, "materialize", materialize_spy)
    (monthly_totals,) = repaired_co2_baseline(spark, many_diaries).collect()
    assert (
        monthly_totals.baseline_mt > 0
        and monthly_totals.repaired_mt == pytest.approx(monthly_totals.baseline_mt)
    )
    assert parallelism_by_column["repaired_mt"] >= 40
