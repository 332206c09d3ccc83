"""Test jobs on small edge-case inputs against manually calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from milewatt.ingest.history import trips_as_of
from milewatt.operators import scenarios
from milewatt.operators.linkage import DESCRIPTION
from milewatt.plans.catalog import JOBS
from tests.support import assert_same_rows, make_file_lines, make_records, write_tables

MONTH = "200810"
# Electric efficiency equivalent to a 20 mpg vehicle.
MILES_PER_KWH = 1.81268882


def make_trips(columns, *rows):
    """Build trip records, defaulting to household H, person 01, vehicle 01 and sequential trip numbers."""
    defaults = {"houseid": "H", "personid": "01", "vehid": "01", "tdaydate": MONTH}
    return [
        defaults | {"tdtrpnum": f"{trip_number:02d}"} | row
        for trip_number, row in enumerate(make_records(columns, *rows), 1)
    ]


def make_vehicles(columns, *rows):
    return [
        {"houseid": "H", "vehid": "01", "tdaydate": MONTH, "epatmpg": 20} | row
        for row in make_records(columns, *rows)
    ]


def make_fuel_usage_tables(gallons_by_household):
    """Build vehicle and trip records that give each household the specified fuel usage in gallons."""
    return {
        "vehicles": make_vehicles("houseid", *zip(gallons_by_household)),
        "trips": make_trips(
            "houseid trpmiles",
            *[
                (houseid, 20 * gallons)
                for houseid, gallons in gallons_by_household.items()
            ],
        ),
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / "tables", tables)
    )


def test_parking_windows_require_at_least_sixty_minutes(run):
    times = [
        ("0100", "0200"),
        ("0259", "0400"),
        ("0300", "0330"),
        ("1200", "1200"),
        ("1300", "2400"),
        ("2200", "0030"),
    ]
    vehicles = make_vehicles("vehid", ["01"], ["02"])
    windows_df = run(
        "parking_windows",
        trips=make_trips("strttime endtime", *times),
        vehicles=vehicles,
    )
    assert_same_rows(
        windows_df.drop("houseid"), [("01", 0, 60), ("01", 240, 1320), ("02", 0, 1440)]
    )


def test_charging_continues_past_midnight(run):
    trips = make_trips(
        "endtime whyto trpmiles",
        ("1800", "01", 10),
        ("2330", "01", -9),
        ("2350", "41", 0),
    )
    demand_df = run(
        "charging_demand_by_hour", trips=trips, vehicles=make_vehicles("epatmpg", [20])
    )
    kwh_by_hour = {23: 1.65, 0: 3.3, 1: 10 / MILES_PER_KWH - 4.95}
    assert_same_rows(
        demand_df, [(200810, hour, 1, kwh_by_hour.get(hour, 0.0)) for hour in range(24)]
    )


def test_managed_charging_spreads_load_over_parking_window_unless_too_short(run):
    trip_rows = [("01", "0200", "2200", "01", 10), ("02", "1300", "1200", "01", 10)]
    trips = make_trips("vehid strttime endtime whyto trpmiles", *trip_rows)
    demand_df = run(
        "managed_charging_by_hour",
        trips=trips,
        vehicles=make_vehicles("vehid", ["01"], ["02"]),
    )
    required_kwh = 10 / MILES_PER_KWH
    kwh_by_hour = {
        12: 3.3,
        13: required_kwh - 3.3,
        **dict.fromkeys([22, 23, 0, 1], required_kwh / 4),
    }
    assert_same_rows(
        demand_df.drop("arrival_kwh"),
        [(200810, hour, 2, 1, kwh_by_hour.get(hour, 0.0)) for hour in range(24)],
    )


def test_battery_recharges_only_at_locations_with_chargers(run):
    trips = make_trips(
        "strttime endtime whyto trpmiles",
        ("0700", "0800", "11", 25),
        ("0700", "0800", "70", 24),
        ("1600", "1700", "01", 25),
        ("1800", "0030", "50", 10),
    )
    result_df = run(
        "daytime_charging_scenario",
        trips=trips,
        vehicles=make_vehicles("epatmpg", [20]),
    )
    hourly_charge_miles = 3.3 * MILES_PER_KWH
    electric_miles = {
        "none": 20.0,
        "home": 20 + hourly_charge_miles,
        "home_work": 40 + hourly_charge_miles,
        "anywhere": 40 + hourly_charge_miles,
    }
    expected = [
        (name, 1, 0, miles, miles / MILES_PER_KWH, (60 - miles) / 20)
        for name, miles in electric_miles.items()
    ]
    assert_same_rows(result_df.filter("range_miles = 20").drop("range_miles"), expected)
    assert_same_rows(
        result_df.filter("range_miles = 60").select("gasoline_free", "gallons"),
        [(1, 0.0)] * 4,
    )


def test_tour_ends_at_home_or_at_last_reported_trip(run):
    tours_df = run(
        "home_tours",
        trips=make_trips(
            "whyto trpmiles", ("11", 5), (None, -9), ("01", 2), ("01", 0), ("41", 3)
        ),
    )
    expected = [
        (1, "01", 3, 7, True, True),
        (2, "04", 1, None, True, False),
        (3, "05", 1, 3, False, False),
    ]
    assert_same_rows(tours_df.drop("houseid", "personid"), expected)


def test_four_households_are_assigned_distinct_deciles(run):
    deciles_df = run(
        "emission_deciles",
        households=make_records("houseid", *"ABCD"),
        **make_fuel_usage_tables({"B": 1, "C": 1, "D": 2}),
    )
    expected = [
        (1, 1, 0.0, 0.0, 0.0, 0.0),
        (3, 1, 1.0, 8.887, 0.25, 0.25),
        (6, 1, 1.0, 8.887, 0.25, 0.5),
        (8, 1, 2.0, 17.774, 0.5, 1.0),
    ]
    assert_same_rows(deciles_df, expected)


def test_singleton_stratum_does_not_contribute_to_standard_error(run):
    rows = [("A", 1, 1, "-7"), ("B", 1, 1, ""), ("C", 2, None, None), ("D", 0, 1, "01")]
    households = make_records("houseid wthhfin varstrat hhfaminc", *rows)
    estimate_df = run(
        "household_fuel_standard_error",
        households=households,
        **make_fuel_usage_tables({"B": 4, "C": 6, "D": 99}),
    )
    assert_same_rows(estimate_df, [("unknown", 3, 4.0, 1.0)])


def test_highest_mileage_is_reassigned_to_most_efficient_vehicle_even_if_idle(run):
    vehicles = make_vehicles(
        "houseid vehid epatmpg",
        ("H", "01", 10),
        ("H", "02", 20),
        ("H", "03", 50),
        ("H", "04", -9),
    )
    vehicles += make_vehicles("houseid", "S")
    trips = make_trips(
        "houseid vehid trpmiles",
        ("H", "01", 100),
        ("H", "02", 40),
        ("H", "04", 500),
        ("S", "01", 9),
    )
    assert_same_rows(
        run("household_vehicle_reassignment", trips=trips, vehicles=vehicles),
        [("H", 3, 12.0, 4.0)],
    )


def test_required_range_is_minimum_distance_meeting_coverage(run):
    ranges_df = run(
        "range_needed_by_state",
        **make_fuel_usage_tables({f"H{number}": number for number in range(1, 11)}),
    )
    coverage = [(50, 10, 100), (90, 10, 180), (95, 10, 200), (99, 10, 200)]
    assert_same_rows(
        ranges_df, [(state, *row) for state in ("ALL", "unknown") for row in coverage]
    )


def test_tied_options_share_rank_and_incomplete_months_are_excluded(spark):
    options = [
        (scenario.name, range_miles)
        for scenario in scenarios.STUDY_SCENARIOS
        for range_miles in scenario.ranges
    ]
    savings = [9.0, 9.0000001, 8.0, 7.0, 7.0, 7.0, 6.0, 5.0, 4.0, 0.0, -1.0]
    rows = [(*option, 200803, 50.0, saving) for option, saving in zip(options, savings)]
    rows += [
        (*option, 200804, 50.0, saving or None)
        for option, saving in zip(options, savings)
    ]
    monthly_df = spark.createDataFrame(
        rows, ["scenario", "range_miles", "month", "baseline_mt", "saving_mt"]
    )
    ranks = [1, 1, 3, 4, 4, 4, 7, 8, 9, 10, 11]
    expected = [
        (*option, 1, 50.0, saving, 2 * saving, rank)
        for option, saving, rank in zip(options, savings, ranks)
    ]
    assert_same_rows(scenarios.rank_options(monthly_df), expected)


def test_shared_rides_with_invalid_times_are_not_deduplicated(run):
    trips = make_trips(
        "strttime endtime drvr_flg trpmiles",
        ("0800", "0830", "01", 20),
        ("0800", "0830", "02", 40),
        ("2400", "0830", "02", 20),
        ("2400", "0830", None, 20),
    )
    overcount_df = run(
        "shared_ride_overcount", trips=trips, vehicles=make_vehicles("epatmpg", [20])
    )
    assert_same_rows(overcount_df, [(200810, 4, 3, 5.0, 4.0, 1.0, 1.25)])


def test_orphan_audit_classifies_referential_integrity_violations(run):
    audit_df = run(
        "orphan_audit",
        households=make_records("houseid", "H"),
        persons=make_records("houseid personid", ("H", "01"), ("P", "01")),
        vehicles=make_vehicles("houseid", "H", "V"),
        trips=make_trips(
            "houseid personid vehid tdaydate",
            ("H", "01", "01", MONTH),
            ("H", "01", "01", None),
            ("H", "01", "01", "200811"),
            ("H", "1", "1", MONTH),
            ("T", "01", "-1", MONTH),
        ),
    )
    expected = [
        ("vehicle_without_household", "V", "", 1),
        ("person_without_household", "P", "", 1),
        ("trip_without_household", "T", "", 1),
        ("trip_without_person", "H", "1", 1),
        ("trip_without_person", "T", "01", 1),
        ("trip_without_vehicle", "H", "1", 1),
        ("trip_vehicle_month", "H", "01", 2),
    ]
    assert_same_rows(audit_df, expected)


def test_primary_key_check_flags_duplicate_empty_and_existing_keys(run):
    lines = make_file_lines(
        "vehicles",
        ["VEHID,houseid", "01,A", '"01 ",A', "1,A", ",B", "01,H", "01,H,"],
        delivery_id=1,
    )
    lines += make_file_lines(
        "vehicles", ["houseid,vehid,colour", "A,01,red", "a,01,red"], delivery_id=2
    )
    conflicts_df = run(
        "primary_key_check", survey_lines=lines, vehicles=make_vehicles("houseid", "H")
    )
    expected = [
        ("A|01", 3, 2, False, False),
        ("B|", 1, 1, False, True),
        ("H|01", 1, 1, True, False),
    ]
    assert_same_rows(conflicts_df.drop("dataset"), expected)


def test_trend_includes_missing_months_and_rolling_total_requires_twelve_values(run):
    values = [(200700 + month, -2) for month in range(1, 13)] + [
        (200713, 99),
        (200801, 1),
        (200801, 0),
        (200803, 4),
    ]
    trend_df = run(
        "energy_series_trend",
        generation=make_records("msn yyyymm value", *[("X", *row) for row in values]),
    )
    expected = [
        (200711, True, -2, None, None),
        (200712, True, -2, None, -24),
        (200801, True, 1, 150.0, -21),
        (200802, False, None, None, None),
        (200803, True, 4, 300.0, None),
    ]
    assert_same_rows(trend_df.filter("month > 200710").drop("dataset", "msn"), expected)


# The unparseable number and the unmatched quote are synthetic test data.
SURVEY_FILE_LINES = [
    *make_file_lines(
        "households", ["HHSIZE,houseid", " 2 ,H ", "two,I"], delivery_id=1
    ),
    *make_file_lines(
        "vehicles",
        ["houseid,vehid,hhsize", 'H,5",2.505', "H,01,25050e-3"],
        delivery_id=1,
    ),
    *make_file_lines("persons", ["personid,houseid", "01,H"], delivery_id=1),
    *make_file_lines(
        "trips", ["houseid,personid,tdtrpnum,hhsize", "H,01,01,two"], delivery_id=1
    ),
]


def test_csv_scan_reads_all_four_datasets_as_strings(run):
    raw_df = run("survey_csv_scan", survey_lines=SURVEY_FILE_LINES).select(
        "dataset", "houseid", "vehid", "hhsize"
    )
    expected = [
        ("households", "H ", None, " 2 "),
        ("households", "I", None, "two"),
        ("persons", "H", None, None),
    ]
    expected += [
        ("vehicles", "H", '5"', "2.505"),
        ("vehicles", "H", "01", "25050e-3"),
        ("trips", "H", None, "two"),
    ]
    assert_same_rows(raw_df, expected)


def test_each_dataset_is_cast_to_its_own_schema(run):
    size_columns = ["households_hhsize", "vehicles_hhsize", "trips_hhsize"]
    typed_df = run("schema_conform", survey_lines=SURVEY_FILE_LINES).select(
        "dataset", "houseid", *size_columns
    )
    expected = [("households", "H", 2, None, None), ("persons", "H", None, None, None)]
    expected += [("trips", "H", None, None, "two")]
    assert_same_rows(
        typed_df,
        expected
        + [("vehicles", "H", None, Decimal(size), None) for size in ("2.51", "25.05")],
    )


def test_reconciliation_counts_trimming_and_rounding_but_not_unquoting(run):
    metrics = {
        row[:2]: row[2:]
        for row in run("load_reconciliation", survey_lines=SURVEY_FILE_LINES).collect()
    }
    assert len(metrics) == 333
    assert metrics["households", "houseid"] == (1, 1, 1, 1, None, 1, "H", "H")
    assert metrics["households", "hhsize"] == (1, 1, 0, 1, 2, None, None, None)
    assert metrics["vehicles", "vehid"] == (2, 2, 0, 2, None, 4, "01", '5"')
    assert metrics["vehicles", "hhsize"] == (
        2,
        2,
        1,
        2,
        Decimal("27.56"),
        None,
        None,
        None,
    )
    assert metrics["persons", "hhsize"] == (1, 0, 0, 0, None, None, None, None)


def test_overflow_is_distinguished_from_unavailable_value(run):
    lines = [
        f"X,200801,{value},1,Label,Unit"
        for value in ("header", "1.2345", "Not Available", "1e12")
    ]
    parsed_df = run(
        "numeric_or_null", energy_lines=make_file_lines("generation", lines)
    ).drop("dataset", "line_no")
    expected = [
        ("1.2345", Decimal("1.235"), False),
        ("Not Available", None, False),
        ("1e12", None, True),
    ]
    assert_same_rows(parsed_df, expected)


def test_misfiled_trip_is_linked_only_to_unique_best_match(run):
    def make_person(houseid, code, **overrides):
        attributes = {
            name: int(code) if name in ("hhvehcnt", "r_age") else code
            for name in DESCRIPTION
        }
        return {"houseid": houseid, "personid": "01", **attributes, **overrides}

    persons = [
        make_person("A", "1"),
        make_person("B", "1", educ="-8"),
        make_person("C", "2", educ=None),
    ]
    trips = [
        make_person("A", "1", educ="9", r_sex="9", r_age=9),
        make_person("C", "1"),
        make_person("X", "1", educ="9"),
        make_person("Y", "2", educ=None),
        make_person("Z", "2", educ=None, r_sex="9"),
    ]
    links_df = run(
        "misfiled_trip_linkage",
        persons=persons,
        trips=[trip | {"tdtrpnum": "01"} for trip in trips],
    )
    expected = [
        ("C", 0, 12, 1, "A"),
        ("X", None, 11, 2, None),
        ("Y", None, 11, 1, "C"),
        ("Z", None, None, 0, None),
    ]
    assert_same_rows(links_df.drop("personid", "tdtrpnum"), expected)


def test_history_has_one_version_per_change_and_supports_as_of_queries(run):
    timestamps = [datetime(2008, 5, day, microsecond=1) for day in range(1, 6)]
    updates = make_trips(
        "update_id tdtrpnum edited_at op trpmiles",
        (0, "01", timestamps[0], "put", 1),
        (1, "01", timestamps[1], "delete", None),
        (2, "01", timestamps[1], "put", 2),
        (3, "01", timestamps[2], "delete", None),
        (4, "01", timestamps[4], "put", 2),
    )
    history_df = run(
        "trip_version_history",
        trips=make_trips("trpmiles", [1], [7]),
        trip_updates=updates * 2,
    )
    expected = [
        ("01", 1, None, timestamps[1], None, 1),
        ("01", 2, timestamps[1], timestamps[2], 2, 2),
        ("01", 3, timestamps[4], None, 4, 2),
    ]
    expected += [("02", 1, None, None, None, 7)]
    assert_same_rows(
        history_df.drop("houseid", "personid", "vehid", "tdaydate"), expected
    )
    for as_of, miles in zip(timestamps, ([1, 7], [2, 7], [7], [7], [2, 7])):
        assert_same_rows(trips_as_of(history_df, as_of).select("trpmiles"), zip(miles))
