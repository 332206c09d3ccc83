"""Test the study's results on an eleven-trip dataset against values calculated by hand using exact fractions."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from milewatt import STUDY, Assumptions, Tables
from milewatt.operators import emissions, scenarios, series, travel
from milewatt.operators.vehicle_days import trips_with_mpg, vehicle_days
from milewatt.plans import study
from tests.support import (
    assert_same_rows,
    make_records,
    collect_sorted_rows,
    table,
    write_tables,
)

TRIP_COLUMNS = "houseid personid tdtrpnum vehid tdaydate trpmiles"
WORKED_EXAMPLE = {
    "households": make_records(
        "houseid tdaydate",
        ("H1", "200803"),
        ("H2", "200803"),
        ("H3", "200803"),
        ("H4", "200804"),
        ("H5", "200804"),
    ),
    "vehicles": make_records(
        "houseid vehid tdaydate epatmpg",
        ("H1", "01", "200803", 25),
        ("H1", "02", "200803", 20),
        ("H2", "01", "200803", 40),
        ("H3", "01", "200803", -9),
        ("H4", "01", "200804", 30),
        ("H5", "01", "200804", 15),
    ),
    "trips": make_records(
        TRIP_COLUMNS,
        ("H1", "01", "01", "01", "200803", 4),
        ("H1", "01", "02", "01", "200803", 6),
        ("H1", "02", "01", "02", "200803", 300),
        ("H2", "01", "01", "01", "200803", 29),
        ("H2", "01", "02", "01", "200803", -9),
        ("H2", "02", "01", "-1", "200803", 2),
        ("H3", "01", "01", "01", "200803", 5),
        ("H3", "02", "01", "-1", "200803", -9),
        ("H4", "01", "01", "01", "200804", 15),
        ("H5", "01", "01", "01", "200804", 280),
        ("H5", "02", "01", "03", "200804", 7),
    ),
    "transport_co2": make_records(
        "msn yyyymm value",
        ("TEACEUS", 200803, 1600),
        ("TEACEUS", 200804, 1580),
        ("TEACEUS", 200813, 18900),
    ),
    "electric_co2": make_records(
        "msn yyyymm value",
        ("TXEIEUS", 200803, 190),
        ("TXEIEUS", 200804, 172),
        ("NNEIEUS", 201401, 36),
        ("NNEIEUS", 201402, 30),
    ),
    "generation": make_records(
        "msn yyyymm value",
        ("ELETPUS", 200803, 325000),
        ("ELETPUS", 200804, 305000),
        ("NUETPUS", 201401, 73000),
        ("NUETPUS", 201402, 62000),
        ("NGETPUS", 201401, 91000),
        ("NGETPUS", 201402, 75000),
        ("WYETPUS", 201401, 18000),
        ("WYETPUS", 201402, 14000),
    ),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)


@pytest.fixture(scope="module")
def tables(spark, example):
    return {name: Tables(spark, example)[name] for name in WORKED_EXAMPLE}


def collect_rounded_rows(df, *columns):
    return [
        tuple(round(value, 6) for value in row)
        for row in sorted(collect_sorted_rows(df, *columns))
    ]


def compute_hybrid_savings(tables, assumptions=STUDY, **overrides):
    """Return the savings rows for a plug-in hybrid with a 20-mile range, keyed by month."""
    inputs = tables | overrides
    scenario = replace(scenarios.PLUGIN_HYBRID, ranges=(20,))
    totals = scenarios.national_range_totals(
        inputs["trips"], inputs["vehicles"], inputs["households"], [20], assumptions
    )
    savings = scenarios.compute_savings(
        totals, inputs["electric_co2"], inputs["generation"], [scenario], assumptions
    )
    return {row.month: row for row in savings.collect()}


def test_daily_distance_cdf(spark, example):
    person_counts = [1, 3, 4, 5, 5] + [6] * 15
    expected = [
        (miles, count, 9, count / 9)
        for miles, count in zip(range(5, 101, 5), person_counts)
    ]
    assert_same_rows(study.daily_distance_cdf(spark, example), expected)


def test_fuel_economy_includes_missing_value_codes_unless_dropped(
    spark, example, tables
):
    means = [25, 13.666667, 13.666667, 17.75, 17.75] + [22.2] * 15
    assert collect_rounded_rows(study.mpg_by_trip_length(spark, example)) == list(
        zip(range(5, 101, 5), means)
    )
    cleaned = travel.mpg_by_trip_length(
        tables["trips"], tables["vehicles"], [10], Assumptions(drop_missing_codes=True)
    )
    assert collect_sorted_rows(cleaned) == [(10, 25.0)]


def test_baseline_and_share_are_sorted_by_month(spark, example):
    rows = study.transport_co2_share(spark, example).collect()
    actual = [
        (row.month, round(row.baseline_mt, 6), round(row.share_pct, 6)) for row in rows
    ]
    assert actual == [(200803, 174.049843, 10.878115), (200804, 300.311059, 19.007029)]


def test_plugin_hybrid_savings(spark, example):
    savings = study.plugin_hybrid_scenario(spark, example)
    assert collect_rounded_rows(
        savings, "range_miles", "month", "saving_mt", "saving_pct"
    ) == [
        (20, 200803, 20.238348, 11.627903),
        (20, 200804, 23.240427, 7.738785),
        (40, 200803, 31.032136, 17.829454),
        (40, 200804, 44.131632, 14.695307),
        (60, 200803, 41.825925, 24.031004),
        (60, 200804, 65.022836, 21.651829),
    ]


@pytest.mark.parametrize(
    ("job", "months"),
    [
        (
            study.battery_ev_scenario,
            [(200803, 9.444559, 5.426353), (200804, 2.349223, 0.782263)],
        ),
        (
            study.generation_mix_scenario,
            [(200803, 11.230002, 6.452176), (200804, 5.901830, 1.965239)],
        ),
    ],
)
def test_battery_ev_savings(spark, example, job, months):
    expected = [
        (range_miles, *month_row)
        for range_miles in (84, 107, 208, 270)
        for month_row in months
    ]
    assert (
        collect_rounded_rows(
            job(spark, example), "range_miles", "month", "saving_mt", "saving_pct"
        )
        == expected
    )


def test_expansion_factors_under_study_and_exact_assumptions(spark):
    rows = [
        (f"{month}{index}", str(month)) for month in STUDY.months for index in range(3)
    ]
    households = table(spark, "households", make_records("houseid tdaydate", *rows))

    def collect_multipliers(assumptions):
        return [
            row[1]
            for row in collect_sorted_rows(
                emissions.expansion_factors(households, assumptions),
                "month",
                "multiplier",
            )
        ]

    assert collect_multipliers(STUDY) == [
        39179333 * days for days in [31, 30] * 5 + [31, 28, 31, 30]
    ]
    exact_multipliers = collect_multipliers(
        Assumptions(calendar_days=True, exact_factor=True)
    )
    assert exact_multipliers[5:10] == pytest.approx(
        [117538000 / 3 * days for days in (31, 30, 31, 30, 31)], rel=1e-12
    )


def test_month_within_range_has_zero_fuel_emissions_without_affecting_other_months(
    tables,
):
    savings = compute_hybrid_savings(
        tables, trips=tables["trips"].filter("trpmiles <> 300")
    )
    assert savings[200803].fuel_mt == 0
    assert savings[200804].saving_mt == pytest.approx(23.240427)


def test_month_without_households_is_excluded(tables):
    savings = compute_hybrid_savings(
        tables, households=tables["households"].filter("tdaydate = '200804'")
    )
    assert {month: round(row.saving_mt, 6) for month, row in savings.items()} == {
        200804: 23.240427
    }


def test_charge_first_miles_adds_electric_emissions(tables):
    kwh = 3.800370 + 20 / (20 * STUDY.gallons_per_kwh)
    march = compute_hybrid_savings(tables, Assumptions(charge_first_miles=True))[200803]
    assert march.electric_mt == pytest.approx(kwh * 190 / 325000 / 1e6 * 39179333 * 31)


def test_dropping_missing_value_codes_makes_vehicle_day_exceed_range(tables):
    march = compute_hybrid_savings(tables, Assumptions(drop_missing_codes=True))[200803]
    assert march.fuel_mt == pytest.approx(
        (280 / 20 + 9 / 40) * 8.887e-9 * 39179333 * 31
    )


@pytest.mark.parametrize("generated", [None, 0])
def test_null_or_zero_generation_yields_null_savings(spark, tables, generated):
    generation = table(
        spark,
        "generation",
        make_records("msn yyyymm value", ("ELETPUS", 200803, generated)),
    )
    (march,) = compute_hybrid_savings(tables, generation=generation).values()
    assert (march.electric_mt, march.saving_mt, march.saving_pct) == (None, None, None)
    assert march.fuel_mt > 0


def test_mix_grid_maps_months_by_offset_or_calendar_month(spark):
    codes = ["NNEIEUS", "NUETPUS", "NGETPUS", "WYETPUS"]
    rows = [
        (code, year * 100 + month, 1)
        for code in codes
        for year in (2014, 2015)
        for month in range(1, 14)
    ]
    series_df = table(spark, "generation", make_records("msn yyyymm value", *rows))

    def collect_month_pairs(grid):
        return collect_sorted_rows(
            series.charging_intensity(series_df, series_df, grid), "month", "grid_month"
        )

    assert collect_month_pairs(series.MIX_GRID) == list(
        zip(range(200803, 200813), range(201401, 201411))
    )
    assert collect_month_pairs(series.SAME_MONTH_MIX_GRID) == [
        (month, 201400 + month % 100) for month in STUDY.months
    ]


def test_shared_ride_miles_are_counted_per_occupant(spark, tables):
    ride = make_records(
        TRIP_COLUMNS,
        ("H1", "01", "01", "01", "200803", 10),
        ("H1", "02", "01", "01", "200803", 10),
    )
    assert collect_sorted_rows(
        vehicle_days(table(spark, "trips", ride), tables["vehicles"]), "mpd"
    ) == [(Decimal(20),)]


def test_trip_vehicle_join_requires_same_month_unless_disabled(tables):
    trips = (
        tables["trips"].filter("houseid = 'H4'").withColumn("tdaydate", lit("200805"))
    )
    assert trips_with_mpg(trips, tables["vehicles"], same_month=False).count() == 1
    assert trips_with_mpg(trips, tables["vehicles"]).count() == 0


def test_report_writes_tables_and_ordered_sentences(spark, example, target):
    lines = [row.line for row in study.study_report(spark, example, target).collect()]
    (part_file,) = Path(target, "sentences").glob("part-*")
    assert part_file.read_text().splitlines() == lines
    assert len(lines) == 20 + 20 + 2 + 6 + 8 + 8
    assert (
        lines[0]
        == "The difference in CO2 emission (million metric tons) is 9.444559 in 200803| a 5.43% change"
    )
    assert lines[8] == "0.111111 (1/9) of persons travel less than 5 miles a day"
    assert lines[37] == "<10 miles, 13.666667"
    assert (
        lines[-1]
        == "Household vehicles in month: 200804 attributes 19.01% of total transportation CO2 emission"
    )
    stored = spark.read.parquet(f"{target}/plugin_hybrid_scenario.parquet")
    assert_same_rows(stored, study.plugin_hybrid_scenario(spark, example))


def test_report_includes_only_selected_questions(spark, example, target):
    sentences = study.study_report(spark, example, target, ["mpg_by_trip_length"])
    assert collect_sorted_rows(sentences.groupBy("question").count()) == [
        ("mpg_by_trip_length", 20)
    ]


def test_unknown_question_raises_before_any_io(spark, target):
    with pytest.raises(ValueError, match="fuel_price"):
        study.study_report(
            spark, "no such tables", target, ["daily_distance_cdf", "fuel_price"]
        )
    assert not Path(target).exists()


def test_assumptions_reject_reversed_month_range():
    with pytest.raises(ValueError):
        Assumptions(first_month=200905, last_month=200904)
