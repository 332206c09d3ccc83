"""Test model fits, approximate aggregates and sampling against single-node reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from milewatt import Tables
from milewatt.models import estimates, raking, weibull
from milewatt.operators import ordered, sampling
from milewatt.plans import households, modelling, sql_parts, travel
from milewatt.sources.store import Store
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    make_records,
    collect_sorted_rows,
    table,
)


@pytest.fixture(params=["awkward", "sample"])
def location(request):
    return request.getfixturevalue(request.param)


def query(location, sql):
    cursor = create_duckdb_connection(location).execute(sql)
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


def test_regression_matches_weighted_least_squares(spark, location):
    sample_pdf = query(
        location,
        f"""WITH {sql_parts.HOUSEHOLD_FUEL}
        SELECT 1 AS intercept, hhsize, wrkcount, hhvehcnt, (urbrur = '02')::INT AS rural, ln(1 + gallons) AS y, wthhfin
        FROM household_fuel WHERE hhsize >= 0 AND wrkcount >= 0 AND hhvehcnt >= 0 AND urbrur IN ('01', '02')
            AND isfinite(wthhfin) AND wthhfin > 0""",
    )
    weighted_pdf = sample_pdf.mul(np.sqrt(sample_pdf.wthhfin), axis=0)
    coefficients = np.linalg.lstsq(weighted_pdf[list(estimates.TERMS)], weighted_pdf.y)[
        0
    ].tolist()
    expected = [
        (term, value, len(sample_pdf))
        for term, value in zip(estimates.TERMS, coefficients)
    ]
    assert_same_rows(households.household_fuel_regression(spark, location), expected)


def test_rank_deficient_regression_returns_null_coefficients(spark, sample):
    collinear_df = Tables(spark, sample)["households"].withColumns(
        {"gallons": col("wthhfin"), "hhsize": col("wrkcount") + col("hhvehcnt") + 1}
    )
    assert (
        collect_sorted_rows(estimates.fit_fuel_regression(collinear_df), "coefficient")
        == [(None,)] * 5
    )


def fit_weibull_by_bisection(miles):
    log_ratios = np.log(np.asarray(miles, float) / float(max(miles)))
    low, high = 1e-3, 1e12
    for _ in range(100):
        shape = math.sqrt(low * high)
        too_low = (
            np.average(log_ratios, weights=np.exp(shape * log_ratios))
            - log_ratios.mean()
            < 1 / shape
        )
        low, high = (shape, high) if too_low else (low, shape)
    return shape, float(max(miles)) * np.exp(shape * log_ratios).mean() ** (1 / shape)


def test_weibull_fits_match_maximum_likelihood_estimates(spark, location):
    sql = "SELECT state, list(mpd) AS miles FROM driven_days GROUP BY state HAVING count(DISTINCT mpd) >= 10"
    miles_by_state = (
        query(location, f"WITH {sql_parts.DRIVEN_DAYS} {sql}").set_index("state").miles
    )
    fits = modelling.daily_miles_weibull_fit(spark, location).collect()
    assert sorted(fit.state for fit in fits) == sorted(miles_by_state.index)
    for fit in fits:
        shape, scale = fit_weibull_by_bisection(miles_by_state[fit.state])
        expected = (
            len(miles_by_state[fit.state]),
            shape,
            scale,
            math.exp(-((84 / scale) ** shape)),
        )
        assert fit[1:] == pytest.approx(expected, rel=1e-6)


def test_weibull_fits_handle_clustered_values_and_outliers(spark):
    rng = np.random.default_rng(0)
    miles_by_state = {
        "AA": [*(30 * rng.weibull(1.3, 20_000) + 0.1), 9e8],
        "BB": [*rng.uniform(50, 50.01, 2000), 0.00001],
        "CC": [5000 + step * 0.00001 for step in range(12)],
    }
    trip_records = [
        {
            "houseid": f"{state}{index}",
            "vehid": "01",
            "tdaydate": "",
            "hhstate": state,
            "trpmiles": round(miles, 5),
        }
        for state, distances in miles_by_state.items()
        for index, miles in enumerate(distances)
    ]
    trips_df = spark.createDataFrame(pd.DataFrame(trip_records)).withColumn(
        "trpmiles", col("trpmiles").cast("decimal(14,5)")
    )
    vehicles_df = trips_df.withColumn("epatmpg", lit(1))
    fits = {
        fit.state: fit[2:4]
        for fit in weibull.fit_daily_miles(trips_df, vehicles_df).collect()
    }
    for state, distances in miles_by_state.items():
        assert fits[state] == pytest.approx(
            fit_weibull_by_bisection(np.round(distances, 5)), rel=1e-6
        )


def test_cell_level_raking_matches_household_level_raking(spark, location, target):
    totals_pdf = query(location, "FROM control_totals WHERE total_households > 0")
    sample_pdf = query(
        location, "FROM households WHERE isfinite(wthhfin) AND wthhfin > 0"
    )
    for margin in raking.MARGINS:
        sample_pdf[f"{margin}_total"] = sample_pdf[margin].map(
            totals_pdf[totals_pdf.margin == margin].set_index("category").iloc[:, 1]
        )
        sample_pdf = sample_pdf.dropna(subset=f"{margin}_total").copy()
    weights, iterations, converged = sample_pdf.wthhfin, 0, False
    while iterations < 50 and not converged:
        for margin in raking.MARGINS:
            weights = (
                weights
                * sample_pdf[f"{margin}_total"]
                / weights.groupby(sample_pdf[margin]).transform("sum")
            )
        iterations += 1
        margin_sums = {
            margin: weights.groupby(sample_pdf[margin]).transform("sum")
            for margin in raking.MARGINS
        }
        converged = all(
            np.allclose(sums, sample_pdf[f"{margin}_total"], rtol=1e-8, atol=0)
            for margin, sums in margin_sums.items()
        )
    raked_df = modelling.rake_household_weights(spark, location, target)
    assert_same_rows(
        raked_df, zip(sample_pdf.houseid, weights, weights / sample_pdf.wthhfin)
    )
    assert collect_sorted_rows(Store(spark, target).read("raking_report")) == [
        (iterations, converged)
    ]


def test_raking_ignores_unused_categories(spark):
    codes = dict.fromkeys(raking.MARGINS, "01")
    households_df = table(
        spark,
        "households",
        [
            codes | row
            for row in make_records("houseid wthhfin", ("A", 1.0), ("B", 3.0))
        ],
    )
    totals = [
        (margin, f"{code:02d}", 100)
        for margin in raking.MARGINS
        for code in range(1, 20)
    ]
    result = raking.rake(
        households_df,
        table(
            spark,
            "control_totals",
            make_records("margin category total_households", *totals),
        ),
    )
    assert (result.passes, result.totals_met) == (1, True)
    assert_same_rows(result.weights, [("A", 25.0, 25.0), ("B", 75.0, 25.0)])


def test_raking_stops_at_max_iterations_for_inconsistent_totals(spark):
    households_df = table(
        spark,
        "households",
        make_records("houseid urbrur homeown wthhfin", ("A", "01", "01", 2.0)),
    )
    totals = make_records(
        "margin category total_households", ("urbrur", "01", 10), ("homeown", "01", 30)
    )
    result = raking.rake(
        households_df, table(spark, "control_totals", totals), ["urbrur", "homeown"]
    )
    assert (result.passes, result.totals_met, collect_sorted_rows(result.weights)) == (
        50,
        False,
        [("A", 30.0, 15.0)],
    )


def test_bootstrap_standard_error_approximates_linearised_estimate(spark, sample):
    for row in modelling.electric_share_bootstrap(spark, sample).collect():
        sql = f"SELECT sum(least(mpd, {row.range_miles})) AS a, sum(mpd) AS b FROM driven_days GROUP BY houseid"
        miles_pdf = query(sample, f"WITH {sql_parts.DRIVEN_DAYS} {sql}").astype(float)
        share = miles_pdf.a.sum() / miles_pdf.b.sum()
        assert (row.households, row.electric_share) == (
            len(miles_pdf),
            pytest.approx(share, rel=1e-9),
        )
        assert row.standard_error == pytest.approx(
            np.linalg.norm(miles_pdf.a - share * miles_pdf.b) / miles_pdf.b.sum(),
            rel=0.3,
        )
        assert row.low < share < row.high


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, awkward):
    trips_df = Tables(spark, awkward)["trips"]
    vehicles_df = Tables(spark, awkward)["vehicles"]
    baseline = collect_sorted_rows(
        estimates.electric_share_bootstrap(trips_df, vehicles_df)
    )
    assert len(baseline) == 3
    assert (
        collect_sorted_rows(
            estimates.electric_share_bootstrap(
                trips_df.repartition(5), vehicles_df.repartition(3)
            )
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            estimates.electric_share_bootstrap(trips_df, vehicles_df, seed=1)
        )
        != baseline
    )


def test_approx_traveller_counts_are_within_tolerance(spark, location):
    sql = f"""
        WITH {sql_parts.STUDY_MONTHS}
        SELECT coalesce(month, 0), coalesce(mode, 'ALL'), count(*), count(DISTINCT (houseid, personid)),
               count(DISTINCT houseid)
        FROM (SELECT *, coalesce(trptrans, 'unknown') AS mode FROM trips JOIN study_months USING (tdaydate))
        GROUP BY CUBE (month, mode)"""
    exact_counts = collect_sorted_rows(
        create_duckdb_connection(location).execute(sql).fetchall()
    )
    for actual, expected in zip(
        collect_sorted_rows(travel.approx_traveller_counts(spark, location)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_trip_length_quantiles_are_within_rank_tolerance(spark, location):
    sql = "SELECT coalesce(hh_cbsa, 'unknown'), list(trpmiles) FROM trips WHERE trpmiles > 0 GROUP BY ALL"
    lengths_by_metro = dict(create_duckdb_connection(location).execute(sql).fetchall())
    rows = travel.approx_trip_length_quantiles(spark, location).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(lengths_by_metro)
    for metro, percentile, trip_count, miles in rows:
        lengths = lengths_by_metro[metro]
        assert trip_count == len(lengths) and miles in lengths
        assert (
            sum(length < miles for length in lengths)
            <= (percentile / 100 + 0.005) * trip_count + 1
        )
        assert (
            sum(length <= miles for length in lengths)
            >= (percentile / 100 - 0.005) * trip_count - 1
        )


def test_sample_includes_ten_percent_of_households_per_month_with_related_rows(
    spark, awkward, target
):
    sampled = households.household_sample(spark, awkward, target)
    stratum_sizes = (
        create_duckdb_connection(awkward)
        .execute("SELECT tdaydate, count(*) FROM households GROUP BY ALL")
        .fetchall()
    )
    expected_strata = [
        (month, size / math.ceil(size / 10), math.ceil(size / 10))
        for month, size in stratum_sizes
    ]
    assert_same_rows(
        sampled.groupBy("tdaydate", "sampling_factor").count(), expected_strata
    )
    sampled = {row.houseid: row for row in sampled.collect()}
    for name, df in Tables(spark, awkward).survey().items():
        expected_rows = [row for row in df.collect() if row.houseid in sampled]
        assert_same_rows(Tables(spark, target)[name], expected_rows)
        if name != "households":
            assert all(
                row[name]
                == sum(child.houseid == row.houseid for child in expected_rows)
                for row in sampled.values()
            )


def test_sampling_is_uniform_and_depends_only_on_seed(spark, data_root, monkeypatch):
    households_df = Tables(spark, str(data_root / "sf0.1"))["households"]
    sampled_ids = set(
        collect_sorted_rows(sampling.sample_households(households_df), "houseid")
    )
    lowest_ids = collect_sorted_rows(households_df, "houseid")[:5000]
    assert 400 <= len(sampled_ids.intersection(lowest_ids)) <= 600
    assert len(
        sampled_ids.intersection(
            collect_sorted_rows(
                sampling.sample_households(households_df, seed=1), "houseid"
            )
        )
    ) < 0.2 * len(sampled_ids)
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    assert (
        set(
            collect_sorted_rows(
                sampling.sample_households(households_df.repartition(3)), "houseid"
            )
        )
        == sampled_ids
    )
