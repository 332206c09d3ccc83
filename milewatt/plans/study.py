"""Jobs for the study's distance, fuel economy and CO2 analyses, including reports and corrected variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milewatt import report
from milewatt.assumptions import CORRECTED, STUDY, Assumptions
from milewatt.operators import emissions, scenarios, travel
from milewatt.plans import sql_parts as sql
from milewatt.sources.tables import Tables
from milewatt.workspace import resolve_output_folder, scratch_scope


def daily_distance_cdf(spark: SparkSession, location: str) -> DataFrame:
    """Compute the fraction of travellers with a daily distance below 5, 10, ..., 100 miles."""
    return travel.daily_distance_cdf(Tables(spark, location)["trips"])


DAILY_DISTANCE_CDF_SQL = f"""
WITH {sql.THRESHOLDS},
people AS (SELECT sum(trpmiles) FILTER (trpmiles > 0) AS miles FROM trips GROUP BY houseid, personid)
SELECT *, persons / nullif(total_persons, 0) AS fraction FROM (
    SELECT threshold_miles, (SELECT count(*) FROM people WHERE miles < threshold_miles) AS persons,
           (SELECT count(*) FROM people) AS total_persons
    FROM thresholds)"""


def mpg_by_trip_length(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean fuel economy of household-vehicle trips shorter than 5, 10, ..., 100 miles."""
    tables = Tables(spark, location)
    return travel.mpg_by_trip_length(tables["trips"], tables["vehicles"])


MPG_BY_TRIP_LENGTH_SQL = f"""
WITH {sql.THRESHOLDS},
rides AS (
    SELECT trpmiles, epatmpg FROM trips JOIN vehicles USING (houseid, vehid)
    WHERE trpmiles > 0 AND try_cast(vehid AS INT) > 0)
SELECT threshold_miles, avg(epatmpg::DOUBLE) AS avg_mpg
FROM thresholds LEFT JOIN rides ON trpmiles < threshold_miles GROUP BY threshold_miles"""


def _compute_baseline(tables: Tables) -> DataFrame:
    return emissions.monthly_baseline(
        tables["trips"], tables["vehicles"], tables["households"]
    )


def household_co2_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Estimate national gasoline CO2 emissions from household vehicles, in million metric tons, sorted by month."""
    return emissions.sort_by_month(
        _compute_baseline(Tables(spark, location)).select("month", "baseline_mt")
    )


HOUSEHOLD_CO2_BASELINE_SQL = (
    f"WITH {sql.BASELINE} SELECT month, baseline_mt FROM baseline ORDER BY month"
)


def transport_co2_share(spark: SparkSession, location: str) -> DataFrame:
    """Compute household-vehicle CO2 as a percentage of total transport CO2, sorted by month."""
    tables = Tables(spark, location)
    return emissions.transport_co2_share(
        _compute_baseline(tables), tables["transport_co2"]
    )


TRANSPORT_CO2_SHARE_SQL = f"""
WITH {sql.BASELINE}, {sql.SERIES}
SELECT month, baseline_mt, value AS transport_mt, 100 * baseline_mt / nullif(value, 0) AS share_pct
FROM baseline JOIN series ON yyyymm = month WHERE dataset = 'transport_co2' AND msn = 'TEACEUS' ORDER BY month"""


def _compute_savings(
    tables: Tables,
    selected_scenarios: Sequence[scenarios.Scenario],
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    ranges = [
        range_miles
        for scenario in selected_scenarios
        for range_miles in scenario.ranges
    ]
    totals = scenarios.national_range_totals(
        tables["trips"], tables["vehicles"], tables["households"], ranges, assumptions
    )
    return scenarios.compute_savings(
        totals,
        tables["electric_co2"],
        tables["generation"],
        selected_scenarios,
        assumptions,
    )


_SAVINGS_SQL = f"""
WITH {sql.BASELINE}, {sql.REPORTED_DAYS}, {sql.GRIDS},
energy_use AS (
    SELECT range_miles, month, coalesce(sum(mpd / (mpg * 0.090634441)) FILTER (mpd <= range_miles), 0) AS kwh,
           coalesce(sum({{fuel_miles}} / mpg) FILTER (mpd > range_miles), 0) AS burned
    FROM reported_days JOIN study_months USING (tdaydate), unnest({{ranges}}) AS ranges(range_miles) GROUP BY ALL)
SELECT range_miles, month, baseline_mt, multiplier * intensity / 1e6 * kwh AS electric_mt,
       multiplier * 8.887e-9 * burned AS fuel_mt, baseline_mt - electric_mt - fuel_mt AS saving_mt,
       100 * saving_mt / baseline_mt AS saving_pct
FROM energy_use JOIN baseline USING (month) JOIN factors USING (month) JOIN {{grid}}"""


def plugin_hybrid_scenario(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly CO2 savings for three plug-in hybrid ranges, using gasoline only for miles beyond the range."""
    return _compute_savings(Tables(spark, location), [scenarios.PLUGIN_HYBRID]).drop(
        "scenario"
    )


PLUGIN_HYBRID_SCENARIO_SQL = _SAVINGS_SQL.format(
    ranges=[20, 40, 60],
    fuel_miles="(mpd - range_miles)",
    grid="actual_grid ON grid_month = month",
)


def battery_ev_scenario(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly CO2 savings for four battery EV ranges; vehicle-days exceeding the range use only gasoline."""
    return _compute_savings(Tables(spark, location), [scenarios.BATTERY_EV]).drop(
        "scenario"
    )


BATTERY_EV_SCENARIO_SQL = _SAVINGS_SQL.format(
    ranges=[84, 107, 208, 270],
    fuel_miles="mpd",
    grid="actual_grid ON grid_month = month",
)


def generation_mix_scenario(spark: SparkSession, location: str) -> DataFrame:
    """Compute battery EV savings on the 2014 nuclear, gas and wind mix, mapping Mar-Dec 2008 to Jan-Oct 2014."""
    return _compute_savings(Tables(spark, location), [scenarios.GENERATION_MIX]).drop(
        "scenario"
    )


GENERATION_MIX_SCENARIO_SQL = _SAVINGS_SQL.format(
    ranges=[84, 107, 208, 270],
    fuel_miles="mpd",
    grid="mix_grid ON grid_month = month + 598",
)


def generation_mix_same_month(spark: SparkSession, location: str) -> DataFrame:
    """Compute savings on the nuclear, gas and wind mix, mapping study months to the same calendar month of 2014."""
    return _compute_savings(
        Tables(spark, location), [scenarios.GENERATION_MIX_SAME_MONTH]
    ).drop("scenario")


GENERATION_MIX_SAME_MONTH_SQL = _SAVINGS_SQL.format(
    ranges=[84, 107, 208, 270],
    fuel_miles="mpd",
    grid="mix_grid ON grid_month % 100 = month % 100",
)


def plugin_hybrid_corrected(spark: SparkSession, location: str) -> DataFrame:
    """Compute plug-in hybrid CO2 savings without the study's simplifying assumptions."""
    return _compute_savings(
        Tables(spark, location), [scenarios.PLUGIN_HYBRID], CORRECTED
    ).drop("scenario")


PLUGIN_HYBRID_CORRECTED_SQL = f"""
WITH {sql.FACTORS}, {sql.DRIVEN_DAYS}, {sql.GRIDS},
energy_use AS (
    SELECT range_miles, month, sum(gallons) AS all_gallons,
           sum(least(mpd, range_miles) / (epatmpg::DOUBLE * 0.090634441)) AS kwh,
           sum(greatest(mpd - range_miles, 0) / epatmpg::DOUBLE) AS burned
    FROM driven_days JOIN study_months USING (tdaydate), unnest([20, 40, 60]) AS ranges(range_miles)
    WHERE epatmpg > 0 GROUP BY ALL)
SELECT range_miles, month, exact_factor * calendar_days * 8.887e-9 * all_gallons AS baseline_mt,
       exact_factor * calendar_days * intensity / 1e6 * kwh AS electric_mt,
       exact_factor * calendar_days * 8.887e-9 * burned AS fuel_mt,
       baseline_mt - electric_mt - fuel_mt AS saving_mt, 100 * saving_mt / baseline_mt AS saving_pct
FROM energy_use JOIN factors USING (month) JOIN actual_grid ON grid_month = month"""


def scenario_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank all eleven scenario and range combinations by CO2 savings over the months they have in common."""
    return scenarios.rank_options(
        _compute_savings(Tables(spark, location), scenarios.STUDY_SCENARIOS)
    )


_ALL_SAVINGS = f"""
savings AS (
    SELECT 'plugin_hybrid_scenario' AS scenario, * FROM ({PLUGIN_HYBRID_SCENARIO_SQL})
    UNION ALL SELECT 'battery_ev_scenario', * FROM ({BATTERY_EV_SCENARIO_SQL})
    UNION ALL SELECT 'generation_mix_scenario', * FROM ({GENERATION_MIX_SCENARIO_SQL}))"""

SCENARIO_RANKING_SQL = f"""
WITH {_ALL_SAVINGS}
SELECT scenario, range_miles, count(*)::INT AS months, sum(baseline_mt) AS baseline_mt, sum(saving_mt) AS saving_mt,
       100 * sum(saving_mt) / nullif(sum(baseline_mt), 0) AS saving_pct,
       (rank() OVER (ORDER BY round(sum(saving_mt), 6) DESC))::INT AS saving_rank
FROM savings WHERE month IN (SELECT month FROM savings GROUP BY month HAVING count(saving_mt) = 11)
GROUP BY scenario, range_miles"""


FIGURES_SQL = f"""
WITH {_ALL_SAVINGS}
SELECT scenario AS question, range_miles AS parameter, month, saving_mt AS figure FROM savings
UNION ALL SELECT 'daily_distance_cdf', threshold_miles, 0, fraction FROM ({DAILY_DISTANCE_CDF_SQL})
UNION ALL SELECT 'mpg_by_trip_length', threshold_miles, 0, avg_mpg FROM ({MPG_BY_TRIP_LENGTH_SQL})
UNION ALL SELECT 'transport_co2_share', 0, month, share_pct FROM ({TRANSPORT_CO2_SHARE_SQL})"""


def _compute_and_write_results(
    tables: Tables,
    output_folder: str,
    questions: Sequence[str],
    assumptions: Assumptions,
) -> dict[str, DataFrame]:
    with scratch_scope(tables.spark):
        return report.write_results(
            report.compute_results(tables, questions, assumptions), output_folder
        )


def study_report(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    questions: Sequence[str] = report.QUESTIONS,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Compute and write the results and report lines for the selected questions, and return the lines."""
    output_folder = resolve_output_folder(spark, target, "study_report")
    return report.write_sentences(
        _compute_and_write_results(
            Tables(spark, location), output_folder, questions, assumptions
        ),
        output_folder,
    )


STUDY_REPORT_SQL = f"""
WITH {_ALL_SAVINGS}
SELECT 'daily_distance_cdf' AS question, threshold_miles AS parameter, 0 AS month,
       printf('%s (%d/%d) of persons travel less than %d miles a day',
              coalesce(printf('%.6f', fraction), 'n/a'), persons, total_persons, threshold_miles) AS line
FROM ({DAILY_DISTANCE_CDF_SQL})
UNION ALL
SELECT 'mpg_by_trip_length', threshold_miles, 0,
       printf('<%d miles, %s', threshold_miles, coalesce(printf('%.6f', avg_mpg), 'n/a'))
FROM ({MPG_BY_TRIP_LENGTH_SQL})
UNION ALL
SELECT 'transport_co2_share', 0, month,
       printf('Household vehicles in month: %d attributes %s%% of total transportation CO2 emission',
              month, coalesce(printf('%.2f', share_pct), 'n/a'))
FROM ({TRANSPORT_CO2_SHARE_SQL})
UNION ALL
SELECT scenario, range_miles, month,
       printf('The difference in CO2 emission (million metric tons) is %s in %d| a %s%% change',
              coalesce(printf('%.6f', saving_mt), 'n/a'), month, coalesce(printf('%.2f', saving_pct), 'n/a'))
FROM savings"""


def labelled_report(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    questions: Sequence[str] = report.QUESTIONS,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Write the study report as a single document, with section headings for each question and range."""
    output_folder = resolve_output_folder(spark, target, "labelled_report")
    return report.write_document(
        _compute_and_write_results(
            Tables(spark, location), output_folder, questions, assumptions
        ),
        output_folder,
    )


LABELLED_REPORT_SQL = f"""
WITH questions(question, turn, ranges) AS (
    VALUES ('daily_distance_cdf', 1, []), ('mpg_by_trip_length', 2, []), ('transport_co2_share', 3, []),
           ('plugin_hybrid_scenario', 4, [20, 40, 60]), ('battery_ev_scenario', 5, [84, 107, 208, 270]),
           ('generation_mix_scenario', 6, [84, 107, 208, 270])),
sections AS (SELECT question, turn, unnest(ranges) AS reach FROM questions),
lines(question, parameter, month, line, kind) AS (
    SELECT *, 'result' FROM ({STUDY_REPORT_SQL})
    UNION ALL SELECT question, -1, 0, question, 'question' FROM questions
    UNION ALL SELECT question, reach, 999999, repeat('-', 29), 'rule' FROM sections
    UNION ALL
    SELECT question, reach, -1, CASE WHEN turn = 4 THEN 'Plug-in hybrids with ' || reach || ' mile electric range:'
                                     ELSE reach || ' miles threshold :' END, 'range' FROM sections)
SELECT (row_number() OVER (ORDER BY turn, parameter, month))::INT AS line_no, question,
       CASE WHEN turn >= 4 AND parameter > 0 THEN parameter END AS range_miles, kind, line
FROM lines JOIN questions USING (question)"""


def expansion_factors(spark: SparkSession, location: str) -> DataFrame:
    """Compute each study month's sample size and the multiplier from a sampled day to a national monthly total."""
    return emissions.expansion_factors(Tables(spark, location)["households"])


EXPANSION_FACTORS_SQL = f"WITH {sql.FACTORS} SELECT * FROM factors"


def range_split(spark: SparkSession, location: str) -> DataFrame:
    """Count vehicle-days within and beyond each range by month, and sum their electricity and gasoline use."""
    tables = Tables(spark, location)
    return scenarios.range_totals(tables["trips"], tables["vehicles"]).drop(
        "first_miles_kwh", "gallons"
    )


RANGE_SPLIT_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.REPORTED_DAYS}
SELECT range_miles, month, count(*) FILTER (mpd <= range_miles) AS vehicles_within,
       count(*) FILTER (mpd > range_miles) AS vehicles_beyond,
       coalesce(sum(mpd / (mpg * 0.090634441)) FILTER (mpd <= range_miles), 0) AS within_kwh,
       coalesce(sum((mpd - range_miles) / mpg) FILTER (mpd > range_miles), 0) AS excess_gallons,
       coalesce(sum(mpd / mpg) FILTER (mpd > range_miles), 0) AS beyond_gallons
FROM reported_days JOIN study_months USING (tdaydate), unnest([20, 40, 60, 84, 107, 208, 270]) AS ranges(range_miles)
WHERE mpd IS NOT NULL GROUP BY ALL"""


def weighted_co2_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Estimate national monthly CO2 with household sampling weights and, for comparison, uniform weights."""
    tables = Tables(spark, location)
    return emissions.weighted_baseline(
        tables["households"], tables["trips"], tables["vehicles"]
    )


WEIGHTED_CO2_BASELINE_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.HOUSEHOLD_FUEL}
SELECT month, count(*) AS households,
       sum(wthhfin * gallons) / sum(wthhfin) * 117538000 * 8.887e-9 * calendar_days AS weighted_mt,
       avg(gallons) * 117538000 * 8.887e-9 * calendar_days AS uniform_mt
FROM household_fuel JOIN study_months USING (tdaydate) WHERE isfinite(wthhfin) AND wthhfin > 0
GROUP BY month, calendar_days"""


def shared_ride_overcount(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much monthly fuel use is overstated by counting shared rides once per reporting occupant."""
    tables = Tables(spark, location)
    return emissions.shared_ride_overcount(tables["trips"], tables["vehicles"])


SHARED_RIDE_OVERCOUNT_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.TIMED_TRIPS},
reports AS (
    SELECT month, drvr_flg, trpmiles / epatmpg::DOUBLE AS gallons, start_minute IS NULL OR end_minute IS NULL
        OR row_number() OVER (PARTITION BY houseid, vehid, strttime, endtime ORDER BY trpmiles DESC) = 1 AS is_ride
    FROM timed_trips JOIN vehicles USING (houseid, vehid, tdaydate) JOIN study_months USING (tdaydate)
    WHERE trpmiles > 0 AND epatmpg > 0)
SELECT month, count(*) AS reports, count(*) FILTER (is_ride) AS rides, sum(gallons) AS reported_gallons,
       sum(gallons) FILTER (is_ride) AS ride_gallons,
       coalesce(sum(gallons) FILTER (drvr_flg = '01'), 0) AS driver_gallons,
       reported_gallons / ride_gallons AS overcount_factor
FROM reports GROUP BY month"""
