"""Jobs for fleet, battery range and charging analysis."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.operators import charging, fleet, ranges, vehicle_days
from milewatt.plans import sql_parts as sql
from milewatt.sources.tables import Tables


def vehicle_day_energy(spark: SparkSession, location: str) -> DataFrame:
    """Compute each vehicle's reported daily miles and the corresponding gasoline, CO2 and electricity."""
    tables = Tables(spark, location)
    return vehicle_days.vehicle_day_energy(tables["trips"], tables["vehicles"])


VEHICLE_DAY_ENERGY_SQL = f"""
WITH {sql.REPORTED_DAYS}
SELECT * EXCLUDE (mpg), mpd / mpg AS gallons, mpd / mpg * 8.887 AS co2_kg, mpd / (mpg * 0.090634441) AS kwh
FROM reported_days"""


def fleet_profile(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate total, hybrid and idle vehicle counts, fuel economy and daily fuel cost by type and model year."""
    tables = Tables(spark, location)
    return fleet.fleet_profile(tables["vehicles"], tables["trips"])


FLEET_PROFILE_SQL = f"""
WITH {sql.DRIVEN_DAYS}
SELECT coalesce(v.vehtype, 'unknown') AS vehicle_type,
       CASE WHEN v.vehyear >= 0 THEN floor(v.vehyear)::INT ELSE 0 END AS model_year, count(*) AS vehicles,
       count(*) FILTER (v.hybrid = '01') AS hybrids, count(*) - count(mpd) AS idle_vehicles,
       avg(v.epatmpg::DOUBLE) FILTER (v.epatmpg > 0) AS avg_mpg, avg(mpd::DOUBLE) AS avg_mpd,
       avg(gallons * v.gscost) FILTER (v.epatmpg > 0 AND v.gscost > 0) AS avg_fuel_cost
FROM vehicles v LEFT JOIN driven_days USING (houseid, vehid) GROUP BY ALL"""


def frequent_vehicle_models(spark: SparkSession, location: str) -> DataFrame:
    """Find the makes and models that each account for roughly 0.5% or more of trips."""
    tables = Tables(spark, location)
    return fleet.frequent_models(tables["trips"], tables["vehicles"])


FREQUENT_VEHICLE_MODELS_SQL = """
SELECT makecode, modlcode, count(*) AS estimated_trips FROM trips JOIN vehicles USING (houseid, vehid)
WHERE makecode SIMILAR TO '[0-9]+' AND modlcode SIMILAR TO '[0-9]+'
GROUP BY makecode, modlcode QUALIFY count(*) >= 0.0045 * sum(count(*)) OVER ()"""


def household_vehicle_reassignment(spark: SparkSession, location: str) -> DataFrame:
    """Compute each household's gasoline use if its most efficient vehicles drove its longest daily distances."""
    tables = Tables(spark, location)
    return fleet.vehicle_reassignment(tables["trips"], tables["vehicles"])


HOUSEHOLD_VEHICLE_REASSIGNMENT_SQL = f"""
WITH {sql.DRIVEN_DAYS}
SELECT houseid, count(*) AS vehicles, sum(gallons) AS actual_gallons,
       list_dot_product(list_sort(list(coalesce(mpd, 0)::DOUBLE)), list_reverse_sort(list(1 / v.epatmpg::DOUBLE)))
           AS best_gallons
FROM vehicles v LEFT JOIN driven_days USING (houseid, vehid) WHERE v.epatmpg > 0
GROUP BY houseid HAVING count(*) >= 2 AND count(mpd) > 0"""


def range_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Compute the shares of days, miles and gasoline use that could be electrified at ranges of 1 to 400 miles."""
    tables = Tables(spark, location)
    return ranges.range_sweep(tables["trips"], tables["vehicles"])


RANGE_SWEEP_SQL = f"""
WITH {sql.DRIVEN_DAYS}
SELECT r::INT AS range_miles, count(*) FILTER (mpd <= r) AS vehicles_within,
       vehicles_within / nullif(count(mpd), 0) AS day_share,
       sum(least(mpd, r)) / sum(mpd)::DOUBLE AS plugin_miles_share,
       sum(least(mpd, r) / epatmpg::DOUBLE) / sum(gallons) AS plugin_fuel_share,
       coalesce(sum(gallons) FILTER (mpd <= r), 0) / sum(gallons) AS battery_fuel_share
FROM range(1, 401) AS ranges(r) LEFT JOIN (FROM driven_days WHERE epatmpg > 0) ON true GROUP BY r"""


def range_needed_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact range needed to cover 50, 90, 95 and 99 percent of vehicle-days, per state and nationally."""
    tables = Tables(spark, location)
    return ranges.range_needed_by_state(tables["trips"], tables["vehicles"])


RANGE_NEEDED_BY_STATE_SQL = f"""
WITH {sql.DRIVEN_DAYS},
states AS (
    SELECT state, count(*) AS vehicles, list(mpd ORDER BY mpd) AS distances
    FROM (SELECT state, mpd FROM driven_days UNION ALL SELECT 'ALL', mpd FROM driven_days) GROUP BY state)
SELECT state, coverage_pct, vehicles, distances[(coverage_pct * vehicles + 99) // 100] AS range_miles
FROM states, unnest([50, 90, 95, 99]) AS percents(coverage_pct)"""


def grid_year_scenario(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's battery EV CO2 savings using the grid carbon intensity of every year on record."""
    tables = Tables(spark, location)
    return ranges.grid_year_savings(
        tables["trips"],
        tables["vehicles"],
        tables["electric_co2"],
        tables["generation"],
    )


GRID_YEAR_SCENARIO_SQL = f"""
WITH {sql.DRIVEN_DAYS}, {sql.GRIDS},
years AS (
    SELECT grid_month // 100 AS grid_year, sum(co2_mt) / sum(million_kwh)::DOUBLE AS intensity
    FROM actual_grid WHERE grid_month % 100 BETWEEN 1 AND 12
    GROUP BY ALL HAVING count(co2_mt + million_kwh) = 12 AND sum(million_kwh) > 0),
states AS (
    SELECT state, range_miles, sum(gallons) AS total, coalesce(sum(gallons) FILTER (mpd <= range_miles), 0) AS replaced
    FROM driven_days, unnest([84, 107, 208, 270]) AS ranges(range_miles) WHERE epatmpg > 0 GROUP BY ALL)
SELECT state, grid_year, range_miles, replaced * (8.887 - 1000 * intensity / 0.090634441) AS saving_kg,
       100 * saving_kg / (8.887 * total) AS saving_pct
FROM states, years"""


def best_vehicle_to_electrify(spark: SparkSession, location: str) -> DataFrame:
    """Select the vehicle in each household that would save the most gasoline if replaced by an 84-mile EV."""
    tables = Tables(spark, location)
    return ranges.best_vehicle_to_electrify(
        tables["trips"],
        tables["vehicles"],
        tables["electric_co2"],
        tables["generation"],
    )


BEST_VEHICLE_TO_ELECTRIFY_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.DRIVEN_DAYS}, {sql.GRIDS}
SELECT houseid, vehid, month, mpd, gallons, gallons / 0.090634441 AS kwh,
       8.887 * gallons - 1000 * kwh * intensity AS saving_kg
FROM driven_days JOIN study_months USING (tdaydate) LEFT JOIN actual_grid ON grid_month = month
WHERE epatmpg > 0 AND mpd <= 84
QUALIFY row_number() OVER (PARTITION BY houseid ORDER BY round(gallons, 9) DESC, vehid) = 1"""


def charging_demand_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Compute the hourly grid load if every vehicle were a 40-mile hybrid, plugged in on its last arrival home."""
    tables = Tables(spark, location)
    return charging.charging_demand_by_hour(tables["trips"], tables["vehicles"])


CHARGING_DEMAND_BY_HOUR_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.DRIVEN_DAYS}, {sql.TIMED_TRIPS},
sessions AS (
    SELECT month, plugged_in, plugged_in + least(mpd, 40) / (epatmpg::DOUBLE * 0.090634441) / 3.3 AS charged
    FROM driven_days JOIN study_months USING (tdaydate) JOIN (
        SELECT houseid, vehid, tdaydate, max(end_minute) / 60 AS plugged_in FROM timed_trips WHERE whyto = '01'
        GROUP BY ALL) USING (houseid, vehid, tdaydate)
    WHERE epatmpg > 0 AND plugged_in IS NOT NULL),
draws AS (
    SELECT month, tick % 24 AS hour, sum(3.3 * (least(charged, tick + 1) - greatest(plugged_in, tick))) AS kwh
    FROM (SELECT *, unnest(range(floor(plugged_in)::INT, ceil(charged)::INT)) AS tick FROM sessions) GROUP BY ALL)
SELECT month, hour::INT AS hour, vehicles, coalesce(kwh, 0) AS kwh
FROM (SELECT month, count(*) AS vehicles, unnest(range(24)) AS hour FROM sessions GROUP BY month)
LEFT JOIN draws USING (month, hour)"""


def managed_charging_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Compare the hourly load of 40-mile hybrids charging on arrival with charging spread over their parked time."""
    tables = Tables(spark, location)
    return charging.managed_charging_by_hour(tables["trips"], tables["vehicles"])


MANAGED_CHARGING_BY_HOUR_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.DRIVEN_DAYS}, {sql.TIMED_TRIPS},
stays AS (
    SELECT month, arrival / 60 AS plugged_in, least(mpd, 40) / (epatmpg::DOUBLE * 0.090634441) AS need,
           coalesce(list_min([s FOR s IN starts IF s > arrival]), list_min(starts) + 1440, arrival + 1440) AS departure,
           need / ((departure - arrival) / 60) AS steady, plugged_in + need / least(steady, 3.3) AS charged
    FROM driven_days JOIN study_months USING (tdaydate) JOIN (
        SELECT houseid, vehid, tdaydate, max(end_minute) FILTER (whyto = '01') AS arrival, list(start_minute) AS starts
        FROM timed_trips GROUP BY ALL) USING (houseid, vehid, tdaydate)
    WHERE epatmpg > 0 AND arrival IS NOT NULL),
spread AS (
    SELECT month, tick % 24 AS hour,
           sum(least(steady, 3.3) * (least(charged, tick + 1) - greatest(plugged_in, tick))) AS managed
    FROM (SELECT *, unnest(range(floor(plugged_in)::INT, ceil(charged)::INT)) AS tick FROM stays) GROUP BY ALL)
SELECT month, a.hour, vehicles, short_vehicles, kwh AS arrival_kwh, coalesce(managed, 0) AS managed_kwh
FROM ({CHARGING_DEMAND_BY_HOUR_SQL}) a LEFT JOIN spread USING (month, hour)
JOIN (SELECT month, count(*) FILTER (steady > 3.3) AS short_vehicles FROM stays GROUP BY month) USING (month)"""


def daytime_charging_scenario(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily hybrid gasoline use with no charging, and with charging at home, at home and work, or anywhere."""
    tables = Tables(spark, location)
    return charging.daytime_charging(tables["trips"], tables["vehicles"])


DAYTIME_CHARGING_SCENARIO_SQL = f"""
WITH RECURSIVE {sql.TIMED_TRIPS},
options AS (FROM unnest([20, 40, 60]) r(range_miles), unnest(['none', 'home', 'home_work', 'anywhere']) c(charging)),
rides AS MATERIALIZED (
    SELECT *, row_number() OVER day AS number, greatest(coalesce(lead(start_minute) OVER day - until, 0), 0) AS stay
    FROM (
        SELECT houseid, vehid, epatmpg::DOUBLE AS mpg, start_minute,
               end_minute + CASE WHEN end_minute < start_minute THEN 1440 ELSE 0 END AS until,
               max(trpmiles)::DOUBLE AS miles, min(whyto) FILTER (regexp_full_match(whyto, '[0-9]+')) AS place
        FROM timed_trips JOIN vehicles USING (houseid, vehid, tdaydate)
        WHERE trpmiles > 0 AND epatmpg > 0 AND start_minute IS NOT NULL AND end_minute IS NOT NULL GROUP BY ALL)
    WINDOW day AS (PARTITION BY houseid, vehid ORDER BY start_minute, until)),
driven(range_miles, charging, houseid, vehid, mpg, number, charge, electric, fuelled) AS (
    SELECT range_miles, charging, houseid, vehid, mpg, 1::BIGINT, range_miles::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM options, rides WHERE number = 1
    UNION ALL
    SELECT range_miles, charging, houseid, vehid, mpg, number + 1,
           least(range_miles, greatest(charge - miles, 0) + CASE
               WHEN charging = 'anywhere' OR charging LIKE 'home%' AND place = '01'
                   OR charging = 'home_work' AND place = '11' THEN stay / 60 * 3.3 * mpg * 0.090634441 ELSE 0 END),
           least(charge, miles), greatest(miles - charge, 0)
    FROM driven JOIN rides USING (houseid, vehid, mpg, number)),
days AS (
    SELECT range_miles, charging, houseid, vehid, mpg, sum(electric) AS electric, sum(fuelled) AS fuelled
    FROM driven GROUP BY ALL)
SELECT range_miles, charging, count(mpg) AS vehicles, count(*) FILTER (fuelled < 0.000001) AS gasoline_free,
       coalesce(sum(electric), 0) AS electric_miles, coalesce(sum(electric / (mpg * 0.090634441)), 0) AS kwh,
       coalesce(sum(fuelled / mpg), 0) AS gallons
FROM options LEFT JOIN days USING (range_miles, charging) GROUP BY ALL"""


def parking_windows(spark: SparkSession, location: str) -> DataFrame:
    """Find each vehicle's parking intervals of at least an hour, during which it could be charged."""
    tables = Tables(spark, location)
    return charging.parking_windows(tables["trips"], tables["vehicles"])


PARKING_WINDOWS_SQL = f"""
WITH {sql.TIMED_TRIPS},
spans AS (
    SELECT houseid, vehid, start_minute, CASE WHEN end_minute < start_minute THEN 1440 ELSE end_minute END AS until
    FROM timed_trips SEMI JOIN vehicles USING (houseid, vehid, tdaydate) WHERE start_minute <> end_minute
    UNION ALL SELECT houseid, vehid, 1440, 1440 FROM vehicles)
SELECT houseid, vehid, coalesce(max(until) OVER earlier, 0) AS from_minute, start_minute AS to_minute FROM spans
WINDOW earlier AS (PARTITION BY houseid, vehid ORDER BY start_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY to_minute - from_minute >= 60"""
