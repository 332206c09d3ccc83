"""Jobs for household CO2 emissions, their distribution, and household sampling."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.models import estimates
from milewatt.operators import households, sampling
from milewatt.operators.vehicle_days import household_days
from milewatt.plans import sql_parts as sql
from milewatt.sources.store import Store
from milewatt.sources.tables import Tables
from milewatt.workspace import resolve_output_folder, scratch_scope


def _load_household_days(spark: SparkSession, location: str) -> DataFrame:
    tables = Tables(spark, location)
    return household_days(tables["households"], tables["trips"], tables["vehicles"])


def household_co2_footprint(spark: SparkSession, location: str) -> DataFrame:
    """Compute each household's daily vehicle miles, gasoline, total CO2 and CO2 per member."""
    return households.household_footprints(_load_household_days(spark, location))


HOUSEHOLD_CO2_FOOTPRINT_SQL = f"""
WITH {sql.FUELLED_TRIPS}
SELECT houseid, count(vehid) AS trips, count(DISTINCT vehid) AS vehicles_used,
       coalesce(sum(trpmiles), 0)::DECIMAL(24,5) AS miles, coalesce(sum(gallons), 0) AS gallons,
       coalesce(sum(gallons), 0) * 8.887 AS co2_kg,
       CASE WHEN h.hhsize > 0 THEN co2_kg / h.hhsize END AS co2_kg_per_member
FROM households h LEFT JOIN fuelled_trips USING (houseid) GROUP BY houseid, h.hhsize"""


def regional_co2_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up the sample's daily vehicle CO2 by region, state and urban/rural area, with subtotals and grand total."""
    return households.regional_rollup(_load_household_days(spark, location))


REGIONAL_CO2_ROLLUP_SQL = f"""
WITH {sql.HOUSEHOLD_FUEL}
SELECT CASE WHEN depth >= 1 THEN coalesce(census_r, 'unknown') ELSE 'ALL' END AS region,
       CASE WHEN depth >= 2 THEN coalesce(hhstate, 'unknown') ELSE 'ALL' END AS state,
       CASE WHEN depth >= 3 THEN coalesce(urbrur, 'unknown') ELSE 'ALL' END AS area,
       count(*) AS households, 8.887 * sum(gallons) AS co2_kg, 8.887 * avg(gallons) AS co2_kg_per_household
FROM household_fuel, range(4) AS levels(depth) GROUP BY ALL"""


def top_emitters_by_metro(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten households by vehicle CO2 in each metro area, with their shares of the metro total."""
    return households.top_emitters_by_metro(_load_household_days(spark, location))


TOP_EMITTERS_BY_METRO_SQL = f"""
WITH {sql.HOUSEHOLD_FUEL}
SELECT hh_cbsa, (row_number() OVER (PARTITION BY hh_cbsa ORDER BY round(gallons, 6) DESC, houseid))::INT AS place,
       houseid, gallons * 8.887 AS co2_kg, gallons / sum(gallons) OVER (PARTITION BY hh_cbsa) AS metro_share
FROM household_fuel WHERE gallons > 0 AND hh_cbsa <> '' AND hh_cbsa NOT LIKE '-%' QUALIFY place <= 10"""


def emission_deciles(spark: SparkSession, location: str) -> DataFrame:
    """Compute the distribution of vehicle CO2 across household emission deciles."""
    return households.emission_deciles(_load_household_days(spark, location))


EMISSION_DECILES_SQL = f"""
WITH {sql.HOUSEHOLD_FUEL},
placed AS (
    SELECT gallons, (10 * (row_number() OVER (ORDER BY gallons) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM household_fuel)
SELECT decile, count(*) AS households, max(gallons) AS max_gallons, 8.887 * sum(gallons) AS co2_kg,
       sum(gallons) / nullif(sum(sum(gallons)) OVER (), 0) AS co2_share,
       sum(sum(gallons)) OVER (ORDER BY decile) / nullif(sum(sum(gallons)) OVER (), 0) AS cumulative_share
FROM placed GROUP BY decile"""


def household_fuel_standard_error(spark: SparkSession, location: str) -> DataFrame:
    """Estimate weighted mean daily household fuel use by income class, with its stratified-sample standard error."""
    return estimates.estimate_fuel_standard_error(_load_household_days(spark, location))


HOUSEHOLD_FUEL_STANDARD_ERROR_SQL = f"""
WITH {sql.HOUSEHOLD_FUEL},
classed AS (
    SELECT CASE WHEN hhfaminc <> '' AND hhfaminc NOT LIKE '-%' THEN hhfaminc ELSE 'unknown' END AS income, *
    FROM household_fuel WHERE isfinite(wthhfin) AND wthhfin > 0),
means AS (
    SELECT income, count(*) AS households, sum(wthhfin * gallons) / sum(wthhfin) AS mean_gallons, sum(wthhfin) AS weight
    FROM classed GROUP BY income),
strata AS (
    SELECT income, count(*) * coalesce(var_samp(wthhfin * (gallons - mean_gallons) / weight), 0) AS contribution
    FROM classed JOIN means USING (income) GROUP BY income, varstrat)
SELECT income, households, mean_gallons, sqrt(sum(contribution)) AS standard_error
FROM means JOIN strata USING (income) GROUP BY ALL"""


def household_fuel_regression(spark: SparkSession, location: str) -> DataFrame:
    """Regress daily fuel use on household size, worker count, vehicle count and rural location."""
    return estimates.fit_fuel_regression(_load_household_days(spark, location))


def household_sample(
    spark: SparkSession, location: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a 10% sample of each month's households with all their vehicles, persons and trips.

    Returns the sampled households with their row counts in those three tables.
    """
    survey = Tables(spark, location).survey()
    store = Store.create(
        spark, resolve_output_folder(spark, target, "household_sample")
    )
    with scratch_scope(spark):
        store.write(
            "drawn_households",
            sampling.sample_households(survey["households"], seed=seed),
        )
    sample = store.read("drawn_households")
    store.write_all(sampling.filter_to_sampled_households(survey, sample, seed))
    store.publish()
    return sampling.with_row_counts(
        sample, {name: store.read(name) for name in ("vehicles", "persons", "trips")}
    )
