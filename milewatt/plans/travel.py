"""Jobs for person-level and trip-level travel metrics."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.operators import diaries, sketches, travel, vehicle_days
from milewatt.plans import sql_parts as sql
from milewatt.sources.store import publish_tables
from milewatt.sources.tables import Tables
from milewatt.workspace import resolve_output_folder


def person_daily_miles(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate daily trip counts and known mileage per traveller."""
    return travel.person_daily_miles(Tables(spark, location)["trips"])


PERSON_DAILY_MILES_SQL = """
SELECT houseid, personid, count(*) AS trips, count(*) FILTER (trpmiles > 0) AS measured_trips,
       (sum(trpmiles) FILTER (trpmiles > 0))::DECIMAL(24,5) AS miles,
       max(trpmiles) FILTER (trpmiles > 0) AS longest_miles
FROM trips GROUP BY houseid, personid"""


def weighted_distance_cdf(spark: SparkSession, location: str) -> DataFrame:
    """Compute weighted daily distance CDFs for urban and rural residents, including people with no trips."""
    tables = Tables(spark, location)
    return travel.weighted_distance_cdf(tables["persons"], tables["trips"])


WEIGHTED_DISTANCE_CDF_SQL = f"""
WITH {sql.THRESHOLDS},
people AS (
    SELECT urbrur, wtperfin, CASE WHEN trips IS NULL THEN 0 ELSE miles END AS miles
    FROM persons LEFT JOIN ({PERSON_DAILY_MILES_SQL}) USING (houseid, personid)
    WHERE wtperfin > 0 AND urbrur IN ('01', '02'))
SELECT urbrur, threshold_miles, count(*) FILTER (miles < threshold_miles) AS persons, count(*) AS total_persons,
       coalesce(sum(wtperfin) FILTER (miles < threshold_miles), 0) / sum(wtperfin)::DOUBLE AS weighted_fraction
FROM people, thresholds WHERE miles IS NOT NULL GROUP BY ALL"""


def trip_co2(spark: SparkSession, location: str) -> DataFrame:
    """Return each household-vehicle trip with its fuel economy, gasoline use and CO2 emissions."""
    tables = Tables(spark, location)
    return vehicle_days.trip_co2(tables["trips"], tables["vehicles"])


TRIP_CO2_SQL = f"""
WITH {sql.FUELLED_TRIPS}
SELECT houseid, personid, tdtrpnum, vehid, tdaydate, trpmiles, epatmpg, gallons, gallons * 8.887 AS co2_kg
FROM fuelled_trips"""


def mpg_by_distance_band(spark: SparkSession, location: str) -> DataFrame:
    """Compute trip-weighted and fleet fuel economy per five-mile distance band, excluding trips with unknown MPG."""
    tables = Tables(spark, location)
    return travel.mpg_by_distance_band(tables["trips"], tables["vehicles"])


MPG_BY_DISTANCE_BAND_SQL = """
SELECT least(trpmiles - trpmiles % 5, 100)::INT AS band_start, count(*) AS trips, sum(trpmiles)::DECIMAL(24,5) AS miles,
       avg(epatmpg::DOUBLE) AS avg_mpg, sum(trpmiles) / sum(trpmiles / epatmpg::DOUBLE) AS fleet_mpg
FROM trips JOIN vehicles USING (houseid, vehid)
WHERE try_cast(vehid AS INT) > 0 AND trpmiles > 0 AND epatmpg > 0 GROUP BY ALL"""


def mode_share_by_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each transport mode's weighted share of trips per five-mile distance band."""
    return travel.mode_share_by_distance(Tables(spark, location)["trips"])


MODE_SHARE_BY_DISTANCE_SQL = """
WITH weighted AS (
    SELECT least(trpmiles - trpmiles % 5, 100)::INT AS band_start, trpmiles, try_cast(wttrdfin AS DOUBLE) AS weight,
           CASE WHEN trptrans <> '' AND trptrans NOT LIKE '-%' THEN trptrans ELSE 'unknown' END AS mode
    FROM trips WHERE trpmiles > 0 AND isfinite(weight) AND weight > 0)
SELECT band_start, mode, count(*) AS trips, sum(trpmiles)::DECIMAL(24,5) AS miles,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY band_start) AS weighted_share
FROM weighted GROUP BY band_start, mode"""


def home_tours(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize each person's trips into tours, starting a new tour after each trip home."""
    return diaries.home_tours(Tables(spark, location)["trips"])


HOME_TOURS_SQL = """
WITH numbered AS (
    SELECT *, (whyto IS NOT DISTINCT FROM '01')::INT AS home,
           (1 - home + sum(home) OVER (PARTITION BY houseid, personid ORDER BY tdtrpnum))::BIGINT AS tour_no
    FROM trips)
SELECT houseid, personid, tour_no, min(tdtrpnum) AS first_trip, count(*) AS trips,
       (sum(trpmiles) FILTER (trpmiles > 0))::DECIMAL(24,5) AS miles,
       last(whyto ORDER BY tdtrpnum) IS NOT DISTINCT FROM '01' AS ends_home,
       count(*) FILTER (whyto = '11') > 0 AS has_work
FROM numbered GROUP BY houseid, personid, tour_no"""


def approx_traveller_counts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write sketches per month and mode, then use them to estimate distinct travellers and households, with totals."""
    sketch_tables = {
        "traveller_sketches": sketches.traveller_sketches(
            Tables(spark, location)["trips"]
        )
    }
    store = publish_tables(
        sketch_tables, resolve_output_folder(spark, target, "traveller_sketches")
    )
    return sketches.traveller_counts(store.read("traveller_sketches"))


def approx_trip_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate trip length percentiles per metro area."""
    return sketches.trip_length_quantiles(Tables(spark, location)["trips"])
