"""Streaming jobs that process all available input, then stop. Each resumes when rerun with the same target."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.plans import sql_parts as sql
from milewatt.plans.study import DAILY_DISTANCE_CDF_SQL
from milewatt.sources.tables import Tables
from milewatt.streaming import corrections, deliveries, trips
from milewatt.workspace import resolve_output_folder


def stream_survey_ingest(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Ingest new survey files into typed landing tables and return a summary of every file processed so far."""
    job = deliveries.ingest_lines(Tables(spark, location).stream("survey_lines"))
    return deliveries.landing_report(
        job.catch_up(resolve_output_folder(spark, target, "survey_landing"))
    )


STREAM_SURVEY_INGEST_SQL = f"""
WITH {sql.SURVEY_LINES}
SELECT delivery_id, dataset, count(key) AS stored_rows, count(*) FILTER (line_no > 1) - count(key) AS rejected_lines,
       count(DISTINCT key[1]) AS households
FROM survey_lines LEFT JOIN good_lines USING (delivery_id, dataset, line_no) GROUP BY delivery_id, dataset"""


def stream_trip_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert corrections to maintain each trip's latest state, handling late, duplicate and out-of-order updates."""
    job = corrections.trip_upsert(Tables(spark, location).stream("trip_updates"))
    return corrections.read_current_trips(
        job.catch_up(resolve_output_folder(spark, target, "trip_states"))
    )


STREAM_TRIP_UPSERT_SQL = f"""
WITH {sql.CORRECTED_TRIPS}
SELECT houseid, personid, tdtrpnum, update_id, edited_at, vehid, tdaydate, trpmiles
FROM newest_updates WHERE op <> 'delete'"""


def stream_update_intake(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Count deduplicated corrections by edit date, with a separate count for those arriving over a week late."""
    job = corrections.update_intake(Tables(spark, location).stream("trip_updates"))
    return job.catch_up(resolve_output_folder(spark, target, "update_intake")).read(
        corrections.DAILY_INTAKE
    )


STREAM_UPDATE_INTAKE_SQL = """
SELECT edited_at::DATE AS edit_day, op,
       count(DISTINCT update_id) FILTER (received_at <= edited_at + INTERVAL 168 HOUR) AS on_time,
       count(DISTINCT update_id) FILTER (received_at > edited_at + INTERVAL 168 HOUR) AS late
FROM trip_updates GROUP BY ALL"""


def stream_distance_cdf(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Update the daily distance CDF as trips arrive."""
    job = trips.distance_cdf(Tables(spark, location).stream("trips"))
    return job.catch_up(resolve_output_folder(spark, target, "distance_cdf")).read(
        trips.DISTANCE_CDF
    )


STREAM_DISTANCE_CDF_SQL = DAILY_DISTANCE_CDF_SQL


def stream_co2_baseline(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Update the national monthly CO2 baseline as trips arrive."""
    tables = Tables(spark, location)
    job = trips.co2_baseline(
        tables.stream("trips"), tables["vehicles"], tables["households"]
    )
    return job.catch_up(resolve_output_folder(spark, target, "co2_baseline")).read(
        trips.CO2_BASELINE
    )


STREAM_CO2_BASELINE_SQL = f"WITH {sql.BASELINE} SELECT * FROM baseline"


def stream_over_range_vehicles(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Flag a vehicle once per battery EV range, as soon as its cumulative trip mileage exceeds that range."""
    tables = Tables(spark, location)
    job = trips.over_range_vehicles(tables.stream("trips"), tables["vehicles"])
    return job.catch_up(resolve_output_folder(spark, target, "over_range_flags")).read(
        trips.OVER_RANGE_FLAGS
    )
