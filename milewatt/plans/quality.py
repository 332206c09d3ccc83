"""Data quality jobs that audit and repair the stored travel tables."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.operators import audits, diaries, linkage, repair
from milewatt.plans import sql_parts as sql
from milewatt.sources.tables import Tables


def orphan_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check referential integrity across the travel tables to find orphan rows that inner joins would silently drop."""
    return audits.orphan_audit(**Tables(spark, location).survey())


ORPHAN_AUDIT_SQL = """
WITH rides AS (SELECT * FROM trips WHERE vehid <> '' AND vehid NOT LIKE '-%'),
broken(problem, houseid, member_id) AS (
    SELECT 'vehicle_without_household', houseid, '' FROM vehicles ANTI JOIN households USING (houseid)
    UNION ALL SELECT 'person_without_household', houseid, '' FROM persons ANTI JOIN households USING (houseid)
    UNION ALL SELECT 'trip_without_household', houseid, '' FROM trips ANTI JOIN households USING (houseid)
    UNION ALL SELECT 'trip_without_person', houseid, personid FROM trips ANTI JOIN persons USING (houseid, personid)
    UNION ALL SELECT 'trip_without_vehicle', houseid, vehid FROM rides ANTI JOIN vehicles USING (houseid, vehid)
    UNION ALL SELECT 'trip_vehicle_month', houseid, vehid FROM rides JOIN vehicles USING (houseid, vehid)
    WHERE (rides.tdaydate = vehicles.tdaydate) IS NOT TRUE)
SELECT *, count(*) AS affected_rows FROM broken GROUP BY ALL"""


def household_attribute_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Count mismatches between household columns and their denormalized copies in vehicles, persons and trips."""
    child_tables = Tables(spark, location).survey()
    households = child_tables.pop("households")
    return audits.count_attribute_conflicts(households, child_tables)


_DESCRIBED = """
    houseid, tdaydate, hhstate,
    CASE WHEN isfinite(try_cast(hhsize AS DOUBLE)) THEN hhsize::DOUBLE::VARCHAR END AS hhsize,
    COLUMNS(['numadlt', 'drvrcnt', 'wrkcount', 'hhvehcnt'])::DOUBLE::VARCHAR"""

HOUSEHOLD_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH stated AS (
    UNPIVOT (
        SELECT 'households' AS table_name, {_DESCRIBED} FROM households
        UNION ALL BY NAME SELECT 'vehicles' AS table_name, {_DESCRIBED} FROM vehicles
        UNION ALL BY NAME SELECT 'persons' AS table_name, {_DESCRIBED} FROM persons
        UNION ALL BY NAME SELECT 'trips' AS table_name, {_DESCRIBED} FROM trips
    ) ON COLUMNS(* EXCLUDE (table_name, houseid)) INTO NAME column_name VALUE value),
compared AS (
    SELECT copy.table_name, column_name, houseid, copy.value <> own.value AS differs
    FROM stated copy JOIN stated own USING (houseid, column_name) WHERE own.table_name = 'households')
SELECT table_name, column_name, count(differs) AS compared_rows, count(*) FILTER (differs) AS conflicting_rows,
       count(DISTINCT houseid) FILTER (differs) AS conflicting_households
FROM unnest(['vehicles', 'persons', 'trips']) AS t(table_name)
JOIN unnest(['tdaydate', 'hhstate', 'hhsize', 'numadlt', 'drvrcnt', 'wrkcount', 'hhvehcnt']) AS c(column_name) ON true
LEFT JOIN compared USING (table_name, column_name) GROUP BY ALL"""


def missing_value_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls, empty strings and each missing-value code in every column of the travel tables."""
    return audits.missing_value_profile(Tables(spark, location).survey())


_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN COLUMNS(*)::VARCHAR
                    ELSE regexp_replace(COLUMNS(*)::VARCHAR, '[.]0*$', '') END FROM {table}
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for table in ("households", "vehicles", "persons", "trips")
)

MISSING_VALUE_PROFILE_SQL = f"""
WITH {sql.DECLARED}
SELECT dataset AS table_name, name AS column_name, count(c.column_name) AS total_rows,
       total_rows - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows, count(*) FILTER (cell = '-1') AS not_asked,
       count(*) FILTER (cell = '-7') AS refused, count(*) FILTER (cell = '-8') AS not_known,
       count(*) FILTER (cell = '-9') AS not_recorded,
       count(*) FILTER (cell NOT IN ('', '-1', '-7', '-8', '-9')) AS answered_rows
FROM declared LEFT JOIN ({_CELLS}) c ON c.table_name = dataset AND c.column_name = name GROUP BY dataset, name"""


def trip_sequence_check(spark: SparkSession, location: str) -> DataFrame:
    """Find diary entries that are inconsistent with the previous trip, which suggests missing or misreported miles."""
    return diaries.find_sequence_breaks(Tables(spark, location)["trips"])


TRIP_SEQUENCE_CHECK_SQL = f"""
WITH {sql.TIMED_TRIPS},
placed AS (SELECT *, row_number() OVER (PARTITION BY houseid, personid ORDER BY tdtrpnum) AS place FROM timed_trips)
SELECT t.houseid, t.personid, t.tdtrpnum, p.tdtrpnum AS previous_trip,
       t.tdtrpnum SIMILAR TO '[0-9]+' AND p.tdtrpnum SIMILAR TO '[0-9]+'
           AND try_cast(t.tdtrpnum AS HUGEINT) <> try_cast(p.tdtrpnum AS HUGEINT) + 1 AS number_gap,
       (p.end_minute - t.start_minute BETWEEN 1 AND 720) IS TRUE AS time_reversed,
       (t.whyfrom SIMILAR TO '[0-9]+' AND p.whyto SIMILAR TO '[0-9]+' AND t.whyfrom <> p.whyto) IS TRUE AS place_break
FROM placed t JOIN placed p ON p.houseid = t.houseid AND p.personid = t.personid AND p.place = t.place - 1
WHERE number_gap OR time_reversed OR place_break"""


def misfiled_trip_linkage(spark: SparkSession, location: str) -> DataFrame:
    """Use record linkage to match trips with an incorrect or unknown household ID to person records."""
    tables = Tables(spark, location)
    return linkage.link_misfiled_trips(tables["trips"], tables["persons"])


_AGREEMENT = " + ".join(
    f"coalesce(t.{name} = p.{name}, false)::INT" for name in linkage.DESCRIPTION
)

MISFILED_TRIP_LINKAGE_SQL = f"""
WITH misfiled AS (
    SELECT t.*, CASE WHEN p.houseid IS NOT NULL THEN {_AGREEMENT} END AS filed_agreement
    FROM trips t LEFT JOIN persons p ON (t.houseid, t.personid) = (p.houseid, p.personid)
    WHERE coalesce(filed_agreement, 0) < 9),
best AS (
    SELECT t.houseid, personid, tdtrpnum, p.houseid AS candidate, {_AGREEMENT} AS agreement
    FROM misfiled t JOIN persons p USING (personid) WHERE agreement >= 11
    QUALIFY rank() OVER (PARTITION BY t.houseid, personid, tdtrpnum ORDER BY agreement DESC) = 1)
SELECT houseid, personid, tdtrpnum, filed_agreement, max(agreement) AS best_agreement,
       count(candidate) AS best_candidates, CASE WHEN count(candidate) = 1 THEN min(candidate) END AS linked_houseid
FROM misfiled LEFT JOIN best USING (houseid, personid, tdtrpnum)
GROUP BY houseid, personid, tdtrpnum, filed_agreement"""


def trip_diary_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return all trips with their vehicle, times, locations and miles repaired, and shared-ride miles deduplicated."""
    tables = Tables(spark, location)
    return repair.repair_diaries(tables["trips"], tables["persons"], tables["vehicles"])


def repaired_co2_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Compare the national monthly CO2 baseline before and after diary repair and shared-ride deduplication."""
    return repair.repaired_baseline(**Tables(spark, location).survey())
