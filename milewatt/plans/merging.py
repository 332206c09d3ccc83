"""Jobs that merge updates into stored tables. They write to the target and do not modify their input tables."""

from pyspark.sql import DataFrame, SparkSession

from milewatt import restatement
from milewatt.ingest import corrections, fuel_totals, history, merges
from milewatt.plans import sql_parts as sql
from milewatt.plans.study import FIGURES_SQL
from milewatt.sources.store import publish_tables
from milewatt.sources.tables import Tables
from milewatt.workspace import resolve_output_folder, scratch_scope


def survey_delivery_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert the delivered survey files into the four travel tables and report each record's merge outcome."""
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "survey_delivery_upsert")
    return merges.upsert_report(
        merges.upsert_deliveries(tables["survey_lines"], tables.survey(), folder)
    )


SURVEY_DELIVERY_UPSERT_SQL = f"""
WITH {sql.SURVEY_LINES}, {sql.STORED_RECORDS},
versions AS (
    SELECT *, NULL AS delivery_id, NULL AS line_no FROM stored_records
    UNION ALL SELECT dataset, key, record['tdaydate'], record['hhstate'], delivery_id, line_no FROM good_lines)
SELECT dataset, array_to_string(key, '|') AS record_key,
       CASE WHEN line_no IS NULL THEN 'kept'
            WHEN bool_or(line_no IS NULL) OVER (PARTITION BY dataset, key) THEN 'replaced' ELSE 'added' END AS outcome,
       delivery_id, tdaydate, hhstate
FROM versions
QUALIFY row_number() OVER (PARTITION BY dataset, key ORDER BY delivery_id DESC NULLS LAST, line_no DESC) = 1"""


def energy_release_merge(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge the delivered energy release into the stored series and report each value's merge outcome."""
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "energy_release_merge")
    return merges.merge_energy_release(
        tables["energy_lines"], tables.series(), folder
    ).read(merges.ENERGY_CHANGES)


ENERGY_RELEASE_MERGE_SQL = f"""
WITH {sql.SERIES}, {sql.ENERGY_RELEASE}
SELECT dataset, msn, yyyymm, s.value AS old_value, CASE WHEN r.msn IS NULL THEN s.value ELSE r.value END AS value,
       CASE WHEN s.msn IS NULL THEN 'added' WHEN r.msn IS NULL THEN 'kept'
            WHEN s.value IS DISTINCT FROM r.value THEN 'revised' ELSE 'unchanged' END AS outcome
FROM series s FULL JOIN energy_release r USING (dataset, msn, yyyymm)"""


def trip_updates_merge(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed of updates, late-arriving inserts and deletes, and report each remaining trip's outcome."""
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "trip_updates_merge")
    return corrections.merge_report(
        corrections.merge_trip_updates(tables["trips"], tables["trip_updates"], folder)
    )


TRIP_UPDATES_MERGE_SQL = f"WITH {sql.CORRECTED_TRIPS} SELECT * FROM corrected_trips"


def trip_version_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write every trip version with its validity interval (SCD Type 2), for use by ``history.trips_as_of``."""
    tables = Tables(spark, location)
    with scratch_scope(spark):
        versions = {
            history.TRIP_HISTORY: history.trip_history(
                tables["trips"], tables["trip_updates"]
            )
        }
        return publish_tables(
            versions, resolve_output_folder(spark, target, "trip_history")
        ).read(history.TRIP_HISTORY)


TRIP_VERSION_HISTORY_SQL = """
WITH events AS (
    SELECT houseid, personid, tdtrpnum, NULL::TIMESTAMP AS edited_at, NULL::BIGINT AS update_id, true AS present,
           vehid, tdaydate, trpmiles
    FROM trips
    UNION ALL
    SELECT houseid, personid, tdtrpnum, edited_at, update_id, op <> 'delete', vehid, tdaydate, trpmiles
    FROM trip_updates
    QUALIFY row_number() OVER (PARTITION BY houseid, personid, tdtrpnum, edited_at ORDER BY update_id DESC) = 1),
changes AS (
    SELECT * FROM events WINDOW trip AS (PARTITION BY houseid, personid, tdtrpnum ORDER BY edited_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER trip OR present AND (
        vehid IS DISTINCT FROM lag(vehid) OVER trip OR tdaydate IS DISTINCT FROM lag(tdaydate) OVER trip
        OR trpmiles IS DISTINCT FROM lag(trpmiles) OVER trip))
SELECT houseid, personid, tdtrpnum, count(*) FILTER (present) OVER trip AS version, edited_at AS valid_from,
       lead(edited_at) OVER trip AS valid_to, update_id, vehid, tdaydate, trpmiles
FROM changes WINDOW trip AS (PARTITION BY houseid, personid, tdtrpnum ORDER BY edited_at NULLS FIRST) QUALIFY present"""


def monthly_fuel_refresh(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh monthly fuel totals from only the changed trips, and return the totals before and after."""
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "monthly_fuel")
    store = fuel_totals.refresh_fuel_totals(
        tables["trips"], tables["trip_updates"], tables["vehicles"], folder
    )
    return fuel_totals.refresh_report(store)


MONTHLY_FUEL_REFRESH_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.CORRECTED_TRIPS},
both_states AS (
    SELECT false AS corrected, houseid, vehid, tdaydate, trpmiles FROM trips
    UNION ALL SELECT true, houseid, vehid, tdaydate, trpmiles FROM corrected_trips)
SELECT month, count(*) FILTER (NOT corrected) AS trips_before,
       coalesce(sum(trpmiles / epatmpg::DOUBLE) FILTER (NOT corrected), 0) AS gallons_before,
       count(*) FILTER (corrected) AS trips_after,
       coalesce(sum(trpmiles / epatmpg::DOUBLE) FILTER (corrected), 0) AS gallons_after
FROM both_states JOIN vehicles USING (houseid, vehid, tdaydate) JOIN study_months USING (tdaydate)
WHERE trpmiles > 0 AND epatmpg > 0 GROUP BY month"""


def study_restatement(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply survey deliveries, trip corrections and an energy release, and report all study results at each stage."""
    store = restatement.restate(
        Tables(spark, location),
        resolve_output_folder(spark, target, "study_restatement"),
    )
    return store.read(restatement.COMPARISON_TABLE)


def _merged_sql(dataset: str, key: str, columns: dict[str, str]) -> str:
    cast_exprs = ", ".join(
        f"record['{name}']::{data_type}" for name, data_type in columns.items()
    )
    return f"""merged_{dataset} AS MATERIALIZED (
        FROM (SELECT {", ".join(columns)}, NULL AS delivery_id, NULL AS line_no FROM {dataset}
              UNION ALL SELECT {cast_exprs}, delivery_id, line_no FROM good_lines WHERE dataset = '{dataset}')
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery_id DESC NULLS LAST, line_no DESC) = 1)"""


_HOUSEHOLD = {"houseid": "TEXT", "tdaydate": "TEXT"}
_VEHICLE = _HOUSEHOLD | {"vehid": "TEXT", "epatmpg": "DECIMAL(14,5)"}
_TRIP = _HOUSEHOLD | {
    "personid": "TEXT",
    "tdtrpnum": "TEXT",
    "vehid": "TEXT",
    "trpmiles": "DECIMAL(14,5)",
}
_MERGED = "households AS (FROM merged_households), vehicles AS (FROM merged_vehicles)"
_RELEASED = ", ".join(
    f"{name} AS (SELECT msn, yyyymm, value FROM released WHERE dataset = '{name}')"
    for name in ("electric_co2", "transport_co2", "generation")
)

STUDY_RESTATEMENT_SQL = f"""
WITH {sql.SURVEY_LINES},
{_merged_sql("households", "houseid", _HOUSEHOLD)},
{_merged_sql("vehicles", "houseid, vehid", _VEHICLE)},
{_merged_sql("trips", "houseid, personid, tdtrpnum", _TRIP)},
corrected AS MATERIALIZED (WITH trips AS (FROM merged_trips) FROM ({TRIP_UPDATES_MERGE_SQL})),
released AS MATERIALIZED ({ENERGY_RELEASE_MERGE_SQL}),
stages AS (
    SELECT 1 AS stage, * FROM ({FIGURES_SQL})
    UNION ALL (WITH {_MERGED}, trips AS (FROM merged_trips) SELECT 2, * FROM ({FIGURES_SQL}))
    UNION ALL (WITH {_MERGED}, trips AS (FROM corrected) SELECT 3, * FROM ({FIGURES_SQL}))
    UNION ALL (WITH {_MERGED}, trips AS (FROM corrected), {_RELEASED} SELECT 4, * FROM ({FIGURES_SQL})))
SELECT question, parameter, month, max(figure) FILTER (stage = 1) AS published,
       max(figure) FILTER (stage = 2) AS after_deliveries, max(figure) FILTER (stage = 3) AS after_corrections,
       max(figure) FILTER (stage = 4) AS restated
FROM stages GROUP BY ALL"""
