"""Jobs that validate and ingest delivered files, and write tables and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from milewatt.ingest import deliveries, energy_files, headers, reconciliation
from milewatt.ingest.load import load, load_summary
from milewatt.ingest.survey_files import SurveyFiles
from milewatt.operators import emissions
from milewatt.operators.joins import labelled_union
from milewatt.operators.vehicle_days import filter_known_distance
from milewatt.plans import sql_parts as sql
from milewatt.sources.delimited import export_delimited, read_lines
from milewatt.sources.month_table import MonthTable
from milewatt.sources.schemas import ENERGY_CATALOG, SERIES_TABLES, SURVEY_TABLES, TRIPS
from milewatt.sources.store import publish_tables
from milewatt.sources.tables import Tables
from milewatt.workspace import resolve_output_folder

_LISTED_COLUMNS = (
    "houseid",
    "personid",
    "vehid",
    "tdtrpnum",
    "tdaydate",
    "hhstate",
    "trpmiles",
    "epatmpg",
)


def survey_header_check(spark: SparkSession, location: str) -> DataFrame:
    """Validate each delivered file's header against its table schema."""
    return headers.validate_headers(Tables(spark, location)["survey_lines"])


SURVEY_HEADER_CHECK_SQL = f"""
WITH {sql.SURVEY_HEADERS}
SELECT delivery_id, dataset, len(names)::INT AS header_fields,
       coalesce(array_to_string(list_sort(list_distinct(
           COLUMNS(['unknown_names', 'repeated_names', 'missing_keys', 'absent_columns']))), ','), ''), usable
FROM files"""


def survey_field_errors(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write a report of all fields that fail type validation, so the sender can fix them in one pass."""
    errors = SurveyFiles(Tables(spark, location)["survey_lines"]).field_errors()
    return publish_tables(
        {"field_errors": errors}, resolve_output_folder(spark, target, "field_errors")
    ).read("field_errors")


SURVEY_FIELD_ERRORS_SQL = f"WITH {sql.SURVEY_LINES} SELECT * FROM field_errors"


def primary_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Find the primary key violations that appending the delivered rows to the stored tables would cause."""
    tables = Tables(spark, location)
    return SurveyFiles(tables["survey_lines"]).key_conflicts(tables.survey())


PRIMARY_KEY_CHECK_SQL = f"""
WITH {sql.SURVEY_LINES}, {sql.STORED_RECORDS}
SELECT dataset, array_to_string(key, '|') AS record_key, count(*) AS lines, count(DISTINCT delivery_id) AS deliveries,
       count(s.key) > 0 AS already_stored, list_contains(key, '') AS has_empty_field
FROM data_lines LEFT JOIN stored_records s USING (dataset, key) WHERE keyed AND well_formed
GROUP BY dataset, key HAVING lines > 1 OR already_stored OR has_empty_field"""


def survey_ingest(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the survey files into four typed tables with primary key checks, and return the loaded rows."""
    lines = Tables(spark, location)["survey_lines"]
    store = load(
        resolve_output_folder(spark, target, "survey_ingest"),
        survey_lines=lines,
        provenance=True,
    )
    rows_by_table = {
        table.name: store.read(table.name).select(
            "delivery_id",
            "line_no",
            *[
                name if name in table.columns else lit(None).alias(name)
                for name in _LISTED_COLUMNS
            ],
        )
        for table in SURVEY_TABLES
    }
    return labelled_union(rows_by_table, "dataset")


SURVEY_INGEST_SQL = (
    f"WITH {sql.LOADED_LINES} SELECT * EXCLUDE (names) FROM loaded_lines"
)


def load_reconciliation(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the survey files and reconcile each of the 333 stored columns against the source data."""
    lines = Tables(spark, location)["survey_lines"]
    folder = resolve_output_folder(spark, target, "load_reconciliation")
    return reconciliation.load_and_reconcile(lines, folder).read(
        reconciliation.RECONCILIATION
    )


LOAD_RECONCILIATION_SQL = f"""
WITH {sql.LOADED_LINES},
loaded_cells AS (
    SELECT dataset, name, raw_value, CASE WHEN data_type = 'string' THEN rtrim(raw_value, ' ') END AS text,
           CASE WHEN data_type NOT IN ('string', 'double') THEN raw_value::DECIMAL(38,20) END AS delivered,
           CASE WHEN data_type LIKE '%,5)' THEN delivered::DECIMAL(18,5) ELSE delivered::DECIMAL(18,2) END AS number
    FROM cells SEMI JOIN loaded_lines USING (delivery_id, dataset, line_no) JOIN declared USING (dataset, name))
SELECT dataset, name AS column_name, (SELECT count(*) FROM loaded_lines l WHERE l.dataset = d.dataset) AS stored_rows,
       count(raw_value) AS delivered_fields,
       count(*) FILTER (text <> raw_value OR number <> delivered) AS altered_fields, count(raw_value) AS stored_values,
       sum(number)::DECIMAL(38,5) AS value_sum, sum(length(text))::BIGINT AS characters, min(text) AS least_text,
       max(text) AS greatest_text
FROM declared d LEFT JOIN loaded_cells USING (dataset, name) GROUP BY d.dataset, name"""


def survey_delivery_commit(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Commit each survey delivery atomically, rejecting any with validation errors, and return a per-file report."""
    lines = Tables(spark, location)["survey_lines"]
    return deliveries.delivery_report(
        deliveries.commit_deliveries(
            lines, resolve_output_folder(spark, target, "deliveries")
        )
    )


SURVEY_DELIVERY_COMMIT_SQL = f"""
WITH {sql.SURVEY_LINES},
counted AS (
    SELECT delivery_id, dataset, count(*) FILTER (line_no > 1) AS data_lines,
           count(*) FILTER (line_no > 1) - count(key) AS bad_lines, count(key) - count(DISTINCT key) AS repeated_keys
    FROM survey_lines LEFT JOIN good_lines USING (delivery_id, dataset, line_no) GROUP BY delivery_id, dataset)
SELECT *, count(*) OVER delivery = 4 AND max(bad_lines + repeated_keys) OVER delivery = 0 AS committed,
       CASE WHEN committed THEN data_lines ELSE 0 END AS stored_rows
FROM counted WINDOW delivery AS (PARTITION BY delivery_id)"""


def energy_ingest(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the energy files into three series tables and a catalog, and return the loaded values."""
    store = load(
        resolve_output_folder(spark, target, "energy_ingest"),
        energy_lines=Tables(spark, location)["energy_lines"],
    )
    return labelled_union(
        {table.name: store.read(table.name) for table in SERIES_TABLES}, "dataset"
    )


ENERGY_INGEST_SQL = f"WITH {sql.ENERGY_RELEASE} SELECT * FROM energy_release"


def series_catalog(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write a combined catalog of the series codes, descriptions and units in the three energy files."""
    catalog = {
        ENERGY_CATALOG.name: energy_files.build_catalog(
            Tables(spark, location)["energy_lines"]
        )
    }
    return publish_tables(
        catalog, resolve_output_folder(spark, target, "series_catalog")
    ).read(ENERGY_CATALOG.name)


SERIES_CATALOG_SQL = f"""
WITH {sql.ENERGY_FIELDS}
SELECT dataset, place AS column_order, msn, description, unit FROM energy_fields
WHERE place IS NOT NULL AND length(msn) <= 10 AND length(description) <= 128 AND length(unit) <= 64
QUALIFY row_number() OVER (PARTITION BY dataset, place ORDER BY line_no) = 1"""


def study_load(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    replace: bool = False,
    view_prefix: str = "study_",
) -> DataFrame:
    """Load all delivered files into eight tables, publish them atomically, and return row and null counts per table.

    Each table is registered as a SQL view, with its name prefixed by ``view_prefix``.
    """
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "study_load")
    store = load(
        folder, tables["survey_lines"], tables["energy_lines"], replace=replace
    )
    store.register_views(view_prefix)
    return load_summary(store)


STUDY_LOAD_SQL = f"""
WITH {sql.LOADED_LINES}, {sql.ENERGY_RELEASE},
stored(table_name, nulls) AS (
    SELECT dataset, (SELECT count(*) FROM declared d WHERE d.dataset = l.dataset) - len(names) FROM loaded_lines l
    UNION ALL SELECT dataset, (value IS NULL)::INT FROM energy_release
    UNION ALL SELECT 'energy_catalog', 0 FROM ({SERIES_CATALOG_SQL}))
SELECT table_name, count(nulls) AS stored_rows, coalesce(sum(nulls), 0)::BIGINT AS null_cells
FROM unnest(['households', 'vehicles', 'persons', 'trips', 'electric_co2', 'transport_co2', 'generation',
             'energy_catalog']) AS names(table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name"""


def files_to_co2_share(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the delivered files, then compute and write household vehicles' monthly share of transport CO2."""
    tables = Tables(spark, location)
    folder = resolve_output_folder(spark, target, "files_to_co2_share")
    store = load(folder, tables["survey_lines"], tables["energy_lines"], publish=False)
    baseline = emissions.monthly_baseline(
        store.read("trips"), store.read("vehicles"), store.read("households")
    )
    share = emissions.with_transport_share(baseline, store.read("transport_co2"))
    monthly_share = emissions.sort_by_month(
        share.select("month", "households", "baseline_mt", "transport_mt", "share_pct")
    )
    store.write("co2_share", monthly_share)
    store.publish()
    return store.read("co2_share")


FILES_TO_CO2_SHARE_SQL = f"""
WITH {sql.LOADED_LINES}, {sql.ENERGY_RELEASE}, {sql.STUDY_MONTHS},
sample AS (SELECT tdaydate, count(*) AS households FROM loaded_lines WHERE dataset = 'households' GROUP BY tdaydate),
fuel AS (
    SELECT tdaydate, sum(t.trpmiles / v.epatmpg::DOUBLE) AS gallons
    FROM loaded_lines t JOIN loaded_lines v USING (houseid, vehid, tdaydate)
    WHERE t.trpmiles > 0 AND v.epatmpg > 0 GROUP BY tdaydate)
SELECT month, households, gallons * 8.887e-9 * (117538000 // households) * study_days AS baseline_mt,
       value AS transport_mt, 100 * baseline_mt / nullif(value, 0) AS share_pct
FROM fuel JOIN sample USING (tdaydate) JOIN study_months USING (tdaydate) JOIN energy_release ON yyyymm = month
WHERE dataset = 'transport_co2' AND msn = 'TEACEUS'"""


def trips_table_write(
    spark: SparkSession, location: str, target: str | None = None, month: str = "200810"
) -> DataFrame:
    """Write trips to ``trips_by_month``, partitioned by month, and return monthly row, household and mileage totals.

    Creates the table from the 2008 trips, appends the remaining trips, then overwrites the ``month`` partition with
    only its trips of known distance.
    """
    trips = Tables(spark, location)["trips"]
    table = MonthTable(
        spark, resolve_output_folder(spark, target, "trips_by_month"), "trips_by_month"
    )
    is_2008 = col("tdaydate").startswith("2008")
    table.create(trips.filter(is_2008))
    table.append(trips.filter(~is_2008 | col("tdaydate").isNull()))
    table.replace_month(month, filter_known_distance(table.read(month)))
    return (
        table.read()
        .groupBy("tdaydate")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("houseid").alias("households"),
            F.sum("trpmiles").alias("miles"),
        )
    )


TRIPS_TABLE_WRITE_SQL = """
SELECT tdaydate, count(*) AS stored_rows, count(DISTINCT houseid) AS households, sum(trpmiles)::DECIMAL(24,5) AS miles
FROM trips WHERE tdaydate IS DISTINCT FROM '200810' OR trpmiles > 0 GROUP BY tdaydate"""


def delimited_export(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Export each trip's key, vehicle, month and miles as tab-terminated text, and read the lines back."""
    folder = resolve_output_folder(spark, target, "delimited_export")
    export_delimited(
        Tables(spark, location)["trips"],
        folder,
        [*TRIPS.key, "vehid", "tdaydate", "trpmiles"],
    )
    return read_lines(spark, folder)


DELIMITED_EXPORT_SQL = """
SELECT unnest(string_split(concat(houseid || chr(9), personid || chr(9), tdtrpnum || chr(9), vehid || chr(9),
                                  tdaydate || chr(9), trpmiles || chr(9)), chr(10))) AS line
FROM trips"""
