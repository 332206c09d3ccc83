"""Standalone jobs exposing the study's intermediate tables, for tracing published metrics back to their source rows."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from milewatt import report
from milewatt.assumptions import (
    BATTERY_RANGES,
    DISTANCE_THRESHOLDS,
    MIX_YEAR,
    NUCLEAR_GAS_WIND,
    PLUGIN_RANGES,
    STUDY,
    TRANSPORT_CO2,
)
from milewatt.functions import energy, months
from milewatt.functions.text import number_or_null
from milewatt.ingest import energy_files
from milewatt.ingest.survey_files import PROVENANCE, SurveyFiles, quarantine
from milewatt.operators import emissions, scenarios, series, travel, vehicle_days
from milewatt.operators.sweeps import sum_by_threshold
from milewatt.plans import sql_parts as sql
from milewatt.plans import study
from milewatt.plans.loading import SERIES_CATALOG_SQL
from milewatt.plans.travel import PERSON_DAILY_MILES_SQL
from milewatt.sources.schemas import (
    ENERGY_CATALOG,
    SERIES_VALUE_TYPE,
    SURVEY_TABLES,
    TRIPS,
    Field,
    TableSchema,
)
from milewatt.sources.store import Store
from milewatt.sources.tables import Tables
from milewatt.workspace import materialize, resolve_output_folder

_TRIP_COLUMNS = "houseid, personid, tdtrpnum, vehid, tdaydate, trpmiles"


def _union_survey_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four survey tables by column name, adding ``dataset`` and filling missing columns with null."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def _union_survey_tables_sql(
    column_expr: Callable[[TableSchema, Field], str], source_relation: str
) -> str:
    queries = [
        f"""SELECT dataset, {", ".join(column_expr(table, field) for field in table.fields)}, delivery_id, line_no
            FROM {source_relation} WHERE dataset = '{table.name}'"""
        for table in SURVEY_TABLES
    ]
    return f"WITH {sql.SURVEY_LINES} {' UNION ALL BY NAME '.join(queries)}"


def _disambiguate_column_name(table: TableSchema, field: Field) -> str:
    """Return the column name, prefixed with the table name if its data type differs across tables."""
    data_types = {
        schema.field(field.name).data_type
        for schema in SURVEY_TABLES
        if field.name in schema.columns
    }
    return field.name if len(data_types) == 1 else f"{table.name}_{field.name}"


def survey_csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Parse the source files of all four survey tables into string columns, mapped by header name."""
    files = SurveyFiles(Tables(spark, location)["survey_lines"])
    return _union_survey_tables(
        {table.name: files.text_rows(table) for table in SURVEY_TABLES}
    )


SURVEY_CSV_SCAN_SQL = _union_survey_tables_sql(
    lambda _, field: f"fields[list_position(names, '{field.name}')] AS {field.name}",
    "(FROM data_lines WHERE usable AND well_formed)",
)


def schema_conform(spark: SparkSession, location: str) -> DataFrame:
    """Cast the valid rows of all survey files to their schema types, before key validation."""
    files = SurveyFiles(Tables(spark, location)["survey_lines"])
    typed_dfs = files.typed_tables(
        quarantine(materialize(files.verdicts())), provenance=True
    )
    columns = {
        table.name: [_disambiguate_column_name(table, field) for field in table.fields]
        for table in SURVEY_TABLES
    }
    return _union_survey_tables(
        {
            table: df.toDF(*columns[table], *PROVENANCE)
            for table, df in typed_dfs.items()
        }
    )


SCHEMA_CONFORM_SQL = _union_survey_tables_sql(
    lambda table, field: f"record['{field.name}']::{field.data_type} AS {_disambiguate_column_name(table, field)}",
    "good_lines",
)


def energy_csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Parse the well-formed lines of the energy files into string columns, mapped by position."""
    parsed_df = energy_files.text_rows(Tables(spark, location)["energy_lines"])
    return parsed_df.filter(col("msn").isNotNull()).select(
        "dataset", "line_no", *energy_files.FIELDS
    )


ENERGY_CSV_SCAN_SQL = f"""
WITH {sql.ENERGY_FIELDS} SELECT dataset, line_no, msn, yyyymm, value, column_order, description, unit FROM energy_fields
"""


def numeric_or_null(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw energy value with its parsed number (or null) and an overflow flag."""
    number_col = number_or_null(col("value"), SERIES_VALUE_TYPE).alias("number")
    overflow_col = energy_files.overflows(col("value")).alias("overflows")
    return energy_csv_scan(spark, location).select(
        "dataset", "line_no", "value", number_col, overflow_col
    )


NUMERIC_OR_NULL_SQL = f"""
WITH {sql.ENERGY_FIELDS}
SELECT dataset, line_no, value, number, is_number AND number IS NULL AS overflows FROM energy_fields"""


def catalog_union(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalog as stored on load: the union of the three files' entries, including duplicates."""
    return energy_files.build_catalog(Tables(spark, location)["energy_lines"]).select(
        *ENERGY_CATALOG.columns
    )


CATALOG_UNION_SQL = (
    f"SELECT msn, column_order, description, unit FROM ({SERIES_CATALOG_SQL})"
)


def table_write(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    table: str = "vehicles",
) -> DataFrame:
    """Copy a table to a new target and read it back. Fail if the target is already in use."""
    store = Store.create(spark, resolve_output_folder(spark, target, table))
    store.write(table, Tables(spark, location)[table])
    store.publish()
    return store.read(table)


TABLE_WRITE_SQL = "SELECT * FROM vehicles"


def project_columns(spark: SparkSession, location: str) -> DataFrame:
    """Select the six trip columns used by the study."""
    return Tables(spark, location)["trips"].select(
        *TRIPS.key, "vehid", "tdaydate", "trpmiles"
    )


PROJECT_COLUMNS_SQL = f"SELECT {_TRIP_COLUMNS} FROM trips"


def positive_measure_filter(spark: SparkSession, location: str) -> DataFrame:
    """Filter to trips with a known (positive) distance."""
    return vehicle_days.filter_known_distance(project_columns(spark, location))


POSITIVE_MEASURE_FILTER_SQL = f"{PROJECT_COLUMNS_SQL} WHERE trpmiles > 0"


def distance_band_filter(
    spark: SparkSession, location: str, threshold: int = DISTANCE_THRESHOLDS[-1]
) -> DataFrame:
    """Filter to trips with a known distance below ``threshold``."""
    return travel.filter_shorter_than(project_columns(spark, location), threshold)


DISTANCE_BAND_FILTER_SQL = (
    f"{PROJECT_COLUMNS_SQL} WHERE trpmiles > 0 AND trpmiles < 100"
)


def household_vehicle_filter(spark: SparkSession, location: str) -> DataFrame:
    """Filter to trips with a household vehicle ID."""
    return travel.filter_household_vehicles(project_columns(spark, location))


HOUSEHOLD_VEHICLE_FILTER_SQL = f"{PROJECT_COLUMNS_SQL} WHERE try_cast(vehid AS INT) > 0"


def series_filter(spark: SparkSession, location: str) -> DataFrame:
    """Filter to the total transport CO2 series."""
    return series.filter_by_codes(
        Tables(spark, location)["transport_co2"], [TRANSPORT_CO2]
    )


SERIES_FILTER_SQL = "SELECT * FROM transport_co2 WHERE msn = 'TEACEUS'"


def month_range_filter(spark: SparkSession, location: str) -> DataFrame:
    """Filter transport CO2 rows to the study's month range, which also matches the 2008 annual total (200813)."""
    return Tables(spark, location)["transport_co2"].filter(
        col("yyyymm").between(STUDY.first_month, STUDY.last_month)
    )


MONTH_RANGE_FILTER_SQL = (
    "SELECT * FROM transport_co2 WHERE yyyymm >= 200803 AND yyyymm <= 200904"
)


def monthly_rows_filter(spark: SparkSession, location: str) -> DataFrame:
    """Return the generation rows, excluding annual totals."""
    return series.drop_annual_totals(Tables(spark, location)["generation"])


MONTHLY_ROWS_FILTER_SQL = (
    "SELECT * FROM generation WHERE NOT ends_with(yyyymm::VARCHAR, '13')"
)


def year_filter(spark: SparkSession, location: str, year: int = MIX_YEAR) -> DataFrame:
    """Filter generation rows to ``year``, including its annual total."""
    return Tables(spark, location)["generation"].filter(
        months.in_year(col("yyyymm"), year)
    )


YEAR_FILTER_SQL = "SELECT * FROM generation WHERE yyyymm // 100 = 2014"


def month_key_cast(spark: SparkSession, location: str) -> DataFrame:
    """Return each study household's month as a string and as the integer join key for the energy series."""
    return emissions.filter_study_months(Tables(spark, location)["households"]).select(
        "houseid", "tdaydate", "month"
    )


MONTH_KEY_CAST_SQL = f"""
WITH {sql.STUDY_MONTHS} SELECT houseid, tdaydate, month FROM households JOIN study_months USING (tdaydate)"""


def traveller_count(spark: SparkSession, location: str) -> DataFrame:
    """Count people with at least one trip."""
    return travel.person_daily_miles(Tables(spark, location)["trips"]).agg(
        count("*").alias("total_persons")
    )


TRAVELLER_COUNT_SQL = (
    "SELECT count(DISTINCT (houseid, personid)) AS total_persons FROM trips"
)


def persons_below_threshold(
    spark: SparkSession, location: str, threshold: int = DISTANCE_THRESHOLDS[-1]
) -> DataFrame:
    """Count people whose known daily mileage is below ``threshold``."""
    return travel.daily_distance_cdf(
        Tables(spark, location)["trips"], [threshold]
    ).select("persons")


PERSONS_BELOW_THRESHOLD_SQL = (
    f"SELECT count(*) AS persons FROM ({PERSON_DAILY_MILES_SQL}) WHERE miles < 100"
)


def parameter_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Count trips with a known distance below each study threshold and sum their miles, in a single pass."""
    miles = col("trpmiles")
    trips = positive_measure_filter(spark, location)
    totals = sum_by_threshold(
        trips,
        miles,
        DISTANCE_THRESHOLDS,
        {"trips": lit(1), "miles": miles.cast("double")},
    )
    return totals.select(col("threshold").alias("threshold_miles"), "within.*")


PARAMETER_SWEEP_SQL = f"""
WITH {sql.THRESHOLDS}
SELECT threshold_miles, count(trpmiles) AS trips, coalesce(sum(trpmiles), 0)::DOUBLE AS miles
FROM thresholds LEFT JOIN trips ON trpmiles > 0 AND trpmiles < threshold_miles GROUP BY threshold_miles"""


def trip_vehicle_join(spark: SparkSession, location: str) -> DataFrame:
    """Join trips to vehicle fuel economy, excluding month from the join key."""
    tables = Tables(spark, location)
    return vehicle_days.trips_with_mpg(
        tables["trips"], tables["vehicles"], same_month=False
    )


TRIP_VEHICLE_JOIN_SQL = f"SELECT t.*, epatmpg FROM ({PROJECT_COLUMNS_SQL}) t JOIN vehicles v USING (houseid, vehid)"


def trip_vehicle_month_join(spark: SparkSession, location: str) -> DataFrame:
    """Join trips to vehicle fuel economy, including month in the join key."""
    tables = Tables(spark, location)
    return vehicle_days.trips_with_mpg(tables["trips"], tables["vehicles"])


TRIP_VEHICLE_MONTH_JOIN_SQL = f"{TRIP_VEHICLE_JOIN_SQL} WHERE t.tdaydate = v.tdaydate"


def trip_weighted_mpg(
    spark: SparkSession, location: str, threshold: int = DISTANCE_THRESHOLDS[-1]
) -> DataFrame:
    """Compute the trip-weighted mean fuel economy of household-vehicle trips shorter than ``threshold``."""
    tables = Tables(spark, location)
    return travel.mpg_by_trip_length(
        tables["trips"], tables["vehicles"], [threshold]
    ).select("avg_mpg")


TRIP_WEIGHTED_MPG_SQL = (
    f"SELECT avg_mpg FROM ({study.MPG_BY_TRIP_LENGTH_SQL}) WHERE threshold_miles = 100"
)


def vehicle_daily_miles(spark: SparkSession, location: str) -> DataFrame:
    """Sum reported miles by household, vehicle ID and month, including missing-value codes."""
    return vehicle_days.vehicle_daily_miles(Tables(spark, location)["trips"]).select(
        *vehicle_days.VEHICLE_DAY_KEY, "mpd"
    )


VEHICLE_DAILY_MILES_SQL = "SELECT houseid, vehid, tdaydate, sum(trpmiles)::DECIMAL(24,5) AS mpd FROM trips GROUP BY ALL"


def vehicle_day_join(spark: SparkSession, location: str) -> DataFrame:
    """Inner-join daily mileage to vehicles, adding fuel economy and gallons consumed."""
    tables = Tables(spark, location)
    vehicle_days_df = vehicle_days.vehicle_days(tables["trips"], tables["vehicles"])
    return vehicle_days_df.select(
        *vehicle_days.VEHICLE_DAY_KEY, "mpd", "epatmpg", "gallons"
    )


VEHICLE_DAY_JOIN_SQL = f"""
WITH {sql.REPORTED_DAYS} SELECT houseid, vehid, tdaydate, mpd, epatmpg, mpd / mpg AS gallons FROM reported_days"""


def gasoline_co2(spark: SparkSession, location: str) -> DataFrame:
    """Compute gasoline CO2 emissions per vehicle-day, in million metric tons."""
    co2_mt = energy.gasoline_co2_mt(col("gallons")).alias("co2_mt")
    return vehicle_day_join(spark, location).select(*vehicle_days.VEHICLE_KEY, co2_mt)


GASOLINE_CO2_SQL = (
    f"SELECT houseid, vehid, gallons * 8.887e-9 AS co2_mt FROM ({VEHICLE_DAY_JOIN_SQL})"
)


def electric_kwh(spark: SparkSession, location: str) -> DataFrame:
    """Compute the equivalent electricity consumption per vehicle-day, in kWh."""
    kwh = energy.electric_kwh(col("gallons")).alias("kwh")
    return vehicle_day_join(spark, location).select(*vehicle_days.VEHICLE_KEY, kwh)


ELECTRIC_KWH_SQL = (
    f"SELECT houseid, vehid, gallons / 0.090634441 AS kwh FROM ({VEHICLE_DAY_JOIN_SQL})"
)


def households_per_month(spark: SparkSession, location: str) -> DataFrame:
    """Count sampled households per study month."""
    return emissions.households_per_month(Tables(spark, location)["households"])


HOUSEHOLDS_PER_MONTH_SQL = f"WITH {sql.FACTORS} SELECT month, households FROM factors"


def expansion_factor(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's integer expansion factor: the number of households one sampled household represents."""
    return study.expansion_factors(spark, location).select("month", "factor")


EXPANSION_FACTOR_SQL = f"WITH {sql.FACTORS} SELECT month, factor FROM factors"


def days_in_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the study and calendar day counts for each sampled month."""
    return study.expansion_factors(spark, location).select(
        "month", "study_days", "calendar_days"
    )


DAYS_IN_MONTH_SQL = (
    f"WITH {sql.FACTORS} SELECT month, study_days, calendar_days FROM factors"
)


def monthly_trip_co2(spark: SparkSession, location: str) -> DataFrame:
    """Sum CO2 emissions from sampled travel days by month, in million metric tons."""
    tables = Tables(spark, location)
    monthly_fuel = emissions.monthly_fuel(
        vehicle_days.fuelled_days(tables["trips"], tables["vehicles"])
    )
    return monthly_fuel.select(
        "month", energy.gasoline_co2_mt(col("gallons")).alias("co2_mt")
    )


MONTHLY_TRIP_CO2_SQL = f"""
WITH {sql.STUDY_MONTHS}, {sql.FUELLED_TRIPS}
SELECT month, sum(gallons) * 8.887e-9 AS co2_mt FROM fuelled_trips JOIN study_months USING (tdaydate) GROUP BY month"""


def order_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the sample's CO2 emissions, sorted by month."""
    return emissions.sort_by_month(monthly_trip_co2(spark, location))


ORDER_BY_MONTH_SQL = f"{MONTHLY_TRIP_CO2_SQL} ORDER BY month"


def national_monthly_total(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's sampled gallons and the extrapolated national total for the full month."""
    tables = Tables(spark, location)
    baseline = emissions.monthly_baseline(
        tables["trips"], tables["vehicles"], tables["households"]
    )
    return baseline.select(
        "month",
        "gallons",
        emissions.scale_to_national_month(col("gallons")).alias("national_gallons"),
    )


NATIONAL_MONTHLY_TOTAL_SQL = f"""
WITH {sql.BASELINE}
SELECT month, gallons, gallons * factor * study_days AS national_gallons FROM baseline JOIN factors USING (month)"""


def align_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Join the baseline to total transport CO2 on month, so a missing month cannot misalign the series."""
    return study.transport_co2_share(spark, location).drop("share_pct")


ALIGN_MONTHLY_SQL = (
    f"SELECT month, baseline_mt, transport_mt FROM ({study.TRANSPORT_CO2_SHARE_SQL})"
)


def _range_totals(tables: Tables, ranges: tuple[int, ...]) -> DataFrame:
    return scenarios.range_totals(tables["trips"], tables["vehicles"], ranges)


def monthly_electric_kwh(spark: SparkSession, location: str) -> DataFrame:
    """Sum electricity consumption for sampled vehicle-days within range, by range and month."""
    return study.range_split(spark, location).select(
        "range_miles", "month", col("within_kwh").alias("kwh")
    )


MONTHLY_ELECTRIC_KWH_SQL = (
    f"SELECT range_miles, month, within_kwh AS kwh FROM ({study.RANGE_SPLIT_SQL})"
)


def monthly_excess_fuel_co2(spark: SparkSession, location: str) -> DataFrame:
    """Compute CO2 emissions from sampled miles beyond the plug-in hybrid range, by range and month."""
    co2_mt = energy.gasoline_co2_mt(col("excess_gallons")).alias("co2_mt")
    return _range_totals(Tables(spark, location), PLUGIN_RANGES).select(
        "range_miles", "month", co2_mt
    )


MONTHLY_EXCESS_FUEL_CO2_SQL = f"""
SELECT range_miles, month, excess_gallons * 8.887e-9 AS co2_mt FROM ({study.RANGE_SPLIT_SQL}) WHERE range_miles <= 60"""


def monthly_fallback_fuel_co2(spark: SparkSession, location: str) -> DataFrame:
    """Compute full-day CO2 emissions for sampled vehicle-days exceeding the battery EV range, by range and month."""
    co2_mt = energy.gasoline_co2_mt(col("beyond_gallons")).alias("co2_mt")
    return _range_totals(Tables(spark, location), BATTERY_RANGES).select(
        "range_miles", "month", co2_mt
    )


MONTHLY_FALLBACK_FUEL_CO2_SQL = f"""
SELECT range_miles, month, beyond_gallons * 8.887e-9 AS co2_mt FROM ({study.RANGE_SPLIT_SQL}) WHERE range_miles > 60"""


def generation_mix_total(spark: SparkSession, location: str) -> DataFrame:
    """Sum nuclear, gas and wind generation for each month that has all three series."""
    totals = series.monthly_totals(
        {"million_kwh": (Tables(spark, location)["generation"], NUCLEAR_GAS_WIND)}
    )
    return totals.withColumn("million_kwh", col("million_kwh").cast(series.TOTAL_TYPE))


GENERATION_MIX_TOTAL_SQL = (
    f"WITH {sql.GRIDS} SELECT yyyymm AS month, million_kwh FROM mix_generation"
)


def _charging_intensity(
    tables: Tables, grid: series.Grid = series.ACTUAL_GRID
) -> DataFrame:
    return series.charging_intensity(tables["electric_co2"], tables["generation"], grid)


def offset_month_join(spark: SparkSession, location: str) -> DataFrame:
    """Join each sampled month to its offset month in the nuclear, gas and wind grid, adding carbon intensity."""
    intensity = _charging_intensity(Tables(spark, location), series.MIX_GRID)
    return households_per_month(spark, location).join(broadcast(intensity), "month")


OFFSET_MONTH_JOIN_SQL = f"""
WITH {sql.FACTORS}, {sql.GRIDS}
SELECT month, households, grid_month, intensity FROM factors JOIN mix_grid ON grid_month = month + 598"""


def monthly_factor_join(spark: SparkSession, location: str) -> DataFrame:
    """Join sampled kWh per range and month to the monthly expansion multiplier and grid carbon intensity."""
    factors = study.expansion_factors(spark, location).join(
        _charging_intensity(Tables(spark, location)), "month"
    )
    joined_df = monthly_electric_kwh(spark, location).join(broadcast(factors), "month")
    return joined_df.select("range_miles", "month", "kwh", "multiplier", "intensity")


MONTHLY_FACTOR_JOIN_SQL = f"""
WITH {sql.FACTORS}, {sql.GRIDS}
SELECT range_miles, month, kwh, multiplier, intensity
FROM ({MONTHLY_ELECTRIC_KWH_SQL}) JOIN factors USING (month) JOIN actual_grid ON grid_month = month"""


def charging_co2(spark: SparkSession, location: str) -> DataFrame:
    """Compute the sample's CO2 emissions from charging by range and month, in million metric tons."""
    co2_mt = energy.charging_co2_mt(col("kwh"), col("intensity")).alias("co2_mt")
    return monthly_factor_join(spark, location).select("range_miles", "month", co2_mt)


CHARGING_CO2_SQL = f"SELECT range_miles, month, kwh * intensity / 1e6 AS co2_mt FROM ({MONTHLY_FACTOR_JOIN_SQL})"


def share_and_change(spark: SparkSession, location: str) -> DataFrame:
    """Return plug-in hybrid CO2 savings against the baseline, in million metric tons and as a percentage."""
    return study.plugin_hybrid_scenario(spark, location).select(
        "range_miles", "month", "saving_mt", "saving_pct"
    )


SHARE_AND_CHANGE_SQL = f"SELECT range_miles, month, saving_mt, saving_pct FROM ({study.PLUGIN_HYBRID_SCENARIO_SQL})"


def report_lines(spark: SparkSession, location: str) -> DataFrame:
    """Render the study's report lines without writing the report."""
    return report.render_sentences(report.compute_results(Tables(spark, location)))


REPORT_LINES_SQL = study.STUDY_REPORT_SQL
