"""Jobs that analyse the stored energy series."""

from pyspark.sql import DataFrame, SparkSession

from milewatt.assumptions import MIX_YEAR
from milewatt.models.forecast import forecast_year
from milewatt.operators import series
from milewatt.plans import sql_parts as sql
from milewatt.sources.tables import Tables


def grid_intensity(spark: SparkSession, location: str) -> DataFrame:
    """Compute the power grid's CO2 per unit of electricity for every available month."""
    tables = Tables(spark, location)
    return series.grid_intensity(tables["electric_co2"], tables["generation"])


GRID_INTENSITY_SQL = f"WITH {sql.GRIDS} SELECT grid_month AS month, co2_mt, million_kwh, intensity FROM actual_grid"


def mix_intensity(
    spark: SparkSession, location: str, year: int = MIX_YEAR
) -> DataFrame:
    """Compute one year's monthly CO2 intensity for a grid of only nuclear, gas and wind generation."""
    tables = Tables(spark, location)
    return series.mix_intensity(tables["electric_co2"], tables["generation"], year)


MIX_INTENSITY_SQL = f"WITH {sql.GRIDS} SELECT grid_month AS month, co2_mt, million_kwh, intensity FROM mix_grid"


def annual_total_check(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each series' published annual totals with its summed monthly values."""
    return series.annual_total_check(Tables(spark, location).series())


ANNUAL_TOTAL_CHECK_SQL = f"""
WITH {sql.SERIES}
SELECT dataset, msn, yyyymm // 100 AS year, (count(value) FILTER (yyyymm % 100 < 13))::INT AS months_known,
       (sum(value) FILTER (yyyymm % 100 < 13))::DECIMAL(22,3) AS months_sum,
       max(value) FILTER (yyyymm % 100 = 13) AS annual_value,
       CASE WHEN annual_value IS NULL THEN 'no_total' WHEN months_known < 12 THEN 'incomplete'
            WHEN abs(months_sum - annual_value) > 0.01 THEN 'mismatch' ELSE 'ok' END AS status
FROM series WHERE yyyymm % 100 BETWEEN 1 AND 13 GROUP BY dataset, msn, year"""


def energy_series_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute each series' year-over-year change and trailing twelve-month total on a gap-filled monthly calendar."""
    return series.series_trend(Tables(spark, location).series())


ENERGY_SERIES_TREND_SQL = f"""
WITH {sql.SERIES},
dated AS (
    SELECT dataset, msn, try_strptime(yyyymm::VARCHAR, '%Y%m') AS day, value FROM series
    WHERE yyyymm BETWEEN 100000 AND 999999 AND yyyymm % 100 BETWEEN 1 AND 12),
calendar AS (
    SELECT dataset, msn, unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)) AS day
    FROM dated GROUP BY dataset, msn)
SELECT c.dataset, c.msn, strftime(c.day, '%Y%m')::INT AS month, now.day IS NOT NULL AS published, now.value,
       100 * (now.value - earlier.value) / nullif(abs(earlier.value), 0)::DOUBLE AS yearly_change_pct,
       (SELECT CASE WHEN count(value) = 12 THEN sum(value)::DECIMAL(22,3) END FROM dated d
        WHERE d.dataset = c.dataset AND d.msn = c.msn AND d.day BETWEEN c.day - INTERVAL 11 MONTH AND c.day
       ) AS trailing_year
FROM calendar c LEFT JOIN dated now USING (dataset, msn, day)
LEFT JOIN dated earlier ON earlier.dataset = c.dataset AND earlier.msn = c.msn AND earlier.day = c.day - INTERVAL 1 YEAR
"""


def energy_series_forecast(
    spark: SparkSession, location: str, year: int = MIX_YEAR
) -> DataFrame:
    """Forecast each series for ``year`` from prior years, and return the forecasts with the published values."""
    return forecast_year(Tables(spark, location).series(), year)
