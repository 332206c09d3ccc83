"""Forecast each energy series one year ahead from its own history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lead,
    lit,
    map_from_entries,
    median,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
)

from milewatt.assumptions import MIX_YEAR
from milewatt.functions import energy, months
from milewatt.functions.codes import positive_or_null
from milewatt.models.learning import clip
from milewatt.operators.series import SERIES_KEY, series_values

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.8


def _recency_weighted_median(value: Column) -> Column:
    """Return the weighted median over all years. Weights decay exponentially with ``age`` but never reach zero."""
    return percentile(value, 0.5, floor(1e9 * _YEARLY_DECAY ** col("age")) + 1)


def _clipped_median_ratio(ratio: Column) -> Column:
    """Return the weighted median of each series' positive ratios, clipped to [0.5, 2], or 1 if there are none."""
    return coalesce(
        clip(
            _recency_weighted_median(positive_or_null(ratio)).over(
                Window.partitionBy(*SERIES_KEY)
            ),
            0.5,
            2.0,
        ),
        lit(1.0),
    )


def forecast_year(tables: Mapping[str, DataFrame], year: int = MIX_YEAR) -> DataFrame:
    """Return monthly ``forecast`` and ``actual`` values in ``year`` for each series with data in the previous year.

    Historical values are projected forward at the series' median annual growth rate. Their median per calendar month
    gives the seasonal profile, which is then scaled to the previous year's level. The medians are robust to gaps, zeros
    and outliers, and weight recent years most. Window partitions hold at most twelve rows per year of history, and the
    forecast never uses data from ``year`` itself.
    """
    values = series_values(tables).filter(
        months.is_calendar_month(col("yyyymm")) & col("value").isNotNull()
    )
    history = values.select(
        *SERIES_KEY,
        (year - months.year_of(col("yyyymm"))).alias("age"),
        (year * 100 + months.month_of_year(col("yyyymm"))).alias("month"),
        "value",
    ).filter(col("age") >= 1)

    month_window = Window.partitionBy(*SERIES_KEY, "month")
    previous = lead(struct("age", "value")).over(month_window.orderBy("age"))
    growth = positive_or_null(energy.ratio(col("value"), previous["value"])) ** (
        1 / (previous["age"] - col("age"))
    )
    last_year_level = when(
        col("age") == 1, energy.ratio(col("carried"), col("profile"))
    )
    monthly_forecasts = (
        history.withColumn("growth", growth)
        .withColumn(
            "carried",
            col("value")
            * clip(_clipped_median_ratio(col("growth")) ** col("age"), 1e-99, 1e99),
        )
        .withColumn(
            "profile", _recency_weighted_median(col("carried")).over(month_window)
        )
        .withColumn("forecast", col("profile") * _clipped_median_ratio(last_year_level))
        .groupBy(*SERIES_KEY, "month")
        .agg(F.max("forecast").alias("forecast"), F.min("age").alias("age"))
    )
    forecasts = (
        monthly_forecasts.groupBy(*SERIES_KEY)
        .agg(
            map_from_entries(collect_list(struct("month", "forecast"))).alias(
                "by_month"
            ),
            median("forecast").alias("any_month"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 1)
        .withColumn(
            "month", explode(sequence(lit(year * 100 + 1), lit(year * 100 + 12)))
        )
        .withColumn(
            "forecast", coalesce(try_element_at("by_month", col("month")), "any_month")
        )
    )
    actuals = values.select(
        *SERIES_KEY, col("yyyymm").alias("month"), col("value").alias("actual")
    )
    return forecasts.join(actuals, [*SERIES_KEY, "month"], "left").select(
        *SERIES_KEY, "month", "actual", "forecast"
    )
