"""Monthly energy series: values, data quality checks and grid carbon intensity.

The tables have no primary key. Rows are deduplicated by taking the maximum non-null value per series and month.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from milewatt.assumptions import (
    GAS_POWER_CO2,
    MIX_MONTH_OFFSET,
    MIX_YEAR,
    NUCLEAR_GAS_WIND,
    POWER_CO2,
    STUDY,
    TOTAL_GENERATION,
    Assumptions,
)
from milewatt.functions import energy, months
from milewatt.operators.joins import labelled_union
from milewatt.workspace import nested_literal

SERIES_KEY = ["dataset", "msn"]
TOTAL_TYPE = "decimal(22,3)"


@dataclass(frozen=True)
class Grid:
    """A power grid that vehicles charge from.

    Attributes:
        co2_code: The series code for the grid's emissions.
        generation_codes: The codes of the series that sum to the grid's generation.
        year: If set, the only year for which the grid is defined.
        month_offset: The offset added to a travel month (YYYYMM) to get the grid month used for charging. If
            ``None``, the same calendar month of ``year`` is used.
    """

    co2_code: str
    generation_codes: tuple[str, ...]
    year: int | None = None
    month_offset: int | None = 0

    def __post_init__(self) -> None:
        if self.month_offset is None and self.year is None:
            raise ValueError("A grid needs a month offset or a year")

    def month_for(self, travel_month: int) -> int:
        """Map a travel month to the grid month used for charging. The grid may have no data for that month."""
        if self.month_offset is None:
            return self.year * 100 + travel_month % 100
        return travel_month + self.month_offset


ACTUAL_GRID = Grid(POWER_CO2, (TOTAL_GENERATION,))
MIX_GRID = Grid(GAS_POWER_CO2, NUCLEAR_GAS_WIND, MIX_YEAR, MIX_MONTH_OFFSET)
SAME_MONTH_MIX_GRID = Grid(GAS_POWER_CO2, NUCLEAR_GAS_WIND, MIX_YEAR, month_offset=None)


def filter_by_codes(series: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep the rows whose series code exactly matches one of ``codes``."""
    return series.filter(col("msn").isin(list(codes)))


def drop_annual_totals(series: DataFrame) -> DataFrame:
    """Drop the annual total rows (month 13)."""
    return series.filter(~months.is_annual_total(col("yyyymm")))


def monthly_totals(sources: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Sum series by ``month``, with one output column per ``name: (table, codes)`` entry in ``sources``.

    Months missing any of the series are dropped, and a null value makes its sum null. A single aggregation pivots
    all the series, so each table is scanned once and no join is needed.
    """
    combined = labelled_union(
        {name: filter_by_codes(df, codes) for name, (df, codes) in sources.items()},
        "total",
    )
    series_conditions = {
        name: [(col("total") == name) & (col("msn") == code) for code in codes]
        for name, (_, codes) in sources.items()
    }
    sums = [
        reduce(operator.add, [F.max(when(cond, col("value"))) for cond in conds]).alias(
            name
        )
        for name, conds in series_conditions.items()
    ]
    complete = reduce(
        operator.and_,
        [bool_or(cond) for conds in series_conditions.values() for cond in conds],
    )
    monthly = (
        drop_annual_totals(combined)
        .groupBy(col("yyyymm").alias("month"))
        .agg(*sums, complete.alias("complete"))
    )
    return monthly.filter("complete").drop("complete")


def grid_intensity(
    electric_co2: DataFrame, generation: DataFrame, grid: Grid = ACTUAL_GRID
) -> DataFrame:
    """Compute ``co2_mt``, ``million_kwh`` and their ratio per grid ``month``. Unknown intensity is null, never 0."""
    monthly = monthly_totals(
        {
            "co2_mt": (electric_co2, [grid.co2_code]),
            "million_kwh": (generation, grid.generation_codes),
        }
    )
    if grid.year is not None:
        monthly = monthly.filter(
            months.in_year(col("month"), grid.year)
            & months.is_calendar_month(col("month"))
        )
    return monthly.withColumn(
        "intensity", energy.ratio(col("co2_mt"), col("million_kwh"))
    )


def mix_intensity(
    electric_co2: DataFrame, generation: DataFrame, year: int = MIX_YEAR
) -> DataFrame:
    """Compute ``grid_intensity`` for one year of nuclear, gas and wind generation."""
    intensity = grid_intensity(
        electric_co2, generation, Grid(GAS_POWER_CO2, NUCLEAR_GAS_WIND, year)
    )
    return intensity.withColumn("million_kwh", col("million_kwh").cast(TOTAL_TYPE))


def charging_intensity(
    electric_co2: DataFrame,
    generation: DataFrame,
    grid: Grid = ACTUAL_GRID,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Return the ``grid_month`` used for charging and its ``intensity``, with at most one row per study ``month``."""
    by_grid_month: dict[int, list[int]] = {}
    for month in assumptions.months:
        by_grid_month.setdefault(grid.month_for(month), []).append(month)
    study_months = nested_literal(by_grid_month, "map<string, array<int>>")[
        col("month").cast("string")
    ]
    intensity = grid_intensity(electric_co2, generation, grid).filter(
        col("month").isin(list(by_grid_month))
    )
    return intensity.select(explode(study_months), "month", "intensity").toDF(
        "month", "grid_month", "intensity"
    )


def yearly_intensity(electric_co2: DataFrame, generation: DataFrame) -> DataFrame:
    """Compute the actual grid's ``intensity`` for each ``grid_year`` that has all twelve months of both series."""
    return (
        grid_intensity(electric_co2, generation)
        .filter(months.month_of_year(col("month")).between(1, 12))
        .dropna(subset=["co2_mt", "million_kwh"])
        .groupBy(months.year_of(col("month")).alias("grid_year"))
        .agg(
            count("*").alias("months"),
            F.sum("co2_mt").alias("co2_mt"),
            F.sum("million_kwh").alias("million_kwh"),
        )
        .filter((col("months") == 12) & (col("million_kwh") > 0))
        .select(
            "grid_year",
            energy.ratio(col("co2_mt"), col("million_kwh")).alias("intensity"),
        )
    )


def series_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables and deduplicate to one ``value`` per ``dataset`` (the table name), ``msn`` and ``yyyymm``."""
    return (
        labelled_union(tables, "dataset")
        .groupBy(*SERIES_KEY, "yyyymm")
        .agg(F.max("value").alias("value"))
    )


def annual_total_check(
    tables: Mapping[str, DataFrame], tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile each series' published annual totals with its summed monthly values, and report a ``status``."""
    month = months.month_of_year(col("yyyymm"))
    monthly_value = when(month < months.ANNUAL_TOTAL, col("value"))
    yearly_totals = (
        series_values(tables)
        .filter(month.between(1, months.ANNUAL_TOTAL))
        .groupBy(*SERIES_KEY, months.year_of(col("yyyymm")).alias("year"))
        .agg(
            count(monthly_value).cast("int").alias("months_known"),
            F.sum(monthly_value).alias("months_sum"),
            F.max(when(month == months.ANNUAL_TOTAL, col("value"))).alias(
                "annual_value"
            ),
        )
    )
    status = (
        when(col("annual_value").isNull(), "no_total")
        .when(col("months_known") < 12, "incomplete")
        .when(F.abs(col("months_sum") - col("annual_value")) > tolerance, "mismatch")
        .otherwise("ok")
    )
    return yearly_totals.withColumn("status", status)


def series_trend(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add rows for each series' missing months, then compute year-over-year change and trailing twelve-month totals.

    Each published month is exploded to fill the gap after it, which avoids joining a calendar table. The series are
    already deduplicated to one row per month, which bounds the size of each window partition.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("index")
    trailing_12m = series_window.rowsBetween(-11, 0)
    published = (
        series_values(tables)
        .filter(months.is_calendar_month(col("yyyymm")))
        .withColumn("index", months.month_index(col("yyyymm")))
        .withColumn(
            "gap",
            coalesce(lead("index").over(series_window) - col("index") - 1, lit(0)),
        )
    )
    gap_filled = published.withColumn("step", explode(sequence(lit(0), "gap"))).select(
        *SERIES_KEY,
        (col("index") + col("step")).alias("index"),
        (col("step") == 0).alias("published"),
        when(col("step") == 0, col("value")).alias("value"),
    )
    prior_year_value = lag("value", 12).over(series_window)
    return gap_filled.select(
        *SERIES_KEY,
        months.month_from_index(col("index")).alias("month"),
        "published",
        "value",
        energy.percent(col("value") - prior_year_value, F.abs(prior_year_value)).alias(
            "yearly_change_pct"
        ),
        when(
            count("value").over(trailing_12m) == 12, F.sum("value").over(trailing_12m)
        ).alias("trailing_year"),
    )
