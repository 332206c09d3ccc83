"""National CO2 savings under vehicle electrification scenarios.

All scenarios and their baseline come from ``range_totals``, which scans the trips once for any number of ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, rank, when

from milewatt.assumptions import BATTERY_RANGES, PLUGIN_RANGES, STUDY, Assumptions
from milewatt.functions import energy
from milewatt.functions.codes import or_zero, positive_or_null
from milewatt.operators.emissions import (
    expansion_factors,
    filter_study_months,
    scale_to_national_month,
    with_baseline,
)
from milewatt.operators.joins import union_all
from milewatt.operators.series import (
    ACTUAL_GRID,
    MIX_GRID,
    SAME_MONTH_MIX_GRID,
    Grid,
    charging_intensity,
)
from milewatt.operators.sweeps import explode_thresholds
from milewatt.operators.vehicle_days import fuelled_days, vehicle_days


@dataclass(frozen=True)
class Scenario:
    """An electrification scenario applied to every vehicle.

    Attributes:
        name: The value of the ``scenario`` output column.
        ranges: The electric ranges to evaluate, in miles.
        hybrid: If true, a vehicle-day that exceeds the range uses gasoline for the excess miles only. Otherwise the
            whole day is driven on gasoline.
        grid: The power grid used for charging.
    """

    name: str
    ranges: tuple[int, ...]
    hybrid: bool = False
    grid: Grid = ACTUAL_GRID


PLUGIN_HYBRID = Scenario("plugin_hybrid_scenario", PLUGIN_RANGES, hybrid=True)
BATTERY_EV = Scenario("battery_ev_scenario", BATTERY_RANGES)
GENERATION_MIX = Scenario("generation_mix_scenario", BATTERY_RANGES, grid=MIX_GRID)
GENERATION_MIX_SAME_MONTH = Scenario(
    "generation_mix_same_month", BATTERY_RANGES, grid=SAME_MONTH_MIX_GRID
)
STUDY_SCENARIOS = (PLUGIN_HYBRID, BATTERY_EV, GENERATION_MIX)
STUDY_RANGES = PLUGIN_RANGES + BATTERY_RANGES


def range_totals(
    trips: DataFrame,
    vehicles: DataFrame,
    ranges: Sequence[int] = STUDY_RANGES,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Aggregate the sample's vehicle-days by range and study month, split by whether they exceed the range.

    Columns:
        vehicles_within, vehicles_beyond: Counts of the days within range (inclusive) and beyond it.
        within_kwh: Electricity for the days within range.
        first_miles_kwh: Electricity for the in-range miles of the days beyond range.
        excess_gallons: Gasoline for the excess miles of the days beyond range.
        beyond_gallons: Gasoline for all miles of the days beyond range.
        gallons: The month's ``monthly_fuel``, the same for every range; null if it has none.
    """
    days = (fuelled_days if assumptions.drop_missing_codes else vehicle_days)(
        trips, vehicles
    )
    by_range = (
        filter_study_months(days.filter(col("mpd").isNotNull()), assumptions)
        .select(
            "month",
            col("mpd").cast("double").alias("miles"),
            col("epatmpg").cast("double").alias("mpg"),
            energy.fuel_gallons(
                col("measured_mpd"), positive_or_null(col("epatmpg"))
            ).alias("measured_gallons"),
        )
        .withColumn("range_miles", explode_thresholds(ranges))
    )
    miles = col("miles")
    range_miles = col("range_miles")
    within_range = miles <= range_miles
    beyond_range = miles > range_miles

    def sum_gallons(condition: Column, distance: Column) -> Column:
        return or_zero(
            F.sum(when(condition, energy.fuel_gallons(distance, col("mpg"))))
        )

    return by_range.groupBy("range_miles", "month").agg(
        count_if(within_range).alias("vehicles_within"),
        count_if(beyond_range).alias("vehicles_beyond"),
        energy.electric_kwh(sum_gallons(within_range, miles), assumptions).alias(
            "within_kwh"
        ),
        energy.electric_kwh(sum_gallons(beyond_range, range_miles), assumptions).alias(
            "first_miles_kwh"
        ),
        sum_gallons(beyond_range, miles - range_miles).alias("excess_gallons"),
        sum_gallons(beyond_range, miles).alias("beyond_gallons"),
        F.sum("measured_gallons").alias("gallons"),
    )


def national_range_totals(
    trips: DataFrame,
    vehicles: DataFrame,
    households: DataFrame,
    ranges: Sequence[int] = STUDY_RANGES,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Return ``range_totals`` with ``expansion_factors`` and ``baseline_mt`` for the months that have a baseline."""
    totals = range_totals(trips, vehicles, ranges, assumptions).filter(
        col("gallons").isNotNull()
    )
    return with_baseline(
        totals, expansion_factors(households, assumptions), assumptions
    )


def compute_savings(
    totals: DataFrame,
    electric_co2: DataFrame,
    generation: DataFrame,
    scenarios: Sequence[Scenario] = STUDY_SCENARIOS,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Compute CO2 with and without electrification per scenario, range and month. A positive saving means less CO2.

    ``totals`` must be ``national_range_totals`` covering every scenario's ranges. Months without grid data are
    dropped, and a null intensity gives a null saving.
    """
    # Small enough to broadcast: at most one row per scenario, range and study month.
    options = union_all(
        charging_intensity(electric_co2, generation, scenario.grid, assumptions).select(
            lit(scenario.name).alias("scenario"),
            lit(scenario.hybrid).alias("hybrid"),
            explode_thresholds(scenario.ranges).alias("range_miles"),
            "month",
            "intensity",
        )
        for scenario in scenarios
    )
    kwh = col("within_kwh")
    if assumptions.charge_first_miles:
        kwh += when(col("hybrid"), col("first_miles_kwh")).otherwise(0)
    gallons = when(col("hybrid"), col("excess_gallons")).otherwise(
        col("beyond_gallons")
    )
    electric_mt = scale_to_national_month(energy.charging_co2_mt(kwh, col("intensity")))
    fuel_mt = scale_to_national_month(energy.gasoline_co2_mt(gallons, assumptions))
    saving_mt = col("baseline_mt") - electric_mt - fuel_mt
    return totals.join(broadcast(options), ["range_miles", "month"]).select(
        "scenario",
        "range_miles",
        "month",
        "baseline_mt",
        electric_mt.alias("electric_mt"),
        fuel_mt.alias("fuel_mt"),
        saving_mt.alias("saving_mt"),
        energy.percent(saving_mt, col("baseline_mt")).alias("saving_pct"),
    )


def rank_options(
    monthly_savings: DataFrame, scenarios: Sequence[Scenario] = STUDY_SCENARIOS
) -> DataFrame:
    """Rank the scenario-range pairs from ``compute_savings`` by total saving over the months where all have a value."""
    option_count = sum(len(set(scenario.ranges)) for scenario in scenarios)
    totals = (
        monthly_savings.withColumn(
            "options", count("saving_mt").over(Window.partitionBy("month"))
        )
        .filter(col("options") == option_count)
        .groupBy("scenario", "range_miles")
        .agg(
            count("*").cast("int").alias("months"),
            F.sum("baseline_mt").alias("baseline_mt"),
            F.sum("saving_mt").alias("saving_mt"),
        )
    )
    # The unpartitioned window has only one row per option. Rounding makes ties independent of summation order.
    rank_window = Window.orderBy(F.round("saving_mt", 6).desc())
    return totals.select(
        "*",
        energy.percent(col("saving_mt"), col("baseline_mt")).alias("saving_pct"),
        rank().over(rank_window).alias("saving_rank"),
    )
