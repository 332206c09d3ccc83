"""Battery range requirements and CO2 savings from electrifying the sampled vehicles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
)

from milewatt.assumptions import BATTERY_RANGES, STUDY, Assumptions
from milewatt.functions import codes, energy
from milewatt.operators.emissions import filter_study_months
from milewatt.operators.ordered import OrderedGroups
from milewatt.operators.series import charging_intensity, yearly_intensity
from milewatt.operators.sweeps import sum_by_threshold
from milewatt.operators.vehicle_days import (
    fuelled_days,
    filter_known_distance,
    vehicle_days,
)
from milewatt.workspace import materialize

COVERAGE_PERCENTS = (50, 90, 95, 99)


def _saving_kg(
    replaced_gallons: Column, intensity: Column, assumptions: Assumptions
) -> Column:
    """Return the net CO2 saving in kg: avoided gasoline emissions minus charging emissions."""
    charging_mt = energy.charging_co2_mt(
        energy.electric_kwh(replaced_gallons, assumptions), intensity
    )
    return (
        energy.gasoline_co2_kg(replaced_gallons, assumptions)
        - charging_mt * energy.KG_PER_MT
    )


def range_sweep(
    trips: DataFrame, vehicles: DataFrame, ranges: Sequence[int] = range(1, 401)
) -> DataFrame:
    """For each range, compute the share of days, miles and gasoline covered by hybrid or all-electric vehicles."""
    measures = {
        "vehicles": lit(1),
        "miles": col("mpd").cast("double"),
        "gallons": col("gallons"),
        "gallons_per_mile": energy.fuel_gallons(lit(1), col("epatmpg")),
    }
    totals = sum_by_threshold(
        fuelled_days(trips, vehicles), col("mpd"), ranges, measures, inclusive=True
    )
    range_miles, within, beyond, overall = (
        col(name) for name in ("threshold", "within", "beyond", "overall")
    )
    hybrid_miles = within["miles"] + range_miles * beyond["vehicles"]
    hybrid_gallons = within["gallons"] + range_miles * beyond["gallons_per_mile"]
    return totals.select(
        range_miles.alias("range_miles"),
        within["vehicles"].alias("vehicles_within"),
        energy.ratio(within["vehicles"], overall["vehicles"]).alias("day_share"),
        energy.ratio(hybrid_miles, overall["miles"]).alias("plugin_miles_share"),
        energy.ratio(hybrid_gallons, overall["gallons"]).alias("plugin_fuel_share"),
        energy.ratio(within["gallons"], overall["gallons"]).alias("battery_fuel_share"),
    )


def range_needed_by_state(
    trips: DataFrame,
    vehicles: DataFrame,
    percentiles: Sequence[int] = COVERAGE_PERCENTS,
) -> DataFrame:
    """Return the exact minimum range that covers each percentile of vehicle-days, per state and for 'ALL'.

    Vehicles are counted per distinct distance and the cumulative counts are computed per slice. Unlike Spark's
    built-in exact percentile, this does not require a whole state or the nation to fit in a single task.
    """
    state = codes.or_unknown(col("hhstate"))
    histogram = materialize(
        vehicle_days(filter_known_distance(trips), vehicles)
        .select(explode(array(state, lit(codes.ALL))).alias("state"), "mpd")
        .groupBy("state", "mpd")
        .count()
    )
    cumulative = OrderedGroups(histogram, ["state"], ["mpd"]).with_totals(
        col("count"), "shorter", "vehicles"
    )

    def is_percentile_row(percentile: Column) -> Column:
        target = percentile * col("vehicles")
        return (100 * col("shorter") < target) & (
            target <= 100 * (col("shorter") + col("count"))
        )

    return cumulative.select(
        "state",
        explode(F.filter(lit(list(percentiles)), is_percentile_row)).alias(
            "coverage_pct"
        ),
        "vehicles",
        col("mpd").alias("range_miles"),
    )


def grid_year_savings(
    trips: DataFrame,
    vehicles: DataFrame,
    electric_co2: DataFrame,
    generation: DataFrame,
    ranges: Sequence[int] = BATTERY_RANGES,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Compute daily CO2 savings from all-electric vehicles by state and range, using each year's grid intensity."""
    days = fuelled_days(trips, vehicles).withColumn(
        "state", codes.or_unknown(col("hhstate"))
    )
    totals = sum_by_threshold(
        days,
        col("mpd"),
        ranges,
        {"gallons": col("gallons")},
        keys=["state"],
        inclusive=True,
    )
    # One element per available year, exploded only after vehicles are aggregated to one row per state and range.
    years = yearly_intensity(electric_co2, generation).agg(
        collect_list(struct("grid_year", "intensity"))
    )
    saving_kg = _saving_kg(col("within.gallons"), col("intensity"), assumptions)
    return (
        totals.withColumn("years", years.scalar())
        .select("*", inline("years"))
        .select(
            "state",
            "grid_year",
            col("threshold").alias("range_miles"),
            saving_kg.alias("saving_kg"),
            energy.percent(
                saving_kg, energy.gasoline_co2_kg(col("overall.gallons"), assumptions)
            ).alias("saving_pct"),
        )
    )


def best_vehicle_to_electrify(
    trips: DataFrame,
    vehicles: DataFrame,
    electric_co2: DataFrame,
    generation: DataFrame,
    range_miles: int = BATTERY_RANGES[0],
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Return each household's in-range vehicle with the highest gasoline use, breaking ties by lowest ``vehid``."""
    candidates = filter_study_months(fuelled_days(trips, vehicles), assumptions).filter(
        col("mpd") <= range_miles
    )
    sort_key = struct(-F.round("gallons", 9), "vehid", "month", "mpd", "gallons")
    best = (
        candidates.groupBy("houseid")
        .agg(F.min(sort_key).alias("best"))
        .select("houseid", "best.*")
    )
    intensity = charging_intensity(electric_co2, generation, assumptions=assumptions)
    return best.join(broadcast(intensity), "month", "left").select(
        "houseid",
        "vehid",
        "month",
        "mpd",
        "gallons",
        energy.electric_kwh(col("gallons"), assumptions).alias("kwh"),
        _saving_kg(col("gallons"), col("intensity"), assumptions).alias("saving_kg"),
    )
