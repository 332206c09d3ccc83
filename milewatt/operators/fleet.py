"""Composition and usage of the sampled vehicle fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    when,
)

from milewatt.functions import codes, energy
from milewatt.operators.ordered import OrderedGroups
from milewatt.operators.vehicle_days import (
    VEHICLE_KEY,
    filter_known_distance,
    filter_known_mpg,
    vehicle_days,
)
from milewatt.workspace import materialize

_MODEL_KEY = ["makecode", "modlcode"]


def fleet_profile(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Summarize counts, fuel economy, daily miles and daily fuel cost by vehicle type and model year (0 if unknown)."""
    vehicle_type = codes.or_unknown(col("vehtype")).alias("vehicle_type")
    model_year = greatest(floor("vehyear").cast("int"), lit(0)).alias("model_year")
    return (
        vehicle_days(filter_known_distance(trips), vehicles, keep_idle=True)
        .groupBy(vehicle_type, model_year)
        .agg(
            count("*").alias("vehicles"),
            count_if(col("hybrid") == codes.YES).alias("hybrids"),
            count_if(col("mpd").isNull()).alias("idle_vehicles"),
            avg(codes.positive_or_null(col("epatmpg")).cast("double")).alias("avg_mpg"),
            avg(col("mpd").cast("double")).alias("avg_mpd"),
            avg(
                codes.positive_or_null(col("gallons"))
                * codes.positive_or_null(col("gscost"))
            ).alias("avg_fuel_cost"),
        )
    )


def frequent_models(
    trips: DataFrame, vehicles: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the makes and models that account for at least ``min_share`` of trips in vehicles of a known model.

    Looking up models already requires counting trips per vehicle. After that, exact counts cost no more than an
    approximate sketch, so ``estimated_trips`` is exact.
    """
    known_vehicles = vehicles.filter(
        codes.is_all_digits(col("makecode")) & codes.is_all_digits(col("modlcode"))
    )
    trip_counts = trips.groupBy(*VEHICLE_KEY).count()
    models = materialize(
        trip_counts.join(known_vehicles, VEHICLE_KEY)
        .groupBy(*_MODEL_KEY)
        .agg(F.sum("count").alias("estimated_trips"))
    )
    return models.filter(
        col("estimated_trips")
        >= min_share * models.agg(F.sum("estimated_trips")).scalar()
    )


def vehicle_reassignment(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compare each multi-vehicle household's gasoline use with the minimum from reassigning its vehicle-days.

    By the rearrangement inequality, the optimal assignment gives the k-th longest daily distance to the k-th most
    efficient vehicle. Distances and vehicles are ranked separately and paired by rank to avoid enumerating assignments.
    """
    days = vehicle_days(
        filter_known_distance(trips), filter_known_mpg(vehicles), keep_idle=True
    )
    fleet = materialize(
        days.select(
            *VEHICLE_KEY, codes.or_zero(col("mpd")).alias("mpd"), "epatmpg", "gallons"
        )
    )
    metrics = fleet.unpivot(
        [*VEHICLE_KEY, "gallons"], ["mpd", "epatmpg"], "figure", "value"
    )
    ranked = OrderedGroups(
        metrics, ["houseid", "figure"], ["value", "vehid"]
    ).with_position("rank")
    is_mpd = col("figure") == "mpd"
    pairs = ranked.groupBy("houseid", "rank").agg(
        F.max(when(is_mpd, col("gallons"))).alias("actual"),
        energy.fuel_gallons(
            F.max(when(is_mpd, col("value"))), F.max(when(~is_mpd, col("value")))
        ).alias("best"),
    )
    households = pairs.groupBy("houseid").agg(
        count("*").alias("vehicles"),
        F.sum("actual").alias("actual_gallons"),
        # With tied vehicles the sums differ only by rounding error, so cap the optimum at the actual usage.
        least(F.sum("best"), F.sum("actual")).alias("best_gallons"),
    )
    return households.filter((col("vehicles") >= 2) & (col("actual_gallons") > 0))
