"""Daily travel distance, mode share and fuel economy statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from milewatt.assumptions import DISTANCE_THRESHOLDS, STUDY, Assumptions
from milewatt.functions import codes, energy
from milewatt.functions.text import number_or_null
from milewatt.operators.sweeps import bucket_miles, sum_by_threshold
from milewatt.operators.vehicle_days import (
    VEHICLE_KEY,
    filter_known_distance,
    filter_known_mpg,
)

PERSON_KEY = ["houseid", "personid"]


def person_daily_miles(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and known miles per traveller. Miles are null, not 0, if no distance is known."""
    miles = codes.positive_or_null(col("trpmiles"))
    return trips.groupBy(*PERSON_KEY).agg(
        count("*").alias("trips"),
        count(miles).alias("measured_trips"),
        F.sum(miles).alias("miles"),
        F.max(miles).alias("longest_miles"),
    )


def distance_distribution(
    df: DataFrame, miles: Column, person_count: Column, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the count and fraction of people with ``miles`` below each threshold, weighted by ``person_count``."""
    counts = sum_by_threshold(df, miles, thresholds, {"persons": person_count})
    return counts.select(
        col("threshold").alias("threshold_miles"),
        col("within.persons").alias("persons"),
        col("overall.persons").alias("total_persons"),
        energy.ratio(col("within.persons"), col("overall.persons")).alias("fraction"),
    )


def daily_distance_cdf(
    trips: DataFrame, thresholds: Sequence[int] = DISTANCE_THRESHOLDS
) -> DataFrame:
    """Compute the fraction of travellers whose daily distance is below each threshold.

    Travellers with no known distance count in the denominator only.
    """
    return distance_distribution(
        person_daily_miles(trips), col("miles"), lit(1), thresholds
    )


def weighted_distance_cdf(
    persons: DataFrame,
    trips: DataFrame,
    thresholds: Sequence[int] = DISTANCE_THRESHOLDS,
) -> DataFrame:
    """Compute the weighted shares of urban and rural residents whose daily distance is below each threshold.

    People with no trips count as 0 miles; travellers with no known distance are excluded.
    """
    person_miles = (
        persons.filter(
            (col("wtperfin") > 0) & col("urbrur").isin(codes.URBAN, codes.RURAL)
        )
        .join(person_daily_miles(trips), PERSON_KEY, "left")
        .filter(col("trips").isNull() | col("miles").isNotNull())
    )
    measures = {"persons": lit(1), "weight": col("wtperfin").cast("double")}
    return sum_by_threshold(
        person_miles, codes.or_zero(col("miles")), thresholds, measures, keys=["urbrur"]
    ).select(
        "urbrur",
        col("threshold").alias("threshold_miles"),
        col("within.persons").alias("persons"),
        col("overall.persons").alias("total_persons"),
        energy.ratio(col("within.weight"), col("overall.weight")).alias(
            "weighted_fraction"
        ),
    )


def filter_shorter_than(trips: DataFrame, miles: int) -> DataFrame:
    """Keep the trips whose distance is known and below ``miles``."""
    return filter_known_distance(trips).filter(col("trpmiles") < miles)


def filter_household_vehicles(df: DataFrame) -> DataFrame:
    """Keep the trips or vehicles whose ``vehid`` is a positive number."""
    return df.filter(codes.is_household_vehicle(col("vehid")))


def _aggregate_by_vehicle_and_band(
    trips: DataFrame, vehicles: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Aggregate ``trips`` and ``miles`` per household vehicle and distance band, then join the vehicle's ``mpg``."""
    vehicle_mpg = filter_household_vehicles(vehicles).select(
        *VEHICLE_KEY, col("epatmpg").cast("double").alias("mpg")
    )
    return (
        trips.groupBy(
            *VEHICLE_KEY, bucket_miles(col("trpmiles"), thresholds).alias("band_start")
        )
        .agg(count("*").alias("trips"), F.sum("trpmiles").alias("miles"))
        .join(vehicle_mpg.filter(col("mpg").isNotNull()), VEHICLE_KEY)
    )


def mpg_by_trip_length(
    trips: DataFrame,
    vehicles: DataFrame,
    thresholds: Sequence[int] = DISTANCE_THRESHOLDS,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Compute the trip-weighted mean fuel economy of household-vehicle trips shorter than each threshold."""
    if assumptions.drop_missing_codes:
        vehicles = filter_known_mpg(vehicles)
    bands = _aggregate_by_vehicle_and_band(
        filter_shorter_than(trips, max(thresholds)), vehicles, thresholds
    )
    measures = {"trips": col("trips"), "mpg": col("trips") * col("mpg")}
    return sum_by_threshold(bands, col("band_start"), thresholds, measures).select(
        col("threshold").alias("threshold_miles"),
        energy.ratio(col("within.mpg"), col("within.trips")).alias("avg_mpg"),
    )


def mpg_by_distance_band(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate known fuel economy per five-mile band, as a trip-weighted mean and as total miles / total gallons."""
    bands = _aggregate_by_vehicle_and_band(
        filter_known_distance(trips), filter_known_mpg(vehicles), DISTANCE_THRESHOLDS
    )
    return bands.groupBy("band_start").agg(
        F.sum("trips").alias("trips"),
        F.sum("miles").cast("decimal(24,5)").alias("miles"),
        energy.ratio(F.sum(col("trips") * col("mpg")), F.sum("trips")).alias("avg_mpg"),
        energy.ratio(
            F.sum("miles"), F.sum(energy.fuel_gallons(col("miles"), col("mpg")))
        ).alias("fleet_mpg"),
    )


def mode_share_by_distance(trips: DataFrame) -> DataFrame:
    """Compute each transport mode's weighted share of the trips in each five-mile band."""
    mode_totals = (
        filter_known_distance(trips)
        .withColumn("weight", number_or_null(col("wttrdfin")))
        .groupBy(
            bucket_miles(col("trpmiles"), DISTANCE_THRESHOLDS).alias("band_start"),
            codes.answer_or_unknown(col("trptrans")).alias("mode"),
        )
        # Conditional aggregation parses each weight string once; a filter would parse it a second time.
        .agg(
            count_if(col("weight") > 0).alias("trips"),
            F.sum(when(col("weight") > 0, col("trpmiles"))).alias("miles"),
            F.sum(codes.positive_or_null(col("weight"))).alias("weight"),
        )
        .filter(col("trips") > 0)
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy("band_start"))
    return mode_totals.select(
        "band_start", "mode", "trips", "miles", share.alias("weighted_share")
    )
