"""Incrementally update travel and emission metrics from trips that may arrive out of order or arbitrarily late.

Running totals are streaming aggregates, so each task pre-aggregates its trips, and a hot household key costs one row
per task and one row of state. Small batches are broadcast, so the vehicles table is scanned but not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from milewatt.assumptions import BATTERY_RANGES, DISTANCE_THRESHOLDS, STUDY, Assumptions
from milewatt.functions.codes import or_zero, positive_or_null
from milewatt.operators import emissions
from milewatt.operators.joins import broadcast_if_small, labelled_union
from milewatt.operators.sweeps import bucket_miles, explode_thresholds
from milewatt.operators.travel import PERSON_KEY, distance_distribution
from milewatt.operators.vehicle_days import (
    VEHICLE_KEY,
    VEHICLE_DAY_KEY,
    filter_known_distance,
    filter_known_mpg,
    vehicle_daily_miles,
    with_vehicles,
)
from milewatt.sources.store import Store
from milewatt.streaming.job import StreamJob, add_to_totals
from milewatt.workspace import materialize

DISTANCE_CDF = "distance_cdf"
CO2_BASELINE = "co2_baseline"
OVER_RANGE_FLAGS = "over_range_flags"


def distance_cdf(
    trips: DataFrame, thresholds: Sequence[int] = DISTANCE_THRESHOLDS
) -> StreamJob:
    """Incrementally update ``DISTANCE_CDF``. A batch's cost scales with the persons in it, not the full history.

    Each batch contains its input trips and the updated running totals of the affected persons. The difference gives
    each person's previous total, which is used to move them from their old bucket to the new one in a stored histogram.
    """
    new_trips = trips.select(
        *PERSON_KEY,
        lit(1).alias("trips"),
        or_zero(positive_or_null(col("trpmiles"))).alias("miles")
    )
    totals = new_trips.groupBy(*PERSON_KEY).agg(
        F.sum("trips").alias("trips"), F.sum("miles").alias("miles")
    )

    def current_total(measure: str) -> Column:
        return F.sum(when(col("row") == "total", col(measure)))

    def previous_total(measure: str) -> Column:
        return current_total(measure) - F.sum(
            when(col("row") == "arrival", col(measure))
        )

    def bucket_delta(miles: Column, count_delta: Column) -> Column:
        return struct(
            bucket_miles(positive_or_null(miles), thresholds).alias("band"),
            count_delta.alias("persons"),
        )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        decrement = bucket_delta(
            previous_total("miles"), -(previous_total("trips") > 0).cast("int")
        )
        increment = bucket_delta(current_total("miles"), lit(1))
        deltas = (
            batch_df.groupBy(*PERSON_KEY)
            .agg(array(decrement, increment).alias("moves"))
            .select(inline("moves"))
        )
        histogram = add_to_totals(store, "distance_bands", deltas, ["band"])
        store.write(
            DISTANCE_CDF,
            distance_distribution(histogram, col("band"), col("persons"), thresholds),
        )

    return StreamJob(
        labelled_union({"total": totals, "arrival": new_trips}, "row"),
        apply_batch,
        output_mode="update",
    )


def co2_baseline(
    trips: DataFrame,
    vehicles: DataFrame,
    households: DataFrame,
    assumptions: Assumptions = STUDY,
) -> StreamJob:
    """Incrementally update ``CO2_BASELINE``. Fuel is additive, so the stored monthly totals are the only state."""
    factors = materialize(emissions.expansion_factors(households, assumptions))

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        vehicle_days = with_vehicles(
            broadcast_if_small(materialize(vehicle_daily_miles(batch_df))),
            filter_known_mpg(vehicles),
        )
        fuel_totals = add_to_totals(
            store,
            "monthly_fuel",
            emissions.monthly_fuel(vehicle_days, assumptions),
            ["month"],
        )
        baseline = emissions.with_baseline(fuel_totals, factors, assumptions)
        store.write(
            CO2_BASELINE, baseline.select("month", "trips", "gallons", "baseline_mt")
        )

    return StreamJob(
        filter_known_distance(trips).select(*VEHICLE_DAY_KEY, "trpmiles"), apply_batch
    )


def over_range_vehicles(
    trips: DataFrame, vehicles: DataFrame, ranges: Sequence[int] = BATTERY_RANGES
) -> StreamJob:
    """Append a row to ``OVER_RANGE_FLAGS`` in the batch in which a vehicle's miles first exceed each range.

    Totals of positive miles increase monotonically, so deduplication emits exactly one event per threshold crossing.
    """
    flags = (
        filter_known_distance(trips)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.sum("trpmiles").alias("miles_at_flag"))
        .withColumn("range_miles", explode_thresholds(ranges))
        .filter(col("miles_at_flag") > col("range_miles"))
        .dropDuplicates([*VEHICLE_DAY_KEY, "range_miles"])
    )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        matched_df = vehicles.join(
            broadcast_if_small(materialize(batch_df)), VEHICLE_DAY_KEY
        )
        store.accumulate(
            OVER_RANGE_FLAGS,
            matched_df.select(*VEHICLE_KEY, "range_miles", "tdaydate", "miles_at_flag"),
        )

    return StreamJob(flags, apply_batch, output_mode="update")
