"""Incrementally update stored monthly fuel totals from the corrections feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions.codes import or_zero
from milewatt.ingest.corrections import (
    CORRECTED_COLUMNS,
    EDIT_ORDER,
    TRIP_KEY,
    is_delete,
    newest_updates,
)
from milewatt.operators.emissions import filter_study_months
from milewatt.operators.joins import labelled_union, sparse_join, union_all
from milewatt.operators.vehicle_days import (
    VEHICLE_DAY_KEY,
    filter_known_distance,
    filter_known_mpg,
)
from milewatt.sources.store import Store
from milewatt.workspace import materialize, scratch_scope

ORIGINAL_TOTALS = "original_fuel"
CURRENT_TOTALS = "current_fuel"
APPLIED_UPDATES = "applied_updates"

# Store totals as decimals so that retracting a large trip leaves no floating-point error.
_GALLONS_TYPE = "decimal(38,14)"


def _with_sign(trips: DataFrame, sign: int) -> DataFrame:
    return trips.select("houseid", *CORRECTED_COLUMNS, lit(sign).alias("sign"))


def _sum_by_month(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("month").agg(
        F.sum("trips").alias("trips"), F.sum("gallons").alias("gallons")
    )


def _compute_monthly_deltas(
    signed_trips: DataFrame, vehicles: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Compute monthly ``trips`` and ``gallons`` deltas from added (``sign`` 1) and retracted (-1) trips."""
    signed_miles = when(col("sign") > 0, col("trpmiles")).otherwise(-col("trpmiles"))
    vehicle_days = (
        filter_known_distance(signed_trips)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.sum("sign").alias("trips"), F.sum(signed_miles).alias("mpd"))
    )
    days_with_mpg = filter_study_months(
        vehicle_days.join(filter_known_mpg(vehicles), VEHICLE_DAY_KEY), assumptions
    )
    return _sum_by_month(
        days_with_mpg.withColumn(
            "gallons", try_divide("mpd", "epatmpg").cast(_GALLONS_TYPE)
        )
    )


def refresh_fuel_totals(
    trips: DataFrame,
    updates: DataFrame,
    vehicles: DataFrame,
    target: str,
    assumptions: Assumptions = STUDY,
) -> Store:
    """Incrementally refresh the totals at ``target`` from a full or partial corrections feed.

    The first run aggregates the uncorrected ``trips``. After that, each correction retracts the trip's previous values
    from the totals and adds the new ones. Applied updates are published together with the totals, and only newer
    updates take effect, so the refresh is idempotent. Pass the same trips and vehicles on every run.
    """
    store = Store(trips.sparkSession, target)
    if CURRENT_TOTALS not in store:
        store.write(
            ORIGINAL_TOTALS,
            _compute_monthly_deltas(_with_sign(trips, 1), vehicles, assumptions),
        )
        store.write(CURRENT_TOTALS, store.read(ORIGINAL_TOTALS))
        store.declare(APPLIED_UPDATES, newest_updates(updates).schema)
        store.publish()
    with scratch_scope(store.spark):
        latest_updates = newest_updates(updates)
        applied = newest_updates(
            store.read(APPLIED_UPDATES).join(latest_updates, TRIP_KEY, "left_semi")
        )
        previous = applied.select(
            *TRIP_KEY, struct(*EDIT_ORDER).alias("order"), struct("*").alias("earlier")
        )
        is_newer = col("order").isNull() | (struct(*EDIT_ORDER) > col("order"))
        pending_updates = materialize(
            latest_updates.join(previous, TRIP_KEY, "left")
            .filter(is_newer)
            .drop("order")
        )
        first_corrections = pending_updates.filter(col("earlier").isNull()).select(
            *TRIP_KEY
        )
        signed_trips = [
            _with_sign(
                sparse_join(trips, first_corrections, TRIP_KEY, "left_semi"), -1
            ),
            _with_sign(pending_updates.select("earlier.*").filter(~is_delete()), -1),
            _with_sign(pending_updates.filter(~is_delete()), 1),
        ]
        deltas = _compute_monthly_deltas(union_all(signed_trips), vehicles, assumptions)
        store.write(
            CURRENT_TOTALS,
            _sum_by_month(store.read(CURRENT_TOTALS).unionByName(deltas)).filter(
                col("trips") > 0
            ),
        )
        store.accumulate(APPLIED_UPDATES, pending_updates.drop("earlier"))
    store.publish()
    return store


def refresh_report(store: Store) -> DataFrame:
    """Return monthly trip counts and gallons before and after all applied corrections."""
    totals_by_state = {
        "before": store.read(ORIGINAL_TOTALS),
        "after": store.read(CURRENT_TOTALS),
    }
    aggregations = [
        or_zero(F.sum(when(col("state") == state, col(name))))
        .cast(data_type)
        .alias(f"{name}_{state}")
        for state in totals_by_state
        for name, data_type in (("trips", "bigint"), ("gallons", "double"))
    ]
    return labelled_union(totals_by_state, "state").groupBy("month").agg(*aggregations)
