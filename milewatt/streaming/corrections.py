"""Stream trip corrections. There is no watermark, so updates and duplicates are handled however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    make_dt_interval,
    struct,
    to_date,
)

from milewatt.ingest.corrections import (
    CORRECTED_COLUMNS,
    EDIT_ORDER,
    TRIP_KEY,
    is_delete,
    newest_updates,
)
from milewatt.sources.store import Store
from milewatt.streaming.job import StreamJob, add_to_totals
from milewatt.workspace import materialize

TRIP_STATES = "trip_states"
DAILY_INTAKE = "daily_intake"
LATE_UPDATES = "late_updates"


def trip_upsert(updates: DataFrame) -> StreamJob:
    """Upsert each trip's latest update into ``TRIP_STATES``; read the result with ``read_current_trips``.

    Batches are appended and compacted incrementally to avoid a full table rewrite per batch. Deletes are kept as
    tombstones, so that an older, late-arriving update cannot restore a deleted trip.
    """

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        store.accumulate(TRIP_STATES, batch_df, newest_updates)

    return StreamJob(
        updates.select(*TRIP_KEY, *EDIT_ORDER, "op", *CORRECTED_COLUMNS), apply_batch
    )


def read_current_trips(store: Store) -> DataFrame:
    """Return the latest state of each corrected trip, excluding deleted trips."""
    states = store.read(TRIP_STATES)
    if len(store.parts(TRIP_STATES)) > 1:
        states = newest_updates(states)
    return states.filter(~is_delete()).select(
        *TRIP_KEY, "update_id", "edited_at", *CORRECTED_COLUMNS
    )


def update_intake(updates: DataFrame, late_after_hours: int = 168) -> StreamJob:
    """Count deduplicated updates by edit date and op in ``DAILY_INTAKE``, and append late ones to ``LATE_UPDATES``.

    The only state is a running count per update ID. Each batch contains those counts and its input rows, and an update
    is new if all its occurrences so far are in the batch. Both counts are aggregates, so a hot key shuffles only one
    row per task.
    """
    is_late = col("received_at") > col("edited_at") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    running_counts = updates.groupBy("update_id").agg(count("*").alias("sightings"))
    events = updates.select("update_id", struct("*").alias("arrival"))

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        is_new = count("arrival") == F.max("sightings")
        deduped = batch_df.groupBy("update_id").agg(
            is_new.alias("is_new"), first("arrival", True).alias("arrival")
        )
        new_updates = materialize(deduped.filter("is_new").select("arrival.*"))
        counts = new_updates.select(
            to_date("edited_at").alias("edit_day"),
            "op",
            (~is_late).cast("int").alias("on_time"),
            is_late.cast("int").alias("late"),
        )
        add_to_totals(store, DAILY_INTAKE, counts, ["edit_day", "op"])
        store.accumulate(LATE_UPDATES, new_updates.filter(is_late))

    return StreamJob(
        running_counts.unionByName(events, allowMissingColumns=True),
        apply_batch,
        output_mode="update",
    )
