"""Apply the trip corrections feed, which can contain late, duplicate and out-of-order updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from milewatt.operators.joins import sparse_join
from milewatt.sources.schemas import TRIPS
from milewatt.sources.store import Store
from milewatt.workspace import materialize, scratch_scope, repartition_if_needed

TRIP_KEY = list(TRIPS.key)
CORRECTED_COLUMNS = ["vehid", "tdaydate", "trpmiles"]
EDIT_ORDER = ["edited_at", "update_id"]
TRIP_CHANGES = "trip_changes"


def is_delete() -> Column:
    """Check whether an update is a delete. Other operations overwrite ``CORRECTED_COLUMNS``, even with nulls."""
    return col("op") == "delete"


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per trip by ``EDIT_ORDER``. This reduction is idempotent and associative."""
    latest_update = F.max(struct(*EDIT_ORDER, "op", *CORRECTED_COLUMNS))
    return (
        updates.groupBy(*TRIP_KEY)
        .agg(latest_update.alias("newest"))
        .select(*TRIP_KEY, "newest.*")
    )


def _classify_changes(trips: DataFrame, latest: DataFrame) -> DataFrame:
    """Label the latest updates with an ``outcome`` of 'updated', 'added' or 'deleted', dropping no-op deletes."""
    existing = sparse_join(
        trips.select(*TRIP_KEY, lit(True).alias("is_stored")),
        latest.select(*TRIP_KEY),
        TRIP_KEY,
        "left_semi",
    )
    outcome = when(
        col("is_stored"), when(is_delete(), "deleted").otherwise("updated")
    ).otherwise("added")
    changes = latest.join(existing.hint("merge"), TRIP_KEY, "left").filter(
        col("is_stored") | ~is_delete()
    )
    return changes.select(
        *TRIP_KEY, *CORRECTED_COLUMNS, outcome.alias("outcome"), "update_id"
    )


def _select_edits(changes: DataFrame) -> DataFrame:
    """Select the changes to existing trips, with the new values in an ``edit`` struct."""
    edit = struct(*CORRECTED_COLUMNS).alias("edit")
    return changes.filter(col("outcome") != "added").select(*TRIP_KEY, "outcome", edit)


def _apply_edits(trips: DataFrame, edits: DataFrame) -> DataFrame:
    values = coalesce("edit", struct(*CORRECTED_COLUMNS))
    return (
        sparse_join(trips, edits, TRIP_KEY, "left")
        .filter(~col("outcome").eqNullSafe("deleted"))
        .withColumns({name: values[name] for name in CORRECTED_COLUMNS})
        .drop("outcome", "edit")
    )


def _append_late_trips(trips: DataFrame, changes: DataFrame) -> DataFrame:
    late_trips = changes.filter(col("outcome") == "added").select(
        *TRIP_KEY, *CORRECTED_COLUMNS
    )
    return trips.unionByName(late_trips, allowMissingColumns=True)


def _apply_changes(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the corrected trips, using a left join and a union because a full outer join would shuffle all trips."""
    return _append_late_trips(_apply_edits(trips, _select_edits(changes)), changes)


def _write_changes(store: Store, trips: DataFrame, updates: DataFrame) -> DataFrame:
    store.write(
        TRIP_CHANGES, _classify_changes(trips, materialize(newest_updates(updates)))
    )
    return store.read(TRIP_CHANGES)


def write_corrected_trips(store: Store, trips: DataFrame, updates: DataFrame) -> None:
    """Write the corrected trips and ``TRIP_CHANGES`` without publishing them. See ``merge_trip_updates``."""
    with scratch_scope(store.spark):
        store.write(
            TRIPS.name,
            _apply_changes(
                repartition_if_needed(trips), _write_changes(store, trips, updates)
            ),
        )


def write_upserted_and_corrected_trips(
    store: Store,
    trips: DataFrame,
    replaced: DataFrame,
    delivered: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Delete the ``replaced`` keys, insert the ``delivered`` rows, then proceed as in ``write_corrected_trips``.

    Rewriting all columns of the stored trips dominates the cost of both merges, so they share a single rewrite.
    Returns the key and ``CORRECTED_COLUMNS`` of the trips after the upsert but before corrections, materialized.
    """
    delivered = materialize(delivered)
    columns = [*TRIP_KEY, *CORRECTED_COLUMNS]
    retained_trips = sparse_join(
        trips.select(*columns), replaced, TRIP_KEY, "left_anti"
    )
    upserted = materialize(retained_trips.unionByName(delivered.select(*columns)))
    with scratch_scope(store.spark):
        changes = _write_changes(store, upserted, updates)
        edits = _select_edits(changes)
        # Corrections to a replaced trip apply to the delivered row. The stored row is always deleted.
        deletes = replaced.withColumn("outcome", lit("deleted"))
        stored_edits = sparse_join(edits, replaced, TRIP_KEY, "left_anti").unionByName(
            deletes, allowMissingColumns=True
        )
        edited = _apply_edits(
            repartition_if_needed(trips), materialize(stored_edits)
        ).unionByName(_apply_edits(delivered, edits))
        store.write(TRIPS.name, _append_late_trips(edited, changes))
    return upserted


def merge_trip_updates(trips: DataFrame, updates: DataFrame, target: str) -> Store:
    """Merge the updates into ``trips`` and publish the result together with the ``TRIP_CHANGES`` change log.

    The feed is first deduplicated to one update per trip, so the join key is unique on both sides of every join.
    """
    store = Store(trips.sparkSession, target)
    write_corrected_trips(store, trips, updates)
    store.publish()
    return store


def merge_report(store: Store) -> DataFrame:
    """Return each merged trip's corrected columns, ``outcome`` and applied ``update_id`` (null for 'kept' trips)."""
    outcomes = store.read(TRIP_CHANGES).select(*TRIP_KEY, "outcome", "update_id")
    trips = store.read(TRIPS.name).select(*TRIP_KEY, *CORRECTED_COLUMNS)
    return sparse_join(trips, outcomes, TRIP_KEY, "left").fillna({"outcome": "kept"})
