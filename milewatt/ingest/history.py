"""Trip version history (SCD Type 2), so that results can be reproduced as of any point in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from milewatt.ingest.corrections import CORRECTED_COLUMNS, TRIP_KEY, is_delete
from milewatt.operators.joins import sparse_join
from milewatt.operators.ordered import OrderedGroups
from milewatt.workspace import materialize

TRIP_HISTORY = "trip_history"


def _changes(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the stored states and edits, dropping no-ops. ``state`` is null when the trip does not exist."""
    events = materialize(edits.unionByName(stored, allowMissingColumns=True))
    with_previous = OrderedGroups(events, TRIP_KEY, ["valid_from"]).with_neighbours(
        ["state"], {"before": -1}
    )
    return materialize(
        with_previous.filter(~col("state").eqNullSafe(col("before.state"))).drop(
            "before"
        )
    )


def trip_history(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per validity interval in which a trip existed with unchanged ``CORRECTED_COLUMNS``.

    ``version`` starts at 1 for each trip. ``valid_from`` and ``update_id`` come from the edit that created the version,
    and are null for the initial stored state. ``valid_to`` is exclusive, and null for the current version. For edits
    with the same timestamp, the highest ``update_id`` is used. Unedited trips are not shuffled, and trips with very
    many edits are split up to handle skew.
    """
    state = struct(*CORRECTED_COLUMNS)
    latest_edit = F.max(
        struct("update_id", when(~is_delete(), state).alias("state"))
    ).alias("last")
    edits = materialize(
        updates.groupBy(*TRIP_KEY, col("edited_at").alias("valid_from"))
        .agg(latest_edit)
        .select(*TRIP_KEY, "valid_from", "last.*")
    )
    stored = trips.select(*TRIP_KEY, state.alias("state"))
    edited_keys = materialize(edits.select(*TRIP_KEY).distinct())
    changes = OrderedGroups(
        _changes(sparse_join(stored, edited_keys, TRIP_KEY, "left_semi"), edits),
        TRIP_KEY,
        ["valid_from"],
    )
    intervals = changes.with_neighbours(["valid_from"], {"next": 1}).filter(
        isnotnull("state")
    )
    versions = OrderedGroups(
        materialize(intervals), TRIP_KEY, ["valid_from"]
    ).with_position("earlier")
    return versions.unionByName(
        sparse_join(stored, edited_keys, TRIP_KEY, "left_anti"),
        allowMissingColumns=True,
    ).select(
        *TRIP_KEY,
        coalesce(col("earlier") + 1, lit(1)).alias("version"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "update_id",
        "state.*",
    )


def trips_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of trip keys and ``CORRECTED_COLUMNS`` at ``as_of``, including edits at that exact time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired).select(
        *TRIP_KEY, *CORRECTED_COLUMNS
    )
