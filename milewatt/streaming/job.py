"""Write a stream to stored tables, applying each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milewatt.sources.store import Store
from milewatt.workspace import default_settings, empty_table, scratch_scope

# These streams have no watermark, so their state is unbounded. Use RocksDB to keep it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def add_to_totals(
    store: Store, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's ``deltas`` to a small table of running totals grouped by ``keys``, and return the new totals."""
    if table in store:
        deltas = deltas.unionByName(store.read(table))
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    store.write(table, deltas.groupBy(*keys).agg(*sum_exprs))
    return store.read(table)


@dataclass(frozen=True)
class StreamJob:
    """A stream and the handler that applies each micro-batch to the tables in a target folder.

    A batch's writes are committed atomically with its batch ID. If the job fails before the commit, the batch has no
    effect; if it fails afterwards, the replayed batch is not reapplied. Spark's checkpoint is also kept in the target.

    Attributes:
        rows: The streaming DataFrame.
        apply_batch: Writes one batch's changes to the store, without publishing them.
        output_mode: The stream's output mode.
    """

    rows: DataFrame
    apply_batch: Callable[[Store, DataFrame], None]
    output_mode: str = "append"

    def start(self, target: str, interval: str | None = "1 minute") -> StreamingQuery:
        """Start or resume the stream, triggering every ``interval``. With ``None``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            partial(self._commit, target)
        )
        # A streaming query copies the session config when it starts.
        with default_settings(self.rows.sparkSession, _STATE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{target}/_checkpoint")
                .start()
            )

    def catch_up(self, target: str) -> Store:
        """Process all data that has arrived since the last run, then stop and return the store."""
        self.start(target, interval=None).awaitTermination()
        store = Store(self.rows.sparkSession, target)
        if not store.version:
            self._publish(store, empty_table(store.spark, self.rows.schema))
        return store

    def _commit(self, target: str, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, target)
        if batch_id <= store.batch_id:
            # This batch is already committed, but it must still be evaluated to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        store.batch_id = batch_id
        self._publish(store, batch_df)

    def _publish(self, store: Store, batch_df: DataFrame) -> None:
        with scratch_scope(store.spark):
            self.apply_batch(store, batch_df)
        store.publish()
