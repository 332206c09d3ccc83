"""Sample a size-limited set of labelled texts and fit classifiers on it."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, octet_length, xxhash64

from milewatt.llm.frames import materialize_and_cleanup, sanitize_text

_SAMPLE_SCHEMA = pa.schema(
    [("draw", pa.int64()), ("text", pa.string()), ("label", pa.int32())]
)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, with their labels.

    ``labels`` must have ``doc_id`` and an integer ``label``. Documents are selected in order of ``draw``, a hash of
    their id, so the sample is independent of row order. Null ids and labels are skipped. Duplicate ids are reduced to
    one row with the maximum label and the maximum text.
    """
    id_hash = xxhash64("doc_id")
    doc_labels = (
        labels.filter(isnotnull("label"))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize_and_cleanup(
        texts.groupBy(id_hash.alias("draw"), "label").agg(F.max("text").alias("text"))
    )
    sizes = sample.select("draw", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    running_totals = sizes.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("bytes")
    )
    return sample.join(
        broadcast(running_totals.filter(col("bytes") <= max_bytes)), "draw"
    ).select(*_SAMPLE_SCHEMA.names)


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], tuple]
) -> tuple:
    """Run ``fit`` on an executor over the output of ``sample_labelled_docs``, collecting only the fitted arrays."""

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> tuple:
        table = pa.Table.from_batches(
            [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
        ).sort_by("draw")
        return tuple(fit(table["text"].combine_chunks(), table["label"].to_numpy()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"fitted": [pickle.dumps(fit_batches(batches))]})

    # Spark does not start a Python worker for an empty sample, so that case is fitted on the driver.
    results = sample.coalesce(1).mapInArrow(fit_partition, "fitted binary").collect()
    return pickle.loads(results[0].fitted) if results else fit_batches([])
