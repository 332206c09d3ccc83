"""Document scoring with count-based language models of any size, plus a baseline word unigram model.

A model converts a text to a sequence of 64-bit *terms*, whose log probabilities sum to that of the text. Counts are
stored in a table that grows with the corpus. A bounded set of the most frequent terms is broadcast, so most of each
text is scored map-side and hot keys stay out of the shuffle. The remaining terms are scored with a join.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from milewatt.llm import arrays
from milewatt.llm.frames import map_texts, materialize_and_cleanup, sanitize_text
from milewatt.operators.joins import salted_join

BROADCAST_TERMS = 2**21

_BLOCK_BYTES = 4 * 2**20
_PARTIAL_SCORE_TYPE = (
    "struct<n_terms: bigint, n_known: bigint, log10_p: double, rare: array<bigint>>"
)


class Terms(NamedTuple):
    """The terms of a block of texts: the distinct ``keys``, and each text's sequence as a ragged array of ``ids``."""

    keys: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def _count_terms(
    terms_of: Callable[[pa.Array], Terms], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_counts = []
        for start, end in arrays.chunk_rows(
            arrays.to_ragged_bytes(batch["text"])[1], _BLOCK_BYTES
        ):
            terms = terms_of(batch["text"][start:end])
            block_counts.append(
                pa.table({"term": terms.keys, "count": np.bincount(terms.ids)})
            )
        totals = (
            pa.concat_tables(block_counts)
            .group_by("term", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


class CountModel(ABC):
    """A language model trained by counting terms over all input rows, including duplicates.

    Attributes:
        terms_of: Extracts ``Terms`` from a block of texts. Every text has at least one term, its end-of-text marker.
        counts: The materialized ``term`` and ``count`` table for the training texts.
        total: The total number of terms in the training texts.
        distinct: The number of distinct terms.
    """

    def __init__(self, docs: DataFrame, terms_of: Callable[[pa.Array], Terms]) -> None:
        self.terms_of = terms_of
        texts = docs.select(sanitize_text("text").alias("text"))
        partial_counts = texts.mapInArrow(
            partial(_count_terms, terms_of), "term bigint, count bigint"
        )
        self.counts = materialize_and_cleanup(
            partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
        )
        self.total, self.distinct = self.counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()

    @abstractmethod
    def log_probabilities(self, terms: DataFrame) -> DataFrame:
        """Return each distinct ``term`` with its ``log10_p`` and whether it was seen in training (``known``)."""

    def frequent_terms(self, limit: int) -> DataFrame:
        """Return the terms with a relative frequency above ``1 / limit``. There are always fewer than ``limit``.

        A relative threshold keeps the fraction of text covered roughly constant across corpus sizes.
        """
        return self.counts.filter(col("count") > self.total // max(limit, 1)).select(
            "term"
        )


def _extract_unigrams(texts: pa.Array) -> Terms:
    words = arrays.split_words(texts)
    keys = np.append(words.hashes().view(np.int64), 0)
    ids = np.insert(words.ids, words.offsets[1:], len(keys) - 1)
    return Terms(keys, ids, words.offsets + np.arange(len(words.offsets)))


class UnigramModel(CountModel):
    """A unigram model with additive smoothing over ASCII-lowercased words and an end-of-text marker.

    Words are identified by a 64-bit hash. All unseen words are treated as a single out-of-vocabulary word.
    """

    def __init__(self, docs: DataFrame, smoothing: float = 0.1) -> None:
        super().__init__(docs, _extract_unigrams)
        self._smoothing = smoothing

    def log_probabilities(self, terms: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        probability = (count + self._smoothing) / (
            self.total + self._smoothing * (self.distinct + 1)
        )
        term_counts = terms.join(self.counts, "term", "left")
        return term_counts.select(
            "term", log10(probability).alias("log10_p"), (count > 0).alias("known")
        )


def _score_frequent(terms: Terms, frequent_lookup: Broadcast) -> pa.Array:
    """Return each text's partial score from the frequent terms, along with its unscored ``rare`` terms."""
    keys, log10_p = frequent_lookup.value
    order = np.argsort(terms.keys)
    lookup_idx = np.empty_like(order)
    lookup_idx[order] = arrays.find_sorted(keys, terms.keys[order])
    rare_positions = np.flatnonzero((lookup_idx < 0)[terms.ids])
    rare_offsets = rare_positions.searchsorted(terms.offsets)
    partial_score = {
        "n_terms": np.diff(terms.offsets),
        "n_known": np.diff(terms.offsets - rare_offsets),
        "log10_p": arrays.reduce_rows(
            np.add, np.append(log10_p, 0)[lookup_idx][terms.ids], terms.offsets
        ),
        "rare": arrays.list_array(terms.keys[terms.ids[rare_positions]], rare_offsets),
    }
    return pa.record_batch(partial_score).to_struct_array()


def _broadcast_frequent(model: CountModel, limit: int) -> Broadcast:
    table = (
        model.log_probabilities(model.frequent_terms(limit))
        .drop("known")
        .toArrow()
        .sort_by("term")
    )
    return model.counts.sparkSession.sparkContext.broadcast(
        (table["term"].to_numpy(), table["log10_p"].to_numpy())
    )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    broadcast_terms: int = BROADCAST_TERMS,
) -> DataFrame:
    """Score every row's full text under each model, in a single pass over the texts.

    Null or empty texts consist of just the end-of-text marker. Duplicate rows and null IDs are scored normally, and
    extra columns are ignored. A model trained on no rows treats every term as unknown. ``broadcast_terms`` does not
    affect the scores.

    Returns:
        ``doc_id`` and one struct column per model, named after it, with ``n_terms``, ``n_known`` and ``log10_p``.
    """
    model_lookups = [
        (model.terms_of, _broadcast_frequent(model, broadcast_terms))
        for model in models.values()
    ]

    def score_block(texts: pa.Array) -> pa.Array:
        scores = [
            _score_frequent(terms_of(texts), frequent_lookup)
            for terms_of, frequent_lookup in model_lookups
        ]
        return pa.StructArray.from_arrays(scores, fields)

    fields = [f"model_{i}" for i in range(len(models))]
    data_type = (
        f"struct<{', '.join(f'{field}: {_PARTIAL_SCORE_TYPE}' for field in fields)}>"
    )
    scores = map_texts("text", score_block, data_type, _BLOCK_BYTES)
    partial_scores = materialize_and_cleanup(
        docs.select("doc_id", scores.alias("begun")).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    result, score_columns = partial_scores, []
    for field, (name, model) in zip(fields, models.items()):
        model_score = col("begun")[field]
        rare_terms = partial_scores.select(
            "row", explode(model_score["rare"]).alias("term")
        )
        scored_terms = salted_join(
            rare_terms,
            model.log_probabilities(rare_terms.select("term").distinct()),
            ["term"],
            ["row"],
        )
        rare_scores = scored_terms.groupBy("row").agg(
            struct(
                count_if("known").alias("n_known"), F.sum("log10_p").alias("log10_p")
            ).alias(field)
        )
        result = result.join(materialize_and_cleanup(rare_scores), "row", "left")
        sums = [
            (model_score[metric] + coalesce(col(field)[metric], lit(0))).alias(metric)
            for metric in ("n_known", "log10_p")
        ]
        score_columns.append(
            struct(model_score["n_terms"].alias("n_terms"), *sums).alias(name)
        )
    return result.select("doc_id", *score_columns)
