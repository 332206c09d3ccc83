"""A positional inverted index for phrase search over a corpus.

The index is partitioned by document into *segments* of bounded size, each with its own posting lists. This avoids skew
from frequent terms, the build needs no shuffle, and a search shuffles only the postings of its query terms. Words are
runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from milewatt.llm import arrays
from milewatt.llm.frames import row_key, materialize_and_cleanup, sanitize_text
from milewatt.operators.joins import union_all

SEGMENT_BYTES = 16 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_ENTRIES_SCHEMA = f"segment bigint, term string, positions array<int>, key {_KEY_TYPE}, number int, n_words int"
_MATCHES_SCHEMA = f"key {_KEY_TYPE}, item_id bigint, first_word bigint, end_word bigint, exact boolean"
_CANDIDATE_BATCH_SIZE = 2**20


def _words(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.split_words(texts, arrays.NOT_ALPHANUMERIC)


def _build_segment_entries(
    docs: pa.RecordBatch, segment_id: int
) -> list[pa.RecordBatch]:
    """Build one row per term with its segment-relative positions, plus one row per document."""
    words = _words(docs["text"])
    positions = np.sort(
        (words.ids.astype(np.int64) << 32) + np.arange(len(words.ids))
    ).astype(np.int32)
    posting_lists = arrays.list_array(
        positions, arrays.lengths_to_offsets(np.bincount(words.ids))
    )
    postings = pa.table(
        {"term": words.vocabulary.cast(pa.string()), "positions": posting_lists}
    )
    doc_indices = np.arange(len(docs), dtype=np.int32)
    doc_lengths = np.diff(words.offsets).astype(np.int32)
    documents = pa.table(
        {"key": docs["key"], "number": doc_indices, "n_words": doc_lengths}
    )
    entries = pa.concat_tables([postings, documents], promote_options="default")
    return entries.add_column(
        0, "segment", pa.repeat(segment_id, len(entries))
    ).to_batches()


@dataclass(frozen=True)
class _Phrases:
    """The distinct word windows of each query item. ``windows`` has one row of term IDs per window, padded with -1."""

    item_ids: pa.Array
    terms: pa.Array
    items: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = _words(items["text"].combine_chunks())
        lengths = np.diff(words.offsets)
        window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item_idx = arrays.row_indices(arrays.lengths_to_offsets(window_counts))
        positions = arrays.ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(window)
        term_ids = np.append(words.ids, -1)[
            np.where(positions < words.offsets[item_idx + 1, None], positions, -1)
        ]
        rows = np.unique(np.column_stack((item_idx, term_ids)).astype(np.int32), axis=0)
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary.cast(pa.string()),
            rows[:, 0],
            rows[:, 1:],
        )


class _Segment:
    """One segment's documents and its posting lists for the query terms."""

    def __init__(self, entries: pa.Table, terms: pa.Array) -> None:
        documents = entries.filter(entries["term"].is_null()).sort_by("number")
        self._keys = documents["key"].combine_chunks()
        self._doc_starts = arrays.lengths_to_offsets(documents["n_words"].to_numpy())
        postings = entries["positions"].take(
            pc.index_in(terms, entries["term"].combine_chunks().cast(pa.string()))
        )
        positions, self._list_starts = arrays.to_ragged_values(
            postings.combine_chunks()
        )
        # Pack term ID and position into one sorted key so a single binary search can probe any posting list.
        self._postings = (arrays.row_indices(self._list_starts) << 32) + positions
        # The padding term (-1) gets the highest frequency, so it is never chosen as the anchor term.
        self._frequency = np.append(np.diff(self._list_starts), len(positions) + 1)

    def search(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield matches in batches with a bounded candidate count, never splitting an item across batches."""
        min_freq = self._frequency[phrases.windows].min(axis=1)
        items = phrases.items[min_freq > 0]
        windows = phrases.windows[min_freq > 0]
        item_offsets = np.append(np.flatnonzero(arrays.run_starts(items)), len(items))
        candidate_offsets = arrays.lengths_to_offsets(
            min_freq[min_freq > 0] * (slop + 1)
        )[item_offsets]
        for start, end in arrays.chunk_rows(candidate_offsets, _CANDIDATE_BATCH_SIZE):
            batch_slice = slice(item_offsets[start], item_offsets[end])
            window_idx, *matches = self._intersect(windows[batch_slice], slop)
            yield self._spans(
                phrases.item_ids, items[batch_slice][window_idx], *matches
            )

    def _intersect(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect posting lists and return each match's window, document, first and last position, and exact flag."""
        freq_order = np.argsort(self._frequency[windows], axis=1)
        anchors = np.take_along_axis(windows, freq_order[:, :1], axis=1)[:, 0]
        counts = self._frequency[anchors]
        window_idx = np.repeat(np.arange(len(windows)), counts * (slop + 1))
        anchor_pos = np.repeat(
            self._postings[arrays.ranges(self._list_starts[anchors], counts)]
            & 0xFFFFFFFF,
            slop + 1,
        )
        doc_idx = self._doc_starts.searchsorted(anchor_pos, "right") - 1
        start = (
            anchor_pos
            - freq_order[window_idx, 0]
            - np.arange(len(window_idx)) % (slop + 1)
        )
        first, last, exact = (
            np.full(len(window_idx), 2**31),
            np.full(len(window_idx), -1),
            np.ones(len(window_idx), bool),
        )
        for term_offsets in freq_order.T:
            offset = term_offsets[window_idx]
            term = windows[window_idx, offset].astype(np.int64)
            min_pos = np.maximum(start + offset, self._doc_starts[doc_idx])
            max_pos = np.minimum(
                start + offset + slop, self._doc_starts[doc_idx + 1] - 1
            )
            pos = self._postings.take(
                self._postings.searchsorted((term << 32) + min_pos), mode="clip"
            ) - (term << 32)
            is_word = term >= 0
            np.minimum(first, pos, out=first, where=is_word)
            np.maximum(last, pos, out=last, where=is_word)
            exact &= ~is_word | (pos == start + offset)
            is_match = ~is_word | ((min_pos <= pos) & (pos <= max_pos))
            window_idx, doc_idx, start, first, last, exact = (
                column[is_match]
                for column in (window_idx, doc_idx, start, first, last, exact)
            )
        return window_idx, doc_idx, first, last, exact

    def _spans(self, item_ids: pa.Array, *matches: np.ndarray) -> pa.RecordBatch:
        """Merge each item's overlapping matches into spans, keeping exact and inexact matches separate."""
        item_idx, doc_idx, first, last, exact = matches
        group_key = (2 * item_idx.astype(np.int64) + exact) << 32
        order = np.argsort(group_key + first)
        item_idx, doc_idx, first, last, exact, group_key = (
            column[order] for column in (*matches, group_key)
        )
        is_span_start = np.ones(len(item_idx), bool)
        is_span_start[1:] = (group_key + first)[1:] > np.maximum.accumulate(
            group_key + last
        )[:-1]
        doc_start = self._doc_starts[doc_idx[is_span_start]]
        spans = {
            "key": self._keys.take(doc_idx[is_span_start]),
            "item_id": item_ids.take(item_idx[is_span_start]),
            "first_word": first[is_span_start] - doc_start,
            "end_word": np.maximum.reduceat(last, np.flatnonzero(is_span_start))
            + 1
            - doc_start,
            "exact": exact[is_span_start],
        }
        return pa.record_batch(spans)


class PhraseIndex:
    """A persisted index that can be built once and searched for any number of benchmarks."""

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word of every row, writing to the new directory ``path`` or, by default, to shared scratch space.

        Null or empty texts have no words. A text longer than ``segment_bytes`` gets its own segment.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for start, end in arrays.chunk_rows(
                    arrays.to_ragged_bytes(batch["text"])[1], segment_bytes
                ):
                    yield from _build_segment_entries(
                        batch[start:end], next(segment_ids)
                    )

        entries = docs.select(
            row_key().cast(_KEY_TYPE).alias("key"), sanitize_text("text").alias("text")
        )
        entries = entries.mapInArrow(index_partition, _ENTRIES_SCHEMA)
        if path is None:
            return cls(materialize_and_cleanup(entries))
        entries.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_ENTRIES_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``key`` (see ``row_key``) and ``n_words`` of every indexed row."""
        return self._entries.filter(isnotnull("n_words")).select(
            "key", col("n_words").cast("bigint")
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of an item's ``text`` in the indexed documents.

        A shorter item forms a single window, and an item with no words matches nothing. Candidates come from the
        window's rarest term and are checked against the other posting lists, rarest first, each shifted by its term's
        offset in the window. Each word may occur up to ``slop`` positions later than in the exact phrase.

        Items are sent to all segments in blocks of about ``block_bytes``, so the number of items is not limited.

        Returns:
            One row per span of overlapping matches: the document's ``key``, the bigint ``item_id``, ``first_word``
            (zero-based), ``end_word`` (exclusive) and ``exact``. With slop, an exact match is also a near match.
        """
        items = materialize_and_cleanup(
            items.select(
                col("item_id").cast("bigint"), sanitize_text("text").alias("text")
            ).distinct()
        )
        num_blocks = max(
            1,
            math.ceil(
                (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0)
                / block_bytes
            ),
        )
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return union_all(
            materialize_and_cleanup(
                self._search_block(
                    _Phrases.of(items.filter(block_id == i).toArrow(), window), slop
                )
            )
            for i in range(num_blocks)
        )

    def _search_block(self, phrases: _Phrases, slop: int) -> DataFrame:
        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _Segment(pa.Table.from_batches(batches), phrases.terms).search(
                phrases, slop
            )

        query_terms = self._entries.sparkSession.createDataFrame(
            pa.table({"term": phrases.terms})
        )
        postings = self._entries.join(broadcast(query_terms), "term", "left_semi")
        entries = postings.unionByName(self._entries.filter(isnotnull("n_words")))
        return entries.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)
