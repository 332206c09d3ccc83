"""Deduplicate text by hashing lines or paragraphs.

Each text is split into *units*, which are normalised and hashed. The digests are grouped across the corpus, the
first-ranked occurrence of each is kept, and the rest are removed from their documents. Only digests and offsets are
shuffled to find duplicates, and the offsets refer to the original texts.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from milewatt.llm import arrays
from milewatt.llm.frames import (
    map_texts,
    row_key,
    materialize_and_cleanup,
    unique_column_name,
    sanitize_text,
)
from milewatt.operators.joins import broadcast_if_small, salted_join

_UNITS_TYPE = "array<struct<digest: bigint, start: int, end: int, n_words: int>>"
_SEPARATORS = arrays.WHITE_SPACE + string.punctuation.encode()


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication granularity and minimum duplicate length.

    Attributes:
        line_feeds: Number of line feeds between two words that end a unit: 1 for lines, 2 for paragraphs.
        max_words: If set, longer units are split at sentence ends, falling back to content-defined chunking. Identical
            text is then split the same way regardless of position, so duplicates are also found mid-line.
        min_words: Minimum number of words that a run of consecutive duplicate units must have to be removed.
    """

    line_feeds: int = 1
    max_words: int | None = None
    min_words: int = 1


LINES = DedupConfig()
PARAGRAPHS = DedupConfig(line_feeds=2)
# Up to ``max_words`` at each end of a passage may be split differently, so this finds every duplicate over 50 words.
PASSAGES = DedupConfig(max_words=12, min_words=51 - 2 * 12)


def _find_unit_starts(
    data: np.ndarray,
    words: arrays.TokenizedTexts,
    hashes: np.ndarray,
    units: DedupConfig,
) -> np.ndarray:
    """Return the indices of the words that start a unit."""

    def count_preceding(delimiters: bytes) -> np.ndarray:
        next_word_idx = words.starts.searchsorted(
            np.flatnonzero(arrays.is_any_of(data, delimiters))
        )
        return np.bincount(next_word_idx, minlength=len(hashes) + 1)

    is_start = count_preceding(b"\n") >= units.line_feeds
    is_start[words.offsets] = True
    if units.max_words and len(is_start) >= units.max_words:
        # Split each window of ``max_words`` word boundaries at a line end, else a sentence end, else the lowest hash.
        split_cost = (np.append(hashes >> 2, np.uint64(0)) | np.uint64(1)).astype(
            np.int64
        )
        split_cost[count_preceding(b".!?") == 0] += 2**62
        split_cost[is_start] = 0
        windows = np.lib.stride_tricks.sliding_window_view(split_cost, units.max_words)
        for batch_start in range(0, len(windows), 2**16):
            split_offsets = windows[batch_start : batch_start + 2**16].argmin(axis=1)
            is_start[batch_start + np.arange(len(split_offsets)) + split_offsets] = True
    return np.flatnonzero(is_start)


def _hash_units(units: DedupConfig, texts: pa.Array) -> pa.Array:
    """Split each text in a block into units and hash them. The units cover the whole text unless it has no words."""
    data, text_starts = arrays.to_ragged_bytes(texts)
    words = arrays.split_words(texts, _SEPARATORS)
    hashes = words.hashes()[words.ids]
    boundaries = _find_unit_starts(data, words, hashes, units)
    word_counts = np.diff(boundaries)
    word_positions = arrays.ranges(np.zeros_like(word_counts), word_counts).astype(
        np.uint64
    )
    digests = arrays.reduce_rows(
        np.add, arrays.mix64(hashes + word_positions), boundaries
    )

    offsets = boundaries.searchsorted(words.offsets)
    text_idx = arrays.row_indices(offsets)
    starts = np.where(
        arrays.run_starts(text_idx),
        text_starts[text_idx],
        words.starts[boundaries[:-1]],
    )
    ends = np.minimum(np.append(starts, len(data))[1:], text_starts[text_idx + 1])
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return (byte_offsets - continuation_bytes.searchsorted(byte_offsets)).astype(
            np.int32
        )

    base_offsets = to_char_offsets(text_starts)[text_idx]
    fields = {
        "digest": digests.view(np.int64),
        "start": to_char_offsets(starts) - base_offsets,
        "end": to_char_offsets(ends) - base_offsets,
        "n_words": word_counts.astype(np.int32),
    }
    return arrays.list_array(pa.record_batch(fields).to_struct_array(), offsets)


def _merge_adjacent_spans(sorted_units: Column, min_words: int) -> Column:
    """Merge sorted, adjacent units into (start, end) spans, keeping spans with at least ``min_words`` words."""

    @arrow_udf("array<struct<start: int, end: int>>")
    def merge_units(unit_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(unit_lists.value_lengths().to_numpy())
        starts, ends, word_counts = (
            field.to_numpy() for field in unit_lists.flatten().flatten()
        )
        is_start = np.ones(len(starts) + 1, bool)
        is_start[1:-1] = starts[1:] != ends[:-1]
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        has_min_words = arrays.reduce_rows(np.add, word_counts, boundaries) >= min_words
        start_idx = boundaries[:-1][has_min_words]
        end_idx = boundaries[1:][has_min_words]
        spans = pa.record_batch(
            {"start": starts[start_idx], "end": ends[end_idx - 1]}
        ).to_struct_array()
        return arrays.list_array(spans, start_idx.searchsorted(offsets))

    return merge_units.asNondeterministic()(sorted_units)


def find_duplicate_spans(
    docs: DataFrame, units: DedupConfig = LINES, rank: Column | None = None
) -> DataFrame:
    """Return the ``key`` (see ``row_key``) and ``spans`` of each document that ``remove_duplicate_spans`` modifies."""
    hashed_units = map_texts("text", partial(_hash_units, units), _UNITS_TYPE)
    rank = lit(0) if rank is None else rank
    ranked = docs.select(
        row_key().alias("key"), rank.alias("rank"), hashed_units.alias("units")
    )
    occurrences = materialize_and_cleanup(
        ranked.select("rank", "key.*", inline("units"))
    )

    # Most units occur once. Filter those out with a count before the more expensive search for the first occurrence.
    duplicate_digests = materialize_and_cleanup(
        occurrences.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidates = materialize_and_cleanup(
        salted_join(
            occurrences,
            duplicate_digests,
            ["digest"],
            ["text_hash", "doc_id", "start"],
            "left_semi",
        )
    )
    sort_key = struct(
        isnull("rank"), "rank", isnull("doc_id"), "doc_id", "text_hash", "start"
    )
    earliest = materialize_and_cleanup(
        candidates.groupBy("digest").agg(F.min(sort_key).alias("earliest"))
    )
    duplicates = salted_join(
        candidates, earliest, ["digest"], ["text_hash", "doc_id", "start"]
    ).filter(sort_key != col("earliest"))
    sorted_units = sort_array(collect_set(struct("start", "end", "n_words")))
    merged = duplicates.groupBy("doc_id", "text_hash").agg(
        _merge_adjacent_spans(sorted_units, units.min_words).alias("spans")
    )
    return materialize_and_cleanup(
        merged.filter(size("spans") > 0).select(
            struct("doc_id", "text_hash").alias("key"), "spans"
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. Uses a UDF because Spark's ``substring`` rescans from the start for each span."""

    def remove_from_text(
        original: str | None, row_spans: list[dict] | None
    ) -> str | None:
        if row_spans is None:
            return None
        keep_ranges = zip(
            [0, *(span["end"] for span in row_spans)],
            [*(span["start"] for span in row_spans), None],
        )
        return "".join(original[start:end] for start, end in keep_ranges)

    @arrow_udf("string")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.string(),
        )

    return coalesce(
        remove_from_batch.asNondeterministic()(
            when(spans.isNotNull(), sanitize_text(text)), spans
        ),
        text,
    )


def remove_duplicate_spans(
    docs: DataFrame,
    units: DedupConfig = LINES,
    rank: Column | None = None,
    spans_column: str = "removed",
) -> DataFrame:
    """Remove all but the first occurrence of each unit, both within and across documents.

    Units are equal if they have the same words, ignoring ASCII case, whitespace and ASCII punctuation. They are
    compared by a 64-bit digest. Occurrences are ordered by ``rank`` if given, then ``doc_id`` (both nulls last), then
    text hash, then offset. A unit includes the separators that follow its last word.

    All rows and columns are preserved. Null texts and texts with no words are unchanged. Rows with the same id and
    text are treated as one document and get the same result.

    Returns:
        The input rows with the updated ``text`` and ``spans_column``, which replaces any existing column of that name.
        It lists the removed spans as zero-based ``start`` and exclusive ``end`` character offsets in the original text.
    """
    temp_column = unique_column_name(docs, "cuts")
    duplicate_spans = find_duplicate_spans(docs, units, rank).select(
        struct("*").alias(temp_column)
    )
    spans = col(temp_column)["spans"]
    joined = docs.join(
        broadcast_if_small(duplicate_spans),
        row_key() == col(temp_column)["key"],
        "left",
    )
    updated_columns = {
        "text": _remove_spans(col("text"), spans),
        spans_column: coalesce(spans, array()),
    }
    return joined.withColumns(updated_columns).drop(temp_column)
