"""Documents as sets of shingles (hashed word n-grams), range-partitioned by hash into fragments."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from milewatt.llm import arrays
from milewatt.llm.frames import map_texts

FRAGMENTS = 16

_SHINGLE_SET_TYPE = "struct<digest: binary, size: bigint, segments: array<array<bigint>>, bitmap: binary>"
_BITS_PER_SHINGLE = 4
_FEWEST_BITS, _MOST_BITS = 2**9, 2**16


def _hash_shingles(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    words = arrays.split_words(texts)
    hashes = words.hashes()[words.ids]
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - ngram_size + 1, 1), 0)
    starts = arrays.ranges(words.offsets[:-1], counts)
    text_lengths = np.repeat(lengths, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(ngram_size):
        shingles = arrays.mix64(
            shingles + hashes.take(starts + i, mode="clip") * (i < text_lengths)
        )
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_idx = np.flatnonzero(
        arrays.run_starts(shingles, arrays.row_indices(offsets))
    )
    return shingles[unique_idx], unique_idx.searchsorted(offsets)


def _build_bitmap(shingles: np.ndarray) -> bytes:
    num_bits = min(
        max(1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length(), _FEWEST_BITS),
        _MOST_BITS,
    )
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
        == 1
    ).tobytes()


def shingle_set(
    text: Column | str, ngram_size: int, num_fragments: int = FRAGMENTS
) -> Column:
    """Compute the distinct word n-grams of the whole ASCII-lowercased text, as 64-bit hashes.

    A text with fewer than ``ngram_size`` words yields one shingle; a null text or one with no words yields none. The
    hash space is split into ``FRAGMENTS`` equal ranges, and a set's hashes within one range form a *segment*.

    Returns:
        A struct of the set's 128-bit ``digest``, its ``size``, and its ``segments`` in the first ``num_fragments``
        ranges. If all ranges are included, ``bitmap`` is also populated. Each shingle toggles one bit, so the Hamming
        distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. A bitmap is folded
        to a smaller width by XOR-ing its halves.
    """

    def shingle_block(texts: pa.Array) -> pa.Array:
        shingles, offsets = _hash_shingles(texts, ngram_size)
        sets = np.split(shingles, offsets[1:-1])
        fragment_ids = (shingles // np.uint64(2**64 // FRAGMENTS)).astype(np.int64)
        in_prefix = fragment_ids < num_fragments
        lengths = np.bincount(
            (arrays.row_indices(offsets) * num_fragments + fragment_ids)[in_prefix],
            minlength=len(sets) * num_fragments,
        )
        segments = arrays.list_array(
            shingles[in_prefix].view(np.int64), arrays.lengths_to_offsets(lengths)
        )
        fields = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": np.diff(offsets),
            "segments": arrays.list_array(
                segments, num_fragments * np.arange(len(offsets))
            ),
            "bitmap": pa.array(
                (
                    map(_build_bitmap, sets)
                    if num_fragments == FRAGMENTS
                    else [None] * len(sets)
                ),
                pa.binary(),
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(text, shingle_block, _SHINGLE_SET_TYPE)


def hamming_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise Hamming distances between left and right bitmaps, folding each pair to the narrower width."""

    def group_by_width(bitmaps: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        data, offsets = arrays.to_ragged_bytes(bitmaps)
        words = data.view(np.uint64)
        starts = offsets[:-1] // 8
        widths = np.diff(offsets) // 8
        groups = [
            (np.flatnonzero(widths == width), width) for width in set(widths.tolist())
        ]
        return [
            (rows, words[starts[rows, None] + np.arange(width)])
            for rows, width in groups
        ]

    distances = np.empty((len(left), len(right)), np.int64)
    right_groups = group_by_width(right)
    for rows, left_bitmaps in group_by_width(left):
        for columns, right_bitmaps in right_groups:
            width = min(left_bitmaps.shape[1], right_bitmaps.shape[1])
            left_folded, right_folded = (
                np.bitwise_xor.reduce(side.reshape(len(side), -1, width), axis=1)
                for side in (left_bitmaps, right_bitmaps)
            )
            step = max(1, 2**17 // right_folded.size)
            for start in range(0, len(rows), step):
                batch_distances = np.bitwise_count(
                    left_folded[start : start + step, None] ^ right_folded
                ).sum(axis=2, dtype=np.uint32)
                distances[rows[start : start + step, None], columns] = batch_distances
    return distances
