"""Ragged NumPy arrays backed by Arrow buffers, for vectorized processing of text blocks without per-word loops.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
    result = np.full(len(offsets) - 1, fill_value, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of positions where any column differs from its previous value. The first is always true."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = sorted_values.searchsorted(targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def chunk_rows(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges with at most ``max_values`` values each. A longer row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged array without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of Unicode code points."""
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets(list(map(len, strings)))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_ragged_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in byte_values for code in range(256))),
        bool,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a block of texts, dictionary-encoded so that each distinct word is processed only once.

    Attributes:
        vocabulary: The distinct words, as a binary array.
        ids: The vocabulary index of every word in every text.
        offsets: The start offset of each text in ``ids``.
        starts: The byte offset of each word in the block.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def spellings(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return (
            self.vocabulary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary word."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters if ``lower`` is true."""
    data, text_offsets = to_ragged_bytes(texts)
    is_word_byte = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    word_bytes = data.tobytes().translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    encoded = binary_array(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(text_offsets),
        starts,
    )


def split_at_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte where ``split_mask`` is true, preserving all bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        boundaries.searchsorted(text_offsets),
        boundaries[:-1],
    )
