"""Vectorized byte-level BPE encoding and decoding.

Each task deduplicates the words in its input and builds an inverted index of the positions of each mergeable token
pair. Merges are applied in rank order, each to all its positions in one step, and only the pairs adjacent to a merge
are reindexed. No shuffle is needed, and the token ids match tiktoken's.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from milewatt.llm import arrays
from milewatt.llm.frames import BLOCK_BYTES, map_texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead bytes of all whitespace characters.
_WHITE_SPACE_LEAD_BYTES = arrays.WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_DECODED_TOKENS = 2**20
_NONE = -1


def _split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its letter and number classes restricted to tiktoken's Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([code]): code for code in range(256)}
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        category_encoding = tiktoken.Encoding(
            "sieve", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        supported = bytes(category_encoding.encode_ordinary(all_chars)).decode()
        if unsupported := set(map(ord, regex.findall(category, all_chars))) - set(
            map(ord, supported)
        ):
            starts, ends = (
                sorted(code for code in unsupported if code + step not in unsupported)
                for step in (-1, 1)
            )
            char_ranges = "".join(
                f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends)
            )
            pattern = pattern.replace(
                category, f"[{category}--[[^\\x00-\\xff]&&[{char_ranges}]]]"
            )
    return f"(?V1){pattern}"


class Ranks:
    """A BPE vocabulary of byte strings. A token's rank is both its id and its merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            ((ranks[token[:split]] << 32) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pattern = _split_pattern()
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self.of_byte = np.array([ranks[bytes([code])] for code in range(256)], np.int32)
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NONE], np.int32)

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or -1 if the pair is not mergeable."""
        return self._merged[
            arrays.find_sorted(self._pairs, (left.astype(np.int64) << 32) + right)
        ]


class _BpeMerger:
    """Applies BPE merges to words stored as linked lists of tokens, indexing pending pair positions by rank."""

    def __init__(self, words: pa.Array, ranks: Ranks) -> None:
        data, self._offsets = arrays.to_ragged_bytes(words)
        self._ranks = ranks
        # A shared sentinel node with no token precedes and follows every word.
        sentinel = len(data)
        self._tokens = np.append(ranks.of_byte[data], np.int32(_NONE))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[self._offsets - 1] = self._before[self._offsets] = sentinel
        self._pending = np.full(sentinel + 1, _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._turns: list[int] = []

        # A word found in the vocabulary is encoded as that single token, even if no merge sequence produces it.
        word_ranks = pc.index_in(words, ranks.tokens).fill_null(_NONE).to_numpy()
        self._tokens[:-1][
            np.repeat(word_ranks != _NONE, np.diff(self._offsets))
        ] = _NONE
        self._tokens[self._offsets[:-1][word_ranks != _NONE]] = word_ranks[
            word_ranks != _NONE
        ]
        for start in range(0, sentinel, 2**19):
            self._post(np.arange(start, min(start + 2**19, sentinel), dtype=np.int32))

    def run(self) -> pa.Array:
        """Apply every merge in rank order, and return each word's tokens."""
        while self._turns:
            rank = heapq.heappop(self._turns)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._pending[positions] == rank]
            if len(positions):
                self._merge(self._due(arrays.distinct(positions), rank), rank)
        remaining = np.flatnonzero(self._tokens != _NONE)
        return arrays.list_array(
            self._tokens[remaining], remaining.searchsorted(self._offsets)
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``, invalidating their previous entries."""
        ranks = self._pending[positions] = self._ranks.of_pairs(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_starts(ranks)).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._index:
                heapq.heappush(self._turns, rank)
            self._index.setdefault(rank, []).append(positions[start:end])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the subset of sorted ``positions`` that can merge in one step, preserving left-to-right semantics."""
        is_first_in_word = arrays.run_starts(
            self._offsets.searchsorted(positions, "right")
        )
        if is_first_in_word.all():
            return positions
        # When pairs overlap, as in 'aaaa', merge every other pair.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        candidates = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        # In some vocabularies a merge can create a lower-rank pair, which must merge before the word's other positions.
        merged = np.full(len(candidates), rank)
        left = np.concatenate((self._tokens[self._before[candidates]], merged, [rank]))
        right = np.concatenate(
            (merged, self._tokens[self._after[self._after[candidates]]], [rank])
        )
        new_ranks = self._ranks.of_pairs(left, right)
        if not ((new_ranks != _NONE) & (new_ranks < rank)).any():
            return candidates
        self._post(positions[~is_first_in_word])
        return positions[is_first_in_word]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pending[right_positions] = _NONE
        self._after[positions] = self._after[right_positions]
        self._before[self._after[positions]] = positions
        self._post(np.concatenate((self._before[positions], positions)))


def _concat_tokens(
    token_lists: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the token lists selected by each row of the ragged array ``indices``."""
    tokens, list_offsets = arrays.to_ragged_values(token_lists.take(indices))
    return arrays.list_array(tokens, list_offsets[offsets])


def encode_block(texts: pa.Array, ranks: Ranks) -> pa.Array:
    """Encode each text in a block to token ids."""
    # A space before a non-whitespace character always starts a match, so the regex only runs on distinct segments.
    data, text_offsets = arrays.to_ragged_bytes(texts)
    is_non_space = np.append(~arrays.is_any_of(data, _WHITE_SPACE_LEAD_BYTES), False)
    is_non_space[text_offsets] = False
    segments = arrays.split_at_boundaries(
        data, text_offsets, (data == ord(" ")) & is_non_space[1:]
    )
    matches = list(map(regex.compile(ranks.pattern).findall, segments.spellings()))
    words = pa.array(
        chain.from_iterable(matches), pa.large_binary()
    ).dictionary_encode()
    word_offsets = arrays.lengths_to_offsets(list(map(len, matches)))
    del matches
    segment_tokens = _concat_tokens(
        _BpeMerger(words.dictionary, ranks).run(), words.indices, word_offsets
    )
    return _concat_tokens(segment_tokens, segments.ids, segments.offsets)


def encode(text: Column | str, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> Column:
    """Encode the full text as an ``array<int>`` of token ids. Null or empty text returns an empty array.

    Each match of ``SPLIT_PATTERN`` is encoded independently, with no special tokens. Texts are processed in blocks of
    up to ``block_bytes``, and a longer text gets its own block. This bounds task memory and does not affect the ids.
    """
    return map_texts(
        text, lambda texts: encode_block(texts, ranks), "array<int>", block_bytes
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8. Null input returns empty bytes.

    An out-of-vocabulary id fails the job.
    """
    tokens = ranks.tokens

    def decode_chunks(ids: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Array]:
        for start, end in arrays.chunk_rows(offsets, _DECODED_TOKENS):
            token_bytes = tokens.take(ids[offsets[start] : offsets[end]])
            if token_bytes.null_count:
                raise ValueError("A token id is not in the vocabulary")
            data, token_offsets = arrays.to_ragged_bytes(token_bytes)
            yield arrays.binary_array(
                data, token_offsets[offsets[start : end + 1] - offsets[start]]
            )

    @arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(decode_chunks(*arrays.to_ragged_values(id_lists)))
        ).cast(pa.binary())

    return to_bytes(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the training shard format. Null input returns empty bytes."""

    @arrow_udf("binary")
    def to_shard(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.to_ragged_values(id_lists)
        return arrays.binary_array(
            ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
        ).cast(pa.binary())

    return to_shard(token_ids)
