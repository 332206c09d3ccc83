"""Count SentencePiece BPE tokens without materializing them.

Each task splits a batch of texts into pre-tokens that no piece can span, and stores the distinct ones as a ragged array
of symbols. Each iteration merges the lowest-ranked pair in every pre-token. The remaining symbols are then counted.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from milewatt.llm import arrays
from milewatt.llm.frames import map_texts

_SPACE_MARK = "▁"
# Each iteration merges one pair per pre-token, so the cost is quadratic in length. Longer pre-tokens use a heap.
_MAX_VECTORIZED_LENGTH = 256
_NO_MERGE_RANK = 2**31 - 1
_PROBE_TEXT = "  Unbelievably,\tﬁve  <s> tokenizers\n\U0001f9ec 2024 "


class PieceModel:
    """Merge table of a BPE model with byte fallback, built from piece scores. Higher scores merge first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        scores = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in scores.items()
        }
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError("Pieces that span words are not supported")
        # Single characters use their code point as the symbol ID. IDs for longer pieces start above the Unicode range.
        symbol_ids = {piece: 0x110000 + index for index, piece in enumerate(scores)}
        symbol_ids.update(
            (character, ord(character)) for piece in scores for character in piece
        )
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = sorted(
            (
                (symbol_ids[piece[:split_pos]] << 32) + symbol_ids[piece[split_pos:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in symbol_ids and piece[split_pos:] in symbol_ids
        )
        self._pairs = np.array([pair for pair, _, _ in merges], np.int64)
        self._ranks = np.array(
            [*(rank for _, rank, _ in merges), _NO_MERGE_RANK], np.int64
        )
        self._merged = np.array([symbol for _, _, symbol in merges], np.int64)
        self._pieces = np.array(sorted(symbol_ids[piece] for piece in scores), np.int64)
        bigrams = {
            (ord(left) << 32) + ord(right)
            for piece in scores
            for left, right in zip(piece, piece[1:])
        }
        self._neighbours = np.array(sorted(bigrams), np.int64)

    def count_block(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a batch."""
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        with_leading_space = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, text_starts = arrays.to_ragged_bytes(with_leading_space)
        is_space = data == ord(" ")
        words = arrays.split_at_boundaries(
            data, text_starts, is_space & arrays.run_starts(is_space)
        )

        # Split words further at every character bigram that does not occur in any piece.
        characters, word_offsets = arrays.code_points(words.spellings())
        symbols = characters.astype(np.int64)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            arrays.find_sorted(self._neighbours, (symbols[:-1] << 32) + symbols[1:]) < 0
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        tokens_per_word = arrays.reduce_rows(
            np.add,
            self._count(symbols, boundaries),
            boundaries.searchsorted(word_offsets),
        )
        return pa.array(
            arrays.reduce_rows(np.add, tokens_per_word[words.ids], words.offsets)
        )

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it has no merge."""
        return arrays.find_sorted(self._pairs, (left << 32) + right)

    def _tokens_for(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's token count: 1 for a vocabulary piece, otherwise its UTF-8 byte length."""
        utf8_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], symbols, "right")
        return np.where(arrays.find_sorted(self._pieces, symbols) < 0, utf8_bytes, 1)

    def _count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply vectorized merges to all pre-tokens until none remain, and return each pre-token's token count."""
        lengths = np.diff(offsets)
        counts = np.zeros(len(lengths), np.int64)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        if not is_short.all():
            merge_table = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._ranks.tolist(), self._merged.tolist()),
                )
            )
            for row in np.flatnonzero(~is_short):
                merged_symbols = _merge_with_heap(
                    symbols[offsets[row] : offsets[row + 1]].tolist(), merge_table
                )
                counts[row] = self._tokens_for(np.array(merged_symbols)).sum()

        rows = np.flatnonzero(is_short)
        symbols = symbols[np.repeat(is_short, lengths)]
        lengths = lengths[is_short]
        merges = self._merges_of(symbols, np.roll(symbols, -1))
        while len(rows):
            offsets = arrays.lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                (self._ranks[merges] << 32) + np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE_RANK
            keep_mask = np.repeat(has_merge, lengths)
            final_counts = self._tokens_for(symbols[~keep_mask])
            counts[rows[~has_merge]] = arrays.reduce_rows(
                np.add, final_counts, arrays.lengths_to_offsets(lengths[~has_merge])
            )

            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[merges[positions]]
            merges[positions - 1] = self._merges_of(
                symbols[positions - 1], symbols[positions]
            )
            merges[positions] = self._merges_of(
                symbols[positions], symbols.take(positions + 2, mode="clip")
            )
            keep_mask[positions + 1] = False
            rows = rows[has_merge]
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            lengths = lengths[has_merge] - 1
        return counts


def _merge_with_heap(
    symbols: list[int], merge_table: Mapping[int, tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to one long pre-token using a min-heap, in the same order as the vectorized path."""
    symbols = [-1, *symbols, -1]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))

    def lookup_merge(pos: int) -> tuple[int, int] | None:
        return merge_table.get((symbols[pos] << 32) + symbols[next_pos[pos]])

    heap = [
        (merge[0], pos)
        for pos in range(len(symbols) - 1)
        if (merge := lookup_merge(pos))
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if (merge := lookup_merge(pos)) and merge[0] == rank:
            symbols[pos], symbols[next_pos[pos]] = merge[1], -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if merge := lookup_merge(affected_pos):
                    heapq.heappush(heap, (merge[0], affected_pos))
    return [symbol for symbol in symbols if symbol >= 0]


def read_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece ``.model`` file. It must be a BPE model with byte fallback and no text normalization."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    piece_ids = [
        i
        for i in range(processor.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    model = PieceModel(
        {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
        }
    )
    preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", _SPACE_MARK
    )
    if not preserves_text or model.count_block(pa.array([_PROBE_TEXT])).to_pylist() != [
        len(processor.encode(_PROBE_TEXT))
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return model


def count_tokens(text: Column | str, model: PieceModel) -> Column:
    """Return the SentencePiece token count of the full text as a bigint, or 0 for null or empty text.

    No BOS or EOS token is added, and strings such as '<s>' are treated as plain text. Does not shuffle.
    """
    return map_texts(text, model.count_block, "bigint")
