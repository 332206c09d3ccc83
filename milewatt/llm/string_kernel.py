"""A gap-weighted subsequence kernel between sentences (Lodhi et al., 2002), and its Nystrom approximation.

Sentence similarity is based on the four- and six-character subsequences their words share. A subsequence may skip
letters, with a decay factor per gap, so 'stuxpid' stays similar to 'stupid'. Non-letters are ignored, and runs of
single letters are merged into one word, so 'i.d.i.o.t' and 'i d i o t' both normalize to 'idiot'.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milewatt.llm import arrays

FEATURE_BITS = 22
GAP_DECAY = 0.7
MAX_SENTENCE_WORDS = 16

# Gap patterns, as offsets from a subsequence's first character: length 4 with up to two gaps, or 6 with up to one.
_SHAPES = [*combinations(range(1, 6), 3), *combinations(range(1, 7), 5)]
_MULTIPLIERS = arrays.mix64(np.arange(1, 7, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_WORD_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class Sentences:
    """A block of texts split into sentences, each represented as a set of words.

    Attributes:
        words: The vocabulary, lowercased and stripped of non-letters.
        ids: Each sentence's word IDs, as a ragged array with ``offsets``.
        text_offsets: The index of each text's first sentence.
    """

    words: list[str]
    ids: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after each word ending in '.', '!' or '?', with at most ``MAX_SENTENCE_WORDS`` words per sentence."""
    tokens = arrays.split_words(texts)
    vocabulary = tokens.vocabulary.cast(pa.large_string())
    normalized = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "")
    is_single_letter = pc.equal(pc.utf8_length(normalized), 1).to_numpy(
        zero_copy_only=False
    )[tokens.ids]
    data, byte_offsets = arrays.to_ragged_bytes(vocabulary)
    is_boundary = np.append(
        True, arrays.is_any_of(data[byte_offsets[1:] - 1], b".!?")[tokens.ids]
    )
    is_boundary[tokens.offsets] = True
    encoded = normalized.dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = encoded.indices.to_numpy()[tokens.ids]

    run_offsets = np.append(
        np.flatnonzero(
            arrays.run_starts(is_single_letter, arrays.row_indices(tokens.offsets))
        ),
        len(ids),
    )
    letter_runs = np.flatnonzero(
        is_single_letter[run_offsets[:-1]] & (np.diff(run_offsets) >= 3)
    )
    for start, end in zip(run_offsets[letter_runs], run_offsets[letter_runs + 1]):
        words.append("".join(words[letter_id] for letter_id in ids[start:end]))
        ids[start:end] = len(words) - 1

    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[:-1] = (
        arrays.ranges(np.zeros_like(lengths), lengths) % MAX_SENTENCE_WORDS == 0
    )
    boundaries = np.flatnonzero(is_boundary)
    sentence_word_keys = arrays.distinct((arrays.row_indices(boundaries) << 32) + ids)
    offsets = sentence_word_keys.searchsorted(np.arange(len(boundaries)) << 32)
    return Sentences(
        words,
        sentence_word_keys.astype(np.int32),
        offsets,
        boundaries.searchsorted(tokens.offsets),
    )


def _hash_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each gap pattern, yield the subsequence hash and weight at every character, along with the word offsets.

    Each word is padded with a space on both sides. The weight is 0 where the pattern extends past the end of the word.
    """
    characters, offsets = arrays.code_points([f" {word} " for word in words])
    char_hashes = arrays.mix64(np.append(characters, np.zeros(6, np.uint64))).astype(
        np.uint32
    )
    hash_terms = [char_hashes * multiplier for multiplier in _MULTIPLIERS]
    size = len(characters)
    remaining_chars = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    ).astype(np.int32)
    for pattern in _SHAPES:
        hashes = sum(
            (
                term[shift : shift + size]
                for term, shift in zip(hash_terms[1:], pattern)
            ),
            hash_terms[0][:size],
        )
        weights = (remaining_chars > pattern[-1]) * np.float32(
            GAP_DECAY ** (pattern[-1] - len(pattern))
        )
        yield hashes >> (32 - FEATURE_BITS), weights, offsets


def _sparse_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's distinct subsequences in COO format: word index, feature index and total weight."""
    pattern_features = [
        (
            ((arrays.row_indices(offsets) << FEATURE_BITS) + features)[weights > 0],
            weights[weights > 0],
        )
        for features, weights, offsets in _hash_subsequences(words)
    ]
    keys, weights = map(np.concatenate, zip(*pattern_features))
    keys, inverse = np.unique(keys, return_inverse=True)
    return *np.divmod(keys, 2**FEATURE_BITS), np.bincount(inverse, weights)


def score_words(words: Sequence[str], feature_weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each word's features with ``feature_weights``. Sum the results to score a sentence."""
    scores = np.zeros(len(words))
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        batch_slice = slice(start, start + _WORD_BATCH_SIZE)
        char_scores = 0
        for features, weights, offsets in _hash_subsequences(words[batch_slice]):
            char_scores = char_scores + feature_weights.take(features) * weights
        scores[batch_slice] = arrays.reduce_rows(
            np.add, char_scores.astype(np.float64), offsets
        )
    return scores


class NystromFeatureMap:
    """Maps a sentence to its kernel values against landmark words, whitened by the landmarks' Gram matrix."""

    def __init__(self, words: Sequence[str]) -> None:
        self._count = len(words)
        landmarks, features, weights = _sparse_features(words)
        order = np.argsort(features)
        self._landmarks = landmarks[order]
        self._features = features[order]
        self._weights = weights[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
        self._whitening = (
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        ).astype(np.float32)

    def kernel(
        self, words: Sequence[str], row_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the kernel matrix between words and landmarks, summing over words with the same ``row_ids`` value."""
        row_ids = np.arange(len(words)) if row_ids is None else row_ids
        word_idx, features, weights = _sparse_features(words)
        is_shared = np.isin(features, self._features, kind="table")
        word_idx = word_idx[is_shared]
        features = features[is_shared]
        weights = weights[is_shared]
        starts = self._features.searchsorted(features)
        match_counts = self._features.searchsorted(features, "right") - starts
        match_idx = arrays.ranges(starts, match_counts)
        flat_idx = (
            np.repeat(row_ids[word_idx], match_counts) * self._count
            + self._landmarks[match_idx]
        )
        products = np.repeat(weights, match_counts) * self._weights[match_idx]
        return np.bincount(flat_idx, products, (row_ids[-1] + 1) * self._count).reshape(
            -1, self._count
        )

    def embed(self, sentences: Sentences, indices: np.ndarray) -> np.ndarray:
        """Return one embedding row per sentence in ``indices``. Dot products between rows approximate the kernel."""
        embeddings = []
        for batch in np.array_split(indices, len(indices) // 512 + 1):
            lengths = sentences.offsets[batch + 1] - sentences.offsets[batch]
            words = [
                sentences.words[i]
                for i in sentences.ids[arrays.ranges(sentences.offsets[batch], lengths)]
            ]
            kernel_values = self.kernel(
                words, arrays.row_indices(arrays.lengths_to_offsets(lengths))
            )
            embeddings.append(kernel_values.astype(np.float32) @ self._whitening)
        return np.concatenate(embeddings)

    def feature_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert linear coefficients in embedding space to equivalent subsequence weights for ``score_words``."""
        landmark_weights = self._whitening @ coefficients
        weights = np.bincount(
            self._features,
            self._weights * landmark_weights[self._landmarks],
            2**FEATURE_BITS,
        )
        return weights.astype(np.float32)
