"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is represented by the
mean of its embeddings, which a softmax layer maps to class probabilities. Case and punctuation are preserved because
they are strong quality signals.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from milewatt.llm import arrays
from milewatt.llm.examples import fit_on_executor, sample_labelled_docs
from milewatt.llm.frames import map_texts

THRESHOLD = 0.3
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 16 * 2**20

BUCKETS = 2**18
DIMENSIONS = 8
CHARACTER_NGRAMS = (2, 3, 4)

_EPOCHS = 5
_MIN_STEPS = 5000
_LEARNING_RATE = 1.0
_MAX_LOGIT_STEP = 4.0
_BLOCK_BYTES = 4 * 2**20
# All bigrams of two identical words share one bucket, regardless of the word.
_REPEAT_BUCKET = 0


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)


class _Features:
    """Hashed features for a block of texts. Each word contributes a unigram, its character n-grams and a bigram.

    A word's n-grams are weighted by 1 / sqrt(count), so together they have the same effective learning rate as the word.

    Attributes:
        words: The tokenized texts.
        of_word: The bucket of each distinct word.
        of_ngrams: The buckets of each distinct word's character n-grams, as a ragged array with ``ngram_offsets``.
        of_pair: The bucket of the bigram ending at each word of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = arrays.split_words(texts, lower=False)
        hashes = words.hashes()
        self.of_word = _hash_to_bucket(hashes)

        current = hashes[words.ids]
        previous = np.append(np.uint64(0), current)
        previous[words.offsets] = 0
        bigram_buckets = _hash_to_bucket(arrays.mix64(3 * previous[:-1] + current))
        self.of_pair = np.where(
            previous[:-1] == current, _REPEAT_BUCKET, bigram_buckets
        )

        characters, offsets = arrays.code_points(
            [f" {word} " for word in words.spellings()]
        )
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(characters)
        )
        rolling_hash = np.zeros(len(characters), np.uint64)
        buckets_by_length = []
        for length in range(1, max(CHARACTER_NGRAMS) + 1):
            rolling_hash = arrays.mix64(rolling_hash + np.roll(characters, 1 - length))
            if length in CHARACTER_NGRAMS:
                buckets_by_length.append(_hash_to_bucket(rolling_hash))
        self.of_ngrams = np.column_stack(buckets_by_length)[
            remaining_chars[:, None] >= CHARACTER_NGRAMS
        ]
        self.ngram_offsets = arrays.lengths_to_offsets(
            sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in CHARACTER_NGRAMS)
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features, returning 0 for texts with no words."""
        ngram_sums = arrays.reduce_rows(
            np.add, values[self.of_ngrams], self.ngram_offsets
        )
        ngram_sums = ngram_sums / np.sqrt(np.diff(self.ngram_offsets))
        word_sums = (values[self.of_word] + ngram_sums)[self.words.ids] + values[
            self.of_pair
        ]
        return arrays.reduce_rows(np.add, word_sums, self.words.offsets) / np.maximum(
            3 * np.diff(self.words.offsets), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in its ``average``."""
        ngram_counts = np.diff(self.ngram_offsets)
        for start, end in pairwise(self.words.offsets):
            word_ids, term_freq = np.unique(
                self.words.ids[start:end], return_counts=True
            )
            counts = ngram_counts[word_ids]
            ngram_buckets = self.of_ngrams[
                arrays.ranges(self.ngram_offsets[word_ids], counts)
            ]
            buckets = np.concatenate(
                (self.of_word[word_ids], ngram_buckets, self.of_pair[start:end])
            )
            weights = np.concatenate(
                (
                    term_freq,
                    np.repeat(term_freq / np.sqrt(counts), counts),
                    np.ones(end - start),
                )
            )
            buckets, inverse = np.unique(buckets, return_inverse=True)
            yield buckets, (
                np.bincount(inverse, weights) / max(3 * (end - start), 1)
            ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class QualityModel(NamedTuple):
    """Model parameters: per-bucket ``embeddings`` and the softmax layer's per-class ``output`` weights and ``bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit(texts: pa.Array, classes: np.ndarray) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    output = rng.normal(size=(DIMENSIONS, classes.max(initial=1) + 1)).astype(
        np.float32
    )
    bias = np.zeros(output.shape[1], np.float32)
    blocks = arrays.chunk_rows(arrays.to_ragged_bytes(texts)[1], _BLOCK_BYTES)
    bags = [bag for start, end in blocks for bag in _Features(texts[start:end]).bags()]
    epochs = max(_EPOCHS, _MIN_STEPS // len(bags)) if bags else 0
    sample_order = [
        sample_idx for _ in range(epochs) for sample_idx in rng.permutation(len(bags))
    ]
    for step, sample_idx in enumerate(sample_order):
        buckets, weights = bags[sample_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        grad = _softmax(doc_vector @ output + bias)
        grad[classes[sample_idx]] -= 1
        # Clip the update: a text of one very long word, or conflicting labels, would otherwise make the weights diverge.
        logit_sensitivity = (weights @ weights) * np.square(
            output
        ).sum() + doc_vector @ doc_vector
        grad *= (
            _LEARNING_RATE
            * (1 - step / len(sample_order))
            / max(logit_sensitivity / _MAX_LOGIT_STEP, 1)
        )
        embeddings[buckets] = vectors - np.outer(weights, output @ grad)
        output -= np.outer(doc_vector, grad)
        bias -= grad / 10
    return QualityModel(embeddings, output, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on a sample from ``sample_labelled_docs``, limited to ``sample_rows`` and ``sample_bytes``.

    Each ``label`` is a zero-based class index, where 1 means good quality. With no training examples, the model
    predicts a uniform distribution for every text.
    """
    return QualityModel(
        *fit_on_executor(
            sample_labelled_docs(docs, labels, sample_rows, sample_bytes), fit
        )
    )


def quality_score(text: Column | str, model: QualityModel, label: int = 1) -> Column:
    """Return the probability of ``label`` for the whole text, without a shuffle.

    Null or empty texts are embedded as the zero vector.
    """
    # Averaging and the output layer are both linear, so apply the layer once to the embedding table instead of per text.
    logits_by_class = (model.embeddings @ model.output).T.copy()
    bias = model.bias

    def score_block(texts: pa.Array) -> pa.Array:
        features = _Features(texts)
        logits = np.column_stack(
            [features.average(bucket_logits) for bucket_logits in logits_by_class]
        )
        return pa.array(_softmax(logits + bias)[:, label])

    return map_texts(text, score_block, "double")
