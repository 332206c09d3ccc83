"""Score toxicity with a sentence-level support vector machine (SVM), using the kernel from ``string_kernel``.

Labelled texts may be single sentences or whole documents. All sentences of a clean text are negatives, and a toxic text
is represented by its highest-scoring sentence, as in multiple-instance learning (Andrews et al., 2002). High-confidence
toxic words are also added as standalone positive examples, in both original and obfuscated form.

A text is scored by the SVM scores of its two highest-scoring words, so a toxic word is neither diluted by a long
document nor offset by the surrounding words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from milewatt.llm import arrays
from milewatt.llm.examples import fit_on_executor, sample_labelled_docs
from milewatt.llm.frames import map_texts
from milewatt.llm.string_kernel import (
    FEATURE_BITS,
    NystromFeatureMap,
    Sentences,
    split_sentences,
    score_words,
)

THRESHOLD = 0.5
SAMPLE_ROWS = 5000
SAMPLE_BYTES = 16 * 2**20
LANDMARKS = 768

_SLACK_COST = 0.5
_PASSES = 3
_MAX_LOG_LIKELIHOOD_RATIO = 15.0
_CLEAN_SENTENCES_PER_PASS = 1500
# Sigmoid slope, chosen so that a text on the SVM margin scores 0.95 or 0.05.
_STEEPNESS = 3.0


def _sum_top_two_scores(sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
    """Sum the two highest positive word scores in each text. A word counts once per sentence."""
    scores = np.maximum(word_scores, 0)[sentences.ids]
    offsets = sentences.offsets[sentences.text_offsets]
    max_scores = arrays.reduce_rows(np.maximum, scores, offsets)
    text_ids = arrays.row_indices(offsets)
    max_positions = np.flatnonzero(scores == max_scores[text_ids])
    scores[max_positions[arrays.run_starts(text_ids[max_positions])]] = 0
    return max_scores + arrays.reduce_rows(np.maximum, scores, offsets)


class ToxicityModel(NamedTuple):
    """Sparse SVM decision function: the subsequence ``features`` with nonzero ``weights``, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score_block(self, texts: pa.Array) -> pa.Array:
        """Return the sigmoid of each text's margin."""
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        sentences = split_sentences(texts)
        text_scores = _sum_top_two_scores(
            sentences, score_words(sentences.words, weights)
        )
        return pa.array(
            np.exp(-np.logaddexp(0, -_STEEPNESS * (text_scores + self.bias)))
        )


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to +1/-1 labels, minimizing squared hinge loss by Newton steps on the support vectors."""
    signed_features = (
        np.column_stack((features, np.ones(len(features)))) * labels[:, None]
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + _SLACK_COST
            * np.square(np.maximum(1 - signed_features @ candidate, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support = signed_features[signed_features @ weights < 1]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)) / _SLACK_COST,
                support.sum(axis=0),
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(new_weights) >= (1 - 1e-4) * loss(weights):
            return weights[:-1], float(weights[-1])
        weights = new_weights


def _log_likelihood_ratios(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word's overrepresentation in toxic texts by log-likelihood ratio, up to ``_MAX_LOG_LIKELIHOOD_RATIO``.

    Sentences are deduplicated first; otherwise every rare word in a heavily duplicated toxic text would score high.
    """
    hashes = arrays.reduce_rows(
        np.add, arrays.mix64(sentences.ids.astype(np.uint64) + 1), sentences.offsets
    )
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes, return_index=True)[1]] = True
    text_ids = arrays.row_indices(sentences.offsets[sentences.text_offsets])
    text_word_pairs = arrays.distinct(
        ((text_ids << 32) + sentences.ids)[
            np.repeat(is_first, np.diff(sentences.offsets))
        ]
    )
    word_ids = text_word_pairs.astype(np.int32)
    vocab_size = len(sentences.words)
    base_rate = is_toxic.mean()
    doc_freq = np.bincount(word_ids, minlength=vocab_size)
    toxic_freq = np.bincount(
        word_ids[is_toxic[text_word_pairs >> 32]], minlength=vocab_size
    )
    toxic_rate = np.maximum((toxic_freq + base_rate) / (doc_freq + 1), base_rate)
    llr = toxic_freq * np.log(toxic_rate / base_rate) + (
        doc_freq - toxic_freq
    ) * np.log((1 - toxic_rate) / (1 - base_rate))
    return (
        np.minimum(llr, _MAX_LOG_LIKELIHOOD_RATIO)
        * (toxic_freq / np.maximum(doc_freq, 1)) ** 2
    )


def _augment_with_insertions(words: list[str], rng: np.random.Generator) -> pa.Array:
    """Return the words plus two variants of each, with a random letter inserted mid-word or at a random position."""
    variants = [
        word[:pos] + chr(rng.integers(ord("a"), ord("z") + 1)) + word[pos:]
        for word in words
        for pos in (len(word) // 2, rng.integers(1, len(word) + 1))
    ]
    return pa.array(words + variants, pa.string())


def _top_scoring_sentences(
    scores: np.ndarray, text_ids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the index of each text's highest-scoring sentence among ``candidates``."""
    sorted_ids = candidates[np.lexsort((-scores[candidates], text_ids[candidates]))]
    return sorted_ids[arrays.run_starts(text_ids[sorted_ids])]


def fit(
    texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int = LANDMARKS
) -> ToxicityModel:
    """Fit the SVM with hard negative mining: each pass adds the clean sentences the previous pass scored highest."""
    sentences = split_sentences(texts)
    text_ids = arrays.row_indices(sentences.text_offsets)
    toxic_ids = np.flatnonzero(is_toxic[text_ids])
    clean_ids = np.flatnonzero(~is_toxic[text_ids])
    if not len(toxic_ids) or not len(clean_ids):
        return ToxicityModel(
            np.zeros(0, int), np.zeros(0), 1.0 if len(toxic_ids) else -1.0
        )

    # Two thirds of the landmarks are the top words by log-likelihood ratio; the rest are sampled to cover ordinary text.
    rng = np.random.default_rng(0)
    llr = _log_likelihood_ratios(sentences, is_toxic)
    top_word_ids = np.argsort(-llr, kind="stable")[: 2 * num_landmarks // 3]
    random_word_ids = rng.permutation(len(llr))[: num_landmarks // 3]
    nystrom = NystromFeatureMap(
        [sentences.words[i] for i in np.union1d(top_word_ids, random_word_ids)]
    )

    sentence_scores = arrays.reduce_rows(
        np.maximum, llr[sentences.ids], sentences.offsets
    )
    negative_pool = rng.permutation(clean_ids)
    toxic_ids = rng.permutation(toxic_ids)
    negatives = []
    toxic_word_ids = [
        i
        for i in top_word_ids
        if llr[i] >= 0.9 * _MAX_LOG_LIKELIHOOD_RATIO and sentences.words[i]
    ]
    augmented = split_sentences(
        _augment_with_insertions([sentences.words[i] for i in toxic_word_ids], rng)
    )
    augmented_features = (
        [nystrom.embed(augmented, np.arange(len(augmented.offsets) - 1))]
        if toxic_word_ids
        else []
    )
    for _ in range(_PASSES):
        batch_ids, negative_pool = np.split(negative_pool, [_CLEAN_SENTENCES_PER_PASS])
        if len(batch_ids):
            negatives.append(nystrom.embed(sentences, batch_ids))
        positives = np.concatenate(
            [
                nystrom.embed(
                    sentences,
                    _top_scoring_sentences(sentence_scores, text_ids, toxic_ids),
                ),
                *augmented_features,
            ]
        )
        features = np.concatenate([positives, *negatives])
        coefficients, _ = _fit_svm(
            features, np.where(np.arange(len(features)) < len(positives), 1, -1)
        )
        weights = nystrom.feature_weights(coefficients)
        word_scores = score_words(sentences.words, weights)
        sentence_scores = arrays.reduce_rows(
            np.add, word_scores[sentences.ids], sentences.offsets
        )
        negative_pool = negative_pool[
            np.argsort(-sentence_scores[negative_pool], kind="stable")
        ]

    # Calibrate on the text-level labels. One high-confidence toxic word should flag a text, even when obfuscated.
    text_scores = np.append(
        _sum_top_two_scores(sentences, word_scores),
        _sum_top_two_scores(augmented, score_words(augmented.words, weights)),
    )
    labels = np.where(
        np.pad(is_toxic, (0, len(text_scores) - len(texts)), constant_values=True),
        1,
        -1,
    )
    (scale,), bias = _fit_svm(text_scores[:, None], labels)
    return ToxicityModel(np.flatnonzero(weights), scale * weights[weights != 0], bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    num_landmarks: int = LANDMARKS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on a size-limited sample from ``sample_labelled_docs``. A ``label`` of 1 means toxic.

    With no toxic examples, every text scores as clean. With only toxic examples, every text scores as toxic.
    """
    sample = sample_labelled_docs(docs, labels, sample_rows, sample_bytes)
    return ToxicityModel(
        *fit_on_executor(
            sample, lambda texts, classes: fit(texts, classes == 1, num_landmarks)
        )
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score the full text from 0 to 1. Null or empty text scores the same as harmless text. Does not shuffle."""
    return map_texts(text, model.score_block, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(col("text"), model) < threshold)
