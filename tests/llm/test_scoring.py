"""Tests for language model scoring, checked against symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from milewatt.llm import jobs
from milewatt.llm.ppm import END, START, PpmModel
from milewatt.llm.scoring import UnigramModel, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    sample_texts,
    words_of,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [" ".join(random_words(seed, 60, 150)) for seed in range(20)] + [
    "Abra cadabra ABRA",
    *EDGE_CASE_TEXTS[:4],
]


def get_context_symbol_pairs(text, order):
    stream = START * order + " ".join(words_of(text)).encode() + END
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


def build_reference_ppm_scorer(train_texts, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in get_context_symbol_pairs(text, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: n
                for candidate, n in counts_by_context[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*pair))
        for pair, n in Counter(get_context_symbol_pairs(text, order)).items()
    )


def build_reference_unigram_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        frequencies = [counts[token] for token in [*words_of(text), None]]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies),
        )

    return score


@pytest.mark.parametrize(("order", "broadcast_terms"), [(4, 10**6), (2, 0), (5, 100)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_terms
):
    texts = [
        *TRAINING_TEXTS[:3],
        " ".join(random_words(99, 80, 400)),
        "cadabra abracad",
        *EDGE_CASE_TEXTS,
        "w1 zz " * 100_000,
    ]
    ids = [None, 7, 7, *range(10, len(texts) + 7)]
    train_df = documents(spark, TRAINING_TEXTS)
    models = {"ppm": PpmModel(train_df, order), "base": UnigramModel(train_df)}
    assert all(
        model.frequent_terms(broadcast_terms).count() <= broadcast_terms
        for model in models.values()
    )
    scores_df = score_documents(documents(spark, texts, ids), models, broadcast_terms)
    ppm_scorer = build_reference_ppm_scorer(TRAINING_TEXTS, order)
    unigram_scorer = build_reference_unigram_scorer(TRAINING_TEXTS)
    expected = [
        (doc_id, ppm_scorer(text), *unigram_scorer(text))
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(scores_df.select("doc_id", "ppm.log10_p", "base.*"), expected)


def test_ppm_byte_probabilities_sum_to_one_per_context(spark):
    contexts = [b"abra", b"xbra", b"zzza", b"qqqq", START * 4]
    ngrams = [
        (int.from_bytes(context + bytes([byte]), "little"),)
        for context in contexts
        for byte in range(256)
    ]
    log_probs_df = PpmModel(documents(spark, TRAINING_TEXTS)).log_probabilities(
        spark.createDataFrame(ngrams, "term bigint")
    )
    totals = Counter()
    for row in log_probs_df.collect():
        totals[row.term % 256**4] += 10**row.log10_p
    assert list(totals.values()) == pytest.approx([1] * len(contexts))


def test_empty_training_set_scores_bytes_uniformly_and_empty_input_returns_no_rows(
    spark,
):
    empty_df = documents(spark, [])
    models = {"ppm": PpmModel(empty_df), "base": UnigramModel(empty_df)}
    scores_df = score_documents(documents(spark, ["ab"]), models)
    assert_same_rows(
        scores_df.select("ppm.*", "base.n_known"), [(3, 0, -3 * math.log10(256), 0)]
    )
    assert score_documents(empty_df, models).isEmpty()


def test_scoring_job_trains_on_ninety_percent_and_compresses_held_out_split(
    spark, sample
):
    texts = sample_texts(sample)
    held_out_mask = np.array(
        [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(len(texts))]
    )
    unigram_scorer = build_reference_unigram_scorer(
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out]
    )
    scores_pdf = (
        jobs.language_model_scores(spark, sample).toPandas().sort_values("doc_id")
    )
    assert list(scores_pdf.held_out) == list(held_out_mask)
    assert np.allclose(
        scores_pdf[["n_tokens", "n_known", "base_score"]],
        list(map(unigram_scorer, texts)),
        rtol=1e-9,
    )
    assert set(scores_pdf.train_tokens) == {scores_pdf.n_tokens[~held_out_mask].sum()}
    assert scores_pdf.bits_per_byte[held_out_mask].median() < 3
