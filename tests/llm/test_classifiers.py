"""Tests for the toxicity and quality classifiers on held-out rows. The toxic and low-quality texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, when

from milewatt.llm import jobs, quality, string_kernel, toxicity
from milewatt.llm.examples import sample_labelled_docs
from tests.llm.support import EDGE_CASE_TEXTS, column_by_id, documents

NON_TOXIC_WORDS = "you are such a kind person and the study of idioms is more than useful for every student here".split()
TOXIC_WORDS = ["stupid", "idiot", "worthless", "pathetic"]


def random_sentence(rng, *extra_words):
    words = [*rng.choices(NON_TOXIC_WORDS, k=8), *extra_words]
    return " ".join(rng.sample(words, len(words))) + "."


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "label": pa.array(labels, pa.int32())})
    )


def test_string_kernel_sums_shared_subsequence_weights():
    def weighted_subsequences(word):
        for length, max_gaps in ((4, 2), (6, 1)):
            for positions in combinations(range(len(word) + 2), length):
                if (gaps := positions[-1] - positions[0] + 1 - length) <= max_gaps:
                    yield [
                        f" {word} "[pos] for pos in positions
                    ], string_kernel.GAP_DECAY**gaps

    def reference_kernel(left, right):
        return sum(
            x * y
            for a, x in weighted_subsequences(left)
            for b, y in weighted_subsequences(right)
            if a == b
        )

    words = ["stupid", "stuxpid", "banana", "émeute", "a"]
    expected = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    feature_map = string_kernel.NystromFeatureMap(words)
    embeddings = feature_map.embed(
        string_kernel.split_sentences(pa.array(words)), np.arange(len(words))
    )
    assert np.allclose(feature_map.kernel(words), expected) and np.allclose(
        embeddings @ embeddings.T, expected, atol=1e-4
    )


def test_drop_toxic_detects_obfuscated_insults_and_insult_at_end_of_long_text(spark):
    rng = random.Random(0)
    train_texts = [
        random_sentence(rng, rng.choice(TOXIC_WORDS)) for _ in range(100)
    ] + [random_sentence(rng) for _ in range(400)]
    model = toxicity.train(
        documents(spark, train_texts), make_labels_df(spark, [1] * 100 + [0] * 400)
    )
    long_text = " ".join(random_sentence(rng) for _ in range(30_000))
    toxic_texts = [
        "you IDIOT!",
        "such an i d i o t",
        "s.t.u.p.i.d person",
        "you stuxpid person",
        "worthlless",
        "path-etic",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, long_text, "a student of idioms"]
    docs_df = documents(spark, [*clean_texts, *toxic_texts, f"{long_text} stupid"])
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and column_by_id(filtered_df, "text") == clean_texts
    )
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []


def test_quality_model_learns_from_subwords_and_repetition(spark):
    rng = random.Random(0)
    good_texts = [f"{random_sentence(rng)} {random_sentence(rng)}" for _ in range(100)]
    bad_texts = [random_sentence(rng).replace(" ", "$$$ ") for _ in range(30)] + [
        f"{word} " * 20 for word in NON_TOXIC_WORDS
    ]
    model = quality.train(
        documents(spark, good_texts + bad_texts),
        make_labels_df(spark, [1] * len(good_texts) + [0] * len(bad_texts)),
    )
    texts = [
        " ".join(good_texts * 100),
        "novel$$$ words$$$ only$$$",
        "unseen " * 30,
        *EDGE_CASE_TEXTS,
    ]
    scores = column_by_id(documents(spark, texts), quality.quality_score("text", model))
    assert (
        scores[0] > 0.9
        and max(scores[1:3]) < quality.THRESHOLD
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(
    "classes", [[None] * 8, [0] * 8, [1] * 8, [1, 1, 0, 1, 0, 1, 0, 0]]
)
def test_edge_case_training_data_produces_valid_scores(spark, classes):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    labels_df = make_labels_df(spark, classes)
    toxicity_col = toxicity.toxicity_score("text", toxicity.train(docs_df, labels_df))
    quality_col = quality.quality_score("text", quality.train(docs_df, labels_df))
    assert all(
        0 <= score <= 1
        for row in docs_df.select(toxicity_col, quality_col).collect()
        for score in row
    )


@pytest.mark.parametrize("word", ["a", "a" * 100_000], ids=["one_letter", "very_long"])
def test_toxicity_fit_accepts_landmark_words_of_any_length(word):
    texts = pa.array([word, "b", "...", ""])
    scores = (
        toxicity.fit(texts, np.array([True, False, False, False]))
        .score_block(texts)
        .to_pylist()
    )
    assert 1 >= scores[0] >= scores[1] >= 0


def test_quality_weights_stay_finite_with_noisy_labels_and_long_words():
    model = quality.fit(
        pa.array(["a" * 100_000, "a" * 100_000, "b", "b", "good text"]),
        np.array([0, 1, 0, 1, 1]),
    )
    assert all(np.isfinite(weights).all() for weights in model)


def test_sampling_respects_size_limits_and_ignores_row_order(spark):
    docs_df = documents(spark, [f"text {i:03d}" for i in range(100)] + ["long " * 100])
    labels_df = make_labels_df(spark, [i % 2 for i in range(300)])
    rows = sorted(
        sample_labelled_docs(docs_df, labels_df, max_rows=101, max_bytes=400).collect()
    )
    assert len(rows) == 50 and all(int(row.text[-1]) % 2 == row.label for row in rows)
    subset = sorted(
        sample_labelled_docs(
            docs_df.union(docs_df).orderBy(desc("text")),
            labels_df.union(labels_df),
            10,
            400,
        ).collect()
    )
    assert len(subset) >= 9 and subset == rows[: len(subset)]


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_documents_are_classified_without_label_leakage(
    spark, data_root, tmp_path, job, label
):
    labels_pdf = pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    flipped_label = when(jobs.is_held_out(5), 1 - col(label)).otherwise(col(label))
    spark.createDataFrame(labels_pdf).withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    test_pdf = job(spark, str(tmp_path)).toPandas().merge(labels_pdf).query("held_out")
    recall_by_class = (
        (test_pdf.predicted == test_pdf[label]).groupby(test_pdf[label]).mean()
    )
    assert (
        recall_by_class.min() >= 0.9
        and (test_pdf.predicted == test_pdf[label]).mean() >= 0.98
    )
