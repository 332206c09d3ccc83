"""Tests for phrase search and benchmark contamination, checked against a brute-force scan."""

import pyarrow as pa
import pytest

from milewatt.llm import jobs, statements
from milewatt.llm.decontamination import measure_contamination, drop_contaminated
from milewatt.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_words,
    words_of,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    ids = pa.array([item[0] for item in items], pa.int64())
    texts = pa.array([item[1] for item in items], pa.string())
    return spark.createDataFrame(
        pa.table({"item_id": ids, "text": texts, "term": texts})
    )


def brute_force_contamination(text, items, window):
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_matches_brute_force_across_small_segments(spark, target):
    texts = (
        [" ".join(random_words(seed, 40, 7)) for seed in range(80)]
        + EDGE_CASE_TEXTS
        + ["W1, w1; " * 50_000, "twin", "text"]
    )
    ids = [None, None, 5, 5, *range(10, len(texts) + 6)]
    items = [(seed, "-".join(random_words(1000 + seed, 9, 7))) for seed in range(12)]
    items += [
        (3, "Twin TEXT"),
        (3, "twin text"),
        (None, "Straße 中文"),
        (20, None),
        (21, "..."),
        (22, "w1 " * 9),
    ]
    PhraseIndex.build(
        documents(spark, texts + texts[:5], ids + ids[:5]), target, segment_bytes=600
    )
    report_df = measure_contamination(
        PhraseIndex.open(spark, target), make_benchmark_df(spark, items), window=4
    ).drop("key")
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(report_df, expected + expected[:5])


@pytest.mark.parametrize("block_bytes", [20, 1000])
def test_slop_matches_allow_inserted_words_and_do_not_cross_documents(
    spark, block_bytes
):
    texts = ["x a b c", "a x b x c", "a x x x b c", "x a", "b c", "q r"]
    index = PhraseIndex.build(documents(spark, texts).coalesce(1))
    matches_df = index.search(
        make_benchmark_df(spark, [(1, "a b c"), (2, "q r")]),
        window=3,
        slop=2,
        block_bytes=block_bytes,
    )
    exact_matches = [(0, 1, 1, 4, True), (5, 2, 0, 2, True)]
    slop_matches = [(0, 1, 1, 4, False), (1, 1, 0, 5, False), (5, 2, 0, 2, False)]
    assert_same_rows(
        matches_df.withColumn("key", matches_df.key.doc_id),
        exact_matches + slop_matches,
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item_words = random_words(0, 13)
    texts = [
        " ".join(item_words + random_words(1, 247)),
        " ".join(item_words + random_words(1, 248)),
        " ".join(item_words[:12]),
        None,
    ]
    docs_df = documents(spark, texts, [None, None, 1, 2])
    filtered_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("text"), [(text,) for text in texts[1:]])


def test_drop_contaminated_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_contamination_job_matches_reference_sql(spark, sample):
    result_df = jobs.benchmark_contamination(spark, sample)
    assert_matches_corpus_sql(result_df, statements.BENCHMARK_CONTAMINATION_SQL, sample)
