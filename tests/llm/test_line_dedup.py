"""Tests for line, paragraph and passage deduplication."""

import random
import re

from pyspark.sql.functions import col

from milewatt.llm import jobs
from milewatt.llm.line_dedup import PARAGRAPHS, PASSAGES, remove_duplicate_spans
from tests.llm.support import (
    CLASHING_COLUMNS,
    column_by_id,
    documents,
    random_words,
    sample_texts,
)
from tests.support import assert_same_rows


def collect_cleaned_docs(df):
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed))) for row in df.collect()
    ]


def test_removes_duplicate_lines_and_reports_original_offsets(spark):
    rows = [
        (
            2,
            "😀 é\nSIGN  up, now!\nown line\nown line",
            "😀 é\nown line\n",
            [(4, 19), (28, 36)],
        ),
        (1, "Sign up now\nfirst", "Sign up now\nfirst", []),
        (1, "Sign up now\nfirst", "Sign up now\nfirst", []),
        (None, "first\nsign up now\n", "", [(0, 18)]),
        (3, None, None, []),
        (4, "", "", []),
        (5, "--\n--\n", "--\n--\n", []),
        (6, "again\n" * 200_000, "again\n", [(6, 1_200_000)]),
    ]
    docs_df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    result_df = remove_duplicate_spans(docs_df)
    assert_same_rows(
        collect_cleaned_docs(result_df),
        [(doc_id, text, spans) for doc_id, _, text, spans in rows],
    )
    assert result_df.columns == docs_df.columns
    assert set(result_df.select(CLASHING_COLUMNS).drop("removed").first()) == {"mine"}


def test_line_deduplication_matches_sequential_pass_in_rank_order(spark):
    lines_by_doc = [
        [f"{word}\n" for word in random_words(seed, 12, 300)] for seed in range(100)
    ]
    seen, expected = set(), []
    for doc_lines in reversed(lines_by_doc):
        expected.insert(
            0, "".join(line for line in dict.fromkeys(doc_lines) if line not in seen)
        )
        seen.update(doc_lines)
    result_df = remove_duplicate_spans(
        documents(spark, map("".join, lines_by_doc)), rank=-col("doc_id")
    )
    assert column_by_id(result_df, "text") == expected


def test_paragraph_deduplication_matches_across_line_breaks(spark):
    result_df = remove_duplicate_spans(
        documents(spark, ["a\nb\n\nc", "a\nd\n \na b\n\ne"]), PARAGRAPHS
    )
    assert column_by_id(result_df, "text") == ["a\nb\n\nc", "a\nd\n \ne"]


def test_removes_inline_duplicate_passages_over_fifty_words_and_keeps_short_ones(spark):
    rng = random.Random(0)
    passages = [random_words(1000 + i, 51 if i < 60 else 20) for i in range(80)]
    passages = [
        [word + "." * (rng.random() < i % 2 / 8) for word in words]
        for i, words in enumerate(passages)
    ]
    texts = [
        " ".join(
            [
                *random_words(i, 40 + i % 13),
                *passages[i % 80],
                *random_words(500 + i, 30),
            ]
        )
        for i in range(240)
    ]
    for i, text in enumerate(
        column_by_id(remove_duplicate_spans(documents(spark, texts), PASSAGES), "text")
    ):
        num_removed = len(texts[i].split()) - len(text.split())
        assert (
            PASSAGES.min_words <= num_removed <= 53
            if i >= 80 and i % 80 < 60
            else text == texts[i]
        )


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, []), PASSAGES).collect() == []


def test_passage_removal_job_leaves_no_long_duplicates_and_reports_removed_spans(
    spark, sample
):
    texts, first_seen = sample_texts(sample), {}
    for doc_id, text, spans in sorted(
        collect_cleaned_docs(jobs.repeated_passage_removal(spark, sample))
    ):
        offsets = [0, *(offset for span in spans for offset in span), None]
        retained_segments = [
            texts[doc_id][start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert "".join(retained_segments) == text
        for words in (re.findall(r"[^\W_]+", segment) for segment in retained_segments):
            ngram_hashes = (
                hash(tuple(words[i : i + 51])) for i in range(len(words) - 50)
            )
            assert all(
                first_seen.setdefault(ngram_hash, doc_id) == doc_id
                for ngram_hash in ngram_hashes
            )
