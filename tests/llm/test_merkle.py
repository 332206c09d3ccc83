"""Tests for Merkle fingerprints, checked against a ``hashlib`` reference implementation."""

import hashlib
import re

import pytest
from pyspark.sql.functions import lit

from milewatt.llm.merkle import (
    compute_fingerprints,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.support import EDGE_CASE_TEXTS, column_by_id, documents, random_words
from tests.support import assert_same_rows


def root_by_hand(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sentences = re.findall(r"(?s).*?(?:[.!?] |[。！？])|.+", paragraph) or [""]
        sections[-1].append(
            digest(
                "paragraph", *(digest("sentence", sentence) for sentence in sentences)
            )
        )
        if not paragraph or sections[-1][-1] < "4":
            sections.append([])
    return digest(
        "root",
        *(
            digest("section", *paragraph_hashes)
            for paragraph_hashes in sections
            if paragraph_hashes
        ),
    )


def test_roots_match_hashlib_without_python_udfs_or_shuffles(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "\n".join(random_words(0, 100_000)),
        ". ".join(random_words(0, 100_000)),
    ]
    texts += [
        "a. b",
        "a.  b",
        "a. \nb",
        "a. ",
        "a.",
        ". . ",
        "😀! 😀? 3.5\r",
        "雨。晴れ。",
    ]
    trees_df = compute_fingerprints(documents(spark, texts))
    roots = column_by_id(trees_df, "tree.root")
    assert roots == list(map(root_by_hand, texts)) and len(set(roots)) == len(
        {text or "" for text in texts}
    )
    compute_fingerprints(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert compute_fingerprints(documents(spark, [])).collect() == []


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    docs_df = documents(spark, ["aaa\nb", "aaa\ncc", "b\naaa\nb", "x", None])
    similarities = column_by_id(
        docs_df,
        tree_similarity(build_merkle_tree("text"), build_merkle_tree(lit("aaa\nb"))),
    )
    assert similarities == pytest.approx([1, 4 / 9, 1, 0, 0])


def test_unchanged_sentences_match_after_edit_in_single_paragraph(spark):
    old_text = "It rains. We stay in. Good."
    new_text = "It rains. We go out. Good."
    assert column_by_id(
        documents(spark, [old_text]),
        tree_similarity(build_merkle_tree("text"), build_merkle_tree(lit(new_text))),
    ) == [17 / 42]
    before_df, after_df = (
        compute_fingerprints(documents(spark, [text])) for text in (old_text, new_text)
    )
    expected = [(0, "added", 0, 0, 1, 11), (0, "removed", 0, 0, 1, 12)]
    assert_same_rows(locate_edits(before_df, after_df, to_sentences=True), expected)


def test_tree_diff_locates_edited_paragraphs(spark):
    lines = [f"line {i}" for i in range(200)]
    edited_lines = ["a new start", *lines[:120], "changed", *lines[121:]]
    before_df = compute_fingerprints(
        documents(
            spark, ["\n".join(lines), "same", "gone", "gone", "x"], [0, 1, 2, 2, None]
        )
    )
    after_df = compute_fingerprints(
        documents(spark, ["\n".join(edited_lines), "same", "x"], [0, 1, None])
    )
    expected = [
        (0, "added", 0, 11),
        (0, "added", 121, 7),
        (0, "removed", 120, 8),
        (2, "removed", 0, 4),
    ]
    assert_same_rows(locate_edits(before_df, after_df).drop("section"), expected)
    old_digests, new_digests = (
        set(df.filter("doc_id = 0").select("tree.sections.digest").first()[0])
        for df in (before_df, after_df)
    )
    assert len(old_digests) > 30 and len(old_digests - new_digests) <= 3
