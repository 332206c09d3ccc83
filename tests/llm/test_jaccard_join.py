"""Tests for Jaccard similarity clustering, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from milewatt.llm import jaccard_join, jobs, statements
from milewatt.llm.components import connected_components
from milewatt.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_words,
    words_of,
)
from tests.support import assert_same_rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_similar_pairs(texts, shingle_size, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    overlaps = {(a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in pairs}
    similarities = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return shingle_sets, {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets, edges = brute_force_similar_pairs(texts, shingle_size, threshold)
    return [
        (i, len(shingle_sets[i]), cluster_id)
        for i, cluster_id in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def generate_near_duplicates(seed):
    """Generate text clusters by successive random edits, so many pairs are near the threshold. One cluster is large."""
    rng = random.Random(seed)
    texts = []
    for cluster_id, cluster_size in enumerate([200, 40, 40, 20, 20, 5, 2, 1]):
        variants = [
            [
                "a",
                "common",
                "opening",
                "line",
                *random_words(cluster_id, rng.randrange(20, 120), 60),
            ]
        ]
        while len(variants) < cluster_size:
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = random_words(
                    rng.random(), rng.randrange(3), 60
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("size", "similarity", "crowded"), [(3, "0.9", False), (2, "0.85", True)]
)
def test_clusters_match_brute_force(spark, monkeypatch, size, similarity, crowded):
    if crowded:
        monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    long_text = " ".join(random_words(77, 60_000))
    boundary_texts = ["a b c d e f g h i j k l", "A b c d e f g h i j k"]
    texts = [
        *generate_near_duplicates(size),
        *EDGE_CASE_TEXTS,
        "",
        "TWIN\ntext",
        *boundary_texts,
        long_text,
        f"{long_text} more",
    ]
    clusters_df = jaccard_join.group_similar_documents(
        documents(spark, texts), size, float(similarity)
    )
    assert_same_rows(
        clusters_df, brute_force_clusters(texts, size, Fraction(similarity))
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(0)
    shingle_sets, edges = brute_force_similar_pairs(texts, 5, Fraction(4, 5))
    pairs_df, members_df = jaccard_join.find_similar_pairs(documents(spark, texts))
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert_same_rows(members_df, enumerate(canonical_ids))
    assert_same_rows(
        pairs_df,
        [
            (*pair, float(jaccard))
            for pair, jaccard in edges.items()
            if set(pair) <= set(canonical_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(1, 100))
    other_text = " ".join(random_words(2, 100))
    rows = [
        (9, f"{text} end"),
        (4, text),
        (4, text),
        (7, text),
        (5, other_text),
        (5, "a"),
    ]
    rows += [(None, text), (1, None), (2, None)]
    docs_df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(4, text), (5, other_text), (None, text), (1, None), (2, None)],
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join.group_similar_documents(documents(spark, []), similarity=0)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_near_duplicate_job_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        jobs.near_duplicate_groups(spark, sample),
        statements.NEAR_DUPLICATE_GROUPS_SQL,
        sample,
    )
