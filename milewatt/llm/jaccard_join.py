"""Exact n-gram Jaccard self-join using vertical partitioning (Rong et al., 2017), with near-duplicate clustering.

The global shingle order is partitioned into fragments. A pair's overlap is computed per fragment from the two sets'
segments, and the partial overlaps are summed per pair. Every match is verified against that sum. The following filters
reduce the number of pairs to verify without introducing false negatives:

1. Identical sets are deduplicated and represented by their smallest id.
2. A set cannot match if too many of its shingles are unique to it. The first fragments usually suffice to detect this.
3. Matching sets share one of their rarest shingles, so candidates are *bucketed* by those shingles (prefix filtering).
4. Set sizes and bitmaps give an upper bound on the overlap.
5. Pairs already in the same component are skipped. Each set is compared with one likely match first, then with a
   growing number of nearest neighbours, so a near-duplicate cluster costs about one verification per member rather
   than one per pair.
"""

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from milewatt.llm.components import connected_components
from milewatt.llm.frames import (
    materialize_and_cleanup,
    materialize_aggregate,
    unique_column_name,
)
from milewatt.llm.shingles import FRAGMENTS, hamming_distances, shingle_set
from milewatt.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TILE_SETS = 512

_FIRST_QUOTA = 2
_QUOTA_GROWTH = 32


def _assign_set_ids(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its set's ``digest``, ``size`` and ``set_id`` (the smallest id with an identical set)."""
    largest_sets = (
        sketches.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(struct("size", "digest")).alias("set"))
    )
    doc_sets = materialize_aggregate(largest_sets.select("doc_id", "set.*"))
    set_counts = (
        doc_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n"))
    )
    canonical_ids = materialize_aggregate(set_counts.filter(col("n") > 1).drop("n"))
    joined = broadcast_or_salted_join(
        doc_sets, canonical_ids, ["digest"], ["doc_id"], "left"
    )
    return materialize_and_cleanup(
        joined.withColumn("set_id", coalesce("set_id", "doc_id"))
    )


def _filter_candidate_sets(
    sketches: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``digest`` per distinct set, pruning sets whose sketch has too many unshared shingles."""
    sets = members.filter((col("doc_id") == col("set_id")) & (col("size") > 0))
    unshared_counts = (
        sketches.join(
            broadcast_if_small(sets.select("doc_id", "digest")),
            ["doc_id", "digest"],
            "left_semi",
        )
        .select("doc_id", explode(flatten("segments")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(col("doc_id") == col("last"))
        .groupBy("doc_id")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    is_candidate = (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )
    return materialize_and_cleanup(
        sets.join(unshared_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "digest")
    )


def _parse_threshold(similarity: float) -> Fraction:
    threshold = Fraction(round(similarity * 10**6), 10**6)
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    return threshold


def _prepare_shingle_sets(
    docs: DataFrame, words_each: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's sketch (its first fragments), the ``_assign_set_ids`` mapping and the full candidate sets."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    # A sketch covers twice the fraction of a set that a matching set may be missing.
    n_fragments = min(max(round(2 * (1 - threshold) * FRAGMENTS), 1), FRAGMENTS)
    sketch = shingle_set("text", words_each, n_fragments)
    sketches = materialize_and_cleanup(
        texts.select("doc_id", sketch.alias("set"))
        .select("doc_id", "set.*")
        .drop("bitmap")
    )
    members = _assign_set_ids(sketches)
    sets = materialize_and_cleanup(
        texts.join(
            broadcast_if_small(_filter_candidate_sets(sketches, members, threshold)),
            "doc_id",
        )
        .withColumn("set", shingle_set("text", words_each))
        .filter(col("set.digest") == col("digest"))
        .select(col("doc_id").alias("set_id"), "set.size", "set.segments", "set.bitmap")
        .dropDuplicates(["set_id"])
    )
    return sketches, members, sets


def _build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket sets by shared prefix shingle, returning ``bucket``, ``set_id`` and the bucket's ``leader``.

    A set's prefix consists of its rarest shingles, one more than a matching set may be missing. The leader is the
    member with the lowest fraction of unshared shingles, which tends to be the original that the others were copied
    from.
    """
    postings = sets.select(
        "set_id", "size", explode(flatten("segments")).alias("shingle")
    )
    frequencies = materialize_aggregate(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_shingles = (
        salted_join(postings, frequencies, ["shingle"], ["set_id"])
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefixes = materialize_and_cleanup(
        sorted_shingles.select(
            "set_id",
            (1 - size("shared") / col("size")).alias("private"),
            explode(
                F.slice("shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)))
            ).alias("bucket"),
        )
    )
    # Near duplicates share most of their prefixes, so deduplicate buckets that have the same members.
    member_hashes = [
        bit_xor(xxhash64(lit(seed), "set_id")).alias(f"roster_{seed}")
        for seed in range(2)
    ]
    distinct_buckets = materialize_aggregate(
        prefixes.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.min(struct("private", "set_id")).alias("leader"),
            *member_hashes,
        )
        .filter(col("members") > 1)
        .groupBy("roster_0", "roster_1", "leader")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "leader")
    )
    return materialize_and_cleanup(
        broadcast_or_salted_join(
            prefixes.drop("private"), distinct_buckets, ["bucket"], ["set_id"]
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``set_id``, ``partner``) pairs that meet the threshold, with their ``jaccard`` index.

    Overlap is summed across fragments. ``pairs`` must be distinct and materialized.
    """

    def explode_segments(side: str) -> DataFrame:
        aliased = sets.select(
            col("set_id").alias(side), col("size").alias(f"{side}_size"), "segments"
        )
        paired_sets = aliased.join(
            broadcast_if_small(pairs.select(side)), side, "left_semi"
        )
        return paired_sets.select(
            side,
            f"{side}_size",
            posexplode("segments").alias("fragment", f"{side}_segment"),
        )

    fragments = pairs.withColumn(
        "fragment", explode(sequence(lit(0), lit(FRAGMENTS - 1)))
    )
    with_left = salted_join(
        fragments, explode_segments("set_id"), ["set_id", "fragment"], ["partner"]
    )
    with_both = salted_join(
        with_left,
        explode_segments("partner"),
        ["partner", "fragment"],
        ["set_id"],
        probe=fragments,
    )
    partial_overlap = size(array_intersect("set_id_segment", "partner_segment"))
    union_size = col("set_id_size") + col("partner_size") - col("overlap")
    return materialize_aggregate(
        with_both.groupBy("set_id", "partner", "set_id_size", "partner_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(
            col("overlap") * threshold.denominator >= union_size * threshold.numerator
        )
        .select("set_id", "partner", (col("overlap") / union_size).alias("jaccard"))
    )


def _with_component(
    rows: DataFrame, components: DataFrame, salt_column: str
) -> DataFrame:
    """Add each ``set_id``'s ``component`` from the materialized mapping, defaulting to the id itself."""
    joined = broadcast_or_salted_join(
        rows, components.toDF("set_id", "component"), ["set_id"], [salt_column], "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _exclude_largest_component(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members outside each bucket's largest component. Every unconnected pair includes at least one."""
    members = _with_component(buckets, components, "bucket")
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    joined = broadcast_or_salted_join(
        members, materialize_aggregate(largest), ["bucket"], ["set_id"]
    )
    return materialize_and_cleanup(
        joined.filter(col("component") != col("largest")).select("bucket", "set_id")
    )


def _find_tile_candidates(tile: pa.Table, threshold: Fraction, quota: int) -> pa.Table:
    """Find up to ``quota`` candidates in other components for each query set. ``more`` flags truncated results."""
    is_query = tile["seeks"].to_numpy()
    ids, sizes, components = (
        tile[name].to_numpy() for name in ("set_id", "size", "component")
    )
    bitmaps = tile["bitmap"].combine_chunks()
    query_sizes = sizes[is_query, None]
    member_sizes = sizes[~is_query]
    distances = np.maximum(
        hamming_distances(bitmaps.filter(is_query), bitmaps.filter(~is_query)),
        abs(query_sizes - member_sizes),
    )
    may_match = (query_sizes + member_sizes - distances) * threshold.denominator >= (
        query_sizes + member_sizes + distances
    ) * threshold.numerator
    query_idx, member_idx = np.nonzero(
        may_match & (components[is_query, None] != components[~is_query])
    )
    member_idx = member_idx[
        np.lexsort(
            (ids[~is_query][member_idx], distances[query_idx, member_idx], query_idx)
        )
    ]
    within_quota = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < quota
    candidates = {
        "bucket": np.full(len(query_idx), tile["bucket"][0].as_py()),
        "set_id": ids[is_query][query_idx],
        "partner": ids[~is_query][member_idx],
        "more": np.bincount(query_idx)[query_idx] > quota,
    }
    return pa.table({name: column[within_quota] for name, column in candidates.items()})


def _generate_candidates(
    queries: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    quota: int,
) -> DataFrame:
    """Find candidate pairs between query sets and their buckets' members, in tiles of about ``TILE_SETS`` per side."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, threshold, quota)

    sides = queries.withColumn("seeks", lit(True)).unionByName(
        buckets.withColumn("seeks", lit(False))
    )
    grids = sides.groupBy("bucket").agg(
        ceil(count_if("seeks") / TILE_SETS).alias("rows"),
        ceil(count_if(~col("seeks")) / TILE_SETS).alias("columns"),
    )
    active_grids = materialize_aggregate(grids.filter(col("rows") > 0))
    entries = broadcast_or_salted_join(
        sides, active_grids, ["bucket"], ["set_id"]
    ).join(sets, "set_id")
    own_index = pmod(
        xxhash64("set_id"), when(col("seeks"), col("rows")).otherwise(col("columns"))
    )
    other_indices = sequence(
        lit(0), when(col("seeks"), col("columns")).otherwise(col("rows")) - 1
    )
    tile = when(col("seeks"), array(own_index, "other")).otherwise(
        array("other", own_index)
    )
    tiles = entries.withColumn("other", explode(other_indices)).select(
        "bucket", tile.alias("tile"), "seeks", *sets.columns
    )
    schema = "bucket bigint, set_id bigint, partner bigint, more boolean"
    return materialize_and_cleanup(
        tiles.groupBy("bucket", "tile").applyInArrow(find_candidates, schema)
    )


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.select(
        least("set_id", "partner"), greatest("set_id", "partner")
    ).distinct()
    return materialize_aggregate(pairs.toDF("set_id", "partner"))


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each set to the smallest id in its connected component, omitting sets that would map to themselves."""
    buckets = _build_prefix_buckets(sets, threshold)
    leaders = buckets.groupBy("set_id").agg(F.min("leader")["set_id"].alias("partner"))
    initial_pairs = materialize_aggregate(
        leaders.filter(col("set_id") != col("partner"))
    )
    components = _verify_pairs(initial_pairs, sets, threshold).drop("jaccard")
    buckets = buckets.drop("leader")
    queries = _exclude_largest_component(buckets, components)
    quota = _FIRST_QUOTA
    while True:
        assigned_sets = _with_component(
            sets.select("set_id", "size", "bitmap"), components, "set_id"
        )
        candidates = _generate_candidates(
            queries, buckets, assigned_sets, threshold, quota
        )
        edges = _verify_pairs(_deduplicate_pairs(candidates), sets, threshold).drop(
            "jaccard"
        )
        components = connected_components(components.union(edges))
        if candidates.filter("more").isEmpty():
            return components
        queries = materialize_aggregate(
            candidates.filter("more").select("bucket", "set_id").distinct()
        )
        quota *= _QUOTA_GROWTH


def group_similar_documents(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Group documents into connected components by the Jaccard index of their ``shingle_set``.

    Two documents match if the index is at least ``similarity``. The threshold is rounded to six decimals and compared
    using integer arithmetic, so a pair exactly at the threshold matches. Every row gets a result. Documents with no
    words or a null id never match, and a null id gets a null component. Rows that share an id are treated as one
    document, represented by their largest set. Other columns are ignored.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's component
        (possibly its own).
    """
    threshold = _parse_threshold(similarity)
    sketches, members, sets = _prepare_shingle_sets(docs, words_each, threshold)
    grouped = _with_component(members, _cluster_sets(sets, threshold), "doc_id")
    return sketches.select("doc_id", col("size").alias("n_shingles")).join(
        grouped.select("doc_id", col("component").alias("component_id")),
        "doc_id",
        "left",
    )


def find_similar_pairs(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, and map each document to its set.

    Empty texts and null or duplicate ids are handled as in ``group_similar_documents``. Prefer that function if only
    the groups are needed, since the number of pairs can be quadratic in the size of a near-duplicate group.

    Returns:
        Two DataFrames: the pairs as ``set_id``, ``partner`` (the larger id) and ``jaccard``, and each distinct
        ``doc_id`` with its ``set_id`` (the smallest id with an identical set).
    """
    threshold = _parse_threshold(similarity)
    _, members, sets = _prepare_shingle_sets(docs, words_each, threshold)
    buckets = _build_prefix_buckets(sets, threshold).drop("leader")
    singletons = sets.select(
        "set_id", "size", "bitmap", col("set_id").alias("component")
    )
    candidates = _generate_candidates(
        buckets, buckets, singletons, threshold, quota=sys.maxsize
    )
    return _verify_pairs(
        _deduplicate_pairs(candidates), sets, threshold
    ), members.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``group_similar_documents``, preserving all columns.

    If several rows share that id, one with the maximum text is kept. Rows with a null id are always kept.
    """
    groups = (
        group_similar_documents(docs, words_each, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    should_drop = col("doc_id") != col("component_id")
    temp_column = unique_column_name(docs, "fate")
    decisions = materialize_and_cleanup(
        groups.filter(should_drop | (col("count") > 1)).select(
            struct("doc_id", should_drop.alias("goes")).alias(temp_column)
        )
    )
    joined = docs.join(
        broadcast_if_small(decisions),
        col("doc_id") == col(temp_column)["doc_id"],
        "left",
    )
    unique_docs = joined.filter(isnull(temp_column)).drop(temp_column)
    if decisions.filter(~col(temp_column)["goes"]).isEmpty():
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    return unique_docs.union(
        joined.filter(~col(temp_column)["goes"])
        .withColumn(temp_column, row_number)
        .filter(col(temp_column) == 1)
        .drop(temp_column)
    )
