"""Merkle tree document fingerprints, implemented with built-in Spark functions only.

The root's children are sections, and each section contains paragraphs, delimited by line feeds. A section ends at a
blank paragraph or one with a low digest (content-defined chunking), so section boundaries stay stable when text is
inserted before them. The leaves are sentences, so even in a single-paragraph text an edit leaves most branches
unchanged. Equal roots imply equal texts. When roots differ, edits are located by following only the differing branches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

_DIGEST_LENGTH = 64
# A quarter of all hexadecimal digests sort below this, so a section has four paragraphs on average.
_SECTION_BOUNDARY = "4"
# Matches after a sentence terminator and its space, or a full-width terminator. Zero-width, so splitting is lossless.
_SENTENCE_BOUNDARY_PATTERN = "(?<=[.!?] |[。！？])(?!\\z)"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced inside a lambda."""
    return transform(array(value), func)[0]


def _digest(level: str, content: Column) -> Column:
    """Compute a node's SHA-256. The level is included so a paragraph cannot collide with a section or root."""
    return sha2(concat_ws(":", lit(level), content), 256)


def _build_sentence_node(text: Column) -> Column:
    return struct(
        _digest("sentence", text).alias("digest"), length(text).alias("n_chars")
    )


def _build_paragraph_node(text: Column, number: Column) -> Column:
    def build_node(sentences: Column) -> Column:
        return struct(
            _digest("paragraph", sentences["digest"]).alias("digest"),
            number.alias("paragraph"),
            length(text).alias("n_chars"),
            sentences.alias("sentences"),
        )

    return _bind_once(
        transform(split(text, _SENTENCE_BOUNDARY_PATTERN), _build_sentence_node),
        build_node,
    )


def _build_section_node(paragraphs: Column) -> Column:
    return struct(
        _digest("section", paragraphs["digest"]).alias("digest"),
        paragraphs.alias("paragraphs"),
    )


def _group_into_sections(paragraphs: Column) -> Column:
    def is_section_end(node: Column) -> Column:
        return (
            (node["n_chars"] == 0)
            | (node["digest"] < _SECTION_BOUNDARY)
            | (node["paragraph"] == size(paragraphs) - 1)
        )

    def build_sections(end_indices: Column) -> Column:
        def build_section(end_idx: Column, number: Column) -> Column:
            previous_end = coalesce(get(end_indices, number - 1), lit(-1))
            return _bind_once(
                F.slice(paragraphs, previous_end + 2, end_idx - previous_end),
                _build_section_node,
            )

        return transform(end_indices, build_section)

    return _bind_once(F.filter(paragraphs, is_section_end)["paragraph"], build_sections)


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text. Null is treated as an empty string, which yields one blank paragraph.

    The result is a struct with the ``root`` digest and ``sections``. Each section has a ``digest`` and ``paragraphs``.
    Each paragraph has a ``digest``, a zero-based ``paragraph`` index, ``n_chars`` and ``sentences``. Each sentence has
    a ``digest`` and ``n_chars``.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _digest("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _bind_once(_bind_once(paragraphs, _group_into_sections), build_root)


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the length-weighted Jaccard index of two trees' distinct leaves, from 0 to 1.

    Equal roots short-circuit to 1. Sentence order and duplicate sentences are ignored.
    """

    def get_leaf_keys(tree: Column) -> Column:
        # Encode leaves as strings, since Spark compares string arrays by hashing but struct arrays pairwise.
        sentences = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        return transform(
            sentences,
            lambda leaf: concat(leaf["digest"], leaf["n_chars"].cast("string")),
        )

    def sum_weights(keys: Column) -> Column:
        def add_weight(acc: Column, key: Column) -> Column:
            return acc + substring(key, _DIGEST_LENGTH + 1, 10).cast("bigint") + 1

        return aggregate(keys, lit(0).cast("bigint"), add_weight)

    def weighted_jaccard(pair: Column) -> Column:
        return sum_weights(array_intersect(pair[0], pair[1])) / sum_weights(
            array_union(pair[0], pair[1])
        )

    return when(left["root"] == right["root"], 1.0).otherwise(
        _bind_once(array(get_leaf_keys(left), get_leaf_keys(right)), weighted_jaccard)
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` for every row, including duplicates. Ignores other columns and needs no shuffle."""
    return docs.select("doc_id", build_merkle_tree("text").alias("tree"))


def locate_edits(
    before: DataFrame, after: DataFrame, to_sentences: bool = False
) -> DataFrame:
    """Diff two ``compute_fingerprints`` outputs to find the added and removed paragraphs for each ``doc_id``.

    The original texts are not needed. The trees are traversed level by level, pruning branches whose digest exists on
    the other side. A document missing from one side is reported as entirely added or removed. Null ids are matched
    like any other id, and duplicate rows count once.

    Returns:
        A DataFrame with ``doc_id``, ``change`` ('removed' or 'added'), and the ``section``, ``paragraph`` and
        ``n_chars`` from the corresponding side. With ``to_sentences``, there is one row per changed sentence within
        the changed paragraphs, indexed by ``sentence``.
    """

    def find_unmatched(nodes: DataFrame, other: DataFrame) -> DataFrame:
        join_key = struct("doc_id", "digest")
        return nodes.join(
            other.select(join_key.alias("other")).distinct(),
            join_key == col("other"),
            "left_anti",
        )

    def select_roots(trees: DataFrame) -> DataFrame:
        return trees.select("doc_id", col("tree.root").alias("digest"), "tree.sections")

    def explode_sections(nodes: DataFrame) -> DataFrame:
        children = nodes.select(
            "doc_id", posexplode("sections").alias("section", "node")
        )
        return children.select("doc_id", "section", "node.*")

    def explode_paragraphs(nodes: DataFrame) -> DataFrame:
        return nodes.select("doc_id", "section", inline("paragraphs"))

    def explode_sentences(nodes: DataFrame) -> DataFrame:
        children = nodes.select(
            "doc_id",
            "section",
            "paragraph",
            posexplode("sentences").alias("sentence", "node"),
        )
        return children.select("doc_id", "section", "paragraph", "sentence", "node.*")

    levels = {"section": explode_sections, "paragraph": explode_paragraphs} | (
        {"sentence": explode_sentences} if to_sentences else {}
    )
    for expand in (select_roots, *levels.values()):
        before, after = find_unmatched(expand(before), expand(after)), find_unmatched(
            expand(after), expand(before)
        )
    changes = before.withColumn("change", lit("removed")).unionByName(
        after.withColumn("change", lit("added"))
    )
    return changes.select("doc_id", "change", *levels, "n_chars").distinct()
