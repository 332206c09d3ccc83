"""Detect and remove documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from milewatt.llm.frames import drop_rejected
from milewatt.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the (first_word, end_word) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end_word"])
        new_words = max_end - greatest(acc["reach"], span["first_word"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    initial = expr("named_struct('words', 0L, 'reach', 0L)")
    return aggregate(sort_array(spans), initial, merge_span)["words"]


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with word windows from the benchmark items (``item_id``, ``text``).

    A word is a hit if it falls within any ``PhraseIndex.search`` match. A document is contaminated if it has hits and
    they make up at least ``min_hit_percent`` of its words. Every indexed row gets a result, and duplicate rows get the
    same one. Documents with no words are clean, as are all documents when the benchmark is empty. Items that share an
    id count as one. Items with a null id produce hits but are omitted from ``item_ids``.

    Returns:
        A DataFrame with ``doc_id``, ``key``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated``.
    """
    matches = (
        index.search(benchmark, window, slop)
        .groupBy("key")
        .agg(
            _count_covered_words(collect_set(struct("first_word", "end_word"))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_count = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            "key",
            "n_words",
            hit_count.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            (
                (hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words"))
            ).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all columns."""
    report = measure_contamination(
        PhraseIndex.build(docs), benchmark, window, min_hit_percent
    )
    return drop_rejected(docs, report.filter("contaminated"))
