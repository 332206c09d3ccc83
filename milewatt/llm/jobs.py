"""Predefined corpus processing jobs. Each takes a SparkSession and the table directory, and returns a DataFrame.

The tables are ``documents`` (doc_id, text and any additional columns), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url), each stored as a ``<table>.parquet`` file or directory.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    log10,
    octet_length,
    sha2,
    size,
    sort_array,
)

from milewatt.llm import (
    byte_bpe,
    jaccard_join,
    line_dedup,
    quality,
    token_counts,
    toxicity,
)
from milewatt.llm.decontamination import measure_contamination
from milewatt.llm.phrase_index import PhraseIndex
from milewatt.llm.ppm import PpmModel
from milewatt.llm.scoring import UnigramModel, score_documents
from milewatt.llm.url_filter import Rule, classify_urls

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def _read_training_labels(
    spark: SparkSession, location: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, location, "labels")
        .filter(~is_held_out(5))
        .select("doc_id", col(label_column).alias("label"))
    )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out(5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout fold."""
    return toxicity.train(
        read_table(spark, location, "documents"),
        _read_training_labels(spark, location, "toxic"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline, trained on a 90% split."""
    docs = read_table(spark, location, "documents")
    train_docs = docs.filter(~is_held_out(10))
    baseline = UnigramModel(train_docs)
    return score_documents(
        docs, {"base": baseline, "ppm": PpmModel(train_docs)}
    ).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        col("base.n_terms").alias("n_tokens"),
        "base.n_known",
        lit(baseline.total).cast("bigint").alias("train_tokens"),
        col("base.log10_p").alias("base_score"),
        col("ppm.log10_p").alias("score"),
        (-col("ppm.log10_p") / log10(lit(2)) / col("ppm.n_terms")).alias(
            "bits_per_byte"
        ),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the terms in its URL."""
    return classify_urls(read_table(spark, location, "pages"), URL_RULES)


def byte_bpe_round_trip(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.Ranks.read(
        resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_folder)
    )
    encoded = read_table(spark, location, "documents").select(
        "doc_id", byte_bpe.encode("text", ranks).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(byte_bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document with its removed spans."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return line_dedup.remove_duplicate_spans(docs, line_dedup.PASSAGES).withColumn(
        "n_removed_chars", n_removed
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    score = toxicity.toxicity_score("text", train_toxicity_model(spark, location))
    return _predict(read_table(spark, location, "documents"), score, toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words covered by benchmark windows, and compute a digest of the matched item ids."""
    index = PhraseIndex.build(read_table(spark, location, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_table(spark, location, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    model = token_counts.read_piece_model(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder)
    )
    counts = read_table(spark, location, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens("text", model).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained on 80% of the labels."""
    docs = read_table(spark, location, "documents")
    model = quality.train(docs, _read_training_labels(spark, location, "quality"))
    return _predict(docs, quality.quality_score("text", model), quality.THRESHOLD)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_join.group_similar_documents(
        read_table(spark, location, "documents"), words_each=3, similarity=0.9
    )
