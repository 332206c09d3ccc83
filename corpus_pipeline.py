"""From raw documents to token ids for training: drop toxic text, near copies, repeated passages and benchmark leaks.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. No stage drops a document because its input text is null or empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from milewatt.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    jobs,
    line_dedup,
    toxicity,
)
from milewatt.llm.frames import unique_column_name
from milewatt.session import build_session
from milewatt.workspace import resolve_output_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Rows are scored independently."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Rows with no id or no words are not clustered.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that become empty as a result.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    spans_column = unique_column_name(docs, "removed")
    is_modified = size(spans_column) > 0
    cleaned = line_dedup.remove_duplicate_spans(
        docs, line_dedup.PASSAGES, spans_column=spans_column
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return cleaned.filter(~is_modified | (col("text") != "")).drop(spans_column)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also occur in the benchmark table."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-level BPE ``token_ids`` and ``n_tokens`` columns, overwriting them if they exist."""
    ranks = byte_bpe.Ranks.read(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANKS))
    encoded = docs.withColumn("token_ids", byte_bpe.encode("text", ranks))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under the stage name and read back. Outputs go to ``target``, or by
    default to a new directory in the shared workspace. Scratch tables are released after each stage.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, target, "corpus_pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.target)
