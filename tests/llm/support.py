"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "İstanbul ÉCOLE Straße 中文 😀",
    "twin text",
    "twin text",
    "\x00\xa0\u3000x\r\n\n",
]
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = "key set size digest rank units spans cuts removed fate rejected score count term row label".split()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build documents with extra columns whose names collide with the operators'. IDs start at 0 unless given."""
    texts = pa.array(list(texts), pa.string())
    arrow_table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": texts,
        }
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))
    )


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def column_by_id(result: DataFrame, column) -> list:
    """Collect one column of a result, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            result.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def sample_texts(location: str) -> list[str]:
    """Read the texts of the sample documents, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{location}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def assert_matches_corpus_sql(result: DataFrame, query: str, location: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB query on the corpus at ``location``."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(location) / name}.parquet'"
        )
    cursor = connection.execute(query)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(result, cursor.fetchall())
