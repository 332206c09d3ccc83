"""Tests comparing byte-level BPE with tiktoken and token counts with SentencePiece."""

import hashlib
import struct

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from milewatt.llm import byte_bpe, jobs, token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    random_words,
    sample_texts,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "a",
    "th",
    "e",
    "'s",
    "'",
    "1",
    "é",
    "▁",
    "\xa0",
    "\u3000",
    "\x1c",
    "中",
    "😀",
    "-",
    "<s>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"),
    st.sampled_from([1, 1, 2, 3, 33]),
)
TEXT_BATCHES = st.lists(
    st.lists(REPEATED_FRAGMENTS, max_size=10).map("".join), min_size=1, max_size=8
)
LONG_TEXTS = [
    " ".join(random_words(0, 100_000)),
    "a" * 30_000,
    " " * 5_001 + "x",
    "\u088f's",
]

deterministic_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoding(ranks):
    rank_by_token = {token: rank for rank, token in enumerate(ranks.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=rank_by_token,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.Ranks.read(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def encoding(ranks):
    return build_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_piece_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )


@deterministic_settings
@given(TEXT_BATCHES)
def test_bpe_token_ids_match_tiktoken(ranks, encoding, texts):
    assert byte_bpe.encode_block(pa.array(texts), ranks).to_pylist() == list(
        map(encoding.encode_ordinary, texts)
    )


def test_bpe_handles_merges_that_create_lower_rank_pairs():
    tokens = [
        bytes([byte]) for byte in range(256)
    ] + b"aba aaaa bab aaa ab aa bbbbb ba".split()
    ranks = byte_bpe.Ranks({token: rank for rank, token in enumerate(tokens)})
    texts = [f"{i:b}"[1:].replace("0", "a").replace("1", "b") for i in range(1, 4096)]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert byte_bpe.encode_block(pa.array(texts), ranks).to_pylist() == expected


@deterministic_settings
@given(TEXT_BATCHES)
def test_batched_token_counts_match_sentencepiece(pieces, processor, texts):
    assert pieces.count_block(pa.array(texts)).to_pylist() == [
        len(processor.encode(text)) for text in texts
    ]


def test_bpe_round_trips_edge_case_and_long_texts(spark, ranks, encoding):
    texts = [text or "" for text in EDGE_CASE_TEXTS + LONG_TEXTS]
    encoded_df = documents(spark, EDGE_CASE_TEXTS + LONG_TEXTS).withColumn(
        "ids", byte_bpe.encode("text", ranks, 20)
    )
    actual = column_by_id(encoded_df, F.struct("ids", byte_bpe.decode("ids", ranks)))
    assert list(map(tuple, actual)) == [
        (encoding.encode_ordinary(text), text.encode()) for text in texts
    ]


def test_count_tokens_handles_edge_case_and_long_texts(spark, pieces, processor):
    counts = column_by_id(
        documents(spark, EDGE_CASE_TEXTS + LONG_TEXTS),
        token_counts.count_tokens("text", pieces),
    )
    assert counts == [
        len(processor.encode(text or "")) for text in EDGE_CASE_TEXTS + LONG_TEXTS
    ]


def test_handles_empty_input_and_null_ids_and_rejects_unknown_ids(spark, ranks, pieces):
    token_ids = byte_bpe.encode("text", ranks)
    assert (
        documents(spark, [])
        .select(token_ids, token_counts.count_tokens("text", pieces))
        .collect()
        == []
    )
    null_ids = lit(None).cast("array<int>")
    assert tuple(
        spark.range(1)
        .select(byte_bpe.decode(null_ids, ranks), byte_bpe.pack_token_ids(null_ids))
        .first()
    ) == (b"", b"")
    with pytest.raises(PythonException):
        spark.range(1).select(byte_bpe.decode(lit([10**6]), ranks)).collect()


def test_tokenizer_jobs_match_reference_libraries(spark, sample, encoding, processor):
    def compute_expected_digests(text):
        token_ids = encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    def compute_expected_counts(text):
        num_tokens = len(processor.encode(text))
        return len(text.encode()), num_tokens, num_tokens > 4096

    for job, reference_fn in (
        (jobs.byte_bpe_round_trip, compute_expected_digests),
        (jobs.document_token_counts, compute_expected_counts),
    ):
        assert_same_rows(
            job(spark, sample),
            [
                (doc_id, *reference_fn(text))
                for doc_id, text in enumerate(sample_texts(sample))
            ],
        )
