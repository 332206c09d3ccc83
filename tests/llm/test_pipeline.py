"""End-to-end pipeline tests on the sample corpus with injected test cases. The toxic text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from milewatt.llm import byte_bpe, jobs
from milewatt.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words


def test_pipeline_filters_injected_cases_and_preserves_clean_documents(
    spark, data_root, tmp_path
):
    sample_dir = data_root / "sf0.01"
    clean_text, original_text, passage, prefix, other_prefix, toxic_prefix = (
        " ".join(random_words(seed, 120)) for seed in range(6)
    )
    benchmark_text = pq.read_table(sample_dir / "benchmark.parquet")["text"][0].as_py()
    unchanged_docs = {
        9000: clean_text,
        9001: original_text,
        9002: f"{prefix} {passage}",
        9003: None,
        9004: "",
    }
    dropped_docs = {
        9010: original_text,
        9011: f"{original_text} more",
        9012: f"quoted {benchmark_text}",
        9013: f"{toxic_prefix} you stupid idiot",
    }
    injected_docs = {
        **unchanged_docs,
        **dropped_docs,
        9020: f"{other_prefix} {passage} and on",
    }
    # Use the lowest id, or deduplication would keep the benchmark item's first copy in another document.
    ids = [-1 if doc_id == 9012 else doc_id for doc_id in injected_docs]
    injected_table = pa.table({"doc_id": ids, "text": list(injected_docs.values())})
    corpus = pa.concat_tables(
        [pq.read_table(sample_dir / "documents.parquet"), injected_table],
        promote_options="default",
    )
    pq.write_table(corpus, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(sample_dir / name)

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*corpus.column_names, "token_ids", "n_tokens"]
    decoded_col = byte_bpe.decode(
        "token_ids",
        byte_bpe.Ranks.read(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANKS)),
    )
    rows_by_id = {
        row.doc_id: row
        for row in result_df.withColumn("decoded", decoded_col).collect()
    }
    assert all(row.decoded == (row.text or "").encode() for row in rows_by_id.values())
    assert {
        doc_id: rows_by_id[doc_id].text for doc_id in unchanged_docs
    } == unchanged_docs
    assert not rows_by_id.keys() & {-1, *dropped_docs}
    deduped_row = rows_by_id[9020]
    assert (
        deduped_row.text.startswith(other_prefix)
        and deduped_row.n_chars == len(deduped_row.text) < len(other_prefix) + 150
    )
    assert len(rows_by_id) > 0.6 * len(corpus)


def test_all_stages_handle_edge_cases_extra_columns_and_empty_input(spark, data_root):
    for texts, expected_count in ((EDGE_CASE_TEXTS, len(EDGE_CASE_TEXTS) - 1), ([], 0)):
        docs_df = documents(spark, texts)
        input_dtypes = docs_df.dtypes
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = materialize(stage(spark, docs_df, str(data_root / "sf0.001")))
        assert docs_df.count() == expected_count
