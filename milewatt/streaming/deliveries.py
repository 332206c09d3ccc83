"""Stream survey files into typed landing tables. Key constraints are not checked here: every valid line is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from milewatt.ingest import survey_files
from milewatt.ingest.deliveries import get_row_provenance
from milewatt.ingest.headers import FILE_KEY, LINE_KEY, get_file_layouts
from milewatt.ingest.load import SURVEY_QUARANTINE
from milewatt.operators.joins import broadcast_or_salted_join
from milewatt.sources.csv_files import DELIVERY_FILE_GLOB, read_delivered_files
from milewatt.sources.store import Store
from milewatt.sources.tables import FILES_PER_BATCH
from milewatt.streaming.job import StreamJob
from milewatt.workspace import materialize

HEADERS = "headers"
EARLY_LINES = "early_lines"


def _pop_buffered_lines(store: Store, files: DataFrame) -> DataFrame:
    """Remove the given files' lines from ``EARLY_LINES`` and return them."""
    buffered_lines = store.read(EARLY_LINES)
    ready_lines = broadcast_or_salted_join(
        buffered_lines, files, FILE_KEY, LINE_KEY, "left_semi"
    )
    if not ready_lines.isEmpty():
        store.clear(EARLY_LINES)
        store.accumulate(
            EARLY_LINES,
            broadcast_or_salted_join(
                buffered_lines, files, FILE_KEY, LINE_KEY, "left_anti"
            ),
        )
    return ready_lines


def _ingest_batch(store: Store, lines: DataFrame) -> None:
    """Append valid lines to the landing tables and quarantine invalid ones.

    A file's lines may span several batches. Its header is stored for later batches, and lines that precede it are
    buffered in ``EARLY_LINES`` until it arrives.
    """
    lines = lines.select(*LINE_KEY, "line_text")
    layouts = materialize(get_file_layouts(lines))
    new_headers = layouts.filter("has_header")
    if HEADERS in store:
        stored_headers = store.read(HEADERS).join(layouts, FILE_KEY, "left_semi")
        layouts = layouts.join(stored_headers, FILE_KEY, "left_anti").unionByName(
            stored_headers
        )
    if store.parts(EARLY_LINES):
        lines = lines.unionByName(
            _pop_buffered_lines(store, new_headers.select(*FILE_KEY))
        )
    files = survey_files.SurveyFiles(lines, layouts)
    rejected = materialize(files.verdicts()).filter(col("reason").isNotNull())
    is_missing_header = col("reason") == survey_files.MISSING_HEADER
    store.accumulate(HEADERS, new_headers)
    store.accumulate(
        EARLY_LINES, rejected.filter(is_missing_header).select(*LINE_KEY, "line_text")
    )
    invalid_lines = survey_files.quarantine(rejected.filter(~is_missing_header))
    store.accumulate_all(
        {
            **files.typed_tables(rejected, provenance=True),
            SURVEY_QUARANTINE: invalid_lines,
        }
    )


def ingest_lines(lines: DataFrame) -> StreamJob:
    """Ingest a stream of numbered survey file lines."""
    return StreamJob(
        lines, lambda store, batch_df: _ingest_batch(store, materialize(batch_df))
    )


def ingest_inbox(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Ingest CSV files from ``<inbox>/<delivery id>/<table>.csv``. Files must be complete when they appear.

    The stream contains only file paths, at most ``files_per_batch`` per batch. Each batch then reads its files in
    blocks, so a large file is split across tasks.
    """
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(f"{inbox}/{DELIVERY_FILE_GLOB}")
    )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        _ingest_batch(
            store,
            read_delivered_files(store.spark, [row.path for row in batch_df.collect()]),
        )

    return StreamJob(file_stream.select("path"), apply_batch)


def read_quarantined_lines(store: Store) -> DataFrame:
    """Return all lines that were not loaded: invalid lines, and those whose file has no header yet."""
    headerless_lines = store.read(EARLY_LINES).withColumn(
        "reason", lit(survey_files.MISSING_HEADER)
    )
    return store.read(SURVEY_QUARANTINE).unionByName(
        headerless_lines, allowMissingColumns=True
    )


def landing_report(store: Store) -> DataFrame:
    """Return per-file counts of ``stored_rows``, ``rejected_lines`` and distinct stored ``households``."""
    stored = (
        get_row_provenance(store, "houseid")
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("houseid").alias("households"),
        )
    )
    rejected = (
        read_quarantined_lines(store)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("rejected_lines"))
    )
    report = (
        store.read(HEADERS)
        .select(*FILE_KEY)
        .join(rejected, FILE_KEY, "full")
        .join(stored, FILE_KEY, "left")
    )
    return report.select(
        *FILE_KEY, "stored_rows", "rejected_lines", "households"
    ).fillna(0)
