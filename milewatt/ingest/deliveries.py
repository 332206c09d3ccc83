"""Load survey deliveries atomically: each delivery is either fully committed or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from milewatt.ingest.headers import FILE_KEY
from milewatt.ingest.keys import KEY_FIELDS
from milewatt.ingest.survey_files import SurveyFiles
from milewatt.operators.joins import broadcast_or_salted_join, labelled_union
from milewatt.sources.schemas import SURVEY_TABLES
from milewatt.sources.store import Store
from milewatt.workspace import materialize, scratch_scope

COMMITTED_FILES = "committed_files"
REJECTED_FILES = "refused_files"


def _count_errors(files: SurveyFiles) -> DataFrame:
    """Count the ``data_lines``, ``bad_lines`` and ``repeated_keys`` in each file."""
    is_valid = col("reason").isNull()
    key_counts = (
        files.verdicts()
        .groupBy(*FILE_KEY, *KEY_FIELDS)
        .agg(count("*").alias("all"), count_if(is_valid).alias("good"))
    )
    file_counts = key_counts.groupBy(*FILE_KEY).agg(
        F.sum("all").alias("data_lines"),
        F.sum(col("all") - col("good")).alias("bad_lines"),
        F.sum(greatest(col("good") - 1, lit(0))).alias("repeated_keys"),
    )
    return files.layouts.select(*FILE_KEY).join(file_counts, FILE_KEY, "left").fillna(0)


def _get_valid_deliveries(error_counts: DataFrame) -> DataFrame:
    is_complete = count_if(
        col("dataset").isin([table.name for table in SURVEY_TABLES])
    ) == len(SURVEY_TABLES)
    has_no_errors = F.sum(col("bad_lines") + col("repeated_keys")) == 0
    return (
        error_counts.groupBy("delivery_id")
        .agg((is_complete & has_no_errors).alias("flawless"))
        .filter("flawless")
    )


def commit_deliveries(lines: DataFrame, target: str) -> Store:
    """Append to ``target`` every delivery that has all four files, no invalid lines and no duplicate keys.

    Stored rows include their ``delivery_id``, and keys only need to be unique within a delivery. Deliveries that are
    already committed are skipped, so the job is safe to rerun after an interruption or after fixing a rejected
    delivery. ``REJECTED_FILES`` lists the files rejected by the latest run.
    """
    store = Store(lines.sparkSession, target)
    if COMMITTED_FILES in store:
        committed_ids = store.read(COMMITTED_FILES).select("delivery_id")
        lines = broadcast_or_salted_join(
            lines, committed_ids, ["delivery_id"], ["line_no"], "left_anti"
        )
    with scratch_scope(store.spark):
        files = SurveyFiles(lines)
        error_counts = materialize(_count_errors(files))
        valid_deliveries = _get_valid_deliveries(error_counts)
        accepted = SurveyFiles(
            lines, files.layouts.join(valid_deliveries, "delivery_id", "left_semi")
        )
        committed = error_counts.join(valid_deliveries, "delivery_id", "left_semi")
        store.append_all(
            {**accepted.typed_tables(provenance=True), COMMITTED_FILES: committed}
        )
        store.write(
            REJECTED_FILES,
            error_counts.join(valid_deliveries, "delivery_id", "left_anti"),
        )
    store.publish()
    return store


def get_row_provenance(store: Store, *columns: str) -> DataFrame:
    """Return the source file key of each row in the four travel tables, plus any additional ``columns``."""
    tables = {
        table.name: store.read(table.name).select("delivery_id", *columns)
        for table in SURVEY_TABLES
    }
    return labelled_union(tables, "dataset")


def delivery_report(store: Store) -> DataFrame:
    """Return each file's error counts, whether its delivery was ``committed``, and its ``stored_rows`` count."""
    committed = store.read(COMMITTED_FILES).withColumn("committed", lit(True))
    rejected = store.read(REJECTED_FILES).withColumn("committed", lit(False))
    row_counts = (
        get_row_provenance(store)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("stored_rows"))
    )
    return committed.unionByName(rejected).join(row_counts, FILE_KEY, "left").fillna(0)
