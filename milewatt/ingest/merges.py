"""Merge newly delivered files into existing tables.

The merged tables are written as new parts at the target and published together. The target may be the directory that
holds the existing tables: their files are not modified, and readers switch to the new tables atomically.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from milewatt.ingest import energy_files, survey_files
from milewatt.ingest.keys import (
    KEY_FIELDS,
    RECORD_KEY,
    format_record_key,
    flag_duplicates,
    get_stored_keys,
)
from milewatt.ingest.load import ENERGY_QUARANTINE, SURVEY_QUARANTINE
from milewatt.operators.joins import sparse_join
from milewatt.sources.schemas import SCHEMAS, SURVEY_TABLES
from milewatt.sources.store import Store, publish_tables
from milewatt.workspace import materialize, scratch_scope, repartition_if_needed

SURVEY_CHANGES = "survey_changes"
ENERGY_CHANGES = "energy_changes"
ENERGY_REVISIONS = "energy_revisions"


class Upsert:
    """An upsert of delivered ``lines`` into the four ``stored`` travel tables, using the last valid line per key.

    Attributes:
        delivered: The rows to insert or update, by table.
        logs: ``SURVEY_CHANGES`` lists the upserted keys, and ``SURVEY_QUARANTINE`` the invalid and superseded lines.
    """

    def __init__(self, lines: DataFrame, stored: Mapping[str, DataFrame]) -> None:
        files = survey_files.SurveyFiles(lines)
        validated = materialize(files.verdicts())
        validated = materialize(
            flag_duplicates(
                validated, RECORD_KEY, survey_files.PROVENANCE, keep_last=True
            )
        )
        rejected = survey_files.quarantine(validated)
        upsert_keys = validated.filter(col("reason").isNull()).select(
            *RECORD_KEY, "delivery_id"
        )
        self._stored = stored
        self._replaced = materialize(
            sparse_join(get_stored_keys(stored), upsert_keys, RECORD_KEY, "left_semi")
        )
        changes = upsert_keys.join(
            self._replaced.withColumn("outcome", lit("replaced")).hint("merge"),
            RECORD_KEY,
            "left",
        )
        self.delivered = files.typed_tables(rejected)
        self.logs = {
            SURVEY_CHANGES: changes.fillna({"outcome": "added"}),
            SURVEY_QUARANTINE: rejected,
        }

    def replaced_keys(self, table: str) -> DataFrame:
        """Return the keys of the stored rows that the upsert replaces."""
        key = SCHEMAS[table].key
        return (
            self._replaced.filter(col("dataset") == table)
            .select(*KEY_FIELDS[: len(key)])
            .toDF(*key)
        )

    def merged(self, table: str) -> DataFrame:
        """Return the union of the unchanged stored rows and the delivered rows."""
        unchanged = sparse_join(
            repartition_if_needed(self._stored[table]),
            self.replaced_keys(table),
            SCHEMAS[table].key,
            "left_anti",
        )
        return unchanged.unionByName(self.delivered[table])


def build_upserted_tables(
    lines: DataFrame, stored: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the four travel tables after upserting the last valid delivered line per key.

    ``SURVEY_CHANGES`` lists the upserted keys, and ``SURVEY_QUARANTINE`` the invalid and superseded lines.
    """
    upsert = Upsert(lines, stored)
    return {table: upsert.merged(table) for table in upsert.delivered} | upsert.logs


def upsert_deliveries(
    lines: DataFrame, stored: Mapping[str, DataFrame], target: str
) -> Store:
    """Publish the result of ``build_upserted_tables`` at ``target``."""
    with scratch_scope(lines.sparkSession):
        return publish_tables(build_upserted_tables(lines, stored), target)


def upsert_report(store: Store) -> DataFrame:
    """Report each merged record's outcome ('kept', 'replaced' or 'added'), delivery, month and state."""
    records = get_stored_keys(
        {table.name: store.read(table.name) for table in SURVEY_TABLES},
        "tdaydate",
        "hhstate",
    )
    outcomes = sparse_join(
        records, store.read(SURVEY_CHANGES), RECORD_KEY, "left"
    ).fillna({"outcome": "kept"})
    return outcomes.select(
        "dataset", format_record_key(), "outcome", "delivery_id", "tdaydate", "hhstate"
    )


def merge_release_tables(
    lines: DataFrame, stored: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Merge a newer release into the three series tables, keeping one row per series and month.

    ``ENERGY_CHANGES`` has the outcome for every series-month, ``ENERGY_REVISIONS`` the values that changed, and
    ``ENERGY_QUARANTINE`` the rejected lines.
    """
    validated = energy_files.validate_lines(lines)
    merged = materialize(
        energy_files.merge_release(stored, energy_files.get_valid_values(validated))
    )
    return {
        **energy_files.split_series_tables(merged),
        ENERGY_CHANGES: merged,
        ENERGY_REVISIONS: merged.filter(col("outcome") == "revised").drop("outcome"),
        ENERGY_QUARANTINE: energy_files.get_rejected_lines(validated),
    }


def merge_energy_release(
    lines: DataFrame, stored: Mapping[str, DataFrame], target: str
) -> Store:
    """Publish the result of ``merge_release_tables`` at ``target``."""
    with scratch_scope(lines.sparkSession):
        return publish_tables(merge_release_tables(lines, stored), target)
