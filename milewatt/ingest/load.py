"""Load delivered files into a new set of tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milewatt.functions.codes import or_zero
from milewatt.ingest import energy_files, survey_files
from milewatt.ingest.keys import RECORD_KEY, flag_duplicates
from milewatt.operators.joins import labelled_union
from milewatt.sources.schemas import ENERGY_CATALOG, STUDY_TABLES, TableSchema
from milewatt.sources.store import Store
from milewatt.workspace import materialize, run_concurrently, scratch_scope

SURVEY_QUARANTINE = "survey_quarantine"
ENERGY_QUARANTINE = "energy_quarantine"


class RejectedLinesError(ValueError):
    """Raised when a strict load rejects one or more lines."""


def _raise_if_rejected(rejected: DataFrame) -> None:
    example = rejected.first()
    if example:
        detail = f"line {example.line_no} of {example.dataset}: {example.reason}"
        raise RejectedLinesError(
            f"Nothing was loaded, because {rejected.count()} lines were rejected, such as {detail}"
        )


def _write_survey(
    store: Store, lines: DataFrame, strict: bool, provenance: bool
) -> None:
    files = survey_files.SurveyFiles(lines)
    validated = flag_duplicates(
        materialize(files.verdicts()), RECORD_KEY, survey_files.PROVENANCE
    )
    store.write(SURVEY_QUARANTINE, survey_files.quarantine(validated))
    rejected = store.read(SURVEY_QUARANTINE)
    if strict:
        _raise_if_rejected(rejected)
    store.write_all(files.typed_tables(rejected, provenance))


def _write_energy(store: Store, lines: DataFrame, strict: bool) -> None:
    validated = energy_files.validate_lines(lines)
    rejected = energy_files.get_rejected_lines(validated)
    if strict:
        _raise_if_rejected(rejected)
    catalog = energy_files.build_catalog(lines).select(*ENERGY_CATALOG.columns)
    series = energy_files.split_series_tables(energy_files.get_valid_values(validated))
    store.write_all(
        {**series, ENERGY_CATALOG.name: catalog, ENERGY_QUARANTINE: rejected}
    )


def load(
    target: str,
    survey_lines: DataFrame | None = None,
    energy_lines: DataFrame | None = None,
    *,
    replace: bool = False,
    strict: bool = False,
    provenance: bool = False,
    publish: bool = True,
) -> Store:
    """Load survey files, energy files or both into typed tables, and publish them atomically at ``target``.

    Invalid lines, and duplicates after the first line per key, go to ``SURVEY_QUARANTINE`` and ``ENERGY_QUARANTINE``.
    An interrupted load publishes nothing and is safe to retry.

    Args:
        target: The output directory.
        survey_lines: The lines of the survey files.
        energy_lines: The lines of the energy files.
        replace: Replace a completed load at the target instead of raising ``FileExistsError``.
        strict: Raise ``RejectedLinesError`` and publish nothing if any line is rejected.
        provenance: Keep each survey row's ``delivery_id`` and ``line_no`` as extra columns.
        publish: If ``False``, the caller publishes the returned store, and can add its own tables to the same commit.
    """
    inputs = [lines for lines in (survey_lines, energy_lines) if lines is not None]
    if not inputs:
        raise ValueError("There are no files to load")
    store = Store.create(inputs[0].sparkSession, target, replace)
    steps = []
    if survey_lines is not None:
        steps.append(partial(_write_survey, store, survey_lines, strict, provenance))
    if energy_lines is not None:
        steps.append(partial(_write_energy, store, energy_lines, strict))
    with scratch_scope(store.spark):
        run_concurrently(store.spark, steps)
    if publish:
        store.publish()
    return store


def load_summary(store: Store) -> DataFrame:
    """Return each loaded table's row count (``stored_rows``) and null count across schema columns (``null_cells``)."""

    def summarize_table(table: TableSchema) -> DataFrame:
        # Emit one character per null. Summing a hundred terms would generate a method too long for the JVM to optimise.
        null_markers = ", ".join(
            f"if(`{name}` IS NULL, 'x', '')" for name in table.columns
        )
        null_counts = store.read(table.name).selectExpr(
            f"octet_length(concat({null_markers})) AS nulls"
        )
        return null_counts.agg(
            count("*").alias("stored_rows"), or_zero(F.sum("nulls")).alias("null_cells")
        )

    return labelled_union(
        {
            table.name: summarize_table(table)
            for table in STUDY_TABLES
            if table.name in store
        },
        "table_name",
    )
