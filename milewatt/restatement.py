"""Restate the study from updated inputs and show how each type of update changes every result."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milewatt import report
from milewatt.assumptions import STUDY, Assumptions
from milewatt.ingest.corrections import write_upserted_and_corrected_trips
from milewatt.ingest.merges import Upsert, merge_release_tables
from milewatt.operators.joins import labelled_union
from milewatt.sources.schemas import TRIPS
from milewatt.sources.store import Store
from milewatt.sources.tables import Tables
from milewatt.workspace import materialize, run_concurrently, scratch_scope

COMPARISON_TABLE = "restatement"


def restate(tables: Tables, target: str, assumptions: Assumptions = STUDY) -> Store:
    """Apply survey deliveries, trip corrections and the energy release in order, computing results at each stage.

    The seven updated tables, their logs and quarantine tables, the six restated results and ``COMPARISON_TABLE`` are
    published atomically. The input tables are not modified, so an interrupted run can safely be retried.
    """
    store = Store(tables.spark, target)
    survey, series = tables.survey(), tables.series()

    def read_updated(names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: store.read(name) for name in names}

    def update_survey() -> DataFrame:
        """Write the four travel tables and return the upserted trip data used by the study, before corrections."""
        upsert = Upsert(tables["survey_lines"], survey)
        trips_name = TRIPS.name
        trip_changes = (
            upsert.replaced_keys(trips_name),
            upsert.delivered[trips_name],
            tables["trip_updates"],
        )
        write_trips = partial(
            write_upserted_and_corrected_trips, store, survey[trips_name], *trip_changes
        )
        other_tables = {
            name: upsert.merged(name) for name in survey if name != trips_name
        } | upsert.logs
        return run_concurrently(
            store.spark, [write_trips, partial(store.write_all, other_tables)]
        )[0]

    def update_series() -> None:
        store.write_all(merge_release_tables(tables["energy_lines"], series))

    def compute_metrics(inputs: dict[str, DataFrame]) -> DataFrame:
        # Force a sort-merge join. Based on file size, the planner would otherwise broadcast millions of vehicle rows.
        hinted_inputs = inputs | {"vehicles": inputs["vehicles"].hint("merge")}
        return materialize(
            report.extract_metrics(
                report.compute_results(hinted_inputs, assumptions=assumptions)
            )
        )

    def write_restated_results() -> DataFrame:
        """Write the restated results and return the metrics before the energy release, sharing the survey scans."""
        travel_results = report.compute_travel_results(
            read_updated(survey), assumptions=assumptions
        )
        totals = report.compute_survey_totals(read_updated(survey), assumptions)
        store.write_all(
            travel_results
            | report.compute_co2_results(
                totals, read_updated(series), assumptions=assumptions
            )
        )
        return report.extract_metrics(
            read_updated(travel_results)
            | report.compute_co2_results(totals, series, assumptions=assumptions)
        )

    with scratch_scope(store.spark):
        initial_tasks = [
            update_survey,
            update_series,
            partial(compute_metrics, survey | series),
        ]
        upserted_trips, _, published_metrics = run_concurrently(
            store.spark, initial_tasks
        )
        upserted_inputs = read_updated(survey) | {TRIPS.name: upserted_trips} | series
        downstream_tasks = [
            write_restated_results,
            partial(compute_metrics, upserted_inputs),
        ]
        after_corrections, after_deliveries = run_concurrently(
            store.spark, downstream_tasks
        )
        stages = {
            "published": published_metrics,
            "after_deliveries": after_deliveries,
            "after_corrections": after_corrections,
            "restated": report.extract_metrics(read_updated(report.QUESTIONS)),
        }
        metrics = labelled_union(stages, "stage")
        pivot_columns = [
            F.max(when(col("stage") == stage, col("figure"))).alias(stage)
            for stage in stages
        ]
        store.write(
            COMPARISON_TABLE,
            metrics.groupBy("question", "parameter", "month").agg(*pivot_columns),
        )
    store.publish()
    return store
