"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milewatt import Tables
from milewatt.plans import sql_parts, streams
from milewatt.plans.catalog import JOBS, get_job_sql
from milewatt.sources.store import Store
from milewatt.streaming import corrections, deliveries, trips
from tests.awkward import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    make_file_lines,
    collect_sorted_rows,
)


class StreamFeeder:
    """Write the edge-case tables to a directory, delivering one of them incrementally in shuffled chunks."""

    def __init__(self, base_dir: Path, streamed_table: str, pieces: int) -> None:
        tables = generate_edge_case_tables()
        rows = tables.pop(streamed_table)
        random.Random(0).shuffle(rows)
        self.location = str(base_dir)
        self._inbox = base_dir / f"{streamed_table}.parquet"
        self._inbox.mkdir(parents=True)
        self._pieces = [
            build_arrow_table(streamed_table, rows[start::pieces])
            for start in range(pieces)
        ]
        for name, static_rows in tables.items():
            pq.write_table(
                build_arrow_table(name, static_rows), base_dir / f"{name}.parquet"
            )

    def deliver(self, pieces: int = 1) -> None:
        for _ in range(pieces):
            staging_path = self._inbox / ".arriving"
            pq.write_table(self._pieces.pop(), staging_path)
            staging_path.rename(self._inbox / f"piece-{len(self._pieces)}.parquet")


@pytest.fixture
def interrupted(spark, tmp_path, target, stopped):
    """Run a job over three input files, interrupting it once just after a batch is published and once just before."""

    def run(job, streamed_table):
        feeder = StreamFeeder(tmp_path / "tables", streamed_table, pieces=3)
        for after_publishing in (True, False):
            feeder.deliver()
            with stopped(after_publishing):
                job(spark, feeder.location, target)
        feeder.deliver()
        return job(spark, feeder.location, target)

    return run


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        ("stream_distance_cdf", "trips"),
        ("stream_co2_baseline", "trips"),
        ("stream_trip_upsert", "trip_updates"),
        ("stream_survey_ingest", "survey_lines"),
    ],
)
def test_interrupted_stream_matches_batch_result(interrupted, awkward, job, streamed):
    assert_matches_sql(interrupted(JOBS[job], streamed), get_job_sql(job), awkward)


def test_updates_are_counted_and_late_updates_stored_exactly_once(
    spark, interrupted, awkward, target
):
    counts = interrupted(streams.stream_update_intake, "trip_updates")
    assert_matches_sql(counts, streams.STREAM_UPDATE_INTAKE_SQL, awkward)
    late_updates_sql = "SELECT DISTINCT * FROM trip_updates WHERE received_at > edited_at + INTERVAL 7 DAY"
    assert_matches_sql(
        Store(spark, target).read(corrections.LATE_UPDATES), late_updates_sql, awkward
    )
    state = spark.read.format("statestore").load(f"{target}/_checkpoint")
    assert [len(state.schema[field].dataType) for field in ("key", "value")] == [1, 1]


def test_vehicle_is_flagged_once_per_range_when_first_exceeded(interrupted, awkward):
    flags = interrupted(streams.stream_over_range_vehicles, "trips").collect()
    expected_sql = f"""
        WITH {sql_parts.DRIVEN_DAYS}
        SELECT houseid, vehid, r, tdaydate, mpd FROM driven_days, unnest([84, 107, 208, 270]) ranges(r) WHERE mpd > r"""
    final_miles = {
        row[:4]: row[4]
        for row in create_duckdb_connection(awkward).execute(expected_sql).fetchall()
    }
    assert_same_rows([flag[:4] for flag in flags], final_miles)
    assert all(
        flag.range_miles < flag.miles_at_flag <= final_miles[flag[:4]] for flag in flags
    )
    assert any(flag.miles_at_flag < final_miles[flag[:4]] for flag in flags)


def test_streaming_upsert_compacts_table_parts(spark, awkward, tmp_path, target):
    feeder = StreamFeeder(tmp_path / "tables", "trip_updates", pieces=10)
    feeder.deliver(10)
    updates = Tables(spark, feeder.location).stream("trip_updates", files_per_batch=1)
    store = corrections.trip_upsert(updates).catch_up(target)
    assert (store.version, len(store.parts(corrections.TRIP_STATES))) == (10, 2)
    assert_matches_sql(
        corrections.read_current_trips(store), streams.STREAM_TRIP_UPSERT_SQL, awkward
    )


def test_ingest_compacts_parts_skips_empty_parts_and_clears_buffered_lines(
    spark, tmp_path, target
):
    header, *data_lines = make_file_lines(
        "households", ["houseid", *"ABCDEF"], delivery_id=1
    )
    inbox = tmp_path / "survey_lines.parquet"
    inbox.mkdir()
    for index, line in enumerate([*data_lines[:2], header, *data_lines[2:]]):
        pq.write_table(
            build_arrow_table("survey_lines", [line]), inbox / f"{index}.parquet"
        )
        os.utime(inbox / f"{index}.parquet", (index + 1, index + 1))
    store = deliveries.ingest_lines(
        Tables(spark, str(tmp_path)).stream("survey_lines", 1)
    ).catch_up(target)
    part_counts = {
        name: len(store.parts(name))
        for name in ("households", "trips", "survey_quarantine", "early_lines")
    }
    assert (store.version, part_counts) == (
        7,
        {"households": 2, "trips": 0, "survey_quarantine": 0, "early_lines": 0},
    )
    assert collect_sorted_rows(store.read("households"), "houseid") == list(
        zip("ABCDEF")
    )


def test_stream_can_start_with_empty_source(spark, awkward, tmp_path, target):
    feeder = StreamFeeder(tmp_path / "tables", "trips", pieces=1)
    initial_cdf = streams.stream_distance_cdf(spark, feeder.location, target)
    assert_same_rows(initial_cdf, [(miles, 0, 0, None) for miles in range(5, 101, 5)])
    feeder.deliver()
    final_cdf = streams.stream_distance_cdf(spark, feeder.location, target)
    assert_matches_sql(final_cdf, streams.STREAM_DISTANCE_CDF_SQL, awkward)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_publishes_as_trips_arrive(spark, awkward, tmp_path, target):
    feeder = StreamFeeder(tmp_path / "tables", "trips", pieces=2)
    tables = Tables(spark, feeder.location)
    job = trips.co2_baseline(
        tables.stream("trips"), tables["vehicles"], tables["households"]
    )
    query = job.start(target, interval="200 milliseconds")
    try:
        for batch_id in range(2):
            feeder.deliver()
            deadline = time.monotonic() + 120
            while Store(spark, target).batch_id < batch_id:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        query.stop()
    assert_matches_sql(
        Store(spark, target).read(trips.CO2_BASELINE),
        streams.STREAM_CO2_BASELINE_SQL,
        awkward,
    )


def test_inbox_csv_files_are_ingested_exactly_once(spark, tmp_path, target):
    inbox = tmp_path / "the inbox"
    # The unparseable number is synthetic test data.
    for delivery_id, csv_text in [
        (2, "houseid,hhsize\nA,1\nA,2\nB,many\n"),
        (1, "HOUSEID\nC\n"),
    ]:
        (inbox / str(delivery_id)).mkdir(parents=True)
        (inbox / str(delivery_id) / "households.csv").write_text(csv_text)
        store = deliveries.ingest_inbox(spark, str(inbox)).catch_up(target)
    assert collect_sorted_rows(deliveries.landing_report(store)) == [
        (1, "households", 1, 0, 1),
        (2, "households", 2, 1, 1),
    ]
    assert collect_sorted_rows(deliveries.read_quarantined_lines(store)) == [
        (2, "households", 4, "not_a_number", "hhsize", "B,many")
    ]
