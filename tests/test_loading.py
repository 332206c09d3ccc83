"""Test loading CSV files into typed tables. The invalid lines are synthetic."""

import csv
import gzip
import re
from decimal import Decimal

import pytest

from milewatt import Tables
from milewatt.ingest import deliveries
from milewatt.ingest.load import (
    ENERGY_QUARANTINE,
    SURVEY_QUARANTINE,
    RejectedLinesError,
    load,
)
from milewatt.ingest.survey_files import SurveyFiles
from milewatt.plans import loading
from milewatt.sources import csv_files
from milewatt.sources.schemas import SURVEY_TABLES
from milewatt.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_file_lines,
    collect_sorted_rows,
    table,
)


def survey_lines(spark, *files):
    rows = [
        row
        for delivery_id, dataset, lines in files
        for row in make_file_lines(dataset, lines, delivery_id=delivery_id)
    ]
    return table(spark, "survey_lines", rows)


def make_complete_delivery(delivery_id, *trip_lines):
    return [
        (delivery_id, "households", ["houseid", "H"]),
        (delivery_id, "vehicles", ["houseid,vehid"]),
        (delivery_id, "persons", ["houseid,personid", "H,01"]),
        (delivery_id, "trips", ["houseid,personid,tdtrpnum", *trip_lines]),
    ]


def test_csv_round_trip_preserves_all_survey_columns(
    spark, data_root, tmp_path, target
):
    source_tables = Tables(spark, str(data_root / "sf0.001")).survey()
    for name, df in source_tables.items():
        # Empty CSV fields are not read as null, so rows containing nulls can't round-trip.
        source_tables[name] = [
            row for row in collect_sorted_rows(df) if None not in row
        ]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            header = [column.upper() for column in df.columns]
            csv.writer(file).writerows(
                row[::-1] for row in [header, *source_tables[name]]
            )
    csv_paths = {name: str(tmp_path / f"{name}.csv") for name in source_tables}
    load(target, csv_files.read_survey_files(spark, csv_paths), strict=True)
    for name, df in Tables(spark, target).survey().items():
        assert (
            df.dtypes
            == spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet")).dtypes
        )
        assert len(source_tables[name]) > 100
        assert_same_rows(df, source_tables[name])


def test_line_numbers_are_correct_across_input_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 2001)]
    for delivery_id in ("7", "12"):
        (tmp_path / delivery_id).mkdir()
    (tmp_path / "7/trips.csv").write_text(
        "\r\n".join(lines) + "\r\n", encoding="utf-8-sig"
    )
    (tmp_path / "12/persons.csv.gz").write_bytes(gzip.compress(b"a\nb"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = csv_files.read_deliveries(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        lines_df, survey_lines(spark, (7, "trips", lines), (12, "persons", ["a", "b"]))
    )


def test_file_outside_delivery_directory_is_rejected(spark, tmp_path):
    (tmp_path / "trips.csv").write_text("houseid\n")
    with pytest.raises(Exception, match="Not a <delivery id>/<table>.csv path"):
        csv_files.read_deliveries(spark, str(tmp_path))


def test_field_errors_are_classified_by_type(spark):
    lines = ["HOUSEID,hhsize,wthhfin,hhstate"]
    lines += [
        "A,32767,1e308,éé   ",
        'B,32768,1e309," AB"',
        "C,2.5, ,AB",
        "D,,nan,",
        "E",
    ]
    errors_df = SurveyFiles(
        survey_lines(spark, (1, "households", lines))
    ).field_errors()
    assert collect_sorted_rows(
        errors_df, "line_no", "column_name", "problem", "raw_value"
    ) == [
        (3, "hhsize", "overflow", "32768"),
        (3, "hhstate", "too_long", " AB"),
        (3, "wthhfin", "overflow", "1e309"),
        (4, "hhsize", "not_a_number", "2.5"),
        (4, "wthhfin", "empty_number", " "),
        (5, "hhsize", "empty_number", ""),
        (5, "wthhfin", "not_a_number", "nan"),
        (6, "", "malformed", None),
    ]


def test_every_decimal_type_overflows_exactly_at_its_limit(spark):
    column_by_type = {
        field.data_type: (schema, field.name)
        for schema in SURVEY_TABLES
        for field in schema.fields
    }
    files, expected_errors = [], []
    for delivery_id, data_type in enumerate(
        name for name in column_by_type if name.startswith("decimal")
    ):
        schema, column = column_by_type[data_type]
        precision, scale = map(int, re.findall("[0-9]+", data_type))
        max_value = f"{'9' * (precision - scale)}.{'9' * scale}"
        valid_values = [
            max_value,
            f"-{max_value}4999",
            f"8{max_value[1:]}5",
            f"000{max_value}",
        ]
        overflow_values = [
            f"{max_value}5",
            f"-{max_value}5",
            f"1{'0' * (precision - scale)}",
            f"1e{precision - scale}",
        ]
        lines = [
            ",".join([*schema.key, column]),
            *[
                "1," * len(schema.key) + value
                for value in valid_values + overflow_values
            ],
        ]
        files.append((delivery_id, schema.name, lines))
        expected_errors += [(column, "overflow", value) for value in overflow_values]
    errors_df = SurveyFiles(survey_lines(spark, *files)).field_errors()
    assert_same_rows(
        errors_df.select("column_name", "problem", "raw_value"), expected_errors
    )


def test_every_data_line_is_loaded_or_quarantined(spark, target):
    vehicle_lines = [
        "vehid,houseid,vehyear",
        "01,H,9999.995",
        "01,H,9999.994",
        '01,"H  ",1',
        ",O'Neil,-1.2345e1",
        "",
    ]
    lines_df = survey_lines(
        spark,
        (1, "vehicles", vehicle_lines),
        (2, "vehicles", ["houseid,vehid", "H,01"]),
        (2, "persons", ["houseid", "H"]),
        (2, "pets", ["houseid", "H"]),
    )
    store = load(target, lines_df)
    assert collect_sorted_rows(
        store.read("vehicles"), "houseid", "vehid", "vehyear", "epatmpg"
    ) == [
        ("H", "01", Decimal("9999.99"), None),
        ("O'Neil", "", Decimal("-12.35"), None),
    ]
    assert collect_sorted_rows(
        store.read(SURVEY_QUARANTINE),
        "delivery_id",
        "dataset",
        "line_no",
        "reason",
        "column_name",
    ) == [
        (1, "vehicles", 2, "overflow", "vehyear"),
        (1, "vehicles", 4, "repeated_key", None),
        (1, "vehicles", 6, "malformed", None),
        (2, "persons", 2, "unusable_header", None),
        (2, "pets", 2, "unusable_header", None),
        (2, "vehicles", 2, "repeated_key", None),
    ]


def test_energy_files_load_into_series_tables_and_shared_catalog(spark, target):
    generation_lines = ["h", "A,200801,Not Available,1,First,kWh"]
    generation_lines += ["A,200801,5,1,Renamed,kWh", "D,200813,1e12,4,Fourth,kWh", "A"]
    rows = make_file_lines("generation", generation_lines) + make_file_lines(
        "electric_co2", ["h", "A,200801,1.2345,1,First,kWh"]
    )
    store = load(target, energy_lines=table(spark, "energy_lines", rows))
    assert collect_sorted_rows(store.read("generation")) == [("A", 200801, None)]
    assert collect_sorted_rows(store.read("electric_co2")) == [
        ("A", 200801, Decimal("1.235"))
    ]
    assert collect_sorted_rows(store.read("energy_catalog")) == [
        ("A", 1, "First", "kWh")
    ] * 2 + [("D", 4, "Fourth", "kWh")]
    reasons = collect_sorted_rows(store.read(ENERGY_QUARANTINE), "line_no", "reason")
    assert reasons == [(3, "repeated_key"), (4, "overflow"), (5, "malformed")]


def test_strict_load_commits_nothing_on_duplicate_key(spark, target):
    with pytest.raises(RejectedLinesError, match="line 3 of trips"):
        load(
            target,
            survey_lines(spark, *make_complete_delivery(1, "H,01,01", "H,01,01")),
            strict=True,
        )
    assert Store(spark, target).version == 0


def test_load_is_atomic_and_overwrites_only_on_request(spark, awkward, target, stopped):
    with stopped():
        loading.study_load(spark, awkward, target)
    assert "trips" not in Store(spark, target)

    summary_df = loading.study_load(spark, awkward, target, view_prefix="restarted_")
    assert_matches_sql(summary_df, loading.STUDY_LOAD_SQL, awkward)
    assert (
        spark.table("restarted_trips").count()
        == Tables(spark, target)["trips"].count()
        > 0
    )

    with pytest.raises(FileExistsError):
        loading.study_load(spark, awkward, target)
    reloaded_store = load(
        target, survey_lines(spark, *make_complete_delivery(1, "H,01,01")), replace=True
    )
    assert reloaded_store.read("trips").count() == 1


def test_delivery_commits_are_atomic_and_idempotent_across_failures_and_retries(
    spark, target, stopped
):
    valid_delivery = make_complete_delivery(1, "H,01,01")
    lines_df = survey_lines(
        spark, *valid_delivery, *make_complete_delivery(2, "H,01,01", "H,01")
    )
    with stopped():
        deliveries.commit_deliveries(lines_df, target)
    with stopped(after_publishing=True):
        deliveries.commit_deliveries(lines_df, target)
    assert collect_sorted_rows(deliveries.get_row_provenance(Store(spark, target))) == [
        ("households", 1),
        ("persons", 1),
        ("trips", 1),
    ]

    store = deliveries.commit_deliveries(
        survey_lines(
            spark, *valid_delivery, *make_complete_delivery(2, "H,01,01", "H,01,02")
        ),
        target,
    )
    report_df = deliveries.delivery_report(store).filter("dataset = 'trips'")
    assert collect_sorted_rows(
        report_df, "delivery_id", "committed", "stored_rows"
    ) == [(1, True, 1), (2, True, 2)]
