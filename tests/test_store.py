"""Tests for table storage, delimited exports and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from milewatt.sources.delimited import export_delimited, read_lines
from milewatt.sources.month_table import MonthTable
from milewatt.sources.store import Store, publish_tables
from milewatt.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    repartition_if_needed,
)
from tests.support import assert_same_rows, make_records, collect_sorted_rows, table


def test_tables_become_visible_atomically_on_publish(spark, target):
    writer = Store.create(spark, target)
    writer.write_all({"ones": spark.range(1), "twos": spark.range(2)})
    assert "ones" not in Store(spark, target)
    writer.publish()
    reader = Store(spark, target)
    assert (reader.read("ones").count(), reader.read("twos").count()) == (1, 2)


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, target):
    snapshot = publish_tables({"numbers": spark.range(3)}, target).read("numbers")
    publish_tables({"numbers": snapshot.filter("id > 1")}, target)
    assert (snapshot.count(), Store(spark, target).read("numbers").count()) == (3, 1)


def test_publish_from_stale_writer_is_rejected(spark, target):
    stale_writer = Store(spark, target)
    stale_writer.write("numbers", spark.range(5))
    publish_tables({"numbers": spark.range(1)}, target)
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    assert Store(spark, target).read("numbers").count() == 1


def test_store_opens_latest_version(spark, target):
    for version in range(35):
        store = Store(spark, target)
        assert store.version == version
        store.publish()


def test_append_rejects_schema_mismatch(spark, target):
    store = publish_tables({"numbers": spark.range(1)}, target)
    with pytest.raises(ValueError):
        store.append("numbers", spark.range(1).selectExpr("int(id) AS id"))


@pytest.fixture
def trips(spark):
    months = ["200810", "200810", "200811", "", None, "a/b=c", "000007"]
    return table(
        spark, "trips", make_records("tdaydate trpmiles", *zip(months, range(7)))
    ).select("tdaydate", "trpmiles")


@pytest.fixture
def by_month(spark, target, trips):
    month_table = MonthTable(spark, target, "filed_trips")
    month_table.create(trips)
    return month_table


def test_month_table_preserves_partition_values(spark, by_month, trips):
    by_month.append(trips)
    assert_same_rows(by_month.read(), trips.union(trips))
    assert collect_sorted_rows(
        spark.sql("SELECT count(*) FROM filed_trips WHERE month = '000007'")
    ) == [(2,)]


def test_replace_month_is_idempotent_and_preserves_other_partitions(by_month, trips):
    other_partition_files = {
        file
        for file in by_month.read().inputFiles()
        if "200810" not in Path(file).parent.name
    }
    for _ in range(2):
        by_month.replace_month("200810", by_month.read("200810").filter("trpmiles > 0"))
        assert_same_rows(by_month.read(), trips.filter("trpmiles > 0"))
    by_month.replace_month("200810", trips.limit(0))
    assert set(by_month.read().inputFiles()) == other_partition_files


def test_month_table_rejects_invalid_writes(spark, target, by_month, trips):
    with pytest.raises(FileExistsError):
        by_month.create(trips)
    with pytest.raises(ValueError):
        by_month.append(trips.drop("trpmiles"))
    with pytest.raises(ValueError):
        by_month.replace_month("200810", trips)
    with pytest.raises(KeyError):
        MonthTable(spark, target, "never_created").append(trips)
    assert_same_rows(by_month.read(), trips)


def test_export_omits_nulls_and_preserves_text(spark, target):
    rows = make_records(
        "houseid vehid trpmiles",
        ('é "a"\\', "", -9),
        (" b ", None, 0.00001),
        (None, None, None),
    )
    df = table(spark, "trips", rows)
    export_delimited(df, target, ["houseid", "vehid", "trpmiles"])
    assert_same_rows(
        read_lines(spark, target),
        [('é "a"\\\t\t-9.00000\t',), (" b \t0.00001\t",), ("",)],
    )
    with pytest.raises(AnalysisException):
        export_delimited(df, target)


def test_exported_lines_are_split_on_line_feed_only(spark, target):
    df = table(spark, "trips", make_records("houseid vehid", ("a\r\n\nb\rc", "d\te")))
    export_delimited(df, target, ["houseid", "vehid"])
    assert [row.line for row in read_lines(spark, target).collect()] == [
        "a\r",
        "",
        "b\rc\td\te\t",
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert str(checkpoint_dir) in materialize(spark.range(2)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_repartitions_only_large_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_rows, num_partitions, expected in [
        (10, 1, 1),
        (10_000 * cores, 1, cores),
        (10_000 * cores, 3 * cores, 3 * cores),
    ]:
        assert (
            repartition_if_needed(
                spark.range(num_rows, numPartitions=num_partitions)
            ).rdd.getNumPartitions()
            == expected
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
