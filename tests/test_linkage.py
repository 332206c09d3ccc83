"""Test record linkage of misfiled trips without collecting the persons table. The survey rows are synthetic."""

import re

from milewatt import Tables
from milewatt.operators import joins, linkage
from milewatt.workspace import materialize
from tests.support import collect_sorted_rows, write_tables


def make_person_record(houseid: str, value: int, **overrides) -> dict:
    attributes = {name: str(value) for name in linkage.DESCRIPTION}
    return {"houseid": houseid, "personid": "01", **attributes, **overrides}


def test_trips_are_linked_without_broadcasting_persons_or_patterns(
    spark, tmp_path, monkeypatch, capsys
):
    persons = [
        make_person_record("A", 1),
        make_person_record("B", 2),
        make_person_record("C", 2, educ=None),
        make_person_record("D", 3),
    ]
    trips = [
        make_person_record("A", 1, tdtrpnum="01"),
        make_person_record("A", 2, tdtrpnum="02"),
        make_person_record("X", 2, tdtrpnum="01", educ=None),
        make_person_record("Y", 3, tdtrpnum="01", educ="9", r_sex="9"),
    ]
    tables = Tables(spark, write_tables(tmp_path, {"persons": persons, "trips": trips}))

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(linkage, "materialize", explain_and_materialize)
    assert collect_sorted_rows(
        explain_and_materialize(
            linkage.link_misfiled_trips(tables["trips"], tables["persons"])
        )
    ) == [
        ("A", "01", "02", 0, 12, 1, "B"),
        ("X", "01", "01", None, 11, 2, None),
        ("Y", "01", "01", None, None, 0, None),
    ]
    assert all(
        "_words" in join
        for join in re.findall(r"Broadcast\w*Join.*", capsys.readouterr().out)
    )


def test_bloom_filter_has_far_fewer_rows_than_keys(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    assert (
        joins.sparse_join(
            spark.range(500_000), spark.range(0, 500_000, 10), ["id"], "inner"
        ).count()
        == 50_000
    )
    assert sum(df.count() for df in materialized_dfs) < 1000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = joins.apply_bloom_filter(
        spark.range(500_000), spark.range(0, 500_000, 10), ["id"]
    )
    assert candidates_df.filter("id % 10 = 0").count() == 50_000
    assert candidates_df.count() < 55_000
