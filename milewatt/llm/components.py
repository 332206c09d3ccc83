"""Distributed connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from milewatt.llm.frames import materialize_and_cleanup, materialize_aggregate
from milewatt.operators.joins import broadcast_or_salted_join


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("target")]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable id. That root node is omitted.

    ``edge_list`` holds undirected edges as two id columns. In each iteration a node's *parent* is its smallest
    neighbour. The edge to the parent is shortcut to the grandparent, and every other edge is moved to the parents of
    its endpoints, until every component is a star graph (Liu and Tarjan, 2019). This converges in a logarithmic number
    of iterations, without increasing the edge count or collecting a node's neighbours in a single task.
    """
    edges = materialize_and_cleanup(
        edge_list.select(_orient_edge(*edge_list.columns)).filter(
            col("node") != col("target")
        )
    )
    while True:
        parents = materialize_aggregate(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        with_parents = broadcast_or_salted_join(edges, parents, ["node"], ["target"])
        with_parents = broadcast_or_salted_join(
            with_parents, parents.toDF("target", "next"), ["target"], ["node"], "left"
        )
        is_parent_edge = col("target") == col("parent")
        if with_parents.filter(~is_parent_edge | isnotnull("next")).isEmpty():
            return parents.toDF("node", "component")
        new_edge = _orient_edge(
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("next", "target"),
        )
        edges = materialize_aggregate(
            with_parents.select(new_edge)
            .filter(col("node") != col("target"))
            .distinct()
        )
