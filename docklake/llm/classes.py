"""Find connected components of a similarity graph using only joins, so that no task has to hold a whole component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from docklake.operators.joins import splittable
from docklake.sources.scratch import materialize


def find_component_roots(pairs: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each non-root ``node`` of the edges (``a``, ``b``) to its ``root``, the smallest node of its component.

    Edges point from the larger node to the smaller. Each iteration links a node's other parents to its smallest
    parent and shortcuts each edge to the grandparent (Liu and Tarjan, 2019). This converges to a star forest in a
    polylogarithmic number of iterations. Each iteration is materialized in ``scratch_dir``.
    """
    edges = materialize(_orient_edges(pairs, col("a"), col("b")), scratch_dir)
    while not _is_star_forest(edges):
        min_parents = splittable(edges.groupBy("node").agg(F.min("root"))).hint("merge")
        joined = edges.join(min_parents.toDF("node", "own"), "node").join(
            min_parents.toDF("root", "next"), "root", "left"
        )
        source = when(col("root") == col("own"), col("node")).otherwise(col("own"))
        edges = materialize(
            _orient_edges(joined, source, coalesce("next", "root")), scratch_dir
        )
    return edges


def _orient_edges(pairs: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = greatest(source, target).alias("node"), least(source, target).alias(
        "root"
    )
    return pairs.filter(source != target).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two parents, or both a parent and a child."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_child", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter((col("is_child") == 1) & (col("links") > 1)).count() == 0
