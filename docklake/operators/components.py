"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from docklake.functions.kernels import label_components
from docklake.operators.joins import splittable
from docklake.sources.scratch import materialize, working_folder

EDGES_PER_TASK = 1_000_000

_LABEL_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    Edges are undirected, with endpoints ``a`` and ``b`` (longs) and a ``block`` key that nearby edges tend to
    share. The key affects only performance: blocks are solved in parallel, leaving just the cross-block edges.
    These are reduced by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020) until at most
    ``edges_per_task`` remain. Each stage maps nodes to representatives, and the final labels are propagated
    back through those mappings to the original nodes.
    """
    with working_folder(edges.sparkSession, "components") as scratch_dir:
        block_labels = materialize(
            _label_within_blocks(materialize(edges, scratch_dir), edges_per_task),
            scratch_dir,
        )
        node_mappings = [
            block_labels.groupBy("node").agg(F.min("component").alias("new"))
        ]
        remaining_edges = _deduplicate_edges(
            block_labels.join(node_mappings[0].hint("merge"), "node"),
            "component",
            "new",
        )
        for seed in count():
            if remaining_edges.count() <= edges_per_task:
                break
            mapping = materialize(
                _relabel_by_min_neighbour(remaining_edges, seed), scratch_dir
            ).hint("merge")
            relabeled_edges = remaining_edges.join(
                mapping.toDF("a", "new_a"), "a"
            ).join(mapping.toDF("b", "new_b"), "b")
            remaining_edges = materialize(
                _deduplicate_edges(relabeled_edges, "new_a", "new_b"), scratch_dir
            )
            node_mappings.append(mapping)

        labels = remaining_edges.groupBy().applyInPandas(
            label_components, _LABEL_SCHEMA
        )
        for mapping in reversed(node_mappings):
            labels = mapping.join(
                labels.toDF("new", "component").hint("merge"), "new", "left"
            ).select("node", coalesce("component", "new").alias("component"))
        return materialize(labels)


def _label_within_blocks(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label components within each block, splitting blocks that are too large for one task into hash buckets."""
    bucket_counts = edges.groupBy("block").agg(
        ceil(F.count("*") / edges_per_task).alias("pieces")
    )
    return (
        edges.join(splittable(bucket_counts).hint("merge"), "block")
        .select("a", "b", "block", pmod(xxhash64("a", "b"), "pieces").alias("piece"))
        .groupBy("block", "piece")
        .applyInPandas(label_components, _LABEL_SCHEMA)
    )


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.where(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _relabel_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest seeded hash, to contract the graph."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint.alias("new"))
        .groupBy("node")
        .agg(min_by("new", hash_node("new")).alias("new"))
    )
