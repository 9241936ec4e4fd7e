"""A self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian pruning of candidates.

1. Sketch every text in one pass. Documents with identical shingle sets are deduplicated into one weighted node.
2. Bucket nodes by MinHash band. Each bucket is split into blocks of bounded size, and each pair of blocks forms
   a tile, so a skewed bucket is distributed across many tasks.
3. Within each tile, compare MinHash values incrementally and prune pairs that are sufficiently unlikely to reach
   the threshold. A pair is tested only in its first matching band to avoid double counting.
4. Join texts only for nodes with a remaining candidate pair, and verify those pairs exactly within the tile.

Tiles never emit pairs, only each node's link count and a spanning forest, from which the clusters are derived.
Comparison is still quadratic within a group of distinct near-duplicates, since every link is counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from docklake.llm.classes import find_component_roots
from docklake.llm.frames import unique_column_name, document_key, join_on_document_key
from docklake.llm.minhash import SimilarityConfig
from docklake.llm.text import runs, splitmix64_mix, mark_run_starts, make_text_udf
from docklake.operators.joins import with_join_hint, lookup_side, splittable
from docklake.sources.scratch import materialize, working_folder

BLOCK_NODES = 512
BLOCK_SHINGLES = 1_000_000

_PAIRS_PER_BATCH = 2**18
# A tile compares its left block with its right block, or a single block with itself.
_LEFT, _RIGHT, _BOTH = range(3)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster similar documents and return the id, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two rows are linked if their similarity is at least the threshold, which includes exact copies and duplicate rows.
    ``n_links`` is the number of rows linked to a row. A cluster is a connected component of the link graph. Its
    ``class_id`` is its smallest id, or null if all its ids are null. Words are case-sensitive and split on ASCII whitespace.

    A text that is null or contains no words has no links and forms a singleton cluster. Texts are never truncated,
    and other columns are ignored.
    """
    members = _cluster_documents(docs, similarity, id_column, text_column, block_nodes)
    return members.select(
        col("doc").alias(id_column), "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`jaccard_join` cluster, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = _cluster_documents(
        docs, similarity, id_column, text_column, BLOCK_NODES
    ).filter(col("class_size") > 1)
    duplicate_keys = (
        clustered.groupBy("doc", "version", "first")
        .count()
        .filter(~col("first") | (col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"))
    unique_docs = join_on_document_key(
        docs,
        with_join_hint(duplicate_keys.drop("first")),
        id_column,
        text_column,
        "anti",
    )
    tied_keys = duplicate_keys.filter("first").drop("first")
    if tied_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    tied_docs = join_on_document_key(
        docs, with_join_hint(tied_keys), id_column, text_column, "semi"
    )
    keyed_docs = tied_docs.withColumn(
        key_col, struct(*document_key(id_column, text_column))
    )
    return unique_docs.union(keyed_docs.dropDuplicates([key_col]).drop(key_col))


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_nodes: int,
) -> DataFrame:
    """Return each row's document key, cluster and link count, with ``first`` flagging the cluster's representative."""
    sketch_udf = make_text_udf(
        similarity.sketch, "size long, fingerprint binary, signature binary"
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sketched_docs = texts.select(
        *document_key("id", "text"), sketch_udf("text").alias("sketch")
    )
    with working_folder(docs.sparkSession, "jaccard") as scratch_dir:
        sketches = materialize(
            sketched_docs.select("doc", "version", "sketch.*"), scratch_dir
        )
        nodes = materialize(
            _deduplicate_shingle_sets(sketches.filter(col("size") > 0)), scratch_dir
        )
        tile_assignments = _assign_tiles(nodes, similarity, block_nodes)
        candidates = materialize(
            _map_tiles(
                tile_assignments,
                lambda tiles: _filter_candidates(tiles, similarity),
                tile_assignments.schema,
            ),
            scratch_dir,
        )
        with_texts = candidates.join(
            _get_candidate_texts(texts, nodes, candidates, scratch_dir).hint("merge"),
            "node",
        )
        verified = _map_tiles(
            with_texts,
            lambda tiles: _verify_candidates(tiles, similarity),
            "node long, links long, root long",
        )
        verified = materialize(verified, scratch_dir)

        roots = find_component_roots(
            verified.select(col("node").alias("a"), col("root").alias("b")), scratch_dir
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        cluster_stats = lookup_side(
            _compute_cluster_stats(
                nodes.join(link_counts, "node", "left").join(roots, "node", "left")
            ),
            scratch_dir,
        )
        return materialize(
            sketches.join(cluster_stats, "fingerprint", "left").select(
                "doc",
                "version",
                coalesce("class_id", "doc").alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                coalesce("n_links", lit(0)).alias("n_links"),
                expr("doc <=> class_id AND version <=> class_version").alias("first"),
            )
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with its row count (``copies``) and smallest document key (``earliest``)."""
    nulls_last = struct(isnull("doc").alias("unnamed"), "doc", "version")
    return (
        sketches.groupBy("fingerprint", "size", "signature")
        .agg(count("*").alias("copies"), F.min(nulls_last).alias("earliest"))
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_tiles(
    nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return one row per (node, tile) assignment. Only keys are shuffled until singleton buckets are filtered out."""
    band_bytes = 2 * similarity.band_size
    bands = nodes.select("*", explode(lit(list(range(similarity.bands)))).alias("band"))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    keys = bands.select(bucket.alias("bucket"), "band", "node", "size")
    num_blocks = greatest(
        ceil(count("*") / block_nodes), ceil(F.sum("size") / BLOCK_SHINGLES)
    )
    bucket_sizes = keys.groupBy("bucket").agg(
        count("*").alias("nodes"), least(num_blocks, count("*")).alias("blocks")
    )
    shared_buckets = splittable(bucket_sizes.filter(col("nodes") > 1).drop("nodes"))
    node_block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    return (
        keys.join(shared_buckets.hint("merge"), "bucket")
        .join(nodes.select("node", "signature").hint("merge"), "node")
        .withColumn("other", explode(sequence(lit(0).cast("long"), col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket",
                least(node_block, other_block),
                greatest(node_block, other_block),
            ).alias("tile"),
            when(node_block < other_block, _LEFT)
            .when(node_block > other_block, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "band",
            "node",
            "signature",
        )
    )


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, candidates: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return one ``text`` for each node that has a candidate pair to verify."""
    candidate_nodes = nodes.join(candidates.select("node").distinct(), "node", "semi")
    representatives = lookup_side(
        candidate_nodes.select("earliest.doc", "earliest.version", "node", "copies"),
        scratch_dir,
    )
    return (
        join_on_document_key(texts, representatives, "id", "text", "inner")
        .select("node", "copies", "text")
        .distinct()
    )


def _compute_cluster_stats(nodes: DataFrame) -> DataFrame:
    """Return the cluster and per-row link count of each node with links or duplicates, keyed by fingerprint."""
    clustered = nodes.filter("links IS NOT NULL OR copies > 1").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = clustered.groupBy("root").agg(
        F.min("earliest").alias("head"), F.sum("copies").alias("class_size")
    )
    return clustered.join(splittable(clusters).hint("merge"), "root").select(
        "fingerprint",
        col("head.doc").alias("class_id"),
        col("head.version").alias("class_version"),
        "class_size",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )


def _map_tiles(
    tile_assignments: DataFrame, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles have two rows, so one call per tile would be wasteful."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start:
                yield from func(
                    pa.Table.from_batches([*buffer, batch[:last_tile_start]])
                ).to_batches()
                buffer = []
            buffer.append(batch[last_tile_start:])
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    num_partitions = int(
        tile_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tile_assignments.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _iter_candidate_pairs(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that first match in their tile's band and pass Bayesian pruning."""
    tile, side, band = (tiles[name].to_numpy() for name in ("tile", "side", "band"))
    signatures = np.frombuffer(b"".join(tiles["signature"].to_numpy()), "<u2").reshape(
        len(tile), -1
    )
    by_band = signatures.reshape(len(tile), similarity.bands, similarity.band_size)
    band_keys = np.ascontiguousarray(
        (by_band @ splitmix64_mix(np.arange(1, similarity.band_size + 1))).T
    )

    row_idx = np.arange(len(tile))
    stop = np.searchsorted(tile, tile, "right")
    sort_keys = 3 * stop + side
    start = np.select(
        [side == _BOTH, side == _LEFT],
        [row_idx + 1, np.searchsorted(sort_keys, sort_keys, "right")],
        stop,
    )
    for batch in runs(stop - start, _PAIRS_PER_BATCH):
        pair_counts = (stop - start)[batch]
        left = np.repeat(row_idx[batch], pair_counts)
        right = np.arange(len(left)) + np.repeat(
            stop[batch] - np.cumsum(pair_counts), pair_counts
        )
        for earlier_band in range(band[batch].max()):
            keep_mask = (
                band_keys[earlier_band][left] != band_keys[earlier_band][right]
            ) | (band[left] <= earlier_band)
            left, right = left[keep_mask], right[keep_mask]
        is_candidate = similarity.survives(signatures, left, right)
        yield left[is_candidate], right[is_candidate]


def _filter_candidates(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    is_candidate = np.zeros(tiles.num_rows, bool)
    for left, right in _iter_candidate_pairs(tiles, similarity):
        is_candidate[left] = is_candidate[right] = True
    return tiles.filter(is_candidate)


def _verify_candidates(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify pairs exactly and return each matched node's linked document count and component ``root`` in these tiles."""
    tile, node, copies = (tiles[name].to_numpy() for name in ("tile", "node", "copies"))
    shingle_sets = list(similarity.shingle_sets(tiles["text"]))
    node_ids, node_idx = np.unique(node, return_inverse=True)
    link_counts = np.zeros(len(node_ids), np.int64)
    parent = np.arange(len(node_ids))
    for left, right in _iter_candidate_pairs(tiles, similarity):
        is_match = np.zeros(len(left), bool)
        bounds = np.append(np.flatnonzero(mark_run_starts(tile[left])), len(left))
        for pairs in map(slice, bounds, bounds[1:]):
            first, last = left[pairs][0], right[pairs].max()
            is_match[pairs] = similarity.reached(
                shingle_sets[first : last + 1],
                left[pairs] - first,
                right[pairs] - first,
            )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, node_idx[left], copies[right])
        np.add.at(link_counts, node_idx[right], copies[left])
        parent = _union_components(parent, node_idx[left], node_idx[right])
    return pa.table(
        {"node": node_ids, "links": link_counts, "root": node_ids[parent]}
    ).filter(link_counts > 0)


def _union_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked nodes using union-find with path compression, so each points to its component's smallest index."""
    while len(left):
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
