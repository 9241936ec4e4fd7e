"""Exact top-k search by inner product, using term-at-a-time scoring.

A vector's non-zero components are its terms. Queries and candidates are hash-partitioned into blocks, and each pair
of blocks is processed as one group. Within a group, candidates are indexed as posting lists, each query accumulates
its weighted lists into a dense score array, and a partial sort selects the top k. The per-block results are then
merged per query. Nothing is broadcast, so both sides may be of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

# Posting lists covering at least this fraction of a block are stored dense, as a vector add is faster than a scatter.
_DENSITY_THRESHOLD = 0.2
_INT64_LIMITS = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's ``vec_id`` and integer ``weights``, computed as ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, or any component is null, NaN or infinite.
    """
    values = col(vector_column).cast("array<double>")
    all_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    weights = transform(values, lambda value: floor(value * scale))
    valid_df = vectors.filter(col(id_column).isNotNull() & all_finite)
    return valid_df.select(
        col(id_column).cast("long").alias("vec_id"), weights.alias("weights")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 1_024,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs use the output schema of :func:`quantize`. A query never matches its own id, and ties go to the smaller
    ``vec_id``. Vectors may differ in length or be empty; missing components are 0. Candidates are not deduplicated,
    and queries with the same id share one ranking. Scores are clipped to the int64 range.
    """
    num_query_blocks = max(1, -(-queries.count() // query_block))
    num_candidate_blocks = max(1, -(-candidates.count() // candidate_block))

    def assign_block_pairs(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        num_other_blocks: int,
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        return df.select(
            "vec_id",
            "weights",
            block_id.alias(block_column),
            other_block_id.alias(other_column),
        )

    group_keys = ["query_block", "candidate_block"]
    query_groups = assign_block_pairs(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).groupBy(group_keys)
    candidate_groups = assign_block_pairs(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).groupBy(group_keys)
    block_results_df = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _get_nonzero_entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every non-zero component, ordered by row."""
    vectors = block["weights"].combine_chunks()
    weights = vectors.flatten().to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    terms = np.arange(len(weights)) - (np.cumsum(lengths) - lengths)[rows]
    is_nonzero = weights != 0
    return rows[is_nonzero], terms[is_nonzero], weights[is_nonzero]


def _max_l2_norm(rows: np.ndarray, weights: np.ndarray) -> float:
    return float(
        np.sqrt(np.bincount(rows, weights.astype(float) ** 2, minlength=1).max())
    )


def _build_posting_lists(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, block_size: int
) -> dict[int, tuple]:
    """Map each term to its indices in the score array and the corresponding weights."""
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entry_indices in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        if len(entry_indices) < _DENSITY_THRESHOLD * block_size:
            postings[term] = rows[entry_indices], weights[entry_indices]
        else:
            dense_weights = np.zeros(block_size, weights.dtype)
            dense_weights[rows[entry_indices]] = weights[entry_indices]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    higher_indices = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [higher_indices, np.flatnonzero(scores == kth_score)[: k - len(higher_indices)]]
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        candidate_ids = candidates["vec_id"].to_numpy()
        rows, terms, weights = _get_nonzero_entries(candidates)
        query_rows, query_terms, query_weights = _get_nonzero_entries(queries)
        # The product of the L2 norms bounds every partial sum, so use it to pick the narrowest dtype that cannot overflow.
        score_bound = max(_max_l2_norm(rows, weights), 1) * max(
            _max_l2_norm(query_rows, query_weights), 1
        )
        score_dtype = (
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        )
        postings = _build_posting_lists(
            rows, terms, weights.astype(score_dtype), len(candidate_ids)
        )
        query_offsets = np.searchsorted(query_rows, np.arange(queries.num_rows + 1))
        for query_id, start, stop in zip(
            queries["vec_id"].to_pylist(), query_offsets, query_offsets[1:]
        ):
            scores = np.zeros(len(candidate_ids), score_dtype)
            for term, weight in zip(
                query_terms[start:stop].tolist(), query_weights[start:stop].tolist()
            ):
                if term in postings:
                    indices, values = postings[term]
                    scores[indices] += weight * values
            if score_dtype is object:
                scores = scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(
                    np.int64
                )
            is_self_match = candidate_ids == query_id
            top_indices = _top_k_indices(scores, k + np.count_nonzero(is_self_match))
            top_indices = top_indices[~is_self_match[top_indices]]
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        candidate_ids[top_indices],
                        scores[top_indices],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
