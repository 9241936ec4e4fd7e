import math
import random

import pytest
from pyspark.sql.types import ArrayType

from docklake.llm import search
from docklake.schemas import DOUBLE, LONG, table_schema
from tests.builders import table
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_conflicting_columns

SCHEMA = table_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def found(spark, rows, k, **block_sizes):
    vectors_df = search.quantize(
        with_conflicting_columns(
            table(spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in rows])
        ),
        64,
    )
    return collect_sorted_tuples(
        search.top_k_search(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **block_sizes
        )
    )


def brute_force(rows, k):
    vectors = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in rows
    ]
    results = []
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("blocks", [{}, {"query_block": 9, "candidate_block": 25}])
def test_results_match_brute_force(spark, blocks):
    rng = random.Random(1)

    def generate_vector():
        dense = [rng.uniform(-1, 1) for _ in range(4)]
        return dense + [
            rng.uniform(-9, 9) * (rng.random() < 0.1) for _ in range(rng.randrange(20))
        ]

    rows = [(vec_id, generate_vector()) for vec_id in range(-50, 100)] + [
        (vec_id, [0.9] * 4) for vec_id in range(100, 150)
    ]
    rows += [
        (150, []),
        (155, [0.0]),
        (160, [1e6, -1e6]),
        (161, [1e6] * 3_000),
        *[(162, [2.0, 2.0])] * 2,
    ]
    invalid_rows = [
        *enumerate(
            [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [None]], 200
        ),
        (None, [9.0]),
    ]
    assert found(spark, rows + invalid_rows, 7, **blocks) == brute_force(rows, 7)


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_int64(spark):
    rows = [(0, [1e30]), (1, [1e30]), (2, [-1e30]), (3, [0.0])]
    assert found(spark, rows, 20) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 0),
        (0, 3, 2, -(2**63)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_results_without_queries_or_candidates(spark, rows):
    assert found(spark, rows, 3) == []
