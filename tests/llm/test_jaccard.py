import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docklake.llm import jaccard, queries
from docklake.llm.classes import find_component_roots
from docklake.llm.minhash import SimilarityConfig
from docklake.schemas import LONG, table_schema
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_test_rows():
    rng = random.Random(1)
    base_words = generate_text(rng, 120).split()
    near_duplicates = [
        " ".join(rng.choices([word, "changed"], [70, 1])[0] for word in base_words)
        for _ in range(70)
    ]
    chain = [make_numbered_words("c", 8 * step, 8 * step + 104) for step in range(12)]
    # Pairs sharing 40 and 39 of 50 shingles: at and just below the similarity threshold.
    borderline = [
        make_numbered_words("b", 0, 54),
        make_numbered_words("b", 0, 44),
        make_numbered_words("d", 0, 54),
        make_numbered_words("d", 0, 43),
    ]
    long_texts = [
        make_numbered_words("l", 0, 60_000),
        make_numbered_words("l", 3_000, 60_000),
        make_numbered_words("l", 0, 30_000),
    ]
    texts = [
        *near_duplicates,
        *chain,
        *borderline,
        *long_texts,
        "a b",
        "a\tb\n",
        "A b",
        *EDGE_CASE_TEXTS * 2,
        *[near_duplicates[0]] * 30,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, chain[0]),
        (None, "only mine"),
        (0, "same id"),
        *[(500, "twice")] * 2,
    ]


def brute_force(rows):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [extract_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        zip([row[0] for row in rows], cluster_ids, map(len, clusters), degrees)
    )


@pytest.mark.parametrize("block_nodes", [7, jaccard.BLOCK_NODES])
def test_clusters_and_degrees_match_brute_force(spark, settings, block_nodes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_nodes)})
    rows = make_test_rows()
    result_df = jaccard.jaccard_join(
        with_conflicting_columns(documents(spark, rows)), block_nodes=block_nodes
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows)


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.ngram_jaccard_join(spark, sample)
    ) == brute_force(rows)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = make_numbered_words("w", 0, 60)
    near_duplicate = make_numbered_words("w", 1, 60)
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (7, None),
        (8, None),
        (9, "alone"),
        *[(None, "no id")] * 2,
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (3, near_duplicate),
        (7, None),
        (8, None),
        (9, "alone"),
        (None, "no id"),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert jaccard.jaccard_join(documents(spark, [])).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-6
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    texts = [
        make_numbered_words(f"w{group}_", 0, num_shingles + 4)
        for group in range(300)
        for num_shingles in (100, 80, 40)
    ]
    signatures = b"".join(config.sketch(pa.array(texts)).field("signature").to_pylist())
    signatures = np.frombuffer(signatures, "<u2").reshape(len(texts), -1)
    base_indices = np.arange(0, len(texts), 3)
    assert np.mean(
        signatures[base_indices] == signatures[base_indices + 1]
    ) == pytest.approx(0.8, abs=0.01)
    assert len(config.survives(signatures, base_indices, base_indices + 1)) == 300
    assert len(config.survives(signatures, base_indices, base_indices + 2)) == 0


def test_connected_components_of_path_and_star_graphs(spark, tmp_path):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 300),
    ]
    edges_df = table(
        spark, table_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert collect_sorted_tuples(
        find_component_roots(edges_df, str(tmp_path))
    ) == sort_rows(expected)
