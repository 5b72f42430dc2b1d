"""Tests that top-k search matches brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import table, with_conflicting_columns
from support import collect_sorted_tuples

from tillhouse.llm.top_k_search import (
    search_no_random_access,
    quantize_embeddings,
    top_k,
)

VECTOR_TYPES = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


def brute_force_top_k(queries: list, vectors: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_hits, 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 1000, 10**9])
def test_blocked_search_matches_brute_force_with_ties_and_ragged_vectors(
    spark, largest
):
    rng = random.Random(largest)
    vectors = [
        (
            i,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 5, 8, 8, 8]))
            ],
        )
        for i in range(-20, 200)
    ]
    vectors += [(i, vectors[3][1]) for i in range(200, 300)]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_TYPES, vectors))
    queries = vectors[::9]
    result_df = top_k(
        table(spark, VECTOR_TYPES, queries),
        vectors_df,
        10,
        block_queries=16,
        block_rows=70,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, vectors, 10)


def test_search_terminates_early_when_top_scores_dominate():
    vectors = np.random.default_rng(0).integers(-10, 10, (4000, 6)).astype(float)
    vectors[[7, 8]] = 1000
    steps = list(search_no_random_access(np.ones((1, 6)), vectors, np.array([-1]), 2))
    assert [row_indices.tolist() for _, row_indices in steps] == [[7, 8]]


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    embeddings = [
        (0, [0.5, -0.0001]),
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (1, [2.0, 0.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 0.0]),
        (5, [-math.inf, 0.0]),
        (None, [9.0, 9.0]),
        (6, [1e30, 0.0]),
        (7, []),
    ]
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    vectors_df = quantize_embeddings(table(spark, column_types, embeddings))
    assert collect_sorted_tuples(top_k(vectors_df.where("vec_id = 0"), vectors_df)) == [
        (0, 1, 6, 2**63 - 1),
        (0, 2, 1, 511 * 1024),
        (0, 3, 7, 0),
    ]


def test_single_row_and_empty_inputs(spark):
    single_df = table(spark, VECTOR_TYPES, [(0, [1])])
    empty_df = table(spark, VECTOR_TYPES, [])
    assert [
        top_k(a, b).count()
        for a, b in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0, 0, 0]
    assert collect_sorted_tuples(top_k(single_df, single_df, skip_own=False)) == [
        (0, 1, 0, 1)
    ]
