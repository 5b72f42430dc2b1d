"""Test mined hard-negative triples against brute-force scoring of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import table, with_conflicting_columns
from pyspark.sql.functions import col, lit
from support import collect_sorted_tuples

from tillhouse.llm.hard_negatives import (
    BandedVectors,
    NegativeMiner,
    PrefixIndex,
    quantize_labelled_embeddings,
)

VECTOR_TYPES = {
    "vec_id": pa.int64(),
    "label": pa.string(),
    "vector": pa.list_(pa.int64()),
}
EMBEDDING_TYPES = {
    "vec_id": pa.int64(),
    "label": pa.int32(),
    "embedding": pa.list_(pa.float32()),
}


def brute_force_triples(rows: list[tuple], anchor_modulus: int) -> list[tuple]:
    triples = []
    for anchor, label, vector in (row for row in rows if row[0] % anchor_modulus == 0):
        scores = {
            i: sum(x * y for x, y in zip(vector, other_vector))
            for i, _, other_vector in rows
        }
        scores = {
            i: min(max(score, -(2**63)), 2**63 - 1) for i, score in scores.items()
        }
        ranked = sorted(
            (-scores[i], i, other_label == label)
            for i, other_label, _ in rows
            if i != anchor
        )
        for positive in [i for _, i, same_label in ranked if same_label][:5]:
            positive_score = scores[positive]
            negatives = [i for _, i, same_label in ranked if not same_label]
            hard_negatives = [
                i
                for i in negatives
                if 80 * positive_score <= 100 * scores[i] <= 100 * positive_score
            ][:5]
            triples += [
                (anchor, positive, rank, i, positive_score, scores[i])
                for rank, i in enumerate(hard_negatives, 1)
            ]
    return sorted(triples)


def clustered(dice: random.Random) -> list[tuple]:
    centroids = [[dice.gauss(0, 30) for _ in range(20)] for _ in range(6)]
    rows = []
    for vec_id in range(-50, 650):
        centroid, stddev, scale = (
            dice.choice(centroids),
            dice.choice([2, 20, 90]),
            dice.uniform(0.2, 2),
        )
        vector = [round(scale * dice.gauss(x, stddev)) for x in centroid]
        rows.append((vec_id, dice.choice("aaabcde"), vector))
    return rows + [(700 + n, dice.choice("ab"), rows[0][2]) for n in range(300)]


def tied(dice: random.Random) -> list[tuple]:
    rows = [
        (n, str(n % 40), dice.choices([-1, 0, 0, 1], k=dice.randrange(5)))
        for n in range(200)
    ]
    return [
        *rows,
        (210, "alone", [1, 1]),
        (220, "far", [5, 5, 5]),
        (221, "far", [-5, -5, -5]),
    ]


def huge(dice: random.Random) -> list[tuple]:
    values = [3, 2**30 + 1, 2**30 + 2, -(2**31), 2**62, -(2**63)]
    return [(n, dice.choice("abcdefgh"), dice.choices(values, k=2)) for n in range(80)]


@pytest.mark.parametrize("make", [clustered, tied, huge])
def test_triples_match_brute_force(spark, make):
    rows = make(random.Random(13))
    vectors_df = with_conflicting_columns(table(spark, VECTOR_TYPES, rows))
    triples_df = NegativeMiner(block_anchors=40, block_rows=200).mine(
        vectors_df, col("vec_id") % 10 == 0
    )
    assert collect_sorted_tuples(triples_df) == brute_force_triples(rows, 10) != []


def test_prefix_index_prunes_dimensions_without_missing_pairs():
    vectors = np.random.default_rng(1).normal(0, 32, (2000, 64)).astype(np.int64)
    banded = BandedVectors(vectors)
    query_ids = np.arange(50)
    normalized_threshold = 0.4 * np.median(banded.norms)
    index = PrefixIndex(banded, normalized_threshold)
    thresholds = (normalized_threshold * banded.norms[query_ids]).astype(int) + 1
    assert index.depths.mean() < 7.5
    query_idx, row_idx, match_scores = index.join(
        banded, query_ids, thresholds, np.ones((50, 2000), bool)
    )
    all_scores = vectors[query_ids] @ vectors.T
    assert sorted(zip(query_idx, row_idx)) == list(
        zip(*np.nonzero(all_scores >= thresholds[:, None]))
    )
    assert (
        len(query_idx) > 100 and (match_scores == all_scores[query_idx, row_idx]).all()
    )


def test_handles_invalid_and_duplicate_rows(spark):
    rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [0.5, 0.5]),
        (2, 2, [0.45, -0.999]),
        (4, 2, None),
    ]
    rows += [rows[2], (2, 3, [0.5, 0.0]), (3, None, [0.5, 0.0]), (None, 2, [0.5, 0.0])]
    rows += [
        (n, 2, [0.5, invalid])
        for n, invalid in enumerate([None, float("nan"), float("-inf")], 5)
    ]
    vectors_df = quantize_labelled_embeddings(
        with_conflicting_columns(table(spark, EMBEDDING_TYPES, rows))
    )
    triples_df = NegativeMiner().mine(vectors_df, col("vec_id") == 0)
    assert collect_sorted_tuples(triples_df) == [(0, 1, 1, 2, 256 * 128, 256 * 115)]


def test_empty_input_returns_no_triples(spark):
    assert NegativeMiner().mine(table(spark, VECTOR_TYPES, []), lit(True)).count() == 0
