"""Test decontamination against a brute-force sliding-window search. All items are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log2

import pyarrow as pa
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from support import collect_sorted_tuples

from tillhouse.llm import steps
from tillhouse.llm.decontamination import Decontaminator

ITEM_TYPES = {"item_id": pa.int64(), "text": pa.string()}


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_matches(texts: list, items: list[str]) -> dict[tuple[int, int], float]:
    tokenized_items = [re.findall(r"\w+", item.lower()) for item in items]
    item_frequencies = Counter(
        shingle for item_words in tokenized_items for shingle in shingles(item_words)
    )

    def sum_idf_weights(shingle_set: set) -> int:
        return sum(
            1 + floor(log2(len(tokenized_items) / item_frequencies.get(shingle, 1)))
            for shingle in shingle_set
        )

    matches = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        for item_id, item_words in enumerate(tokenized_items):
            if not (item_shingles := shingles(item_words)) & shingles(words):
                continue
            starts = range(max(len(words) - len(item_words), 0) + 1)
            windows = (
                shingles(words[start : start + len(item_words)]) for start in starts
            )
            max_similarity = max(
                sum_idf_weights(window & item_shingles)
                / sum_idf_weights(window | item_shingles)
                for window in windows
            )
            if max_similarity >= 0.8:
                matches[doc_id, item_id] = max_similarity
    return matches


@pytest.mark.parametrize("broadcast_bytes", [steps.BROADCAST_BYTES, 0])
def test_matches_agree_with_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    template = (
        "answer the following question by choosing exactly one of the options below"
    )
    items = [generate_text(rng, rng.randrange(14, 90)) for _ in range(12)]
    items += [f"{template} {generate_text(rng, 8, 10**6)}" for _ in range(6)]
    items += [generate_text(rng, size, 10**6) for size in (128, 129, 1000)] + [
        f"{generate_text(rng, 9)} " * 6
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30)} {template} {generate_text(rng, 30)}",
    ]
    for item in items:
        prefix, suffix = generate_text(rng, rng.randrange(200)), generate_text(rng, 50)
        texts += [
            f"{prefix} {apply_random_edits(rng, item, num_edits)} {suffix}"
            for num_edits in (0, 1, 2)
        ]
        texts += [
            item.upper().replace(" ", "!! |\n"),
            item.rsplit(" ", 1)[0],
            item[:40],
            suffix,
        ]
        texts += [item[: len(item) // 2], item[len(item) // 8 :]]
    texts.append(f"{generate_text(rng, 20_000)} {items[0]} {items[1]} {items[0]}")
    benchmark_df = with_conflicting_columns(table(spark, ITEM_TYPES, enumerate(items)))
    matches_df = Decontaminator().matches(
        documents(spark, enumerate(texts)), benchmark_df
    )
    actual = {
        (d, i): s
        for d, i, s in collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "similarity"
        )
    }
    expected = brute_force_matches(texts, items)
    assert any(similarity < 0.9 for similarity in expected.values())
    assert actual == pytest.approx(expected)


def test_high_recall_at_exact_similarity_threshold(spark):
    # Changing the middle word leaves 40 of 50 shingles in common.
    items = [[f"w{item}x{position}" for position in range(49)] for item in range(1000)]
    texts = [" ".join([*words[:24], "changed", *words[25:]]) for words in items]
    benchmark_df = table(spark, ITEM_TYPES, enumerate(map(" ".join, items)))
    matches = collect_sorted_tuples(
        Decontaminator().matches(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert {row[2:] for row in matches} == {(0, 49, 0.8)}
    assert len(matches) >= 990


@pytest.mark.parametrize("radius", [3, 19])
def test_block_index_finds_each_fingerprint_within_hamming_radius_once(spark, radius):
    rng = random.Random(radius)
    item_fingerprints = [rng.getrandbits(64) for _ in range(20)]
    query_fingerprints = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for fingerprint in item_fingerprints
        for num_flips in (0, radius - 1, *[radius] * 20, radius + 1)
    ]

    def create_fingerprint_df(fingerprints: list[int], schema: str):
        rows = [
            (n, 9, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
        ]
        return spark.createDataFrame(rows, schema)

    matches_df = Decontaminator(radius=radius).within_radius(
        create_fingerprint_df(
            query_fingerprints, "doc_id long, family int, fingerprint long"
        ),
        create_fingerprint_df(
            item_fingerprints, "item long, family int, item_fingerprint long"
        ),
        len(item_fingerprints),
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item") == [
        (doc_id, item_id)
        for doc_id, query_fingerprint in enumerate(query_fingerprints)
        for item_id, item_fingerprint in enumerate(item_fingerprints)
        if (query_fingerprint ^ item_fingerprint).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("n_items", "join"), [(100, "BroadcastHash"), (100_000, "SortMerge")]
)
def test_block_index_is_broadcast_only_when_small(spark, capsys, n_items, join):
    windows_df = spark.range(10**9).selectExpr(
        "id AS doc_id", "hash(id) family", "id AS fingerprint"
    )
    index_df = spark.range(n_items).selectExpr(
        "id AS item", "hash(id) family", "id item_fingerprint"
    )
    Decontaminator().within_radius(windows_df, index_df, n_items).explain()
    assert re.findall(r"(\w+)Join", capsys.readouterr().out) == [join]


def test_handles_edge_case_items_and_duplicate_rows(spark):
    rng = random.Random(9)
    long_text = generate_text(rng, 5000)
    typical_text = generate_text(rng, 20)
    items = [
        (1, long_text),
        (2, typical_text),
        (2, typical_text),
        (3, typical_text),
        (4, "odd pair"),
        (5, None),
        (6, "?!"),
    ]
    rows = [
        (1, f"a {long_text} b"),
        (2, typical_text),
        (2, "clean"),
        *[(3, "an Odd, pair")] * 2,
    ]
    rows += [
        (4, "odd one pair"),
        (5, None),
        (5, long_text[9000:12_000]),
        (None, typical_text),
    ]
    flagged_df = Decontaminator().flag(
        documents(spark, rows), table(spark, ITEM_TYPES, items)
    )
    assert collect_sorted_tuples(flagged_df) == [
        *[(1, True, 1.0, [1]), (2, True, 1.0, [2, 3]), (3, True, 1.0, [4])],
        *[(4, False, 0.0, []), (5, False, 0.0, []), (None, True, 1.0, [2, 3])],
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = Decontaminator().flag(
        documents(spark, [(1, "a")]), table(spark, ITEM_TYPES, [])
    )
    assert collect_sorted_tuples(flagged_df) == [(1, False, 0.0, [])]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        Decontaminator()
        .flag(documents(spark, []), table(spark, ITEM_TYPES, [(1, "a")]))
        .count()
        == 0
    )
