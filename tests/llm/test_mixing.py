"""Tests that source mixing meets its targets with whole documents and samples without bias."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest
from corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from support import collect_rows, collect_sorted_tuples

from tillhouse.llm import mixing, steps
from tillhouse.llm.mixing import (
    sample_hypergeometric,
    permute_index,
    plan_mix,
    allocate_shard_quotas,
    weights_by_name,
    round_robin_weights,
)


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute targets by repeatedly capping sources at 3x their size and redistributing the excess."""
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(w for source, w in weights.items() if source not in capped)
        targets = {
            s: remaining * w / total_weight
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_mix_meets_targets_and_shards_deterministically(as_if_large):
    rng = random.Random(7)
    sources = ["B"] * 2 + ["a"] * 200 + ["b"] * 30 + ["é"] * 22 + [None] * 9
    rows = [
        (n, generate_text(rng, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-1, generate_text(rng, 9000), "a"), (-2, " ", "blank")]
    docs = documents(as_if_large, rows)
    weights = round_robin_weights([5, 2, 1])
    mix = plan_mix(docs, weights, block_words=16, shard_blocks=100)

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(
        sizes, dict(zip(["B", "a", "b", "blank", "é", None], [5, 2, 1] * 2))
    )
    report = collect_rows(mix.report())
    sampled_words = Counter()
    assert {r["doc_id"]: r["size"] for r in report} == {
        i: len(split_words(t)) for i, t, _ in rows
    }
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert row["taken"] % max(row["size"], 1) == 0
        sampled_words[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in report if row["source"] == source)
        assert abs(sampled_words[source] - target) <= (max_doc_size + 1) / 2

    positions = collect_sorted_tuples(mix.draws, "shard", "position")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert len(shard_sizes) > 5
    assert positions == [
        (shard, n) for shard in sorted(shard_sizes) for n in range(shard_sizes[shard])
    ]
    mixed_df, word_counts = mix.rows(docs), Counter()
    assert mixed_df.columns == docs.columns
    for text, source in collect_sorted_tuples(mixed_df, "text", "source"):
        word_counts[source] += len(split_words(text))
    assert word_counts == +sampled_words
    assert set(collect_sorted_tuples(mixed_df, "doc_id", "text", "source")) <= set(rows)
    repartitioned_mix = plan_mix(
        docs.repartition(5), weights, block_words=16, shard_blocks=100
    )
    assert collect_sorted_tuples(repartitioned_mix.draws) == collect_sorted_tuples(
        mix.draws
    )


def test_last_document_per_source_best_fits_remaining_target(spark):
    rows = [(n, "w " * (1 + n % 40), "ab"[n // 400]) for n in range(800)]
    mix = plan_mix(documents(spark, rows), round_robin_weights([5, 2]), share=0.5)
    totals_df = (
        mix.report().groupBy("source").agg(F.sum("taken"), F.round(F.max("target")))
    )
    assert collect_sorted_tuples(totals_df) == [("a", 5857, 5857), ("b", 2343, 2343)]


def test_scales_to_fifty_thousand_sources(spark):
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id) AS source"
    )
    mix = plan_mix(
        docs, round_robin_weights([1, 3]), share=2, block_words=2, shard_blocks=10_000
    )
    sampled_words = [
        words for _, words in collect_sorted_tuples(mix.report(), "source", "taken")
    ]
    assert sampled_words == [2, 6] * 25_000
    assert collect_sorted_tuples(mix.draws.groupBy("shard").count()) == [
        (n, 10_000) for n in range(10)
    ]
    source_stats_df = mix.draws.groupBy("source").agg(
        count("*").alias("n"), count_distinct("shard")
    )
    shard_spread = Counter(
        shards for _, _, shards in collect_sorted_tuples(source_stats_df.where("n = 3"))
    )
    assert shard_spread[3] / 25_000 == pytest.approx(0.9 * 0.8, abs=0.02)


def test_allocates_each_block_once_across_balanced_shards(spark):
    quotas = [70_000, 0, 3, 25_000, 5000]
    sources_df = spark.createDataFrame(
        list(enumerate(quotas)), "stratum int, quota long"
    )
    shards = collect_sorted_tuples(
        allocate_shard_quotas(sources_df, sum(quotas), 77, seed=1),
        "shard",
        "quotas",
        "firsts",
    )
    assert [shard for shard, _, _ in shards] == list(range(77))
    allocated = [0] * len(quotas)
    for _, shard_quotas, offsets in shards:
        assert (
            offsets == allocated
            and sum(shard_quotas) in (1298, 1299)
            and min(shard_quotas) >= 0
        )
        allocated = [total + quota for total, quota in zip(allocated, shard_quotas)]
    assert allocated == quotas
    variance = (
        sum((shard_quotas[0] - 70_000 / 77) ** 2 for _, shard_quotas, _ in shards) / 77
    )
    assert 0.6 < variance / (1299 * 0.7 * 0.3) < 1.6


def test_samples_follow_hypergeometric_distribution(spark):
    params = (lit(n).cast("long") for n in (20, 14, 9))
    histogram_df = (
        spark.range(20_000).groupBy(sample_hypergeometric(*params, col("id"))).count()
    )
    expected = {k: comb(14, k) * comb(6, 9 - k) / comb(20, 9) for k in range(3, 10)}
    assert {
        k: n / 20_000 for k, n in collect_sorted_tuples(histogram_df)
    } == pytest.approx(expected, abs=0.01)


def test_blocks_are_permuted(spark):
    permuted_df = spark.range(1001).select(
        "id", permute_index(col("id"), lit(1001), lit(3))
    )
    positions = [position for _, position in collect_sorted_tuples(permuted_df)]
    assert sorted(positions) == list(range(1001))
    assert 400 < sum(a < b for a, b in zip(positions, positions[1:])) < 600


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c d", "x"), (1, "e f g h", "y")]
    docs = documents(spark, rows)
    mix = plan_mix(docs, weights_by_name({"x": 1}))
    report = collect_sorted_tuples(mix.report(), "doc_id", "size", "taken")
    assert report == [(1, 2, 4), (1, 4, 0), (None, 2, 4)]
    assert (
        collect_sorted_tuples(mix.rows(docs), "doc_id", "text")
        == [(1, "a b")] * 2 + [(None, "c d")] * 2
    )


def test_empty_input(spark):
    assert (
        plan_mix(documents(spark, []), round_robin_weights([1])).report().count() == 0
    )


def test_sort_merge_fallback_matches_broadcast_join(spark, monkeypatch, capsys):
    rng = random.Random(3)
    docs = documents(
        spark, [(n, generate_text(rng, 30), "ab"[n % 2]) for n in range(40)]
    )

    def collect_draws() -> list[tuple]:
        mix = plan_mix(
            docs, round_robin_weights([3, 1]), block_words=50, shard_blocks=8
        )
        return collect_sorted_tuples(mix.draws)

    def explain_and_materialize(df):
        df.explain()
        return steps.settle(df)

    broadcast_draws = collect_draws()
    monkeypatch.setattr(steps, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "settle", explain_and_materialize)
    assert collect_draws() == broadcast_draws
    assert re.findall(r"(\w+)Join \[stratum#\d+, block#", capsys.readouterr().out) == [
        "SortMerge"
    ]
