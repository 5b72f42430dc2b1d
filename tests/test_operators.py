"""Test that skew-resistant operators match the window functions and joins they replace."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    row_number,
    sha1,
    sort_array,
    spark_partition_id,
    when,
)
from support import arrow_table, assert_same_table, settings_of, collect_sorted_tuples

from tillhouse.operators import codes, ranking, shaping
from tillhouse.operators.graphs import communities, connected_components
from tillhouse.operators.lookups import (
    Lookup,
    enrich,
    fits_broadcast,
    group_totals_lookup,
    filter_new_rows,
)
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.survivors import get_latest_per_key, deduplicate_by_key


def table(spark, rows, **types):
    return spark.createDataFrame(
        arrow_table(types, [dict(zip(types, row)) for row in rows])
    )


measures = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, 1e-9]), st.floats())


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@example(
    [
        (None, x)
        for x in (None, -math.inf, -1e308, -0.0, 0.0, 5.0, 1e308, math.inf, math.nan)
    ]
)
@given(st.lists(st.tuples(st.sampled_from(["a", None]), measures), max_size=40))
def test_rank_lookup_matches_window_rank(spark, values):
    df = table(spark, values, group="string", x="double")
    ranked_df = enrich(
        df,
        ranking.rank_lookup(df, "x", from_top="down"),
        ranking.rank_lookup(df, "x", from_bottom="up", within=["group"]),
    )
    expected_df = df.withColumns(
        {
            "down": rank().over(Window.orderBy(desc("x"))),
            "up": rank().over(Window.partitionBy("group").orderBy("x")),
        }
    )
    assert_same_table(ranked_df.drop("x"), expected_df.drop("x"))


def test_number_rows_breaks_ties_by_key(spark):
    df = spark.range(3000).select(
        sha1(col("id").cast("string")).alias("key"),
        (col("id") * col("id") % 7).alias("x"),
    )
    window = Window.orderBy(desc("x"), "key")
    expected_df = df.select(
        "key",
        row_number().over(window).cast("bigint").alias("position"),
        (F.sum("x").over(window) - col("x")).alias("amount_before"),
    )
    assert_same_table(
        ranking.number_rows(df, "x", "key").select(expected_df.columns), expected_df
    )


def test_top_k_breaks_ties_by_key_or_includes_them(spark):
    df = table(
        spark,
        [("d", 9), ("c", 5), ("b", 5), ("a", None), ("e", 1)],
        key="string",
        x="int",
    )
    top_df = ranking.top_k(df, "x", 2, key="key", rank="rank")
    assert collect_sorted_tuples(top_df, "key", "rank") == [("b", 2), ("d", 1)]
    with_ties_df = ranking.top_k_with_ties(df, "x", 2, rank="rank")
    assert collect_sorted_tuples(with_ties_df, "key", "rank") == [
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]


def test_quantile_positions_avoid_floating_point_error(spark):
    df = spark.range(1, 101).select(lit("g").alias("group"), col("id").alias("x"))
    # In double precision, 0.07 * 100 is slightly above 7.
    quantiles_df = ranking.exact_quantiles(
        df, "x", ["group"], {"p7": "0.07", "all": "1"}
    )
    assert collect_sorted_tuples(quantiles_df) == [("g", 100, 7, 100)]


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 5 != 0, col("id") % 2000)
    return spark.range(0, 30_000, numPartitions=16).select(
        "id", key.cast("int").alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, skewed, how):
    dim_df = as_if_large.range(1500).select(
        col("id").alias("key"), (col("id") * 2).alias("v")
    )
    joined_df = enrich(skewed, Lookup(dim_df, ("key",), how))
    assert_same_table(
        joined_df, skewed.join(dim_df, "key", how).select(joined_df.columns)
    )


def test_hot_key_is_spread_across_partitions(as_if_large, skewed):
    with settings_of(as_if_large, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = enrich(
            skewed, group_totals_lookup(skewed, ["key"], size=count("*"))
        )
        partition_counts = (
            joined_df.where("size >= 10000")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) >= 10_000
    assert max(row["count"] for row in partition_counts) < 5_000
    assert_same_table(
        joined_df, skewed.withColumn("size", count("*").over(Window.partitionBy("key")))
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [
        ("-1", False),
        ("8191", False),
        ("8192b", True),
        ("7k", False),
        ("8KB", True),
        ("1g", True),
    ],
)
def test_broadcast_threshold_supports_size_units(spark, threshold, fits):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(spark.range(1024)) == fits


def test_filter_new_rows_uses_broadcast_join_for_small_batch(spark):
    key = when(col("id") > 0, col("id")).alias("key")
    existing_df = spark.range(3_000_000).select(key)
    new_df = filter_new_rows(
        spark.range(0, 4_000_000, 1_500_000).select(key), existing_df, "key"
    )
    assert collect_sorted_tuples(new_df) == [(3_000_000,)]
    assert "BroadcastHashJoin" in new_df._jdf.queryExecution().sparkPlan().toString()


def test_deduplicate_keeps_one_intact_row_per_key(spark):
    rows = [("k", 10.0, 5.0), ("k", 20.0, 1.0), ("n", 1.0, 1.0), ("n", None, 9.0)]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = deduplicate_by_key(
            table(spark, input_rows, key="string", price="double", rating="double"),
            "key",
        )
        assert collect_sorted_tuples(deduplicated_df) == [
            ("k", 10.0, 5.0),
            ("n", None, 9.0),
        ]


def test_latest_per_key_orders_by_date_then_load_time(spark):
    early, late = (
        dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (1, 6)
    )
    rows = [
        ("k", "a", None, late),
        ("k", "b", early.date(), late),
        ("k", "c", late.date(), early),
    ]
    sales = table(
        spark, rows, key="string", detail="string", day="date", moment="timestamp"
    )
    assert collect_sorted_tuples(
        get_latest_per_key(sales, "key", "day", "moment"), "detail"
    ) == [("c",)]


def test_normalize_headers_leaves_values_unchanged(spark):
    df = shaping.normalize_headers(table(spark, [(" X ",)], **{" ID ": "string"}))
    assert (df.columns, collect_sorted_tuples(df)) == (["id"], [(" X ",)])


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = table(spark, [(0,), (1,), (25_000,)], n="int")
    repeated_df = shaping.repeat_rows(df, col("n"), "copy")
    summary_df = repeated_df.groupBy("n").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 1, 1, 1),
        (25_000, 25_000, 25_000, 25_000),
    ]


def test_stratified_sample_has_exact_size_and_proportional_duplicates(spark):
    values = (
        [("big", -1)] * 3000
        + [("big", i) for i in range(6001)]
        + [(None, 1), ("small", None)]
    )

    def draw_sample(rows, num_partitions, seed=0):
        df = table(spark, rows, stratum="string", x="int").repartition(num_partitions)
        return collect_sorted_tuples(stratified_sample(df, ["stratum"], 100, seed))

    sample = draw_sample(values, 2)
    assert Counter(stratum for stratum, _, _ in sample) == {
        "big": 91,
        "small": 1,
        None: 1,
    }
    assert sum(weight for _, _, weight in sample) == pytest.approx(len(values))
    assert Counter(x for _, x, _ in sample)[-1] in (30, 31)
    assert Counter(row[:2] for row in sample) <= Counter(values)
    assert draw_sample(values[::-1], 5) == sample
    assert draw_sample(values, 2, seed=1) != sample


def test_connected_components_of_long_chain_and_star_graph(spark):
    node_ids = list(range(3000))
    random.Random(0).shuffle(node_ids)
    chain = list(zip(node_ids[:2000], node_ids[1:2000]))
    star = [(node_ids[2000], leaf) for leaf in node_ids[2001:]]
    edges = table(
        spark, [*chain, *star, *star[:5], (-1, -1)], source="int", target="int"
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    actual = sorted(members for _, members in components.collect())
    assert actual == sorted([[-1], sorted(node_ids[:2000]), sorted(node_ids[2000:])])


def test_surrogate_key_lookups_match_joins_despite_hash_collisions(
    as_if_large, monkeypatch
):
    spark = as_if_large
    keys = ["x", "y", "lost", None]
    original_code = codes._code
    rows = [(n, a, b) for n in range(2) for a in keys for b in keys]
    df = table(spark, rows, n="int", a="string", b="string")
    labels_df = table(spark, [("x", 1), ("y", 2), (None, 3)], key="string", label="int")
    lookups = [Lookup(labels_df.toDF(key, f"of_{key}"), (key,), "left") for key in "ab"]
    monkeypatch.setattr(
        codes, "_code", lambda key, seed: original_code(key if seed else key[:1], seed)
    )
    assert_same_table(
        codes.enrich_by_surrogate_keys(df, lookups), enrich(df, *lookups).drop("a", "b")
    )


def test_recovers_planted_communities_despite_hub_node(spark):
    rng = random.Random(0)
    pairs = [
        (a, b, 3 if a // 20 == b // 20 else 1)
        for a in range(120)
        for b in range(a)
        if rng.random() < (0.5 if a // 20 == b // 20 else 0.02)
    ] + [(999, node, 2) for node in range(120)]
    edges = [*pairs, *[(b, a, weight) for a, b, weight in pairs]]
    membership = dict(
        collect_sorted_tuples(
            communities(table(spark, edges, source="int", target="int", weight="int"))
        )
    )
    label_counts = [
        Counter(membership[node] for node in range(start, start + 20))
        for start in range(0, 120, 20)
    ]
    assert all(max(counts.values()) >= 18 for counts in label_counts)
    assert len({counts.most_common(1)[0][0] for counts in label_counts}) == 6
