"""Serving layouts preserve query results while reducing scans and shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from support import (
    assert_same_table,
    dataset_folder,
    names,
    nodes,
    count_scanned_rows,
    run_sql,
    collect_sorted_tuples,
)

from tillhouse.jobs import serving
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.plans.drill_down import DrillDownQuery
from tillhouse.queries.statements import statement
from tillhouse.sources.buckets import read_colocated, write_colocated
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.stores import ParquetStore


def test_colocated_join_avoids_shuffle_and_splits_hot_key(spark, store):
    fact_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    dim_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS detail")
    write_colocated(store, "t", fact_df, dim_df, "key", buckets=5)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    colocated = read_colocated(ParquetStore(spark, str(store.root)), "t")
    joined_df = colocated.joined("detail")
    assert "Exchange" not in names(joined_df) and "SortMergeJoin" in names(joined_df)
    assert_same_table(joined_df, fact_df.join(dim_df, "key"))
    assert collect_sorted_tuples(colocated.hot.groupBy("key").count()) == [(0, 10_000)]
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5001
    )


@pytest.mark.parametrize("buckets", [1, 30])
def test_customer_ledger_avoids_shuffle_for_any_bucket_count(
    spark, store, awkward_data, buckets
):
    serving.write_bucketed_by_customer(
        Dataset(spark, awkward_data).star, store, buckets
    )
    ledger_df = serving.customer_ledger(store)
    assert "Exchange" not in names(ledger_df)
    assert_same_table(
        ledger_df, run_sql(statement("customer_sales_ledger"), awkward_data)
    )


@pytest.mark.parametrize(
    ("most_bytes", "most_others"), [(1 << 20, 3000), (4096, 180_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, most_bytes, most_others
):
    keys_df = spark.range(20_000).selectExpr("int(id) AS id")
    filtered_df = apply_bloom_filter(spark.range(200_000), keys_df, "id", most_bytes)
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert matches == 20_000 and 0 < false_positives < most_others


def test_selective_drill_down_prunes_partitions_and_prefilters_sales(
    as_if_large, store
):
    star = Dataset(as_if_large, dataset_folder("sf0.1")).star
    serving.write_partitioned_by_month(star, store)
    filters = {
        "year": 2022,
        "month": [3, 11],
        "product_price": lambda price: price > 40,
    }
    partitioned_star = serving.read_partitioned_star(star, store)
    query = DrillDownQuery(partitioned_star, filters, ["month", "seller_country"])
    month_sales_df = star.sales.join(
        star.dates.where("year = 2022 AND month IN (3, 11)"), "date_key"
    )
    matching_df = month_sales_df.join(
        star.products.where("product_price > 40"), "product_key"
    )
    shuffles = [
        node for node in nodes(query.candidates()) if node.nodeName() == "Exchange"
    ]
    assert not any("sale_total_price" in node.treeString() for node in shuffles)
    assert (
        count_scanned_rows(query.candidates())
        <= month_sales_df.count() + star.products.count()
    )
    assert 1 <= query.candidates().count() / matching_df.count() < 1.2
    expected_df = (
        matching_df.join(star.sellers, "seller_key")
        .groupBy("month", "seller_country")
        .count()
    )
    assert collect_sorted_tuples(
        query.answer(), *query.by, "orders_count"
    ) == collect_sorted_tuples(expected_df)


def test_drill_down_handles_no_matches_and_rejects_unknown_attribute(
    spark, awkward_data
):
    star = Dataset(spark, awkward_data).star
    assert collect_sorted_tuples(DrillDownQuery(star, {"year": None}).answer()) == [
        (0, 0, None, None)
    ]
    with pytest.raises(ValueError, match="colour"):
        DrillDownQuery(star, {"colour": "red"})


def test_rank_range_reads_skip_most_mart_rows(spark, store):
    serving.write_ranked_marts(Dataset(spark, dataset_folder("sf0.1")).star, store, 100)
    for rank, mart in serving.RANK_TO_MART.items():
        assert (
            0
            < count_scanned_rows(serving.read_rank_range(store, rank, 1, 20))
            < store.count(mart) / 3
        )
    ranges = [(1, 100), (101, 101), (102, 10**9)]
    results = [
        collect_sorted_tuples(serving.read_rank_range(store, "reviews_rank", *bounds))
        for bounds in ranges
    ]
    assert sorted(row[0] for rows in results for row in rows) == [
        key
        for (key,) in collect_sorted_tuples(
            store.read("report_product_quality"), "product_key"
        )
    ]
