"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from support import dataset_folder, names, nodes, collect_sorted_tuples

from tillhouse.operators.pairs import generate_blocked_pairs
from tillhouse.plans import marts, merchandise, questions, reshaping, star
from tillhouse.queries import building_blocks
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize


@pytest.fixture
def data(spark) -> Dataset:
    return Dataset(spark, dataset_folder("sf0.001"))


def columns(node) -> set[str]:
    return set(node.schema().fieldNames())


@pytest.mark.parametrize(
    "name", [name for name in marts.MARTS if name != "report_time_sales"]
)
def test_mart_shuffles_only_band_totals_to_single_partition(as_if_large, data, name):
    mart = marts.MARTS[name]
    plan = nodes(mart.finish(mart.totals(data.star)))
    for node in plan:
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|Broadcast", node.nodeName()
        )
        if node.nodeName() == "Exchange" and "SinglePartition" in node.simpleString(9):
            assert columns(node) == {"_band", "rows"}


@pytest.mark.parametrize("totals", [marts.product_totals, marts.supplier_totals])
def test_materialized_supplier_product_totals_avoid_fact_scan(
    as_if_large, awkward_data, totals
):
    edge_case_star = Dataset(as_if_large, awkward_data).star
    totals_df = totals(
        edge_case_star, materialize(marts.supplier_product_totals(edge_case_star))
    )
    assert not set(totals_df.inputFiles()) & set(edge_case_star.sales.inputFiles())
    assert totals_df.dtypes == totals(edge_case_star).dtypes
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        totals(edge_case_star)
    )


def test_fact_table_is_built_without_shuffle(data):
    assert "Exchange" not in names(star.fact(data.staged_sales))


def test_dimension_prunes_columns_and_shuffles_once(data):
    dim_df = star.star_table(data.staged_sales, "dim_store")
    assert names(dim_df).count("Exchange") == 1
    assert all(name.startswith("store_") for name in columns(nodes(dim_df)[-1]))


def test_top_stores_aggregates_before_join_and_avoids_global_sort(data):
    plan = nodes(questions.top_stores(marts.store_totals(data.star)))
    node_names = [node.nodeName() for node in plan]
    assert node_names.index("TakeOrderedAndProject") < node_names.index(
        "BroadcastHashJoin"
    )
    assert node_names.index("BroadcastHashJoin") < node_names.index("HashAggregate")
    scan_columns = [
        columns(node) for node in plan if node.nodeName().startswith("Scan")
    ]
    assert {"store_key", "sale_total_price"} in scan_columns


def test_window_group_limit_is_applied_before_shuffle(data):
    plan = nodes(merchandise.top_products_by_market(data.star))
    assert any(
        "WindowGroupLimit" in (text := n.simpleString(9)) and "Partial" in text
        for n in plan
    )


def test_cube_pre_aggregates_before_expand(data):
    (expand,) = [
        n for n in nodes(merchandise.sales_cube(data.star)) if n.nodeName() == "Expand"
    ]
    assert "customer_key" not in columns(expand)


def test_hot_keys_are_salted_only_when_a_dimension_is_shuffled(as_if_large, data):
    def is_salted(df: DataFrame) -> bool:
        return any("_salt" in columns(node) for node in nodes(df))

    assert is_salted(reshaping.denormalize_sales(data.star))
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert not is_salted(reshaping.denormalize_sales(data.star))


def test_denormalize_excludes_hashed_keys_from_sales_shuffles(as_if_large, data):
    plan = nodes(reshaping.denormalize_sales(data.star))
    shuffles = [columns(node) for node in plan if node.nodeName() == "Exchange"]
    sales_shuffles = [cols for cols in shuffles if "source_sale_id" in cols]
    assert sales_shuffles
    assert {
        name for cols in sales_shuffles for name in cols if name.endswith("_key")
    } == {"date_key"}


def test_blocked_pairs_avoid_broadcast_for_large_group(spark):
    pairs = generate_blocked_pairs(spark.range(100_000), [], "id", lit(1500))
    assert not any("Broadcast" in name for name in names(pairs))


def test_attach_scalar_avoids_join(spark, data):
    assert not any(
        "Join" in name
        for name in names(building_blocks.attach_scalar(spark, data.folder))
    )
