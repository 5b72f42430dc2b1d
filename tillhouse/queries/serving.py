"""Serving queries that read warehouse copies with query-optimized storage layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import serving
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans.drill_down import DrillDownQuery
from tillhouse.plans.marts import MARTS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.stores import ParquetStore


def customer_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's visit number and running spend to each sale, using a shuffle-free join."""
    store = ParquetStore.scratch(spark)
    serving.write_bucketed_by_customer(Dataset(spark, data_dir).star, store)
    return serving.customer_ledger(store)


def star_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Q4 2023 toy sales to cat owners by store country and brand."""
    star = Dataset(spark, data_dir).star
    store = ParquetStore.scratch(spark)
    serving.write_partitioned_by_month(star, store)
    return DrillDownQuery(
        serving.read_partitioned_star(star, store),
        where={
            "product_category": "Toy",
            "customer_pet_type": "cat",
            "year": 2023,
            "quarter": 4,
        },
        by=["store_country", "product_brand"],
    ).answer()


def serve_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 of each of the seven rankings from stored marts, including ties."""
    store = ParquetStore.scratch(spark)
    serving.write_ranked_marts(Dataset(spark, data_dir).star, store)
    rankings = {
        rank_col: serving.read_rank_range(store, rank_col, first=1, last=100)
        .select(*MARTS[mart].key, rank_col, MARTS[mart].revenue)
        .toDF("entity_key", "mart_rank", "total_revenue")
        for rank_col, mart in serving.RANK_TO_MART.items()
    }
    return union_with_labels(rankings, "ranked_by")
