"""Copies of the warehouse that are bucketed, partitioned or clustered for fast ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.model import CUSTOMER, FACT_TABLE
from tillhouse.operators.clustering import cluster_by_z_order
from tillhouse.plans.drill_down import PERIOD, period
from tillhouse.plans.ledger import build_sales_ledger
from tillhouse.plans.marts import ENTITY_MARTS, MARTS, build_marts
from tillhouse.sources.buckets import read_colocated, write_colocated
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import temporarily
from tillhouse.sources.stores import ParquetStore

SALES_BY_CUSTOMER_TABLE = "sales_by_customer"
SALES_BY_PERIOD_TABLE = "sales_by_period"
# Maps each rank column to the mart that contains it.
RANK_TO_MART = {
    "product_sales_rank": "report_product_sales",
    "customer_revenue_rank": "report_customer_sales",
    "store_revenue_rank": "report_store_sales",
    "supplier_revenue_rank": "report_supplier_sales",
    "highest_rating_rank": "report_product_quality",
    "lowest_rating_rank": "report_product_quality",
    "reviews_rank": "report_product_quality",
}

# This rank is the reverse of highest_rating_rank, so it needs no Z-order dimension of its own.
_REVERSE_RANK = "lowest_rating_rank"
# Parquet statistics skip whole row groups, so keep them far smaller than the default 128 MB.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}


def write_bucketed_by_customer(
    star: StarSchema, store: ParquetStore, num_buckets: int | None = None
) -> None:
    """Write the fact table and the customer dimension bucketed by customer, for a co-located join."""
    write_colocated(
        store,
        SALES_BY_CUSTOMER_TABLE,
        star.sales,
        star.customers,
        CUSTOMER.key,
        order=["date_key"],
        buckets=num_buckets,
    )


def customer_ledger(store: ParquetStore) -> DataFrame:
    """Return every sale with its customer's visit number and cumulative spend.

    Reads the output of ``write_bucketed_by_customer``. A filter on ``customer_key`` scans only that
    customer's bucket and the files for hot keys.
    """
    return build_sales_ledger(read_colocated(store, SALES_BY_CUSTOMER_TABLE))


def write_partitioned_by_month(star: StarSchema, store: ParquetStore) -> None:
    """Write the full fact table partitioned by month and sorted by date."""
    sales = star.sales.withColumn(PERIOD, period())
    store.write(
        SALES_BY_PERIOD_TABLE,
        sales,
        partition_by=[PERIOD],
        sort_by=["date_key"],
        **_SMALL_ROW_GROUP_OPTIONS,
    )


def read_partitioned_star(star: StarSchema, store: ParquetStore) -> StarSchema:
    """Return the star schema with the fact table from ``write_partitioned_by_month``.

    Intended for use with ``drill_down.DrillDownQuery``.
    """
    return StarSchema(
        lambda name: (
            store.read(SALES_BY_PERIOD_TABLE)
            if name == FACT_TABLE
            else star.table(name)
        )
    )


def write_ranked_marts(
    star: StarSchema, store: ParquetStore, rows_per_file: int = 1_000_000
) -> None:
    """Overwrite the five ranked marts, each as a single copy Z-ordered by its rank columns."""
    marts = build_marts(star, ENTITY_MARTS)

    def write_mart(name: str) -> None:
        rank_columns = [
            rank
            for rank, mart in RANK_TO_MART.items()
            if mart == name and rank != _REVERSE_RANK
        ]
        with temporarily(marts[name]) as df:
            clustered = cluster_by_z_order(
                df, rank_columns, MARTS[name].key[0], rows_per_file
            )
            store.write(name, clustered, **_SMALL_ROW_GROUP_OPTIONS)

    run_concurrently(store.spark, write_mart, marts)


def read_rank_range(
    store: ParquetStore, rank: str, first: int = 1, last: int = 100
) -> DataFrame:
    """Read the mart rows whose ``rank`` is between ``first`` and ``last`` inclusive, with all ties."""
    if rank not in RANK_TO_MART:
        raise ValueError(f"unknown rank {rank!r}; choose from {list(RANK_TO_MART)}")
    return store.read(RANK_TO_MART[rank]).where(col(rank).between(first, last))
