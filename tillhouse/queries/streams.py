"""Queries that replay the full dataset through the streaming jobs in a few micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import CUSTOMER, FACT_TABLE, FEED_COLUMNS, PRODUCT, STORE
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.replay import as_stream, unpack_archive
from tillhouse.sources.stores import ParquetStore
from tillhouse.streaming import ingest, live_tables


def _stream_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return as_stream(dataset.staged_sales, dataset.path("staged_sales"))


def _stream_sale_amounts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Stream only the date, amount and given columns of each staged sale."""
    dataset = Dataset(spark, data_dir)
    amounts = dataset.staged_sales.select("sale_date", AMOUNT_PAID, *columns)
    return as_stream(amounts, dataset.path("staged_sales"))


def stream_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming CSV exports directly into the star schema and return the fact table."""
    files = Dataset(spark, data_dir).feed_files
    store = ParquetStore.scratch(spark)
    files_per_batch = max(1, math.ceil(files.count() / 3))
    ingest.feed_to_star(
        unpack_archive(files), store, files_per_batch
    ).awaitTermination()
    return store.read(FACT_TABLE)


def stream_drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, regardless of how often or how late a sale is resent."""
    store = ParquetStore.scratch(spark)
    ingest.deduplicate_sales(_stream_sales(spark, data_dir), store).awaitTermination()
    return store.read(ingest.DISTINCT_SALES).select(*FEED_COLUMNS)


def stream_route_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late and misdated sales to a side table and report lateness per load date."""
    store = ParquetStore.scratch(spark)
    ingest.route_late_sales(_stream_sales(spark, data_dir), store).awaitTermination()
    return ingest.lateness_report(store)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue, orders and average order value as sales arrive."""
    store = ParquetStore.scratch(spark)
    live_tables.upsert_monthly_sales(
        _stream_sale_amounts(spark, data_dir), store
    ).awaitTermination()
    return live_tables.monthly_sales_table(store).read()


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product dimension without letting late rows overwrite newer values."""
    sales = _stream_sales(spark, data_dir)
    store = ParquetStore.scratch(spark)
    live_tables.upsert_dimension(sales, store, PRODUCT).awaitTermination()
    return live_tables.dimension_table(store, PRODUCT).read()


def stream_store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a weekly leaderboard of the top five stores by revenue."""
    store = ParquetStore.scratch(spark)
    sales = _stream_sale_amounts(spark, data_dir, *STORE.natural_key)
    live_tables.upsert_store_leaderboard(sales, store).awaitTermination()
    return live_tables.leaderboard_table(store).read()


def stream_new_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per store country, split between existing and new customers."""
    customers = Dataset(spark, data_dir).star.customers
    store = ParquetStore.scratch(spark)
    sales = _stream_sale_amounts(
        spark, data_dir, "store_country", *CUSTOMER.natural_key
    )
    live_tables.upsert_new_customer_revenue(sales, customers, store).awaitTermination()
    return live_tables.read_new_customer_revenue(store)


def stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer activity, merging sessions when late sales close the gap between them."""
    store = ParquetStore.scratch(spark)
    sales = _stream_sale_amounts(spark, data_dir, *CUSTOMER.natural_key)
    live_tables.upsert_customer_sessions(sales, store).awaitTermination()
    return live_tables.read_customer_spells(store)
