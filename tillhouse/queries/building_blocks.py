"""Standalone queries for each generic operator. Ranks and subtotals are computed at sale grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillhouse.functions.money import mean, round_money, total
from tillhouse.model import CONVERTED_TYPES
from tillhouse.operators import ranking
from tillhouse.operators.lookups import (
    dimension_lookup,
    enrich,
    group_totals_lookup,
    global_aggregate,
)
from tillhouse.operators.shaping import convert_columns, add_lag_and_delta
from tillhouse.operators.survivors import deduplicate_by_key
from tillhouse.plans import star
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.questions import daily_totals
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.exports import read_accepted_records
from tillhouse.sources.records import CsvFiles
from tillhouse.sources.replay import unpack_archive


def _read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Dataset(spark, data_dir).star.sales.select(
        "source_sale_id", *columns, AMOUNT_PAID
    )


def _convert_feed_columns(
    spark: SparkSession, data_dir: str, *dtypes: str
) -> DataFrame:
    column_types = {
        name: dtype for name, dtype in CONVERTED_TYPES.items() if dtype in dtypes
    }
    return convert_columns(
        Dataset(spark, data_dir).feed_records.select("record_id", *column_types),
        column_types,
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw string records from the CSV exports whose header matches the feed schema."""
    pattern = unpack_archive(Dataset(spark, data_dir).feed_files)
    return read_accepted_records(CsvFiles(spark, pattern, required=False))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric feed columns; malformed and overflowing values become null."""
    return _convert_feed_columns(spark, data_dir, "int", "bigint", "double")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's date columns; invalid dates and unsupported formats become null."""
    return _convert_feed_columns(spark, data_dir, "date")


def attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five hashed dimension keys and the date key to each staged sale."""
    return star.add_dimension_keys(Dataset(spark, data_dir).staged_sales)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically keep each customer's first sale, ordered by date, store and sale ID.

    A sale with a null date is kept only if the customer has no dated sales.
    """
    sales = Dataset(spark, data_dir).star.sales
    projected = sales.select(
        "customer_key", "date_key", "store_key", "source_sale_id", AMOUNT_PAID
    )
    return deduplicate_by_key(
        projected, "customer_key", prefer=[col("date_key").isNull()]
    )


def fact_dim_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the customer dimension to add the customer's country."""
    customers = Dataset(spark, data_dir).star.customers
    sales = _read_sales(spark, data_dir, "customer_key")
    return enrich(
        sales, dimension_lookup(customers, "customer_key", "customer_country")
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to suppliers and products to add the supplier name and list price."""
    warehouse = Dataset(spark, data_dir).star
    return enrich(
        _read_sales(spark, data_dir, "supplier_key", "product_key"),
        dimension_lookup(warehouse.suppliers, "supplier_key", "supplier_name"),
        dimension_lookup(warehouse.products, "product_key", "product_price"),
    )


def attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the chain-wide average order value to each sale, defaulting to 0 if it is null."""
    sales = _read_sales(spark, data_dir)
    return sales.withColumn(
        "chain_avg_check",
        coalesce(global_aggregate(sales, mean(AMOUNT_PAID)), lit(0.0)),
    )


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums, counts, exact mean, maximum and distinct products per store and supplier."""
    return (
        Dataset(spark, data_dir)
        .star.sales.groupBy("store_key", "supplier_key")
        .agg(
            F.sum("sale_quantity").alias("total_quantity"),
            total(AMOUNT_PAID).alias("total_revenue"),
            count("*").alias("orders_count"),
            mean(AMOUNT_PAID).alias("avg_check"),
            F.max("sale_quantity").alias("largest_quantity"),
            count_distinct("product_key").alias("products_count"),
        )
    )


def rank_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales by amount paid, descending with nulls last."""
    sales = _read_sales(spark, data_dir)
    return enrich(
        sales,
        ranking.rank_lookup(
            sales, AMOUNT_PAID, from_top="rank_from_top", kind="bigint"
        ),
    )


def rank_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales by quantity, ascending with nulls first. Most rows are tied."""
    sales = _read_sales(spark, data_dir, "sale_quantity")
    quantity_ranks = ranking.rank_lookup(
        sales, "sale_quantity", from_bottom="rank_from_bottom", kind="bigint"
    )
    return enrich(sales, quantity_ranks)


def partition_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the store's total revenue to each sale."""
    sales = _read_sales(spark, data_dir, "store_key")
    return enrich(
        sales,
        group_totals_lookup(sales, ["store_key"], store_revenue=total(AMOUNT_PAID)),
    )


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's order count to each sale."""
    sales = _read_sales(spark, data_dir, "customer_key")
    return enrich(
        sales, group_totals_lookup(sales, ["customer_key"], customer_orders=count("*"))
    )


def lag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trading day's revenue with the previous trading day's."""
    by_date = daily_totals(Dataset(spark, data_dir).star).groupBy("sale_date")
    daily_revenue = by_date.agg(
        round_money(F.sum("exact_revenue")).alias("total_revenue")
    )
    return add_lag_and_delta(
        daily_revenue,
        "total_revenue",
        ["sale_date"],
        "previous_revenue",
        "revenue_delta",
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sales by amount paid, including ties."""
    return ranking.top_k_with_ties(
        _read_sales(spark, data_dir, "store_key"), AMOUNT_PAID, 100, rank="place"
    )
