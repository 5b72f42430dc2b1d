"""Report marts with one row per product, customer, month, store, supplier or seller.

Each mart is built in two steps. The ``totals`` step aggregates the fact table to one row per key
before any join, so hot keys cause no skew and the fact table is never joined directly. The
``finish`` step then adds cross-row measures, such as ranks and subtotals. A sale is included only
if its keys exist in the mart's dimensions.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import (
    exact_sum,
    mean,
    round_money,
    average_amount,
    times,
    total,
)
from tillhouse.functions.statistics import correlation
from tillhouse.operators.lookups import (
    dimension_lookup,
    enrich,
    fits_broadcast,
    group_totals_lookup,
    global_aggregate,
)
from tillhouse.operators.ranking import rank_lookup
from tillhouse.operators.shaping import add_lag_and_delta
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

AMOUNT_PAID = "sale_total_price"

PRODUCT_LABELS = ("product_key", "product_name", "product_category")
CUSTOMER_LABELS = (
    "customer_key",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_country",
)
STORE_LABELS = ("store_key", "store_name", "store_city", "store_country")
SUPPLIER_LABELS = ("supplier_key", "supplier_name", "supplier_city", "supplier_country")
SELLER_LABELS = (
    "seller_key",
    "seller_first_name",
    "seller_last_name",
    "seller_country",
)


def order_measures(
    revenue: str = "total_revenue", average: str = "avg_check"
) -> list[Column]:
    """Return aggregate expressions for revenue, order count and average order value.

    Sales with a null amount contribute only to the order count.
    """
    return [
        total(AMOUNT_PAID).alias(revenue),
        count("*").alias("orders_count"),
        mean(AMOUNT_PAID).alias(average),
    ]


def partial_measures() -> list[Column]:
    """Return unrounded aggregates that roll up exactly to ``order_measures`` at any coarser grain."""
    return [
        exact_sum(AMOUNT_PAID).alias("exact_revenue"),
        count("*").alias("orders_count"),
        count(AMOUNT_PAID).alias("priced_orders"),
    ]


def merge_partial_measures(average: str = "avg_order_amount") -> list[Column]:
    """Return aggregates that roll up ``partial_measures`` rows into ``order_measures``."""
    return [
        round_money(F.sum("exact_revenue")).alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"),
        average_amount(F.sum("exact_revenue"), F.sum("priced_orders")).alias(average),
    ]


def _join_labels(
    totals: DataFrame, dimension: DataFrame, labels: Sequence[str]
) -> DataFrame:
    join_key, *measures = totals.columns
    return totals.join(dimension.select(*labels), join_key).select(*labels, *measures)


def supplier_product_totals(star: StarSchema) -> DataFrame:
    """Aggregate units and ``partial_measures`` by supplier and product, for rollup to either."""
    return _aggregate_partial_totals(star.sales, "supplier_key", "product_key")


def _aggregate_partial_totals(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("sale_quantity").alias("units"), *partial_measures()
    )


def product_totals(star: StarSchema, supplies: DataFrame | None = None) -> DataFrame:
    """Aggregate units, revenue and sales count per product, and join its rating and review count.

    Pass materialized ``supplier_product_totals`` as ``supplies`` to avoid scanning the fact table.
    """
    if supplies is None:
        source = star.sales
        measures = [F.sum("sale_quantity"), total(AMOUNT_PAID), count("*")]
    else:
        revenue = round_money(F.sum("exact_revenue"))
        source = supplies
        measures = [F.sum("units"), revenue, F.sum("orders_count")]
    totals = (
        source.groupBy("product_key")
        .agg(*measures)
        .toDF("product_key", "total_quantity", "total_revenue", "sales_count")
    )
    return totals.join(star.products, "product_key").select(
        *PRODUCT_LABELS,
        *totals.columns[1:],
        round_money("product_rating").alias("avg_rating"),
        col("product_reviews").alias("reviews_count"),
    )


def product_sales(totals: DataFrame) -> DataFrame:
    """Rank products by units sold and add the total revenue of their category."""
    return enrich(
        totals,
        rank_lookup(totals, "total_quantity", from_top="product_sales_rank"),
        group_totals_lookup(
            totals, ["product_category"], category_revenue=total("total_revenue")
        ),
    )


def product_quality(totals: DataFrame) -> DataFrame:
    """Rank products by rating and review count; unrated products rank first in ascending order."""
    ranked = enrich(
        totals.select(
            *PRODUCT_LABELS,
            "avg_rating",
            "reviews_count",
            "total_quantity",
            "total_revenue",
        ),
        rank_lookup(
            totals,
            "avg_rating",
            from_top="highest_rating_rank",
            from_bottom="lowest_rating_rank",
        ),
        rank_lookup(totals, "reviews_count", from_top="reviews_rank"),
    )
    return ranked.withColumn(
        "rating_sales_correlation",
        global_aggregate(totals, correlation("avg_rating", "total_quantity")),
    )


def customer_totals(star: StarSchema) -> DataFrame:
    """Aggregate spend, order count and average order value per customer."""
    totals = star.sales.groupBy("customer_key").agg(*order_measures("total_purchases"))
    return _join_labels(totals, star.customers, CUSTOMER_LABELS)


def customer_sales(totals: DataFrame) -> DataFrame:
    """Rank customers by spend and add the number of buyers in their country."""
    return enrich(
        totals,
        rank_lookup(totals, "total_purchases", from_top="customer_revenue_rank"),
        group_totals_lookup(
            totals, ["customer_country"], customers_in_country=count("*")
        ),
    )


def month_totals(star: StarSchema) -> DataFrame:
    """Aggregate revenue, order count and average order value of dated sales by year and month."""
    daily_totals = star.sales.groupBy("date_key").agg(*partial_measures())
    return (
        daily_totals.join(star.dates, "date_key")
        .groupBy("year", "month")
        .agg(*merge_partial_measures())
    )


def time_sales(totals: DataFrame) -> DataFrame:
    """Compare each month's revenue with the most recent earlier month that had sales."""
    return add_lag_and_delta(
        totals,
        "total_revenue",
        ["year", "month"],
        "previous_month_revenue",
        "revenue_delta",
    )


def store_totals(star: StarSchema) -> DataFrame:
    """Aggregate revenue, order count and average order value per store."""
    totals = star.sales.groupBy("store_key").agg(*order_measures())
    return _join_labels(totals, star.stores, STORE_LABELS)


def store_sales(totals: DataFrame) -> DataFrame:
    """Rank stores by revenue and add the total revenue of their city."""
    city_columns = ["store_city", "store_country"]
    return enrich(
        totals,
        rank_lookup(totals, "total_revenue", from_top="store_revenue_rank"),
        group_totals_lookup(
            totals, city_columns, city_country_revenue=total("total_revenue")
        ),
    )


def supplier_totals(star: StarSchema, supplies: DataFrame | None = None) -> DataFrame:
    """Aggregate by the supplier on each sale, weighting the average list price by sales count.

    Pass materialized ``supplier_product_totals`` as ``supplies`` to avoid scanning the fact table.
    """
    price_lookup = dimension_lookup(star.products, "product_key", "product_price")
    if supplies is None:
        supplies = supplier_product_totals(star).drop("units")
        if not fits_broadcast(price_lookup.table):
            # Materialize the totals so hot key detection does not rescan the fact table.
            supplies = materialize(supplies)
    with_prices = enrich(supplies, price_lookup)
    sales_with_price = when(col("product_price").isNotNull(), col("orders_count"))
    weighted_price_sum = F.sum(times("product_price", "orders_count"))
    totals = with_prices.groupBy("supplier_key").agg(
        round_money(F.sum("exact_revenue")).alias("total_revenue"),
        count("*").alias("products_count"),
        average_amount(weighted_price_sum, F.sum(sales_with_price)).alias(
            "avg_product_price"
        ),
        F.sum("orders_count").alias("orders_count"),
    )
    return _join_labels(totals, star.suppliers, SUPPLIER_LABELS)


def supplier_sales(totals: DataFrame) -> DataFrame:
    """Rank suppliers by revenue and add the total revenue of their country."""
    return enrich(
        totals.drop("orders_count"),
        rank_lookup(totals, "total_revenue", from_top="supplier_revenue_rank"),
        group_totals_lookup(
            totals,
            ["supplier_country"],
            supplier_country_revenue=total("total_revenue"),
        ),
    )


def seller_totals(star: StarSchema) -> DataFrame:
    """Aggregate revenue, order count, average order value and distinct customers per seller."""
    totals = star.sales.groupBy("seller_key").agg(
        *order_measures(), count_distinct("customer_key").alias("customers")
    )
    return _join_labels(totals, star.sellers, SELLER_LABELS)


def seller_sales(totals: DataFrame) -> DataFrame:
    """Rank sellers by revenue within their country."""
    ranks = rank_lookup(
        totals, "total_revenue", from_top="country_rank", within=["seller_country"]
    )
    return enrich(totals, ranks)


@dataclass(frozen=True)
class Mart:
    """A mart definition: its build steps, key columns and revenue column."""

    totals: Callable[[StarSchema], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    revenue: str = "total_revenue"


MARTS = {
    "report_product_sales": Mart(product_totals, product_sales, ("product_key",)),
    "report_customer_sales": Mart(
        customer_totals, customer_sales, ("customer_key",), revenue="total_purchases"
    ),
    "report_time_sales": Mart(month_totals, time_sales, ("year", "month")),
    "report_store_sales": Mart(store_totals, store_sales, ("store_key",)),
    "report_supplier_sales": Mart(supplier_totals, supplier_sales, ("supplier_key",)),
    "report_product_quality": Mart(product_totals, product_quality, ("product_key",)),
    "report_seller_sales": Mart(seller_totals, seller_sales, ("seller_key",)),
}
# The marts that the nightly report job publishes; the seller mart is built on request.
STANDARD_MARTS = tuple(name for name in MARTS if name != "report_seller_sales")
ENTITY_MARTS = tuple(name for name in STANDARD_MARTS if name != "report_time_sales")


def build_marts(
    star: StarSchema, names: Sequence[str] = STANDARD_MARTS
) -> dict[str, DataFrame]:
    """Build the named marts, materializing their totals eagerly and leaving ``finish`` lazy.

    Product and supplier totals share one scan of the fact table. The other aggregations have only
    the amount column in common, so each scans just the columns it needs.
    """
    spark = star.sales.sparkSession
    aggregators = list(dict.fromkeys(MARTS[name].totals for name in names))
    shared_scan_group = [
        fn for fn in aggregators if fn in (product_totals, supplier_totals)
    ]
    scan_groups = [
        shared_scan_group,
        *([fn] for fn in aggregators if fn not in shared_scan_group),
    ]

    def materialize_totals(scan_group: list[Callable]) -> dict[Callable, DataFrame]:
        shared_inputs = (
            [materialize(supplier_product_totals(star))] if len(scan_group) > 1 else []
        )
        results = run_concurrently(
            spark, lambda fn: materialize(fn(star, *shared_inputs)), scan_group
        )
        return dict(zip(scan_group, results))

    totals = ChainMap(*run_concurrently(spark, materialize_totals, scan_groups))
    return {name: MARTS[name].finish(totals[MARTS[name].totals]) for name in names}


def build_incremental_state(sales: DataFrame) -> dict[str, DataFrame]:
    """Aggregate fact rows into mergeable state tables from which all entity marts can be built."""
    return {
        "customer_state": _aggregate_partial_totals(sales, "customer_key"),
        "store_state": _aggregate_partial_totals(sales, "store_key"),
        "supply_state": _aggregate_partial_totals(sales, "supplier_key", "product_key"),
    }


def merge_state(existing_state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Merge two ``build_incremental_state`` tables of the same grain by summing their measures."""
    keys = [name for name in batch_state.columns if name.endswith("_key")]
    sums = [F.sum(name).alias(name) for name in batch_state.columns if name not in keys]
    return existing_state.unionByName(batch_state).groupBy(*keys).agg(*sums)


def build_marts_from_state(
    read_table: Callable[[str], DataFrame], star: StarSchema
) -> dict[str, DataFrame]:
    """Build the entity marts from stored ``build_incremental_state`` tables and the dimensions.

    The fact table is not read.
    """

    def read_order_totals(table: str, revenue: str) -> DataFrame:
        state = read_table(table)
        avg_order_value = average_amount("exact_revenue", "priced_orders").alias(
            "avg_check"
        )
        rounded_revenue = round_money("exact_revenue").alias(revenue)
        return state.select(
            state.columns[0], rounded_revenue, "orders_count", avg_order_value
        )

    supplies = read_table("supply_state")
    customer_spend = read_order_totals("customer_state", "total_purchases")
    totals = {
        product_totals: product_totals(star, supplies),
        supplier_totals: supplier_totals(star, supplies),
        customer_totals: _join_labels(customer_spend, star.customers, CUSTOMER_LABELS),
        store_totals: _join_labels(
            read_order_totals("store_state", "total_revenue"), star.stores, STORE_LABELS
        ),
    }
    materialized = dict(
        zip(
            totals,
            run_concurrently(supplies.sparkSession, materialize, totals.values()),
        )
    )
    return {
        name: MARTS[name].finish(materialized[MARTS[name].totals])
        for name in ENTITY_MARTS
    }
