"""Standard business reports.

Most accept either a mart's aggregated totals or the stored mart. With totals, top-k queries avoid
ranking every row, and Spark prunes the unused measures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    element_at,
    explode,
    grouping_id,
    inline,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

from tillhouse.functions.dates import month_number
from tillhouse.functions.money import round_money, total
from tillhouse.functions.statistics import correlation
from tillhouse.operators.lookups import global_aggregate
from tillhouse.operators.ranking import top_k, top_k_with_ties
from tillhouse.operators.shaping import pad_with_label_rows, add_lag_and_delta
from tillhouse.plans.marts import (
    PRODUCT_LABELS,
    STORE_LABELS,
    partial_measures,
    merge_partial_measures,
)
from tillhouse.plans.star import sale_date_lookup
from tillhouse.sources.dataset import StarSchema


def rollup_level(*levels: str) -> Column:
    """Label rollup rows with ``levels`` (finest first) to distinguish subtotals from null keys."""
    return element_at(lit(list(levels)), bit_count(grouping_id()) + 1).alias("level")


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    selected = products.select(*PRODUCT_LABELS, "total_quantity", "total_revenue")
    return top_k(
        selected, "total_quantity", k, key="product_key", rank="product_sales_rank"
    )


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Aggregate by category, summing rounded revenues so the totals match the product mart."""
    return products.groupBy("product_category").agg(
        count("*").alias("products"),
        F.sum("total_quantity").alias("total_quantity"),
        total("total_revenue").alias("total_revenue"),
    )


def product_ratings(products: DataFrame) -> DataFrame:
    """Return the rating and review count of each product sold."""
    return products.select(*PRODUCT_LABELS, "avg_rating", "reviews_count")


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    label_columns = (
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
    )
    selected = customers.select(*label_columns, "total_purchases", "orders_count")
    return top_k(
        selected, "total_purchases", k, key="customer_key", rank="customer_revenue_rank"
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Count purchasing customers per country, with each country's share of the total."""
    counts = customers.groupBy("customer_country").agg(count("*").alias("customers"))
    return counts.withColumn(
        "share", col("customers") / global_aggregate(counts, F.sum("customers"))
    )


def customer_avg_check(customers: DataFrame) -> DataFrame:
    """Return the average order value per customer."""
    return customers.select(
        "customer_key",
        "customer_first_name",
        "customer_last_name",
        "orders_count",
        "avg_check",
    )


def daily_totals(star: StarSchema) -> DataFrame:
    """Compute mergeable partial aggregates per ``sale_date``, excluding undated sales."""
    daily = star.sales.groupBy("date_key").agg(*partial_measures())
    return daily.join(sale_date_lookup(star).table, "date_key").drop("date_key")


def sales_trends(daily: DataFrame) -> DataFrame:
    """Roll up ``daily_totals`` to monthly, yearly and overall revenue, orders and average order."""
    dated = daily.withColumns({"year": year("sale_date"), "month": month("sale_date")})
    trends = dated.rollup("year", "month").agg(
        rollup_level("month", "year", "all"), *merge_partial_measures()
    )
    return trends.select("level", *[name for name in trends.columns if name != "level"])


def period_comparison(
    daily: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Compare revenue with the previous period that had sales, and year over year."""
    starts: Mapping[str, Column] = {
        grain: trunc("sale_date", grain) for grain in grains
    }
    periods = array(
        *[
            struct(lit(g).alias("grain"), s.alias("period_start"))
            for g, s in starts.items()
        ]
    )
    revenue = (
        daily.select(inline(periods), "exact_revenue")
        .groupBy("grain", "period_start")
        .agg(round_money(F.sum("exact_revenue")).alias("total_revenue"))
    )
    with_deltas = add_lag_and_delta(
        revenue,
        "total_revenue",
        ["period_start"],
        "previous_revenue",
        "revenue_delta",
        ["grain"],
    )
    month_window = Window.partitionBy("grain").orderBy(month_number("period_start"))
    year_ago_window = month_window.rangeBetween(-12, -12)
    return with_deltas.withColumn(
        "year_ago_revenue", F.max("total_revenue").over(year_ago_window)
    )


def monthly_avg_order(monthly: DataFrame) -> DataFrame:
    """Return the average order value per month."""
    return monthly.select("year", "month", "orders_count", "avg_order_amount")


def top_stores(stores: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` stores by revenue."""
    selected = stores.select(*STORE_LABELS, "total_revenue", "avg_check")
    return top_k(
        selected, "total_revenue", k, key="store_key", rank="store_revenue_rank"
    )


def sales_by_location(stores: DataFrame) -> DataFrame:
    """Roll up store count, orders and revenue per city, per country and overall."""
    totals = stores.rollup("store_country", "store_city").agg(
        rollup_level("city", "country", "all"),
        count("*").alias("stores"),
        F.sum("orders_count").alias("orders_count"),
        total("total_revenue").alias("total_revenue"),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def store_avg_check(stores: DataFrame) -> DataFrame:
    """Return the average order value per store."""
    return stores.select(*STORE_LABELS, "orders_count", "avg_check")


def top_suppliers(suppliers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` suppliers by revenue."""
    selected = suppliers.select(
        "supplier_key",
        "supplier_name",
        "supplier_country",
        "total_revenue",
        "avg_product_price",
    )
    return top_k(
        selected, "total_revenue", k, key="supplier_key", rank="supplier_revenue_rank"
    )


def supplier_avg_price(suppliers: DataFrame) -> DataFrame:
    """Return the average product list price per supplier."""
    return suppliers.select(
        "supplier_key", "supplier_name", "products_count", "avg_product_price"
    )


def sales_by_supplier_country(supplier_totals: DataFrame) -> DataFrame:
    """Aggregate supplier count, orders and revenue per country.

    Requires supplier totals, since the stored mart has no ``orders_count``.
    """
    return supplier_totals.groupBy("supplier_country").agg(
        count("*").alias("suppliers"),
        F.sum("orders_count").alias("orders_count"),
        total("total_revenue").alias("total_revenue"),
    )


def rating_extremes(products: DataFrame) -> DataFrame:
    """Return all highest-rated, lowest-rated and unrated products.

    Scans the input twice.
    """
    rating = col("avg_rating")
    bounds = struct(F.min(rating).alias("lowest"), F.max(rating).alias("highest"))
    labels = array(
        when(rating == col("bounds.highest"), "highest"),
        when(rating == col("bounds.lowest"), "lowest"),
        when(rating.isNull(), "unrated"),
    )
    return products.withColumn("bounds", global_aggregate(products, bounds)).select(
        explode(array_compact(labels)).alias("side"), *PRODUCT_LABELS, rating
    )


def rating_sales_correlation(products: DataFrame) -> DataFrame:
    """Compute the correlation between rating and units sold, per category and overall."""
    pairs = products.dropna(subset=["avg_rating", "total_quantity"]).select(
        explode(lit(["category", "all"])).alias("level"),
        "product_category",
        "avg_rating",
        "total_quantity",
    )
    category = when(col("level") == "category", col("product_category"))
    return (
        pad_with_label_rows(pairs, "level", ["all"])
        .groupBy("level", category.alias("product_category"))
        .agg(
            count("avg_rating").alias("products"),
            correlation("avg_rating", "total_quantity").alias("correlation"),
        )
    )


def most_reviewed_products(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by review count, including ties. Scans the input twice."""
    reviewed = products.select(*PRODUCT_LABELS, "reviews_count", "avg_rating").dropna(
        subset=["reviews_count"]
    )
    return top_k_with_ties(reviewed, "reviews_count", k, rank="reviews_rank")
