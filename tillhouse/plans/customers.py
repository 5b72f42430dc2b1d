"""Customer behavior analyses. Time-based analyses exclude undated sales.

Per-customer data has at most one entry per day, so its size is bounded by the number of days,
even for the walk-in customer key that all tills share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lag,
    lit,
    median,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import exact_sum, round_money, total
from tillhouse.operators.lookups import dimension_lookup, enrich, global_aggregate
from tillhouse.operators.ranking import quantile_score_lookup
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

_MAX_PLAUSIBLE_AGE = 119


def customer_activity(star: StarSchema, frequency: Column) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``spend`` per customer.

    Recency is measured relative to the latest sale across all customers.
    """
    customers = materialize(
        dated_sales(star)
        .groupBy("customer_key")
        .agg(
            F.max("sale_date").alias("last_day"),
            frequency,
            coalesce(total(AMOUNT_PAID), lit(0.0)).alias("spend"),
        )
    )
    recency = datediff(global_aggregate(customers, F.max("last_day")), "last_day")
    return customers.select(
        "customer_key", recency.alias("recency_days"), *customers.columns[2:]
    )


def rfm_segments(star: StarSchema, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency (days visited) and spend."""
    activity = customer_activity(star, count_distinct("sale_date").alias("visits"))
    customers = activity.withColumn("freshness", -col("recency_days"))
    return enrich(
        customers,
        quantile_score_lookup(customers, "freshness", "recency_score", levels),
        quantile_score_lookup(customers, "visits", "frequency_score", levels),
        quantile_score_lookup(customers, "spend", "spend_score", levels),
    ).drop("freshness")


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    monthly_activity = (
        dated_sales(star)
        .groupBy("customer_key", month_number("sale_date").alias("month"))
        .agg(exact_sum(AMOUNT_PAID).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    )
    cohorts = monthly_activity.groupBy("cohort", "month").agg(
        count("*").alias("customers"),
        round_money(F.sum("revenue")).alias("total_revenue"),
    )
    cohort_size = first("customers").over(Window.partitionBy("cohort").orderBy("month"))
    return cohorts.select(
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "customers",
        (col("customers") / cohort_size).alias("retention"),
        "total_revenue",
    )


def repurchase_gaps(star: StarSchema) -> DataFrame:
    """Summarize the days between repeat purchases per customer and product, excluding returns."""
    purchases = (
        dated_sales(star)
        .where(col("sale_quantity") > 0)
        .select("customer_key", "product_key", "sale_date")
        .distinct()
    )
    date_window = Window.partitionBy("customer_key", "product_key").orderBy("sale_date")
    return (
        purchases.withColumn(
            "gap", datediff("sale_date", lag("sale_date").over(date_window))
        )
        .where(col("gap").isNotNull())
        .groupBy("customer_key", "product_key")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            F.max("sale_date").alias("last_day"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def pet_owner_spending(star: StarSchema) -> DataFrame:
    """Aggregate sales by customer pet type, ten-year age group and product pet category."""
    age = col("customer_age")
    age_group = when(age.between(0, _MAX_PLAUSIBLE_AGE), age - age % 10)
    owners = star.customers.withColumn("age_group", age_group)
    aggregated = (
        enrich(
            star.sales.select("customer_key", "product_key", AMOUNT_PAID),
            dimension_lookup(star.products, "product_key", "pet_category"),
            dimension_lookup(owners, "customer_key", "customer_pet_type", "age_group"),
        )
        .groupBy("customer_pet_type", "age_group", "pet_category")
        .agg(
            count_distinct("customer_key").alias("customers"),
            total(AMOUNT_PAID).alias("total_revenue"),
            count("*").alias("orders"),
        )
    )
    segment_window = Window.partitionBy("customer_pet_type", "age_group")
    share = col("orders") / F.sum("orders").over(segment_window)
    return aggregated.withColumn("order_share", share).drop("orders")


def to_daily_intervals(sales: DataFrame) -> DataFrame:
    """Aggregate dated sales into one-day intervals per ``customer_key`` for ``merge_intervals``."""
    return (
        sales.dropna(subset=["sale_date"])
        .groupBy("customer_key", col("sale_date").alias("first_day"))
        .agg(
            count("*").alias("orders_count"),
            exact_sum(AMOUNT_PAID).alias("exact_revenue"),
        )
        .withColumn("last_day", col("first_day"))
    )


def merge_intervals(intervals: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Merge each customer's activity intervals that overlap or are at most ``max_gap_days`` apart.

    The merge is associative and commutative, so batches can be applied incrementally in any
    order.
    """
    date_window = Window.partitionBy("customer_key").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = coalesce(
        datediff("first_day", max_previous_end) > max_gap_days, lit(True)
    )
    return (
        intervals.withColumn("opens", is_new_interval)
        .withColumn("spell", count_if("opens").over(date_window))
        .groupBy("customer_key", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("orders_count").alias("orders_count"),
            F.sum("exact_revenue").alias("exact_revenue"),
        )
        .drop("spell")
    )
