"""Store analytics: rolling revenue and order value percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, year

from tillhouse.functions.money import exact_sum, round_money
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema


def rolling_revenue(star: StarSchema) -> DataFrame:
    """Compute each store's daily, trailing 7- and 28-calendar-day, and year-to-date revenue.

    Sales are pre-aggregated by day, so the high-volume web shop does not skew the windows.
    """
    daily = (
        dated_sales(star)
        .groupBy("store_key", "sale_date")
        .agg(exact_sum(AMOUNT_PAID).alias("revenue"))
    )
    day_window = Window.partitionBy("store_key").orderBy(unix_date("sale_date"))
    ytd_window = Window.partitionBy("store_key", year("sale_date")).orderBy("sale_date")

    def sum_trailing_revenue(num_days: int) -> Column:
        return round_money(
            F.sum("revenue").over(day_window.rangeBetween(1 - num_days, 0))
        )

    return daily.select(
        "store_key",
        "sale_date",
        round_money("revenue").alias("day_revenue"),
        sum_trailing_revenue(7).alias("revenue_7d"),
        sum_trailing_revenue(28).alias("revenue_28d"),
        round_money(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def order_value_percentiles(star: StarSchema) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of the amount paid per store."""
    quantiles = {"median_check": "0.5", "p90_check": "0.9", "p99_check": "0.99"}
    return (
        exact_quantiles(star.sales, AMOUNT_PAID, ["store_key"], quantiles)
        .join(star.stores, "store_key", "semi")
        .withColumnRenamed("size", "priced_sales")
    )
