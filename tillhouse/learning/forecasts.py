"""Monthly revenue forecasts per store.

Store-level monthly revenue is too noisy to estimate seasonality, so the forecast is top-down: chain
revenue is forecast from its seasonality and growth, then allocated by each store's recent share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import total
from tillhouse.learning import EvaluationResult
from tillhouse.operators.lookups import Lookup, enrich, global_aggregate
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

# Weight of each month relative to the following month when computing a store's share.
_DECAY_FACTOR = 0.9
_YEAR = 12


def _forecast_chain_revenue(chain_revenue: DataFrame, months_ahead: int) -> Column:
    """Return an array of monthly forecasts: prior-year revenue times year-over-year growth.

    Falls back to the trailing 12-month mean when the prior-year month is missing.
    ``chain_revenue`` has one row per month.
    """
    offset = col("offset")
    revenue = col("takings")
    prior_year_revenue = F.max(revenue).over(
        Window.orderBy(offset).rangeBetween(-_YEAR, -_YEAR)
    )
    trailing_year = chain_revenue.withColumn("year_ago", prior_year_revenue).where(
        offset >= -_YEAR
    )
    comparable_revenue = when(col("year_ago").isNotNull(), revenue)
    growth = coalesce(
        try_divide(F.sum(comparable_revenue), F.sum("year_ago")), lit(1.0)
    )

    def forecast_month(step: int) -> Column:
        seasonal_forecast = F.max(when(offset == step - _YEAR, revenue)) * growth
        return coalesce(seasonal_forecast, avg(revenue), lit(0.0))

    return global_aggregate(
        trailing_year, array(*[forecast_month(step) for step in range(months_ahead)])
    )


def _monthly_revenue_array(first_offset: int, num_months: int) -> Column:
    """Aggregate revenue for consecutive months into an array, filling missing months with 0."""
    offsets = range(first_offset, first_offset + num_months)
    revenues = [
        F.max(when(col("offset") == offset, col("revenue"))) for offset in offsets
    ]
    return array(*[coalesce(revenue, lit(0.0)) for revenue in revenues])


def _forecast(monthly_revenue: DataFrame, months_ahead: int) -> DataFrame:
    """Forecast from each store's ``revenue`` by month ``offset``. Negative offsets are history."""
    is_history = col("offset") < 0
    clipped_revenue = when(is_history, greatest("revenue", lit(0.0)))
    weighted_revenue = F.sum(
        clipped_revenue * F.pow(_DECAY_FACTOR, -col("offset"))
    ).alias("weighted")
    history = monthly_revenue.where(is_history)
    chain_revenue = history.groupBy("offset").agg(
        F.sum(clipped_revenue).alias("takings"), weighted_revenue
    )
    # Compare a new store with the chain only over the months since it opened.
    chain_since_opening = chain_revenue.select(
        col("offset").alias("opened"),
        F.sum("weighted").over(Window.orderBy(desc("offset"))).alias("chain_weighted"),
    )
    stores = monthly_revenue.groupBy("store_key").agg(
        F.min("offset").alias("opened"),
        weighted_revenue,
        _monthly_revenue_array(0, months_ahead).alias("actual"),
        _monthly_revenue_array(-_YEAR, months_ahead).alias("baseline"),
    )
    store_share = coalesce(try_divide("weighted", "chain_weighted"), lit(0.0))
    offset = col("offset")
    return (
        enrich(stores, Lookup(chain_since_opening, ("opened",)))
        .withColumn("chain", _forecast_chain_revenue(chain_revenue, months_ahead))
        .withColumn("offset", explode(lit(list(range(months_ahead)))))
        .select(
            "store_key",
            offset,
            F.round(store_share * col("chain")[offset], 2).alias("forecast_revenue"),
            col("actual")[offset].alias("actual_revenue"),
            col("baseline")[offset].alias("baseline_revenue"),
        )
    )


def forecast_store_revenue(star: StarSchema, months_ahead: int = 3) -> EvaluationResult:
    """Backtest on the last ``months_ahead`` months, returning forecast and actual revenue.

    The baseline is seasonal naive: each store's revenue in the same month of the previous year.
    """
    monthly_revenue = materialize(
        dated_sales(star)
        .groupBy("store_key", month_number("sale_date").alias("month"))
        .agg(coalesce(total(AMOUNT_PAID), lit(0.0)).alias("revenue"))
    )
    first_test_month = (
        (monthly_revenue.agg(F.max("month")).first()[0] or 0) - months_ahead + 1
    )
    monthly_revenue = monthly_revenue.withColumn(
        "offset", col("month") - first_test_month
    )
    forecasts = materialize(_forecast(monthly_revenue, months_ahead))

    def sum_absolute_errors(prefix: str) -> Column:
        error = col(f"{prefix}_revenue") - col("actual_revenue")
        return F.sum(F.abs(error)).alias(f"{prefix}_error")

    metrics = (
        forecasts.agg(sum_absolute_errors("forecast"), sum_absolute_errors("baseline"))
        .first()
        .asDict()
    )
    month = month_start(col("offset") + first_test_month).alias("month_start")
    return EvaluationResult(
        forecasts.select("store_key", month, "forecast_revenue", "actual_revenue"),
        metrics,
    )
