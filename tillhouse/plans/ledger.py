"""Sales ledger with cumulative measures per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, when

from tillhouse.functions.money import exact_sum, round_money
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.sources.buckets import ColocatedTables
from tillhouse.sources.scratch import materialize

_VISIT_KEY = ("customer_key", "date_key")
_CUSTOMER_COLUMNS = ("customer_email", "customer_country")
_SALE_COLUMNS = ("source_sale_id", "product_key", "date_key", AMOUNT_PAID)


def build_sales_ledger(tables: ColocatedTables) -> DataFrame:
    """Return each sale of a known customer with its ``visit_number`` and ``spend_to_date``.

    Both have daily granularity, so same-day sales share values; they are null for undated sales.
    Non-skewed customer keys are processed within their buckets, without a shuffle. Hot keys are
    pre-aggregated by day to bound the window size, and the results are joined back to their sales.
    """
    running_window = Window.partitionBy("customer_key").orderBy(
        asc_nulls_last("date_key")
    )
    ordinary_sales = tables.ordinary.withColumns(
        _cumulative_columns(running_window, exact_sum(AMOUNT_PAID, over=running_window))
    )
    hot_daily_totals = materialize(
        tables.hot.groupBy(*_VISIT_KEY)
        .agg(exact_sum(AMOUNT_PAID).alias("spend"))
        .withColumns(
            _cumulative_columns(running_window, F.sum("spend").over(running_window))
        )
        .drop("spend")
    )
    hot_sales = enrich(
        tables.hot, Lookup(hot_daily_totals, _VISIT_KEY, match_nulls=True)
    )
    return tables.joined(
        *_CUSTOMER_COLUMNS, ordinary=ordinary_sales, hot=hot_sales
    ).select(
        "customer_key",
        *_CUSTOMER_COLUMNS,
        *_SALE_COLUMNS,
        "visit_number",
        "spend_to_date",
    )


def _cumulative_columns(
    running_window: WindowSpec, cumulative_spend: Column
) -> dict[str, Column]:
    has_date = col("date_key").isNotNull()
    return {
        "visit_number": when(has_date, dense_rank().over(running_window)),
        "spend_to_date": when(has_date, round_money(cumulative_spend)),
    }
