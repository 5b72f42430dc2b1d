"""Streaming upserts for aggregate, ranking and dimension tables, and readers for those tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, substring, when, year
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_key, week_start
from tillhouse.functions.money import exact_sum, round_money, total
from tillhouse.model import CUSTOMER, STORE, Entity
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.changes import get_latest_attributes
from tillhouse.plans.customers import to_daily_intervals, merge_intervals
from tillhouse.plans.marts import AMOUNT_PAID, order_measures
from tillhouse.plans.star import entity_key
from tillhouse.sources.scratch import temporarily
from tillhouse.sources.stores import ParquetStore
from tillhouse.streaming.sinks import KeyedTable, start

_DAY_COUNTRY_COLUMNS = ("sale_date", "store_country")


def _key_range_partition(key: str) -> Column:
    """Map a hashed key to one of 16 evenly sized partitions by its first hex digit."""
    return substring(key, 1, 1)


def _start_upserts(
    updates_df: DataFrame, store: ParquetStore, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the rows a stateful aggregation updates in each micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, batch_df)

    return start(updates_df, store, table.name, write_batch, mode="update", every=every)


def monthly_sales_table(store: ParquetStore) -> KeyedTable:
    return KeyedTable(store, "live_monthly_sales", ["year", "month"])


def upsert_monthly_sales(
    sales_df: DataFrame, store: ParquetStore, every: str | None = None
) -> StreamingQuery:
    """Upsert monthly revenue, order count and average order amount. State is one row per month."""
    monthly_df = (
        sales_df.where(col("sale_date").isNotNull())
        .groupBy(year("sale_date").alias("year"), month("sale_date").alias("month"))
        .agg(*order_measures(average="avg_order_amount"))
    )
    return _start_upserts(monthly_df, store, monthly_sales_table(store), every)


def dimension_table(store: ParquetStore, entity: Entity) -> KeyedTable:
    return KeyedTable(
        store, f"live_{entity.table}", [entity.key], _key_range_partition(entity.key)
    )


def upsert_dimension(
    sales_df: DataFrame, store: ParquetStore, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Upsert dimension attributes from each key's latest sale. State is one row per key."""
    table = dimension_table(store, entity)
    return _start_upserts(get_latest_attributes(sales_df, entity), store, table, every)


def leaderboard_table(store: ParquetStore) -> KeyedTable:
    return KeyedTable(
        store, "live_store_leaderboard", ["week_start"], year("week_start")
    )


def upsert_store_leaderboard(
    sales_df: DataFrame, store: ParquetStore, k: int = 5, every: str | None = None
) -> StreamingQuery:
    """Upsert the top ``k`` stores by revenue for each week.

    A return can drop a store from the top ``k`` and promote another, so weekly totals are stored
    for all stores, and the weeks affected by a batch are re-ranked from those totals.
    """
    weekly_df = (
        sales_df.where(col("sale_date").isNotNull())
        .groupBy(week_start("sale_date").alias("week_start"), entity_key(STORE))
        .agg(
            total(AMOUNT_PAID).alias("total_revenue"), count("*").alias("orders_count")
        )
    )
    month_partition = month_key("week_start")
    totals_table = KeyedTable(
        store, "live_store_weeks", ["week_start", "store_key"], month_partition
    )
    leaderboard = leaderboard_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df) as updates_df:
            totals_table.replace(batch_id, updates_df)
            affected_weeks_df = totals_table.read(
                matching=updates_df.select("week_start")
            )
            top_stores_df = top_k_per_group(
                affected_weeks_df, ["week_start"], "total_revenue", k, key="store_key"
            )
            leaderboard.replace(
                batch_id,
                top_stores_df.select("week_start", "position", *updates_df.columns[1:]),
            )

    return start(
        weekly_df, store, leaderboard.name, write_batch, mode="update", every=every
    )


def _new_customer_revenue_table(store: ParquetStore) -> KeyedTable:
    return KeyedTable(
        store, "live_new_customer_revenue", _DAY_COUNTRY_COLUMNS, month_key("sale_date")
    )


def _split_by_customer_status(
    buyers_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    known_customers_df = customers_df.select("customer_key").join(
        buyers_df, "customer_key", "semi"
    )
    is_known = col("known").isNotNull()
    return buyers_df.join(
        known_customers_df.withColumn("known", lit(True)), "customer_key", "left"
    ).select(
        *_DAY_COUNTRY_COLUMNS,
        when(is_known, col("orders")).otherwise(0).alias("known_orders"),
        when(~is_known, col("orders")).otherwise(0).alias("new_orders"),
        when(is_known, col("revenue")).alias("known_revenue"),
        when(~is_known, col("revenue")).alias("new_revenue"),
    )


def upsert_new_customer_revenue(
    sales_df: DataFrame,
    customers_df: DataFrame,
    store: ParquetStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily orders and revenue per store country, split by known and new customers.

    A stream-static join would shuffle all customers in every batch and skew one task with the
    walk-in customer's rows. Instead, each batch is pre-aggregated by customer, day and country.
    Its size is then known, so Spark can broadcast it in the join with the customers.
    """
    table = _new_customer_revenue_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        buyer_totals_df = batch_df.groupBy(
            *_DAY_COUNTRY_COLUMNS, entity_key(CUSTOMER)
        ).agg(count("*").alias("orders"), exact_sum(AMOUNT_PAID).alias("revenue"))
        with temporarily(buyer_totals_df) as buyers_df:
            by_status_df = _split_by_customer_status(buyers_df, customers_df)
            measures = [
                F.sum(name).alias(name)
                for name in by_status_df.drop(*_DAY_COUNTRY_COLUMNS).columns
            ]
            combined_df = table.with_stored(
                by_status_df, buyers_df.select(*_DAY_COUNTRY_COLUMNS), batch_id
            )
            table.replace(
                batch_id, combined_df.groupBy(*_DAY_COUNTRY_COLUMNS).agg(*measures)
            )

    return start(sales_df, store, table.name, write_batch, every=every)


def read_new_customer_revenue(store: ParquetStore) -> DataFrame:
    """Read the daily totals and round the revenue columns, which are stored unrounded."""
    rounded_columns = {
        name: round_money(name) for name in ("known_revenue", "new_revenue")
    }
    return _new_customer_revenue_table(store).read().withColumns(rounded_columns)


def _customer_sessions_table(store: ParquetStore) -> KeyedTable:
    return KeyedTable(
        store,
        "live_customer_spells",
        ["customer_key"],
        _key_range_partition("customer_key"),
    )


def upsert_customer_sessions(
    sales_df: DataFrame,
    store: ParquetStore,
    max_gap_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's activity sessions. A late-arriving sale can merge two sessions.

    Session windows would need a watermark, which drops late sales, and would skew one task with
    all of the walk-in customer's sales. Instead, each batch is pre-aggregated into daily intervals
    and merged with the stored sessions of the customers in that batch.
    """
    table = _customer_sessions_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(
            to_daily_intervals(
                batch_df.select(entity_key(CUSTOMER), "sale_date", AMOUNT_PAID)
            )
        ) as daily_df:
            intervals_df = table.with_stored(
                daily_df, daily_df.select("customer_key"), batch_id
            )
            table.replace(batch_id, merge_intervals(intervals_df, max_gap_days))

    return start(sales_df, store, table.name, write_batch, every=every)


def read_customer_spells(store: ParquetStore) -> DataFrame:
    """Read the customer sessions and round their revenue, which is stored unrounded."""
    sessions_df = _customer_sessions_table(store).read()
    return sessions_df.withColumn("total_revenue", round_money("exact_revenue")).drop(
        "exact_revenue"
    )
