"""Update stored tables incrementally from batches of staged sales.

Every batch has an ID and is applied exactly once, however often it is submitted. Resubmitting a
batch after a crash completes it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, month, year

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import month_key, utc_date, week_start
from tillhouse.model import DIMENSION_KEYS, FACT_TABLE, STAR_TABLES, Entity
from tillhouse.operators.lookups import enrich, filter_new_rows
from tillhouse.operators.shaping import align_schema
from tillhouse.plans import changes, marts
from tillhouse.plans.questions import daily_totals
from tillhouse.plans.star import fact, sale_date_lookup, star_table
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stores import BATCH_COLUMN, ParquetStore, TableStore, publish

TIME_MART = "report_time_sales"
MONTH_LEDGER = "month_ledger"
MONTHLY_FACT = "fact_sales_by_month"
PRICE_HISTORY = "product_price_history"
KEY_MAP = "key_map"

_INITIAL_BATCH_ID = "opening"


def copy_star(star: StarSchema, store: ParquetStore) -> dict[str, int]:
    """Copy a read-only star schema into a store, and return the row counts."""
    return publish(store, {name: star.table(name) for name in STAR_TABLES})


def merge_batch(staging: DataFrame, store: TableStore, batch_id: str) -> None:
    """Append a batch to the stored star schema, which may be empty. Existing rows are unchanged.

    Missing dimension keys are inserted before the fact rows, so readers never see a new sale
    without its dimension rows. The store may be backed by a directory or a database.
    """
    merge_dimensions(staging, store, batch_id, DIMENSION_KEYS)
    _append_batch(staging, store, batch_id, FACT_TABLE)


def merge_dimensions(
    staging: DataFrame, store: TableStore, batch_id: str, tables: Iterable[str]
) -> None:
    """Insert a row for each of the batch's new keys into the given dimension tables."""
    run_concurrently(
        store.spark, partial(_append_batch, staging, store, batch_id), tables
    )


def _append_batch(
    staging: DataFrame, store: TableStore, batch_id: str, name: str
) -> None:
    if store.has_batch(name, batch_id):
        return
    new_rows = star_table(staging, name)
    if store.has_table(name):
        existing_rows = store.read(name)
        if name in DIMENSION_KEYS:
            new_rows = filter_new_rows(new_rows, existing_rows, DIMENSION_KEYS[name])
        new_rows = align_schema(new_rows, like=existing_rows)
    store.append_once(name, batch_id, new_rows)


def load_week() -> Column:
    """Return a staged sale's weekly batch ID: the Monday of its ``loaded_at`` week in UTC."""
    return week_start(utc_date("loaded_at")).cast("string")


def backfill_weekly_loads(staging: DataFrame, store: ParquetStore) -> list[str]:
    """Backfill the fact table with one batch per ``load_week``, and return the batch IDs."""
    sales = fact(staging.withColumn(BATCH_COLUMN, load_week()), extra=[BATCH_COLUMN])
    return store.append_each_once(
        FACT_TABLE, align_schema(sales, store.read_with_batch(FACT_TABLE))
    )


def upsert_dimension(
    staging: DataFrame, store: ParquetStore, entity: Entity
) -> DataFrame:
    """Upsert the latest staged attributes into a dimension, and return it with a ``change`` column."""
    existing_rows = store.read_with_batch(entity.table)
    merged_rows = materialize(
        changes.upserted(existing_rows, staging, entity, extra=[BATCH_COLUMN])
    )
    store.swap_in(entity.table, merged_rows.drop("change"))
    return merged_rows.drop(BATCH_COLUMN)


def _build_ledger_entries(daily_sales: DataFrame, batch_id: str) -> DataFrame:
    measures = ("exact_revenue", "orders_count", "priced_orders")
    return (
        daily_sales.groupBy(
            year("sale_date").alias("year"), month("sale_date").alias("month")
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("batch_id", lit(batch_id))
    )


def _publish_time_mart(store: ParquetStore) -> None:
    monthly_totals = (
        store.read(MONTH_LEDGER)
        .groupBy("year", "month")
        .agg(*marts.merge_partial_measures())
    )
    store.write(TIME_MART, marts.time_sales(monthly_totals))


def init_time_mart(star: StarSchema, store: ParquetStore) -> None:
    """Write the monthly mart and the ledger of unrounded aggregates that it is derived from."""
    store.write(
        MONTH_LEDGER, _build_ledger_entries(daily_totals(star), _INITIAL_BATCH_ID)
    )
    _publish_time_mart(store)


def refresh_time_mart(
    staging: DataFrame, store: ParquetStore, batch_id: str
) -> DataFrame:
    """Append a batch to the ledger and republish the mart from it, without reading the fact table.

    Returns the mart with ``staged_orders``, this batch's order count for each month.
    """
    dated_sales = staging.dropna(subset=["sale_date"])
    daily_sales = dated_sales.groupBy("sale_date").agg(*marts.partial_measures())
    store.append_once(
        MONTH_LEDGER, batch_id, _build_ledger_entries(daily_sales, batch_id)
    )
    _publish_time_mart(store)
    batch_entries = store.read(MONTH_LEDGER).where(col("batch_id") == batch_id)
    staged_orders = batch_entries.select(
        "year", "month", col("orders_count").alias("staged_orders")
    )
    time_mart = store.read(TIME_MART).join(staged_orders, ["year", "month"], "left")
    return time_mart.fillna({"staged_orders": 0})


def init_monthly_fact(star: StarSchema, store: ParquetStore) -> None:
    """Write the fact table partitioned by ``sale_month``; undated sales go to the null partition."""
    sales_with_date = enrich(star.sales, sale_date_lookup(star, how="left"))
    sales = sales_with_date.select(
        *star.sales.columns, month_key("sale_date").alias("sale_month")
    )
    store.write(MONTHLY_FACT, sales, partition_by=["sale_month"])


def append_to_monthly_fact(
    staging: DataFrame, store: ParquetStore, batch_id: str
) -> None:
    """Append a batch as new files in its month partitions. Existing files are not rewritten."""
    sales = fact(staging).withColumn("sale_month", floor(col("date_key") / 100))
    sales = align_schema(sales, like=store.read(MONTHLY_FACT))
    store.append_once(MONTHLY_FACT, batch_id, sales, partition_by=["sale_month"])


def read_month(store: ParquetStore, sale_month: int | None) -> DataFrame:
    """Read one month's sales (yyyyMM), or the undated sales if None. Other partitions are pruned."""
    return store.read(MONTHLY_FACT).where(col("sale_month").eqNullSafe(sale_month))


def write_price_history(staging: DataFrame, store: ParquetStore) -> dict[str, int]:
    """Write the history of price changes, which the product dimension does not track."""
    return publish(store, {PRICE_HISTORY: changes.build_price_history(staging)})


def write_key_map(staging: DataFrame, store: ParquetStore) -> dict[str, int]:
    """Write the mapping table needed to migrate to canonical keys."""
    return publish(store, {KEY_MAP: changes.key_map(staging)})
