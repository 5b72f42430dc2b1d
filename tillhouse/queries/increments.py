"""Incremental loads that apply the staged sales, as one batch, to a copy of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import month_key
from tillhouse.functions.money import total
from tillhouse.jobs import compaction, increments, refresh
from tillhouse.model import CUSTOMER, FACT_TABLE
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans import changes
from tillhouse.plans.marts import MARTS, AMOUNT_PAID
from tillhouse.plans.star import fact
from tillhouse.sources.dataset import WAREHOUSE_NAMES, Dataset
from tillhouse.sources.releases import Releases
from tillhouse.sources.stores import BATCH_COLUMN, ParquetStore, publish

_BATCH_TABLE = "staged_sales"
# The count, average and rank columns to report for each refreshed mart.
_MART_OUTPUT_COLUMNS = {
    "report_product_sales": ("sales_count", "avg_rating", "product_sales_rank"),
    "report_customer_sales": ("orders_count", "avg_check", "customer_revenue_rank"),
    "report_store_sales": ("orders_count", "avg_check", "store_revenue_rank"),
    "report_supplier_sales": (
        "products_count",
        "avg_product_price",
        "supplier_revenue_rank",
    ),
    "report_product_quality": ("reviews_count", "avg_rating", "highest_rating_rank"),
}


def merge_star_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the star schema, replay it, and report the rows added per table."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    counts_before = increments.copy_star(dataset.star, store)
    increments.merge_batch(dataset.staged_sales, store, _BATCH_TABLE)
    increments.merge_batch(dataset.staged_sales, store, _BATCH_TABLE)
    row_counts = {
        name: store.read(table).agg(
            lit(counts_before[table]).cast("bigint").alias("rows_before"),
            (count("*") - counts_before[table]).alias("rows_added"),
            count("*").alias("rows_after"),
        )
        for table, name in WAREHOUSE_NAMES.items()
    }
    return union_with_labels(row_counts, "table_name")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest customer attributes and report which rows were inserted or updated."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    store.write(CUSTOMER.table, dataset.star.customers)
    return increments.upsert_dimension(dataset.staged_sales, store, CUSTOMER)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list price history with validity periods."""
    store = ParquetStore.scratch(spark)
    increments.write_price_history(Dataset(spark, data_dir).staged_sales, store)
    return store.read(increments.PRICE_HISTORY)


def refresh_time_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the monthly mart, then merge new and late sales without a fact table scan."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    increments.init_time_mart(dataset.star, store)
    return increments.refresh_time_mart(dataset.staged_sales, store, _BATCH_TABLE)


def refresh_entity_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the five entity marts, then refresh them twice without a fact table scan."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    releases = Releases.scratch(spark)
    publish(store, {name: dataset.star.table(name) for name in refresh.MART_DIMENSIONS})
    refresh.init_marts(dataset.star, releases)
    refresh.refresh_marts(dataset.staged_sales, store, releases, _BATCH_TABLE)
    refresh.refresh_marts(dataset.staged_sales, store, releases, _BATCH_TABLE)
    current_release = releases.open()
    marts = {
        name: current_release.read(name)
        .select(
            *MARTS[name].key,
            MARTS[name].revenue,
            col(count_col).cast("bigint"),
            avg_col,
            rank_col,
        )
        .toDF("entity_key", "total_revenue", "mart_count", "mart_average", "mart_rank")
        for name, (count_col, avg_col, rank_col) in _MART_OUTPUT_COLUMNS.items()
    }
    return union_with_labels(marts, "table_name")


def refresh_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batch to the buyer bitmaps; return exact buyer counts by month, year and overall."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    refresh.update_buyer_bitmaps(dataset.star.sales, store, "stored_sales")
    refresh.update_buyer_bitmaps(fact(dataset.staged_sales), store, _BATCH_TABLE)
    return refresh.count_active_customers(store)


def compact_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a weekly backfill, compaction and a replay of the last load."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    store.write(FACT_TABLE, dataset.star.sales)
    weeks = increments.backfill_weekly_loads(dataset.staged_sales, store)
    compaction.compact(store, FACT_TABLE, target_bytes=128 << 20)
    latest_batch = dataset.staged_sales.where(increments.load_week().isin(weeks[-1:]))
    increments.backfill_weekly_loads(latest_batch, store)
    facts = store.read_with_batch(FACT_TABLE)
    return facts.withColumn("load_week", col(BATCH_COLUMN).cast("date")).drop(
        BATCH_COLUMN
    )


def product_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the batch changes each product's rank by units sold."""
    dataset = Dataset(spark, data_dir)
    return changes.compute_rank_changes(dataset.star.sales, dataset.staged_sales)


def fact_by_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month, append the batch, and summarize each partition."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    increments.init_monthly_fact(dataset.star, store)
    increments.append_to_monthly_fact(dataset.staged_sales, store, _BATCH_TABLE)
    partition_stats = (
        store.read(increments.MONTHLY_FACT)
        .groupBy("sale_month")
        .agg(count("*").alias("row_count"), total(AMOUNT_PAID).alias("total_revenue"))
    )
    batch_months = dataset.staged_sales.select(
        month_key("sale_date").alias("month")
    ).distinct()
    is_same_month = col("month").eqNullSafe(col("sale_month").outer())
    return partition_stats.withColumn(
        "touched", batch_months.where(is_same_month).exists()
    )


def rekey_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map current keys to collision-free keys normalized for case, padding and Unicode form."""
    store = ParquetStore.scratch(spark)
    increments.write_key_map(Dataset(spark, data_dir).staged_sales, store)
    return store.read(increments.KEY_MAP)
