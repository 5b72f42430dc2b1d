"""Queries that apply data corrections to a copy of the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import month_key, utc_date
from tillhouse.jobs import corrections, increments, warehouse
from tillhouse.model import CUSTOMER, DATE_TABLE, DIMENSION_KEYS, FACT_TABLE
from tillhouse.operators.lookups import global_aggregate
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans import audits
from tillhouse.plans.marts import STANDARD_MARTS, build_marts
from tillhouse.sources.dataset import WAREHOUSE_NAMES, Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stores import ParquetStore, publish

FAULTY_MONTH = 202406

_BATCH_TABLE = "staged_sales"


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have been inactive for 730 days and return the fact table."""
    star = Dataset(spark, data_dir).star
    store = ParquetStore.scratch(spark)
    publish(
        store,
        {name: star.table(name) for name in (FACT_TABLE, CUSTOMER.table, DATE_TABLE)},
    )
    corrections.erase_inactive_customers(store)
    return store.read(FACT_TABLE)


def repair_star_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder dimension rows for orphaned keys.

    Return the row counts and revenue of the dimensions and marts before and after the repair.
    """
    star = Dataset(spark, data_dir).star
    store = ParquetStore.scratch(spark)
    increments.copy_star(star, store)
    dimensions = {name: star.table(name) for name in DIMENSION_KEYS}
    summary_before = materialize(
        audits.summarize_tables(dimensions | build_marts(star))
    )
    corrections.repair_orphans(store)
    summary_after = warehouse.summary(store, (*DIMENSION_KEYS, *STANDARD_MARTS))
    return (
        summary_before.toDF("table_name", "rows_before", "revenue_before")
        .join(
            summary_after.toDF("table_name", "rows_after", "revenue_after"),
            "table_name",
        )
        .replace(WAREHOUSE_NAMES, subset="table_name")
        .select(
            "table_name", "rows_before", "rows_after", "revenue_before", "revenue_after"
        )
    )


def withdraw_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged sales, roll back the June 2024 loads, and report the changes per table."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore.scratch(spark)
    increments.copy_star(dataset.star, store)
    increments.merge_batch(dataset.staged_sales, store, _BATCH_TABLE)
    counts_before = dict(
        zip(WAREHOUSE_NAMES, run_concurrently(spark, store.count, WAREHOUSE_NAMES))
    )
    is_faulty = month_key(utc_date("loaded_at")) == FAULTY_MONTH
    retained_batch_id = corrections.roll_back_loads(
        dataset.staged_sales, store, _BATCH_TABLE, is_faulty
    )

    def summarize_changes(table: str) -> DataFrame:
        changed_count = lit(0).cast("bigint")
        if table in DIMENSION_KEYS:
            changed_rows = store.read_batch(table, retained_batch_id).subtract(
                store.read_batch(table, _BATCH_TABLE)
            )
            changed_count = global_aggregate(changed_rows, count("*"))
        return (
            store.read(table)
            .agg(count("*").alias("rows_after"))
            .select(
                lit(counts_before[table]).cast("bigint").alias("rows_before"),
                "rows_after",
            )
            .withColumn("rows_changed", changed_count)
        )

    summaries = {
        name: summarize_changes(table) for table, name in WAREHOUSE_NAMES.items()
    }
    return union_with_labels(summaries, "table_name")
