"""Audits of the staging table and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import warehouse
from tillhouse.model import FACT_TABLE, FEED_COLUMNS
from tillhouse.plans import audits
from tillhouse.sources.dataset import WAREHOUSE_NAMES, Dataset
from tillhouse.sources.stores import ParquetStore


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column for missing values, cardinality, skew and padding."""
    return audits.profile_columns(
        Dataset(spark, data_dir).staged_sales.select(*FEED_COLUMNS)
    )


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each warehouse table directly from its Parquet files."""
    dataset = Dataset(spark, data_dir)
    names = WAREHOUSE_NAMES.values()
    return audits.compute_table_sizes(
        {name: spark.read.parquet(dataset.path(name)) for name in names}
    )


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table to a scratch store and reconcile it with staging by month."""
    staging = Dataset(spark, data_dir).staged_sales
    store = ParquetStore.scratch(spark)
    warehouse.build_star(staging, store, [FACT_TABLE])
    return warehouse.reconcile(staging, store)


def audit_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned sales that the marts would silently drop, and unreferenced dimension rows."""
    return audits.check_referential_integrity(Dataset(spark, data_dir).star)


def audit_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions where different natural keys hash to the same surrogate key."""
    return audits.find_key_collisions(Dataset(spark, data_dir).staged_sales)


def audit_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values per key, which dimension deduplication discards."""
    return audits.find_attribute_conflicts(Dataset(spark, data_dir).staged_sales)


def audit_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were loaded more than once and inflate the mart totals."""
    return audits.find_duplicate_sales(Dataset(spark, data_dir).staged_sales)


def audit_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts paid with list price times quantity for each store."""
    return audits.compare_paid_to_list_price(Dataset(spark, data_dir).staged_sales)
