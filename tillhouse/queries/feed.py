"""Queries that validate and load the raw feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import load
from tillhouse.model import FEED_COLUMNS, STAGING_TABLE
from tillhouse.plans import feed_checks
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.replay import (
    archived_file_id,
    unpack_archive,
    with_archived_names,
)
from tillhouse.sources.stores import ParquetStore


def load_feed_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder of CSV exports into the typed staging table."""
    store = ParquetStore.scratch(spark)
    archive = Dataset(spark, data_dir).feed_files
    restore_file_names = partial(with_archived_names, archive)
    load.load_feed(
        unpack_archive(archive), store, required=False, named=restore_file_names
    )
    return store.read(STAGING_TABLE)


def feed_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports as strings by header name, allowing reordered, added or missing columns."""
    store = ParquetStore.scratch(spark)
    archive = Dataset(spark, data_dir).feed_files
    restore_file_names = partial(with_archived_names, archive)
    load.load_by_header(
        unpack_archive(archive),
        store,
        typed=False,
        required=False,
        named=restore_file_names,
    )
    records = store.read(load.RECORDS_TABLE)
    return records.select(archived_file_id("file").alias("file_id"), *FEED_COLUMNS)


def load_feed_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the staging schema with columns added by some exports and return their values."""
    store = ParquetStore.scratch(spark)
    archive = Dataset(spark, data_dir).feed_files
    restore_file_names = partial(with_archived_names, archive)
    load.load_widened(
        unpack_archive(archive), store, required=False, named=restore_file_names
    )
    return load.pack_added_columns(store.read(STAGING_TABLE)).select(
        archived_file_id("source_file").alias("file_id"),
        *(
            "record_number",
            "id",
            "sale_date",
            "sale_total_price",
            "added_columns",
            "added_values",
        ),
    )


def feed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header status, record counts and whether it is a duplicate delivery."""
    return feed_checks.validate_feed_files(Dataset(spark, data_dir).feed_files)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage records that convert cleanly and return the quarantined ones with failure details."""
    store = ParquetStore.scratch(spark)
    load.load_with_quarantine(Dataset(spark, data_dir).feed_records, store)
    return store.read(load.QUARANTINE_TABLE).select(
        "record_id", "failed_columns", "failed_values"
    )


def feed_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each typed column that a lenient load would null out or truncate."""
    return feed_checks.summarize_conversion_losses(
        Dataset(spark, data_dir).feed_records
    )
