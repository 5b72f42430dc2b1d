"""Queries that reshape and export the stored warehouse for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import exports
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.stores import ParquetStore


def sales_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sales and the main columns of all six dimensions into one wide table."""
    store = ParquetStore.scratch(spark)
    exports.export_wide_table(Dataset(spark, data_dir).star, store)
    return store.read(exports.WIDE_TABLE)


def snowflake_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize store and supplier cities and countries into a shared location dimension."""
    store = ParquetStore.scratch(spark)
    exports.export_snowflake(Dataset(spark, data_dir).star, store)
    return store.read(exports.LOCATION_TABLE)


def export_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six marts as keyed JSON documents for a document or key-value store."""
    output_dir = str(create_scratch_folder(spark))
    exports.export_documents(Dataset(spark, data_dir).star, output_dir)
    return exports.read_documents(spark, output_dir)


def export_sales_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nodes and weighted edges for a graph database and return the edges."""
    store = ParquetStore.scratch(spark)
    exports.export_graph(Dataset(spark, data_dir).star, store)
    return exports.read_edges(store)
