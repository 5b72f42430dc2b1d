"""Approximate queries based on sketches and samples of the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import estimates
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.stores import ParquetStore


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer sketches per country and month, then roll them up by year and overall."""
    store = ParquetStore.scratch(spark)
    store.write(
        "customer_sketches", estimates.customer_sketches(Dataset(spark, data_dir).star)
    )
    return estimates.estimate_active_customers(store.read("customer_sketches"))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    return estimates.category_overlap(Dataset(spark, data_dir).star)


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per store country and overall."""
    return estimates.estimate_order_value_quantiles(Dataset(spark, data_dir).star)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequently sold products using bounded memory."""
    return estimates.estimate_best_sellers(Dataset(spark, data_dir).star)


def approx_customer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's spend percentile as a cheaper alternative to an exact rank."""
    return estimates.estimate_customer_percentiles(Dataset(spark, data_dir).star)


def sample_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 1% sample of sales that covers every store country."""
    return estimates.sample_by_country(Dataset(spark, data_dir).star)
