"""Exact analyses of customers, stores, products and baskets in the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import baskets, bridges, customers, merchandise, networks, shops
from tillhouse.sources.dataset import Dataset


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, orders and customers by category, store country and year."""
    return merchandise.sales_cube(Dataset(spark, data_dir).star)


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by units sold for each customer country and category."""
    return merchandise.top_products_by_market(Dataset(spark, data_dir).star)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index per calendar month."""
    return merchandise.category_seasonality(Dataset(spark, data_dir).star)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return merchandise.assign_abc_classes(Dataset(spark, data_dir).star)


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is far from the product median, such as 100x entry errors."""
    return merchandise.find_price_outliers(Dataset(spark, data_dir).star.sales)


def supplier_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest offer for articles with multiple suppliers."""
    return merchandise.supplier_price_comparison(Dataset(spark, data_dir).star.products)


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.rfm_segments(Dataset(spark, data_dir).star)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts grouped by first purchase month."""
    return customers.cohort_retention(Dataset(spark, data_dir).star)


def customer_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's same-product repurchase intervals, for refill reminders."""
    return customers.repurchase_gaps(Dataset(spark, data_dir).star)


def pet_owner_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases by pet type and owner age group."""
    return customers.pet_owner_spending(Dataset(spark, data_dir).star)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys by person, matching transitively on shared identifiers."""
    return networks.resolve_customer_identities(Dataset(spark, data_dir).star.customers)


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily, trailing 7- and 28-day, and year-to-date revenue."""
    return shops.rolling_revenue(Dataset(spark, data_dir).star)


def store_check_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's median and upper-percentile order values, which the average hides."""
    return shops.order_value_percentiles(Dataset(spark, data_dir).star)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that appear in at least three baskets."""
    return baskets.compute_association_metrics(Dataset(spark, data_dir).star.sales)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).star.sales)


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return networks.product_pagerank(Dataset(spark, data_dir).star.sales)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased products, for shelf and assortment planning."""
    return networks.product_communities(Dataset(spark, data_dir).star.sales)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into new and lost products, volume and price."""
    return bridges.revenue_bridge(Dataset(spark, data_dir).star)
