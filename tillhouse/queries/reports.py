"""Data marts and business reporting queries over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import marts, questions
from tillhouse.sources.dataset import Dataset, StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stores import ParquetStore


def _load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return Dataset(spark, data_dir).star


def _materialize_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = ParquetStore.scratch(spark)
    store.write(name, marts.build_marts(_load_star(spark, data_dir), [name])[name])
    return store.read(name)


def report_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue, rating, reviews, sales rank and category revenue per product."""
    return _materialize_mart(spark, data_dir, "report_product_sales")


def report_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend, orders, average order value, rank and country buyer count per customer."""
    return _materialize_mart(spark, data_dir, "report_customer_sales")


def report_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, orders and average order value, with month-over-month change."""
    return _materialize_mart(spark, data_dir, "report_time_sales")


def report_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders, average order value, rank and city revenue per store."""
    return _materialize_mart(spark, data_dir, "report_store_sales")


def report_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, product count, average list price, rank and country revenue per supplier."""
    return _materialize_mart(spark, data_dir, "report_supplier_sales")


def report_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product rating and review ranks, and the correlation of rating with units sold."""
    return _materialize_mart(spark, data_dir, "report_product_quality")


def report_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders and customers per seller, ranked within the seller's country."""
    return _materialize_mart(spark, data_dir, "report_seller_sales")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by units."""
    return questions.top_products(marts.product_totals(_load_star(spark, data_dir)))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold, units and revenue per category."""
    return questions.revenue_by_category(
        marts.product_totals(_load_star(spark, data_dir))
    )


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and review count of each product with sales."""
    return questions.product_ratings(marts.product_totals(_load_star(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return questions.top_customers(marts.customer_totals(_load_star(spark, data_dir)))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of buyers in each country."""
    return questions.customers_by_country(
        marts.customer_totals(_load_star(spark, data_dir))
    )


def customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer."""
    return questions.customer_avg_check(
        marts.customer_totals(_load_star(spark, data_dir))
    )


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and average order value per month, per year and overall."""
    return questions.sales_trends(questions.daily_totals(_load_star(spark, data_dir)))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month, quarter and year period over period and year over year."""
    return questions.period_comparison(
        questions.daily_totals(_load_star(spark, data_dir))
    )


def monthly_avg_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per month."""
    return questions.monthly_avg_order(marts.month_totals(_load_star(spark, data_dir)))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue."""
    return questions.top_stores(marts.store_totals(_load_star(spark, data_dir)))


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store count, orders and revenue per city, per country and overall."""
    return questions.sales_by_location(marts.store_totals(_load_star(spark, data_dir)))


def store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per store."""
    return questions.store_avg_check(marts.store_totals(_load_star(spark, data_dir)))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by revenue."""
    return questions.top_suppliers(marts.supplier_totals(_load_star(spark, data_dir)))


def supplier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average product list price per supplier, weighted by number of sales."""
    return questions.supplier_avg_price(
        marts.supplier_totals(_load_star(spark, data_dir))
    )


def sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier count, orders and revenue per supplier country."""
    return questions.sales_by_supplier_country(
        marts.supplier_totals(_load_star(spark, data_dir))
    )


def _rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = marts.product_totals(_load_star(spark, data_dir))
    return materialize(questions.product_ratings(products))


def rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated, lowest-rated and unrated products among those with sales."""
    return questions.rating_extremes(_rated_products(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of rating with units sold, overall and per category."""
    return questions.rating_sales_correlation(
        marts.product_totals(_load_star(spark, data_dir))
    )


def most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by review count among those with sales, including ties."""
    return questions.most_reviewed_products(_rated_products(spark, data_dir))
