"""Models trained on the stored warehouse. Evaluation metrics are logged and persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    categories,
    demand,
    forecasts,
    recommendations,
    repeat_purchases,
    segments,
)
from tillhouse.sources.dataset import Dataset


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, data_dir).star)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not bought yet; evaluate on the last 90 days."""
    return recommendations.recommend(Dataset(spark, data_dir).star).reported(
        "recommendations"
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 180-day repurchase probability; evaluate on the last 180 days."""
    star = Dataset(spark, data_dir).star
    return repeat_purchases.predict_repeat_purchases(star).reported("repeat_purchases")


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue per store three months ahead; evaluate on the last three months."""
    star = Dataset(spark, data_dir).star
    return forecasts.forecast_store_revenue(star).reported("store_forecast")


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product categories; evaluate on held-out products."""
    products = Dataset(spark, data_dir).star.products
    return categories.predict_categories(products).reported("category_prediction")


def demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units sold on rating, reviews and price for each category."""
    return demand.fit_demand_regression(Dataset(spark, data_dir).star)
