"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.statistics import has_variation
from tillhouse.plans.customers import customer_activity
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize


def _with_features(customers: DataFrame) -> DataFrame:
    """Add scaled log features, so that a few heavy buyers do not form their own segments."""
    log_features = [
        log1p("recency_days"),
        log("orders_count"),
        log1p(greatest("spend", lit(0.0))),
    ]
    stddevs = customers.agg(
        *[when(has_variation(col), stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [col / (stddev or 1.0) for col, stddev in zip(log_features, stddevs)]
    return customers.withColumn("point", array(*scaled))


def segment_customers(
    star: StarSchema, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each customer's activity and ``segment``, numbered from 0 by ascending spend.

    Customers with identical features are collapsed into one weighted training point. K-means can
    converge to a poor local optimum, so the best of ``num_runs`` initializations is kept.
    """
    activity = customer_activity(star, count("*").alias("orders_count"))
    customers = _with_features(activity)
    features = array_to_vector(F.col("point")).alias("features")
    point_counts = customers.groupBy("point").count().sortWithinPartitions("point")
    points = materialize(point_counts.select(features, "count"))
    # Spark's k-means fails unless it finds k distinct initial centroids; each init step adds one.
    k = points.limit(num_segments).count()
    if k < 2:
        return activity.withColumn("segment", lit(0))

    def fit(run: int) -> KMeansModel:
        options = {"weightCol": "count", "initSteps": k, "maxIter": 30, "tol": 0.01}
        return KMeans(k=k, seed=seed + run, **options).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_spends = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_spend = sorted(range(k), key=centroid_spends.__getitem__)
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    predictions = best_model.transform(customers.select("*", features))
    return predictions.select(*activity.columns, segment.cast("int").alias("segment"))
