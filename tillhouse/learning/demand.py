"""Per-category least-squares regression of units sold on rating, reviews and price.

The regression needs only means and covariances, which are built-in aggregates. All categories are
therefore fitted in one pass, without collecting any category's rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, log, log1p, when

from tillhouse.functions.statistics import has_variation
from tillhouse.sources.dataset import StarSchema

_FEATURES = ("rating", "reviews", "price")
# Below this threshold, the determinant of the feature correlation matrix is rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _covariance(x: str, y: str) -> Column:
    return col("_".join(sorted((x, y))))


def fit_demand_regression(star: StarSchema, min_products: int = 10) -> DataFrame:
    """Regress ln(units) on rating, ln(1 + reviews) and ln(price) for each category.

    The coefficients and ``r_squared`` are null when there is no unique solution. ``r_squared`` is
    also null when all products sold the same number of units.
    """
    units = star.sales.groupBy("product_key").agg(F.sum("sale_quantity").alias("units"))
    is_valid = (
        (col("units") > 0)
        & (col("product_price") > 0)
        & col("product_rating").isNotNull()
        & (col("product_reviews") >= 0)
    )
    observations = (
        units.join(star.products, "product_key")
        .where(is_valid)
        .select(
            "product_category",
            col("product_rating").alias("rating"),
            log1p("product_reviews").alias("reviews"),
            log("product_price").alias("price"),
            log("units").alias("demand"),
        )
    )
    variables = sorted((*_FEATURES, "demand"))
    moments = observations.groupBy("product_category").agg(
        count("*").alias("products"),
        *[avg(name).alias(f"mean_{name}") for name in variables],
        *[has_variation(name).alias(f"{name}_varies") for name in variables],
        *[
            covar_pop(x, y).alias(f"{x}_{y}")
            for x, y in combinations_with_replacement(variables, 2)
        ],
    )

    def build_normal_matrix(replaced_feature: str | None = None) -> list[list[Column]]:
        columns = ["demand" if name == replaced_feature else name for name in _FEATURES]
        return [[_covariance(row, column) for column in columns] for row in _FEATURES]

    determinant = _determinant(build_normal_matrix())
    variance_product = (
        col("rating_rating") * col("reviews_reviews") * col("price_price")
    )
    is_full_rank = expr(" and ".join(f"{name}_varies" for name in _FEATURES)) & (
        determinant > _SINGULARITY_TOLERANCE * variance_product
    )
    coefficients = {
        f"{name}_effect": when(
            is_full_rank, _determinant(build_normal_matrix(name)) / determinant
        )
        for name in _FEATURES
    }
    effect_at_means = sum(
        col(f"{name}_effect") * col(f"mean_{name}") for name in _FEATURES
    )
    explained_variance = sum(
        col(f"{name}_effect") * _covariance(name, "demand") for name in _FEATURES
    )
    return (
        moments.where(col("products") >= min_products)
        .withColumns(coefficients)
        .select(
            "product_category",
            "products",
            (col("mean_demand") - effect_at_means).alias("intercept"),
            *coefficients,
            when(col("demand_varies"), explained_variance / col("demand_demand")).alias(
                "r_squared"
            ),
        )
    )
