"""Which customers will buy again, learned by logistic regression."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log1p,
    when,
)

from tillhouse.learning import EvaluationResult
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

_FEATURES = ("silence", "log_silence", "log_tenure", "log_visits", "log_recent_visits")
_DAYS_PER_YEAR = 365


def _build_snapshots(
    visits: DataFrame, days_back: list[int], window: int, horizon: int
) -> DataFrame:
    """Each customer as known so many days before the latest sale, and whether they came back.

    That is within ``window`` days, except for the held-out moment, which has its whole ``horizon``.
    """
    age = col("days_ago") - col("days_back")
    past = when(age >= 0, age)
    ahead = when(col("days_back") == horizon, horizon).otherwise(window)
    return (
        visits.withColumn("days_back", explode(lit(days_back)))
        .groupBy("customer_key", "days_back")
        .agg(
            (F.min(past) / _DAYS_PER_YEAR).alias("silence"),
            log1p(F.min(past)).alias("log_silence"),
            log1p(F.max(past)).alias("log_tenure"),
            log1p(F.count(past)).alias("log_visits"),
            log1p(count_if(past < window)).alias("log_recent_visits"),
            bool_or(age.between(-ahead, -1)).alias("bought_again"),
            bool_or(age.between(-(window // 2), -1)).alias("bought_soon"),
        )
        .where(col("silence").isNotNull())
    )


def _find_root(rising: Callable[[float], float], low: float, high: float) -> float:
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if rising(middle) < 0 else (low, middle)
    return low


def _estimate_return_rate(windows: float, in_half: float, in_one: float) -> float:
    """The share who return within so many windows, given those within half a window and one.

    If customers buy at steady, gamma-distributed rates (Ehrenberg, 1959), the log of the share who
    stay away for a time t is proportional to log(1 + spread * t). Two shares give the spread.
    """

    def growth(log_spread: float, time: float) -> float:
        return math.log1p(math.exp(log_spread) * time) / math.log1p(
            math.exp(log_spread)
        )

    observed = math.log1p(-in_half) / math.log1p(-in_one)
    log_spread = _find_root(lambda guess: growth(guess, 0.5) - observed, -20, 20)
    return 1 - (1 - in_one) ** growth(log_spread, windows)


def _calibrate_to_mean(scored: DataFrame, wanted: float) -> DataFrame:
    """Multiply all odds by the one factor that gives the probabilities this mean."""
    chance = col("probability")
    bins = scored.groupBy(floor(chance * 1000)).agg(avg(chance), F.count("*")).collect()
    _, chances, counts = np.array(sorted(bins) or [(0, 0.5, 1)]).T

    def raised(chance, log_factor: float):
        return chance / (chance + (1 - chance) * math.exp(-log_factor))

    log_factor = _find_root(
        lambda guess: np.average(raised(chances, guess), weights=counts) - wanted,
        -20,
        20,
    )
    return scored.withColumn("probability", raised(chance, log_factor))


def predict_repeat_purchases(star: StarSchema, horizon: int = 180) -> EvaluationResult:
    """The ``probability`` that each customer buys within ``horizon`` days, and whether they did.

    The last ``horizon`` days are held out. The model learns from two earlier moments whose
    outcomes were known by then: the latest possible one, and the same season a year before. If the
    history is shorter than two horizons, it learns who returns within half of it instead, and
    raises those odds to what the slowing of returns over that time lets expect for a whole horizon.
    """
    days = materialize(dated_sales(star).select("customer_key", "sale_date").distinct())
    first, last = days.agg(F.min("sale_date"), F.max("sale_date")).first()
    days_ago = datediff(lit(last).cast("date"), "sale_date").alias("days_ago")
    visits = days.select("customer_key", days_ago)
    window = (
        max(1, min(horizon, ((last - first).days - horizon) // 2)) if last else horizon
    )
    lessons = sorted({horizon + window, horizon + max(horizon, _DAYS_PER_YEAR)})
    snapshots = materialize(
        _build_snapshots(visits, [horizon, *lessons], window, horizon)
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(snapshots.withColumn("label", col("bought_again").cast("double")))
    training = examples.where(col("days_back") > horizon)
    held_out = examples.where(col("days_back") == horizon)

    outcomes = map(count_if, ("bought_again", "bought_soon"))
    size, returned, soon = training.agg(F.count("*"), *outcomes).first()
    if 0 < returned < size:
        model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(training)
        # The model refers to the session, which cannot be sent to tasks once it has observed a
        # query. So they get only its coefficients.
        terms = (
            col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        scored = held_out.withColumn(
            "probability", 1 / (1 + exp(-sum(terms) - model.intercept))
        )
    else:
        # All behaved alike, so only this is assumed: the odds halve with each silent horizon.
        silent_horizons = col("silence") * _DAYS_PER_YEAR / horizon
        odds = (returned + 1) / (size - returned + 1) * F.pow(0.5, silent_horizons)
        scored = held_out.withColumn("probability", odds / (1 + odds))

    scored = materialize(
        scored.select("customer_key", "probability", "bought_again", "label")
    )
    if window < horizon:
        shares = ((count + 0.5) / (size + 1) for count in (soon, returned))
        scored = _calibrate_to_mean(
            scored, _estimate_return_rate(horizon / window, *shares)
        )
    expected, actual = scored.agg(avg("probability"), avg("label")).first()
    area = None
    if actual not in (None, 0, 1):
        area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored
        )
    metrics = {
        "area_under_roc": area,
        "mean_probability": expected,
        "share_returned": actual,
    }
    return EvaluationResult(scored.drop("label"), metrics)
