"""Test that models beat their baselines on holdout data, avoid leakage and handle edge cases."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, spark_partition_id, substring, when
from support import (
    assert_same_table,
    dataset_folder,
    frame,
    run_sql,
    make_star,
    collect_sorted_tuples,
    with_sales,
)

from tillhouse.learning import EvaluationResult, recommendations
from tillhouse.learning.categories import HOLDOUT_KEY_PREFIXES, predict_categories
from tillhouse.learning.demand import fit_demand_regression
from tillhouse.learning.forecasts import forecast_store_revenue
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.repeat_purchases import predict_repeat_purchases
from tillhouse.learning.segments import segment_customers
from tillhouse.plans import networks
from tillhouse.plans.networks import product_communities
from tillhouse.queries.statements import statement
from tillhouse.sources.dataset import Dataset, StarSchema

LAST_DAY = dt.date(2023, 12, 31)


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    return Dataset(spark, dataset_folder("sf0.1")).star


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    dated_sales = run_sql(statement("dated_sales"), dataset_folder("sf0.1")).to_pandas()
    sale_dates = pd.to_datetime(dated_sales.sale_date)
    return dated_sales.assign(days_ago=(sale_dates.max() - sale_dates).dt.days)


def make_purchase_star(spark, purchases: list[tuple]) -> StarSchema:
    """Build a single-store star schema from (customer, product, days before LAST_DAY, amount)."""
    columns = ("customer_key", "product_key", "date_key", "sale_total_price")
    return make_star(
        spark,
        wh_sales=[
            dict(zip(columns, purchase), store_key="s") for purchase in purchases
        ],
        wh_dates=[
            {"date_key": n, "full_date": LAST_DAY - dt.timedelta(n)} for n in range(900)
        ],
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_non_empty(star, sales):
    actual = segment_customers(star).toPandas().set_index("customer_key")
    per_customer = sales.groupby("customer_key")
    assert actual.recency_days.to_dict() == per_customer.days_ago.min().to_dict()
    assert actual.orders_count.to_dict() == per_customer.size().to_dict()
    features = np.log1p(
        np.c_[actual.recency_days, actual.orders_count - 1, actual.spend.clip(lower=0)]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[actual.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == actual.segment).mean() > 0.95
    assert (
        distances[range(len(actual)), actual.segment].sum() < 0.35 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_share_a_segment(spark):
    star = make_purchase_star(
        spark, [("a", "p", 0, None), ("b", "p", 0, -5.0), ("c", "p", None, 1.0)]
    )
    assert collect_sorted_tuples(segment_customers(star)) == [
        ("a", 0, 1, 0.0, 0),
        ("b", 0, 1, -5.0, 0),
    ]


def test_segmentation_with_fewer_distinct_feature_vectors_than_segments(spark):
    purchases = [
        (f"{amount}-{i}", "p", 0, amount) for amount in (1.0, 9.0) for i in range(20)
    ]
    segments = segment_customers(make_purchase_star(spark, purchases)).select(
        "spend", "segment"
    )
    assert collect_sorted_tuples(segments.distinct()) == [(1.0, 0), (9.0, 1)]


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(star, sales):
    result = predict_repeat_purchases(star)
    actual = result.rows.toPandas().set_index("customer_key")
    recency = sales[sales.days_ago >= 180].groupby("customer_key").days_ago.min()
    assert set(actual.index) == set(recency.index)
    assert set(actual.index[actual.bought_again]) == set(
        sales.customer_key[sales.days_ago < 180]
    ) & set(actual.index)
    auc = area_under_roc(actual.probability, actual.bought_again)
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc > area_under_roc(-recency[actual.index], actual.bought_again)
    assert actual.probability.mean() == pytest.approx(
        actual.bought_again.mean(), abs=0.1
    )


def test_repeat_purchase_model_handles_insufficient_history(spark):
    purchases = [
        ("a", "p", 180, 1.0),
        ("b", "p", 300, 1.0),
        ("b", "p", 0, 1.0),
        ("c", "p", 179, 1.0),
    ]
    (_, recent_prob, recent_label), (_, older_prob, older_label) = (
        collect_sorted_tuples(
            predict_repeat_purchases(make_purchase_star(spark, purchases)).rows
        )
    )
    assert 1 > recent_prob > older_prob > 0
    assert (recent_label, older_label) == (False, True)


@pytest.mark.parametrize("days_between_visits", [500, 60])
def test_repeat_purchase_model_is_calibrated_on_short_history(
    spark, days_between_visits
):
    rng = np.random.default_rng(days_between_visits)
    visit_counts = rng.poisson(rng.gamma(1.5, 300 / days_between_visits / 1.5, 5000))
    purchases = [
        (str(customer), "p", int(day), 1.0)
        for customer, count in enumerate(visit_counts)
        for day in rng.choice(300, count)
    ]
    metrics = predict_repeat_purchases(make_purchase_star(spark, purchases)).metrics
    assert metrics["mean_probability"] == pytest.approx(
        metrics["share_returned"], abs=0.1
    )


def test_repeat_purchase_model_runs_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    purchases = [
        (str(n), "p", day, 1.0) for n in range(20) for day in range(0, 800, 50 + 30 * n)
    ]
    probabilities = collect_sorted_tuples(
        predict_repeat_purchases(make_purchase_star(spark, purchases)).rows,
        "probability",
    )
    assert len(probabilities) == 20 and all(0 < prob < 1 for (prob,) in probabilities)


def test_evaluation_metrics_are_stored(spark, store):
    EvaluationResult(spark.range(1), {"accuracy": 0.5, "untested": None}).reported(
        "model", store
    )
    assert collect_sorted_tuples(store.read("model_metrics")) == [(0.5, None)]


def test_forecast_beats_seasonal_naive_baseline(star, sales):
    result = forecast_store_revenue(star)
    forecasts = result.rows.toPandas().set_index(["store_key", "month_start"])
    monthly = sales.groupby(
        ["store_key", sales.sale_date.map(lambda day: day.replace(day=1))]
    )
    revenue = monthly.sale_total_price.sum().round(2).to_dict()
    assert list(forecasts.actual_revenue) == [
        revenue.get(key, 0) for key in forecasts.index
    ]
    baseline = [
        revenue.get((store_key, month.replace(year=month.year - 1)), 0)
        for store_key, month in forecasts.index
    ]
    error, baseline_error = (
        (forecasts.actual_revenue - predicted).abs().sum()
        for predicted in (forecasts.forecast_revenue, baseline)
    )
    assert result.metrics == pytest.approx(
        {"forecast_error": error, "baseline_error": baseline_error}
    )
    assert error < 0.85 * baseline_error


def test_forecast_is_zero_for_store_with_only_returns(spark):
    forecast_df = forecast_store_revenue(
        make_purchase_star(spark, [("a", "p", 100, -5.0), ("a", "p", 0, 7.0)])
    ).rows
    assert collect_sorted_tuples(forecast_df, "forecast_revenue", "actual_revenue") == [
        (0, 0),
        (0, 0),
        (0, 7),
    ]


def test_recommendations_beat_best_seller_baseline(star, sales):
    result = recommend(star)
    per_customer = (
        result.rows.toPandas()
        .sort_values(["customer_key", "position"])
        .groupby("customer_key")
    )
    recommended = per_customer.product_key.agg(list)
    train = sales[sales.days_ago >= 90].groupby("customer_key").product_key.agg(set)
    holdout = sales[sales.days_ago < 90].groupby("customer_key").product_key.agg(set)
    assert set(recommended.index) == set(train.index)
    assert all(
        len(set(recommended[customer]) - products) == 10
        for customer, products in train.items()
    )
    assert per_customer.score.diff().max() <= 0

    buyer_counts = Counter(product for products in train for product in products)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    new_products = {
        customer: holdout[customer] - train[customer]
        for customer in holdout.index
        if customer in train and holdout[customer] - train[customer]
    }
    hits = sum(
        bool(products & set(recommended[customer]))
        for customer, products in new_products.items()
    )
    baseline_hits = sum(
        bool(
            products
            & set(
                [
                    p
                    for p in best_sellers[: 10 + len(train[customer])]
                    if p not in train[customer]
                ][:10]
            )
        )
        for customer, products in new_products.items()
    )
    assert result.metrics == pytest.approx(
        {
            "test_customers": len(new_products),
            "hit_rate": hits / len(new_products),
            "baseline_hit_rate": baseline_hits / len(new_products),
        }
    )
    assert hits > 1.2 * baseline_hits


def test_large_baskets_generate_association_rules(spark):
    history = [("walk-in", f"p{n}", day, 1.0) for n in range(300) for day in (100, 101)]
    history += [(f"c{n}", "best seller", 100, 1.0) for n in range(5)]
    result_df = recommend(
        make_purchase_star(
            spark, [*history, ("one", "p7", 99, 1.0), ("x", "y", 0, 1.0)]
        )
    ).rows
    recommended = collect_sorted_tuples(
        result_df.where("customer_key = 'one'"), "product_key"
    )
    assert len(recommended) == 10 and ("best seller",) not in recommended


def test_candidate_partition_sizes_are_bounded(spark, monkeypatch):
    # Forty products that all co-occur, and one customer who has bought most of the catalog.
    history = [("walk-in", f"p{n}", day, 1.0) for n in range(40) for day in (100, 101)]
    history += [
        (f"c{n}", f"p{(n + step) % 55}", 99, 1.0) for n in range(300) for step in (0, 7)
    ]
    star = make_purchase_star(
        spark, [*history, ("walk-in", "p50", 0, 1.0), ("c1", "p3", 0, 1.0)]
    )
    expected = recommend(star)
    original_candidates = recommendations._candidates
    partition_sizes = []

    def spy_candidates(*tables):
        candidates = original_candidates(*tables)
        partition_sizes.extend(
            n for _, n in candidates.groupBy(spark_partition_id()).count().collect()
        )
        return candidates

    monkeypatch.setattr(recommendations, "_candidates", spy_candidates)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 600, raising=False)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_KEY", 50, raising=False)
    actual = recommend(star)
    assert sum(partition_sizes) > 10_000 and max(partition_sizes) <= 600
    assert actual.metrics == expected.metrics
    assert_same_table(actual.rows, expected.rows)


def test_recommendation_lists_are_short_only_when_catalog_is_exhausted(spark):
    history = [("all", product, 90, 1.0) for product in "pqr"] + [
        ("one", "q", 200, 1.0)
    ]
    result_df = recommend(
        make_purchase_star(
            spark, [*history, ("one", "new", 0, 1.0), ("late", "p", 5, 1.0)]
        )
    ).rows
    assert collect_sorted_tuples(
        result_df, "customer_key", "position", "product_key"
    ) == [("one", 1, "p"), ("one", 2, "r")]


@pytest.mark.parametrize(
    ("model", "held_out_from", "outcome"),
    [
        (recommend, 20231003, None),
        (predict_repeat_purchases, 20230705, "bought_again"),
        (forecast_store_revenue, 20231001, "actual_revenue"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, model, held_out_from, outcome
):
    full_star = Dataset(spark, dataset_folder("sf0.01")).star
    assert full_star.sales.agg(F.max("date_key")).first()[0] == 20231231
    filtered_sales = full_star.sales.where(
        ~col("date_key").between(held_out_from, 20231230)
    )

    def get_predictions(star: StarSchema):
        df = model(star).rows.drop(outcome or "")
        return df.withColumns(
            {name: F.round(name, 6) for name, dtype in df.dtypes if dtype == "double"}
        )

    assert_same_table(
        get_predictions(with_sales(full_star, filtered_sales)),
        get_predictions(full_star),
    )


def test_category_classifier_beats_baseline_without_label_leakage(star):
    result = predict_categories(star.products)
    predictions = result.rows.toPandas().dropna(subset="label")
    accuracy = (predictions.label == predictions.predicted_category).mean()
    assert result.metrics["accuracy"] == pytest.approx(accuracy)
    assert 1 - accuracy < 0.4 * (1 - result.metrics["baseline_accuracy"])

    is_holdout = substring("product_key", 1, 1).isin(*HOLDOUT_KEY_PREFIXES)
    modified_df = star.products.withColumns(
        {
            "product_category": when(is_holdout, "other").otherwise(
                col("product_category")
            ),
            "product_name": replace("product_name", lit("e"), lit("E")),
        }
    )
    assert_same_table(
        predict_categories(modified_df).rows.drop("label"), result.rows.drop("label")
    )


def test_category_classifier_with_zero_or_one_training_label(spark):
    products = [
        {"product_key": "0", "product_category": " Toy"},
        {"product_key": "a", "product_category": " "},
    ]
    untrained_df = predict_categories(frame(spark, "wh_products", products)).rows
    assert collect_sorted_tuples(untrained_df) == [
        ("0", "toy", None),
        ("a", None, None),
    ]
    products.append({"product_key": "b", "product_category": "FOOD"})
    trained_df = predict_categories(frame(spark, "wh_products", products)).rows
    assert collect_sorted_tuples(trained_df) == [
        ("0", "toy", "food"),
        ("a", None, "food"),
    ]


def test_rare_token_in_large_vocabulary_determines_category(spark):
    def make_product(key: str, category: str | None, text: str) -> dict:
        return {
            "product_key": key,
            "product_category": category,
            "product_description": text,
        }

    common_text = " ".join(f"w{n}" for n in range(70_000))
    products = [
        make_product(f"{key}{n}", key, common_text)
        for key in ("cage", "food")
        for n in range(2)
    ]
    products += [make_product("a", "cage", "bars"), make_product("b", "food", "kibble")]
    products += [
        make_product("x", None, "w1 kibble"),
        make_product("y", None, "w1 bars"),
    ]
    predictions = predict_categories(frame(spark, "wh_products", products)).rows
    assert collect_sorted_tuples(predictions) == [
        ("x", None, "food"),
        ("y", None, "cage"),
    ]


def test_category_classifier_matches_reference_naive_bayes_with_5000_classes(spark):
    rng = random.Random(3)
    labels = [f"c{n:04}" for n in range(5000)] + ["big"] * 40 + ["wordy"] * 60
    doc_lengths = {"big": 1, "wordy": 300}
    train_docs = [
        {f"w{rng.randrange(9000)}" for _ in range(doc_lengths.get(c, 3))}
        for c in labels
    ]
    test_docs = [
        {f"w{rng.randrange(9500)}" for _ in range(n % 12)} for n in range(36)
    ] + train_docs[:9]
    products = [
        {
            "product_key": f"k{n:04}",
            "product_category": c,
            "product_description": " ".join(doc),
        }
        for n, (c, doc) in enumerate(
            zip([None] * len(test_docs) + labels, test_docs + train_docs)
        )
    ]
    counts = {label: Counter() for label in sorted(labels)}
    vocabulary = {""}.union(*train_docs)
    for label, doc in zip(labels, train_docs):
        counts[label].update(["", *doc])

    def predict_label(words: set) -> str:
        def score(label: str) -> float:
            word_counts = counts[label]
            denominator = counts[label].total() + len(vocabulary)
            return round(
                math.log(
                    word_counts[""]
                    * math.prod((word_counts[w] + 1) / denominator for w in words)
                ),
                7,
            )

        return max(counts, key=score)

    actual = collect_sorted_tuples(
        predict_categories(frame(spark, "wh_products", products)).rows
    )
    assert [row[2] for row in actual] == [
        predict_label({"", *doc} & vocabulary) for doc in test_docs
    ]


def test_demand_regression_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    ratings = rng.uniform(1, 5, 30)
    reviews = rng.integers(0, 900, 30)
    prices = rng.uniform(1, 80, 30)
    units = rng.integers(1, 500, 30)
    categories = {
        None: (ratings, reviews, prices, units),
        "flat sales": (ratings, reviews, prices, np.full(30, 7)),
        "flat rating": (np.full(30, 4.1), reviews, prices, units),
        "collinear": (ratings, reviews, (1.0 + reviews) ** 2, units),
        "too few": (ratings[:9], reviews, prices, units),
        "unusable": (ratings, reviews, -prices, units),
    }
    products = [
        {
            "product_key": f"{category}{i}",
            "product_category": category,
            **dict(
                zip(
                    (
                        "product_rating",
                        "product_reviews",
                        "product_price",
                        "sale_quantity",
                    ),
                    row,
                )
            ),
        }
        for category, columns in categories.items()
        for i, row in enumerate(zip(*(column.tolist() for column in columns)))
    ]
    fits = fit_demand_regression(
        make_star(spark, wh_products=products, wh_sales=products)
    )
    design_matrix = np.c_[np.ones(30), ratings, np.log1p(reviews), np.log(prices)]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, np.log(units))
    assert {row[0]: row[1:] for row in collect_sorted_tuples(fits)} == {
        None: pytest.approx((30, *coefficients, 1 - rss / 30 / np.log(units).var())),
        "flat sales": pytest.approx((30, np.log(7), 0, 0, 0, None), abs=1e-9),
        "flat rating": (30, *[None] * 5),
        "collinear": (30, *[None] * 5),
    }


def test_communities_group_co_purchased_products(spark):
    baskets = [*["abc"] * 3, *["xyz"] * 3, "cx", "cx", "q", "aq", "r"]
    purchases = [
        (str(n), product, 0, 1.0)
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    assert collect_sorted_tuples(
        product_communities(make_purchase_star(spark, purchases).sales)
    ) == [
        *[
            ("a", "a", 4, 1.0),
            ("b", "a", 4, 1.0),
            ("c", "a", 4, 0.75),
            ("q", "a", 4, 1.0),
        ],
        *[
            ("r", "r", 1, None),
            ("x", "x", 3, 0.75),
            ("y", "x", 3, 1.0),
            ("z", "x", 3, 1.0),
        ],
    ]


def test_products_in_oversized_basket_share_a_community(spark):
    purchases = [
        (customer, f"{customer}{n:03}", 0, 1.0) for customer in "ab" for n in range(100)
    ]
    result_df = product_communities(make_purchase_star(spark, purchases).sales).drop(
        "product_key"
    )
    assert collect_sorted_tuples(result_df.distinct()) == [
        ("a000", 100, 1.0),
        ("b000", 100, 1.0),
    ]


def test_communities_match_all_pairs_graph(spark, monkeypatch):
    # Frequent pairs within baskets of size 64, 65 and 500, plus two baskets overlapping the largest.
    baskets = [
        range(0, 64),
        range(100, 165),
        range(200, 700),
        range(600, 800),
        range(650, 900),
    ]
    baskets += [
        (n, n + 1) for n in (*range(0, 64, 2), *range(100, 164, 2), 200, 698)
    ] * 40
    purchases = [
        (str(n), f"{p:03}", 0, 1.0) for n, basket in enumerate(baskets) for p in basket
    ]
    sales = make_purchase_star(spark, purchases).sales
    actual = collect_sorted_tuples(product_communities(sales))
    membership = {int(product): community for product, community, _, _ in actual}
    for product, community, _, cohesion in actual:
        product_id = int(product)
        neighbors = [
            p
            for basket in baskets
            if product_id in basket
            for p in basket
            if p != product_id
        ]
        assert cohesion == pytest.approx(
            np.mean([membership[p] == community for p in neighbors])
        )
    monkeypatch.setattr(networks, "ORDINARY_BASKET", 1000)
    assert actual == collect_sorted_tuples(product_communities(sales))


def test_communities_match_for_integer_ids_and_string_keys(spark, monkeypatch):
    # All edges in a ring score equally, so tie-breaking decides every merge.
    ring = [(f"p{n}", f"p{(n + 1) % 24}") for n in range(24)]
    purchases = [(a, product, 0, 1.0) for a, b in ring for product in (a, b)]
    edges = [(a, b, 1) for pair in ring for a, b in (pair, pair[::-1])]
    original_communities = networks.communities
    edge_dtypes = []
    by_key = collect_sorted_tuples(
        original_communities(
            spark.createDataFrame(edges, ["source", "target", "weight"])
        )
    )

    def spy_communities(edges_df, *args):
        edge_dtypes.extend(dtype for _, dtype in edges_df.dtypes)
        return original_communities(edges_df, *args)

    monkeypatch.setattr(networks, "communities", spy_communities)
    result_df = product_communities(make_purchase_star(spark, purchases).sales)
    assert set(edge_dtypes) == {"bigint"}
    min_keys = {community: product for product, community in reversed(by_key)}
    assert collect_sorted_tuples(result_df, "product_key", "community_key") == [
        (p, min_keys[c]) for p, c in by_key
    ]


def test_communities_have_high_modularity_on_typical_sales(spark):
    sales = Dataset(spark, dataset_folder("sf0.01")).star.sales
    membership = (
        product_communities(sales).toPandas().set_index("product_key").community_key
    )
    items = sales.dropna(subset="date_key").toPandas()
    items = items[
        ["customer_key", "store_key", "date_key", "product_key"]
    ].drop_duplicates()
    edges = items.merge(items, on=["customer_key", "store_key", "date_key"])
    edges = edges[edges.product_key_x != edges.product_key_y]
    src_labels = edges.product_key_x.map(membership)
    dst_labels = edges.product_key_y.map(membership)
    assert (src_labels == dst_labels).mean() - (
        src_labels.value_counts(normalize=True) ** 2
    ).sum() > 0.3
