"""Tests for quality scoring from structural features, lexical features and smoothed site priors."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from pyspark.sql.functions import col, lit
from support import collect_rows, collect_sorted_tuples

from tillhouse.llm import quality
from tillhouse.llm.quality import score_quality, url_levels, with_site_priors

LABEL_TYPES = {"doc_id": pa.int64(), "quality": pa.int32()}
SITE_TYPES = {
    "host": pa.int64(),
    "path": pa.int64(),
    "good": pa.float64(),
    "truth": pa.float64(),
}


def test_priors_have_lower_error_than_raw_rates_or_global_mean(as_if_large):
    rng, rows = np.random.default_rng(0), []
    for host in range(150):
        host_rate = rng.beta(3, 2)
        for path in range(rng.integers(1, 6)):
            true_rate = rng.beta(25 * host_rate + 0.1, 25 * (1 - host_rate) + 0.1)
            size = 3000 if host == path == 0 else rng.integers(2, 9)
            rows += [
                (host, path, float(rng.random() < true_rate), true_rate)
                for _ in range(size)
            ]
    priors_pdf = with_site_priors(table(as_if_large, SITE_TYPES, rows)).toPandas()
    dense = priors_pdf.query("host == 0 and path == 0")
    sparse = priors_pdf.query("host > 0")
    assert dense.path_prior.mean() == pytest.approx(dense.good.mean(), abs=0.01)
    path_labels = sparse.groupby(["host", "path"]).good
    raw_rates = (path_labels.transform("sum") - sparse.good) / (
        path_labels.transform("size") - 1
    )
    estimates = sparse.path_prior, raw_rates, sparse.good.mean()
    prior_mse, raw_mse, pooled_mse = (
        ((estimate - sparse.truth) ** 2).mean() for estimate in estimates
    )
    assert prior_mse < 0.5 * min(raw_mse, pooled_mse)


def test_priors_match_leave_one_out_best_linear_predictions(spark, monkeypatch):
    mean = 0.6
    noise_var = 0.2
    host_var = 0.05
    path_var = 0.02
    monkeypatch.setattr(
        quality, "_variances", lambda _: (mean, noise_var, host_var, path_var)
    )
    rng = np.random.default_rng(1)
    host = rng.geometric(0.4, 60)
    path = rng.integers(3, size=60)
    labels = rng.random(60)
    sites_df = table(
        spark, SITE_TYPES, zip(host.tolist(), path.tolist(), labels.tolist(), range(60))
    )
    site_covariance = (host[:, None] == host) * (
        host_var + path_var * (path[:, None] == path)
    )
    expected = []
    for row, others in enumerate(~np.eye(60, dtype=bool)):
        covariance = site_covariance[others][:, others] + noise_var * np.eye(59)
        weights = np.linalg.solve(covariance, site_covariance[row, others])
        expected.append(mean + weights @ (labels[others] - mean))
    actual = collect_sorted_tuples(with_site_priors(sites_df), "truth", "path_prior")
    assert [prior for _, prior in actual] == pytest.approx(expected)


def test_lexical_features_detect_fluent_spam(spark):
    rng = random.Random(4)
    labels = [(n, int(n % 3 > 0)) for n in range(600)]
    # The synthetic spam has the same structure as the good texts and differs only in some words.
    texts = [
        generate_text(rng, 80).replace("mo", "mo" if label else "zu")
        for _, label in labels
    ]
    train_labels_df = with_conflicting_columns(table(spark, LABEL_TYPES, labels[:400]))
    scored_df = score_quality(
        documents(spark, enumerate(texts)), train_labels_df, lit(""), lit("")
    )
    predictions = collect_sorted_tuples(
        scored_df, "doc_id", (col("score") >= 0.5).cast("int")
    )
    assert len(set(predictions[400:]) & set(labels)) >= 190


def test_text_features_and_site_priors_both_affect_held_out_scores(spark):
    rng, rows, labels = random.Random(13), [], []
    for doc_id in range(900):
        host = ("farm", "press", "blog")[doc_id % 3]
        is_good = rng.random() < {"farm": 0.1, "press": 0.95, "blog": 0.6}[host]
        text = generate_text(rng, rng.randrange(20, 90))
        # Add synthetic noise to half of the bad documents; the rest look like good ones.
        text = text.upper().replace(" ", "$$$ ") if not is_good and doc_id % 2 else text
        rows.append((doc_id, text, f"https://{host}.example/en/{doc_id}"))
        labels.append((doc_id, int(is_good)))
    train_labels_df = table(spark, LABEL_TYPES, labels[:600])
    held_out = labels[600:]
    scored_df = score_quality(
        documents(spark, rows), train_labels_df, *url_levels(col("source"))
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(scored_df)}
    combined_accuracy = np.mean(
        [(rows_by_id[i]["score"] >= 0.5) == label for i, label in held_out]
    )
    text_accuracy = np.mean(
        [(rows_by_id[i]["evidence"] >= 0) == label for i, label in held_out]
    )
    assert combined_accuracy > max(0.85, text_accuracy + 0.03)
    assert all(rows_by_id[i]["score"] < 0.5 for i, _ in held_out if "$" in rows[i][1])


def test_edge_case_rows_without_usable_labels(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)]),
        (3, "one"),
        (None, "a", "s"),
    ]
    labels_df = table(spark, LABEL_TYPES, [(3, None), (None, 1)])
    scores = collect_sorted_tuples(
        score_quality(documents(spark, rows), labels_df, col("source"), lit(None))
    )
    assert [row[1] for row in scores] == pytest.approx(
        [0.0] * 3 + [0.5] * (len(rows) - 3)
    )


def test_empty_input(spark):
    labels_df = table(spark, LABEL_TYPES, [(1, 1), (1, 0)])
    assert (
        score_quality(documents(spark, []), labels_df, col("source"), lit("")).count()
        == 0
    )
