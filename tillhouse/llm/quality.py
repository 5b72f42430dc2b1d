"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps a text's shape and n-gram features to evidence: the log likelihood ratio of good
to bad documents. The evidence updates a prior based on the document's host and path. A host's
proportion of good documents is shrunk toward the corpus mean, and a path's toward that of its host.
The shrinkage at each level is estimated from the corpus by the method of moments: the higher the
between-site variance, the more weight a site's own documents get (Bühlmann, 1967).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from tillhouse.llm.recurrent import sigmoid
from tillhouse.llm.steps import only, settle
from tillhouse.llm.tasks import (
    Batches,
    split_batches,
    cast_to_long,
    map_batches,
    sanitize_text,
)
from tillhouse.llm.url_filter import extract_host, extract_path
from tillhouse.llm.wording import (
    NGRAM_FEATURES,
    fit_ngram_log_odds,
    compute_ngram_features,
)
from tillhouse.operators.lookups import Lookup, enrich

SHAPE_FEATURES = (
    "words",
    "word_length",
    "line_words",
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
    "distinct_words",
    "repeated_lines",
)
FEATURES = (*SHAPE_FEATURES, *NGRAM_FEATURES)

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#$%&*+<=>@[\\]^_`{|}~!",
    ".?",
)
_THRESHOLDS_PER_FEATURE = 24
_RIDGE_PENALTY = 1.0
# With no between-site variance, a site's own documents get negligible weight.
_MAX_SHRINKAGE = 1e9
_EPSILON = 1e-4


def url_levels(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, the two levels of the site hierarchy."""
    return extract_host(url), regexp_extract(extract_path(url), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class StepClassifier:
    """Logistic regression on step functions, with one weight per feature threshold.

    Each feature's regularization strength is estimated from the sample (MacKay, 1992), so
    uninformative features add no noise.
    """

    base_rate: float
    intercept: float
    steps: tuple[tuple[str, float, float], ...] = ()

    @classmethod
    def fit(cls, sample: pa.Table) -> StepClassifier:
        labels = sample["label"].to_numpy().astype(float)
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        prior_log_odds = math.log(base_rate / (1 - base_rate))
        if len(set(labels)) < 2:
            return cls(base_rate, 0.0)
        quantiles = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE + 1)[1:-1]
        splits = [
            (name, float(threshold))
            for name in FEATURES
            for threshold in np.unique(np.quantile(sample[name].to_numpy(), quantiles))
        ]
        indicators = [sample[name].to_numpy() > threshold for name, threshold in splits]
        design = np.column_stack([np.ones(len(labels)), *indicators]).astype(np.float32)
        feature_ids = np.array(
            [len(FEATURES), *(FEATURES.index(name) for name, _ in splits)]
        )
        weights, ridge = np.zeros(len(feature_ids)), np.full(
            len(feature_ids), _RIDGE_PENALTY
        )
        for _ in range(20):
            probs = sigmoid(prior_log_odds + design @ weights.astype(np.float32))
            gradient = design.T @ (probs - labels).astype(np.float32) + ridge * weights
            hessian = (design.T * (probs * (1 - probs)).astype(np.float32)) @ design
            covariance = np.linalg.inv(hessian + np.diag(ridge))
            weights -= covariance @ gradient
            effective_dof = np.bincount(feature_ids, 1 - ridge * covariance.diagonal())
            squared_norms = np.bincount(feature_ids, weights**2) + 1e-9
            ridge = np.maximum(effective_dof / squared_norms, _RIDGE_PENALTY)[
                feature_ids
            ]
        steps = tuple(
            (*split, weight) for split, weight in zip(splits, weights[1:].tolist())
        )
        return cls(base_rate, float(weights[0]), steps)

    def evidence(self) -> Column:
        """Return the log likelihood ratio of good to bad, based on the ``FEATURES`` columns."""
        terms = [f"{self.intercept!r}D"]
        for feature in FEATURES:
            total, cases = 0.0, []
            for name, threshold, weight in self.steps:
                if name == feature:
                    total += weight
                    cases.insert(0, f"WHEN {name} > {threshold!r}D THEN {total!r}D")
            terms += [f"CASE {' '.join(cases)} ELSE 0D END"] * bool(cases)
        return expr(" + ".join(terms))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    sample_docs: int = 30_000,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``evidence``, ``host_prior`` and ``path_prior`` for each row.

    ``score`` is the probability that ``text`` is good, meaning ``quality`` 1 in ``labels``. The
    classifier is fitted on at most ``sample_docs`` labelled documents. Site statistics cover all
    documents, using the label where available and the predicted probability otherwise. Priors are
    leave-one-out estimates.

    A null host or path is treated as its own site. Null and blank texts score 0. Null labels are
    ignored and conflicting labels resolve to 0. With no labels, all non-blank texts score 0.5.
    Duplicate rows and rows with null IDs are all scored, and texts are not truncated. Other columns
    in either table are ignored, regardless of name. Empty input produces an empty result.
    """
    valid_labels = settle(
        labels.where(col("quality").cast("int").isin(0, 1))
        .groupBy(cast_to_long())
        .agg(F.min(col("quality").cast("int")).alias("label"))
        .join(docs.select(cast_to_long()), "doc_id", "semi")
    )
    train_labels = settle(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    train_docs = only(docs.select(cast_to_long(), sanitize_text()), train_labels).join(
        train_labels, "doc_id"
    )
    log_odds = docs.sparkSession.sparkContext.broadcast(fit_ngram_log_odds(train_docs))
    site_keys = xxhash64(host).alias("host"), xxhash64(path).alias("path")
    features = map_batches(
        docs.select(cast_to_long(), *site_keys, sanitize_text()),
        partial(_extract_features, log_odds=log_odds),
        "doc_id long, host long, path long, "
        + ", ".join(f"{name} double" for name in FEATURES),
    )
    features = settle(features.join(valid_labels, "doc_id", "left"))
    sample = features.where("label IS NOT NULL").orderBy(xxhash64("doc_id"), *FEATURES)
    classifier = StepClassifier.fit(sample.limit(sample_docs).toArrow())
    probability = _posterior(lit(classifier.base_rate), col("evidence"))
    predictions = settle(
        features.withColumn("evidence", classifier.evidence()).select(
            "doc_id",
            "host",
            "path",
            "words",
            "evidence",
            coalesce("label", probability).alias("good"),
        )
    )
    score = when(col("words") > 0, _posterior(col("path_prior"), col("evidence")))
    return with_site_priors(predictions).select(
        "doc_id",
        score.otherwise(0.0).alias("score"),
        "evidence",
        "host_prior",
        "path_prior",
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, leave-one-out estimates of each row's ``good``.

    To avoid double counting, the host prior uses the host's other paths, and the path prior
    combines the host prior with the path's other rows.
    """
    good = col("good")
    path_stats = settle(
        df.groupBy("host", "path").agg(
            count("*").alias("n"),
            F.sum(good).alias("total"),
            F.sum(good * good).alias("squares"),
        )
    )
    mean, residual_var, host_var, path_var = _variances(path_stats)
    # Precisions of a path mean and of the corpus mean as estimates of the host mean.
    path_precision = 1 / (path_var + residual_var / col("n"))
    corpus_precision = 1 / max(host_var, residual_var / _MAX_SHRINKAGE)
    path_stats = path_stats.withColumns(
        {"precision": path_precision, "vote": path_precision * col("total") / col("n")}
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("precision").alias("all_precision"), F.sum("vote").alias("all_votes")
    )
    host_precision = col("all_precision") - col("precision") + corpus_precision
    priors = enrich(path_stats, Lookup(host_stats, ("host",), match_nulls=True)).select(
        *("host", "path", "n", "total"),
        (
            (col("all_votes") - col("vote") + corpus_precision * mean) / host_precision
        ).alias("host_prior"),
        # The host prior's effective sample size: lower if paths vary or the host mean is uncertain.
        (residual_var / (path_var + 1 / host_precision)).alias("strength"),
    )
    path_prior = (col("total") - good + col("strength") * col("host_prior")) / (
        col("n") - 1 + col("strength")
    )
    enriched = enrich(df, Lookup(priors, ("host", "path"), match_nulls=True))
    return enriched.withColumn("path_prior", path_prior).drop("n", "total", "strength")


def _variances(path_stats: DataFrame) -> tuple[float, float, float, float]:
    """Return the mean and the residual, between-host and between-path (within-host) variances.

    These are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    n = col("n").cast("double")
    total = col("total")
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_sizes"),
    )
    stats = host_stats.agg(
        count("*"),
        *map(F.sum, ("paths", "n", "total", "squares", "by_path", "path_sizes")),
        F.sum(total * total / n),
        F.sum(col("path_sizes") / n),
        F.sum(n * n),
    ).first()
    if not stats[0]:
        return 0.5, 0.25, 0.0, 0.0
    (
        n_hosts,
        n_paths,
        n_rows,
        grand_total,
        ss_rows,
        ss_paths,
        path_sizes_sq,
        ss_hosts,
        nested_sizes,
        host_sizes_sq,
    ) = stats
    mean = grand_total / n_rows
    residual_var = (
        (ss_rows - ss_paths) / (n_rows - n_paths)
        if n_rows > n_paths
        else mean * (1 - mean)
    )
    residual_var = max(residual_var, _EPSILON)
    path_var = host_var = 0.0
    if n_paths > n_hosts:
        excess = ss_paths - ss_hosts - (n_paths - n_hosts) * residual_var
        path_var = max(0.0, excess / (n_rows - nested_sizes))
    if n_hosts > 1:
        excess = ss_hosts - grand_total * mean - (n_hosts - 1) * residual_var
        excess -= (nested_sizes - path_sizes_sq / n_rows) * path_var
        host_var = max(0.0, excess / (n_rows - host_sizes_sq / n_rows))
    return mean, residual_var, host_var, path_var


def _posterior(prior: Column, evidence: Column) -> Column:
    prior = least(greatest(prior, lit(_EPSILON)), lit(1 - _EPSILON))
    return prior / (prior + (1 - prior) * exp(-evidence))


def _extract_features(batches: Batches, log_odds: Broadcast) -> Batches:
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        shape_features = np.array(
            [_extract_shape_features(text) for text in texts], float
        ).T
        features = *shape_features, *compute_ngram_features(
            batch["text"], log_odds.value
        )
        keys = batch.select(["doc_id", "host", "path"])
        yield pa.record_batch(
            [*keys.columns, *features], [*keys.schema.names, *FEATURES]
        )


def _extract_shape_features(text: bytes) -> tuple[float, ...]:
    """Compute ``SHAPE_FEATURES`` over the full text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    if not words:
        return (0.0,) * len(SHAPE_FEATURES)
    n_bytes = len(text)
    return (
        len(words),
        n_bytes / len(words),
        len(words) / len(lines),
        *(
            1 - len(text.translate(None, chars.encode())) / n_bytes
            for chars in _CHARACTER_CLASSES
        ),
        math.log(len(set(words)) + 1) / math.log(len(words) + 1),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    )
