"""Predict product categories from names and descriptions with a naive Bayes classifier.

The model is a table of word counts per category, and products are scored by joining against it, so
neither the vocabulary nor the number of categories is capped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    log1p,
    nullif,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.functions.text import trim_and_lower, words
from tillhouse.learning import EvaluationResult
from tillhouse.operators.lookups import (
    Lookup,
    enrich,
    group_totals_lookup,
    global_aggregate,
)
from tillhouse.sources.scratch import materialize

# Keys are hashes, so their first character selects a deterministic, pseudorandom 3/16 of products.
HOLDOUT_KEY_PREFIXES = ("0", "1", "2")
# Sentinel token added to every product, so the model includes categories with no other words.
_COMMON_WORD = "name:"
# Each word's labels are sharded into rows of about this many, to limit row size.
_LABELS_PER_ROW = 256
# Log likelihoods are summed as integer multiples of this, so sums are independent of row order.
_QUANTIZATION_STEP = 1e-9


def predict_categories(products: DataFrame) -> EvaluationResult:
    """Predict categories for unlabeled products and for a holdout set of labeled ones.

    Categories are trimmed and lowercased before comparison. Each word counts once per product, and
    name and description words are separate features, since a word in the name is far more
    informative. Ties go to the category that sorts first.
    """
    name_words = transform(
        words("product_name"), lambda word: concat(lit("name:"), word)
    )
    name_words = array_append(name_words, _COMMON_WORD)
    all_words = array_union(name_words, words("product_description"))
    examples = materialize(
        products.select(
            "product_key",
            nullif(trim_and_lower("product_category"), lit("")).alias("label"),
            all_words.alias("words"),
        )
    )
    needs_prediction = col("label").isNull() | substring("product_key", 1, 1).isin(
        *HOLDOUT_KEY_PREFIXES
    )
    training_set = examples.where(~needs_prediction)
    scoring_set = examples.where(needs_prediction)
    word_counts = materialize(
        training_set.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    predictions = _predict_naive_bayes(scoring_set, word_counts)
    results = materialize(
        scoring_set.select("product_key", "label").join(
            predictions, "product_key", "left"
        )
    )
    label_counts = word_counts.where(col("word") == _COMMON_WORD)
    majority_label = global_aggregate(
        label_counts, F.min(struct(-col("count"), "label"))["label"]
    )
    metrics = results.withColumn("commonest", majority_label).agg(
        avg((col("label") == col("predicted_category")).cast("int")).alias("accuracy"),
        avg((col("label") == col("commonest")).cast("int")).alias("baseline_accuracy"),
    )
    return EvaluationResult(results, metrics.first().asDict())


def _predict_naive_bayes(products: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each ``product_key``, using Laplace (add-one) smoothing.

    A category's log likelihood is the sum of log(1 + count) over the words it shares with the
    product, minus log(category word total + vocabulary size) for each in-vocabulary word of the
    product. So among the categories that share no word with a product, only the top-scoring one for
    that document length needs to be considered.
    """
    vocab_size = word_counts.agg(count_distinct("word")).first()[0]
    is_not_sentinel = col("word") != _COMMON_WORD
    quantized_log_count = F.round(log1p("count") / _QUANTIZATION_STEP).cast("bigint")
    label_stats = materialize(
        word_counts.groupBy("label").agg(
            log(F.max("count")).alias("prior"),
            F.max(quantized_log_count).alias("common_gain"),
            log(F.sum("count") + vocab_size).alias("per_word"),
        )
    )
    shard_count_lookup = group_totals_lookup(
        word_counts.where(is_not_sentinel),
        ["word"],
        shares=count("*") / _LABELS_PER_ROW,
    )
    model = (
        enrich(word_counts, shard_count_lookup, Lookup(label_stats, ("label",)))
        .groupBy("word", pmod(xxhash64("label"), ceil("shares")).alias("share"))
        .agg(
            collect_list(
                struct(*label_stats.columns, quantized_log_count.alias("gain"))
            ).alias("gains")
        )
    )
    product_words = products.select("product_key", explode("words").alias("word"))
    words_with_shard_counts = materialize(
        enrich(product_words, replace(shard_count_lookup, how="left"))
    )
    doc_lengths = materialize(
        words_with_shard_counts.groupBy("product_key").agg(
            (count("shares") + 1).alias("length")
        )
    )

    def select_best_label(word_score: Column) -> Column:
        score = col("prior") + (word_score + col("common_gain")) * _QUANTIZATION_STEP
        return F.min(
            struct((col("length") * col("per_word") - score).alias("loss"), "label")
        )

    shard_id = explode(sequence(lit(0), ceil("shares") - 1))
    replicated_words = (
        words_with_shard_counts.dropna()
        .join(doc_lengths, "product_key")
        .withColumn("share", shard_id)
    )
    best_by_words = (
        enrich(replicated_words, Lookup(model, ("word", "share")))
        .select("product_key", "length", inline("gains"))
        .groupBy("product_key", "length", *label_stats.columns)
        .agg(F.sum("gain").alias("gain"))
        .groupBy("product_key")
        .agg(select_best_label(col("gain")).alias("best"))
    )
    # Lengths have low cardinality: n distinct lengths require at least n * n / 2 words in total.
    best_by_length = (
        label_stats.withColumn(
            "lengths", global_aggregate(doc_lengths, collect_set("length"))
        )
        .withColumn("length", explode("lengths"))
        .groupBy("length")
        .agg(select_best_label(lit(0)).alias("best"))
    )
    return (
        best_by_words.union(
            enrich(doc_lengths, Lookup(best_by_length, ("length",))).drop("length")
        )
        .groupBy("product_key")
        .agg(F.min("best")["label"].alias("predicted_category"))
    )
