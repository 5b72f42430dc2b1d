"""Product recommendations from association rules, falling back to best sellers.

Intermediate steps identify customers by a numeric ID and products by their best-seller rank
(``place``), so the large candidate set does not carry the original keys. The number of candidates
is estimated up front to choose a partition count that keeps each task small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.learning import EvaluationResult
from tillhouse.operators.lookups import Lookup, enrich, group_totals_lookup
from tillhouse.operators.ranking import number_rows, top_k_per_group
from tillhouse.operators.shaping import add_row_ids, repeat_rows
from tillhouse.plans.baskets import Baskets, find_frequent_pairs
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

# Split each product's rules into chunks of about this size to limit row size.
_RULES_PER_ROW = 256
# Target number of candidates generated or ranked per task, and per join key or customer.
_CANDIDATES_PER_TASK = 500_000
_CANDIDATES_PER_KEY = 100_000


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for an association rule "customers who buy a also buy b".

    The pair must occur in at least ``min_baskets`` baskets and in at least a ``min_confidence``
    fraction of the baskets containing a. ``doubt`` is a smoothing term added to the confidence
    denominator to down-weight rules for rare products. Baskets of all sizes are included.
    """

    min_baskets: int = 2
    min_confidence: float = 0.01
    doubt: float = 5


def _mine_rules(history: DataFrame, settings: RuleSettings) -> DataFrame:
    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = col("baskets") / (col(f"support_{antecedent}") + settings.doubt)
        return struct(
            col(f"product_{antecedent}").alias("given"),
            col(f"product_{consequent}").alias("then"),
            confidence.alias("confidence"),
        )

    pairs = find_frequent_pairs(Baskets.of(history), settings.min_baskets)
    rules = pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
    return materialize(rules.where(col("confidence") >= settings.min_confidence))


def _rank_best_sellers(bought: DataFrame) -> DataFrame:
    buyer_counts = materialize(
        bought.groupBy("product_key").agg(count("*").alias("buyers"))
    )
    popularity = (col("buyers") / col("amount_overall")).alias("popularity")
    ranked = number_rows(buyer_counts, "buyers", "product_key")
    rank = col("position").alias("place")
    return materialize(ranked.select("product_key", rank, "buyers", popularity))


def _index_customers(purchases: DataFrame) -> DataFrame:
    customers = purchases.groupBy("customer_key").agg(
        count_if("known").alias("products"), bool_or(~col("known")).alias("is_tested")
    )
    return add_row_ids(customers.where(col("products") > 0), "customer")


def _generate_candidates(
    purchases: DataFrame, rules: DataFrame, rule_counts: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each rule's score contribution (``evidence``) for each buyer of its antecedent.

    Rules are packed into a few rows per product and replicated across salts to handle the join
    skew caused by best sellers.
    """
    candidates_per_row = col("buyers") * least("rules", lit(_RULES_PER_ROW))
    salt_counts = rule_counts.select(
        "place",
        ceil(col("rules") / _RULES_PER_ROW).alias("shares"),
        ceil(candidates_per_row / _CANDIDATES_PER_KEY).alias("copies"),
    )
    salted_rules = (
        enrich(rules, Lookup(salt_counts, ("place",)))
        .groupBy("place", "copies", pmod(xxhash64("target"), "shares").alias("share"))
        .agg(collect_list(struct("target", "confidence", "popularity")).alias("its"))
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    )
    salted_purchases = (
        enrich(purchases, Lookup(salt_counts, ("place",)))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .withColumn("copy", pmod(xxhash64("customer"), "copies"))
    )
    # Repartition explicitly: Spark would size partitions by the join's input, ignoring its fan-out.
    join_keys = ["place", "share", "copy"]
    return (
        salted_purchases.repartition(num_partitions, *join_keys)
        .join(
            salted_rules.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .select("customer", "products", inline("its"))
        .withColumn("evidence", col("confidence") / col("products"))
        .select(
            "customer",
            "products",
            col("target").alias("place"),
            "evidence",
            "popularity",
        )
    )


def _candidates(
    purchases: DataFrame,
    customers: DataFrame,
    rules: DataFrame,
    best_sellers: DataFrame,
    k: int,
) -> DataFrame:
    """Score every product that could be in a customer's top ``k``, and flag the hits.

    Products with no matching rule are scored by popularity alone. At most h of them are excluded
    for a customer who bought h products, so the top k + h best sellers suffice. Customers who may
    have many candidates are split into ``slices``, and each ``slice`` stays within one partition.
    """
    product_ranks = best_sellers.select("product_key", "place")
    antecedents = best_sellers.selectExpr("product_key AS given", "place", "buyers")
    consequents = best_sellers.selectExpr(
        "product_key AS `then`", "place AS target", "popularity"
    )
    steps = [
        lambda: enrich(
            purchases,
            Lookup(customers, ("customer_key",)),
            Lookup(product_ranks, ("product_key",)),
        ).select("customer", "place", "known", "products"),
        lambda: enrich(
            rules, Lookup(antecedents, ("given",)), Lookup(consequents, ("then",))
        ).drop("given", "then"),
    ]
    indexed_purchases, indexed_rules = run_concurrently(
        purchases.sparkSession, lambda step: materialize(step()), steps
    )
    rule_counts = materialize(
        indexed_rules.groupBy("place", "buyers").agg(count("*").alias("rules"))
    )
    num_rule_candidates, max_rules = rule_counts.agg(
        F.sum(expr("buyers * rules")), F.max("rules")
    ).first()
    estimated_rows = (
        (num_rule_candidates or 0)
        + 2 * indexed_purchases.count()
        + k * customers.count()
    )
    num_partitions = max(
        indexed_purchases.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _CANDIDATES_PER_TASK,
    )

    popularity_lookup = Lookup(
        best_sellers.select("place", "popularity"), ("place",), "left"
    )
    fallback_candidates = repeat_rows(
        customers.select("customer", "products"), col("products") + k, "place"
    )
    num_slices = ceil(col("products") * ((max_rules or 0) + 2) / _CANDIDATES_PER_KEY)
    return (
        _generate_candidates(
            indexed_purchases.where("known"), indexed_rules, rule_counts, num_partitions
        )
        .unionByName(
            enrich(fallback_candidates, popularity_lookup).withColumn(
                "evidence", lit(0.0)
            )
        )
        .unionByName(indexed_purchases, allowMissingColumns=True)
        .withColumns(
            {"slices": num_slices, "slice": pmod(xxhash64("place"), num_slices)}
        )
        .repartition(num_partitions, "customer", "slice")
        .groupBy("customer", "slices", "slice", "place")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.max("popularity").alias("popularity"),
            F.max("known").alias("known"),
        )
        .where(col("popularity").isNotNull() & ~col("known").eqNullSafe(True))
        .withColumn("score", F.round(col("evidence") + col("popularity"), 12))
        .withColumn("is_hit", col("known").isNotNull())
        .drop("evidence", "known")
    )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Materialize each slice's top ``k`` candidates, ranked ``by_score`` and ``by_popularity``."""
    slice_window = Window.partitionBy("customer", "slice")
    rank_columns = {
        f"by_{measure}": row_number().over(slice_window.orderBy(desc(measure), "place"))
        for measure in ("score", "popularity")
    }
    return materialize(
        candidates.withColumns(rank_columns).where(least(*rank_columns) <= k)
    )


def recommend(
    star: StarSchema,
    k: int = 10,
    held_out_days: int = 90,
    settings: RuleSettings = RuleSettings(),
) -> EvaluationResult:
    """Recommend ``k`` unpurchased products per customer, holding out the last ``held_out_days``.

    A product's score is its mean confidence over the customer's products plus its share of all
    purchases. A customer counts as a hit if they first bought a recommended product in the holdout
    period. The baseline recommends the best sellers that the customer had not bought.
    """
    sales = dated_sales(star)
    spark = star.sales.sparkSession
    last_date = sales.agg(F.max("sale_date")).first()[0]
    is_history = col("sale_date") <= date_sub(
        lit(last_date).cast("date"), held_out_days
    )
    purchases = materialize(
        sales.groupBy("customer_key", "product_key").agg(
            bool_or(is_history).alias("known")
        )
    )
    steps = [
        lambda: _mine_rules(sales.where(is_history), settings),
        lambda: _rank_best_sellers(purchases.where("known")),
        lambda: _index_customers(purchases),
    ]
    rules, best_sellers, customers = run_concurrently(spark, lambda step: step(), steps)
    top_candidates = _select_top_candidates(
        _candidates(purchases, customers, rules, best_sellers, k), k
    )

    def select_top_k(measure: str) -> DataFrame:
        top_per_slice = top_candidates.withColumnRenamed(
            f"by_{measure}", "position"
        ).where(f"position <= {k}")
        merged = top_k_per_group(
            top_per_slice.where("slices > 1"), ["customer"], measure, k, key="place"
        )
        top_per_customer = top_per_slice.where("slices = 1").unionByName(merged)
        return top_per_customer.select(
            "customer", "position", "place", "score", "is_hit"
        )

    recommendations = materialize(select_top_k("score"))
    metric_inputs = [
        customers.where("is_tested"),
        recommendations.where("is_hit"),
        select_top_k("popularity").where("is_hit"),
    ]
    num_test_customers, hits, baseline_hits = run_concurrently(
        spark, lambda df: df.select("customer").distinct().count(), metric_inputs
    )
    metrics = {
        "test_customers": num_test_customers,
        "hit_rate": hits / num_test_customers if num_test_customers else None,
        "baseline_hit_rate": (
            baseline_hits / num_test_customers if num_test_customers else None
        ),
    }
    with_keys = enrich(
        recommendations,
        Lookup(customers.select("customer", "customer_key"), ("customer",)),
        Lookup(best_sellers.select("place", "product_key"), ("place",)),
    )
    return EvaluationResult(
        with_keys.select("customer_key", "position", "product_key", "score"), metrics
    )
