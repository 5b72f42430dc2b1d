"""Approximate queries with known error bounds, computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    inline,
    least,
    lit,
    month,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
    year,
)

from tillhouse.operators.lookups import (
    Lookup,
    dimension_lookup,
    enrich,
    global_aggregate,
)
from tillhouse.operators.pairs import generate_blocked_pairs
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.marts import AMOUNT_PAID, customer_totals
from tillhouse.plans.questions import rollup_level
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

# A theta sketch keeps the 2 ** 14 smallest hashes: 128 KB, with a standard error of 0.8%. Unlike
# a HyperLogLog estimate, its union is independent of row order and partitioning.
_SKETCH_BITS = 14
# The relative rank error of a quantile sketch is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The count error of the frequent-items sketch is at most 3.5 * row count / _MAX_TRACKED_ITEMS.
_MAX_TRACKED_ITEMS = 8192
_CUT_POINTS_PER_BLOCK = 20
_SKETCHES_PER_BLOCK = 128


def _store_country_lookup(star: StarSchema) -> Lookup:
    return dimension_lookup(star.stores, "store_key", "store_country")


def customer_sketches(star: StarSchema) -> DataFrame:
    """Compute the exact order count and a customer theta sketch per store country and month."""
    return (
        dated_sales(star, _store_country_lookup(star))
        .groupBy(
            "store_country",
            year("sale_date").alias("year"),
            month("sale_date").alias("month"),
        )
        .agg(
            count("*").alias("orders_count"),
            theta_sketch_agg(xxhash64("customer_key"), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per country by month, by year and overall from the sketches."""
    grouping_sets = [
        ["store_country", "year", "month"],
        ["store_country", "year"],
        ["store_country"],
    ]
    estimates = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        rollup_level("month", "year", "all"),
        F.sum("orders_count").alias("orders_count"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "customers"
        ),
    )
    return estimates.select("level", *grouping_sets[0], "orders_count", "customers")


def category_overlap(star: StarSchema) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of categories.

    The output needs one row per category pair. To limit the cost, pairs are generated in blocks
    from one sketch per category, never from individual sales or customers.
    """
    categories = star.products.dropna(subset=["product_category"])
    buyers = enrich(
        star.sales.select("product_key", xxhash64("customer_key").alias("buyer")),
        dimension_lookup(categories, "product_key", "product_category"),
    )
    sketches = materialize(
        buyers.groupBy("product_category").agg(
            theta_sketch_agg("buyer", _SKETCH_BITS).alias("sketch")
        )
        # A self-union trims the sketch to its nominal size, making it independent of row order.
        .withColumn("sketch", theta_union("sketch", "sketch", _SKETCH_BITS))
    )
    num_blocks = lit(sketches.count() // _SKETCHES_PER_BLOCK + 1)
    category_sketches = sketches.select(
        struct("product_category", "sketch").alias("category")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.sketch", "b.sketch", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return generate_blocked_pairs(category_sketches, [], "category", num_blocks).select(
        col("a.product_category").alias("category_a"),
        col("b.product_category").alias("category_b"),
        union_size.alias("either_customers"),
        least(intersection_size, union_size).alias("both_customers"),
    )


def estimate_order_value_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the amount paid, per store country and overall."""
    quantiles = percentile_approx(
        AMOUNT_PAID,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    aggregated = (
        enrich(star.sales.select("store_key", AMOUNT_PAID), _store_country_lookup(star))
        .where(col(AMOUNT_PAID).isNotNull())
        .rollup("store_country")
        .agg(
            rollup_level("country", "all"),
            count("*").alias("priced_sales"),
            quantiles.alias("amounts"),
        )
    )
    return aggregated.select(
        "*", posexplode("amounts").alias("place", "amount")
    ).select(
        "level",
        "store_country",
        lit(list(percentiles))[col("place")].alias("percent"),
        "priced_sales",
        "amount",
    )


def estimate_best_sellers(star: StarSchema, min_share: float = 0.004) -> DataFrame:
    """Estimate which products have at least ``min_share`` of each year's sales (within 0.0005)."""
    max_candidates = int(2 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("product_key"), lit(max_candidates), lit(_MAX_TRACKED_ITEMS)
    )
    return (
        dated_sales(star)
        .groupBy(year("sale_date").alias("year"))
        .agg(frequent_items.alias("frequent"), count("*").alias("year_sales"))
        .select(
            "year",
            inline("frequent").alias("product_key", "sales_estimate"),
            "year_sales",
        )
        .where(col("sales_estimate") >= min_share * col("year_sales"))
    )


def estimate_customer_percentiles(star: StarSchema) -> DataFrame:
    """Estimate each customer's percentile rank by spend, within about 0.25 percentage points.

    A single sketch provides 400 cut points. Those below each customer's total are counted first in
    blocks of 20 and then within a block, which avoids both a sort and a join.
    """
    customers = materialize(
        customer_totals(star).select("customer_key", "total_purchases").dropna()
    )
    num_cuts = _CUT_POINTS_PER_BLOCK**2
    probabilities = [i / num_cuts for i in range(1, num_cuts + 1)]
    cuts = global_aggregate(
        customers,
        percentile_approx("total_purchases", probabilities, _QUANTILE_ACCURACY),
    )

    def count_cuts_below(start: Column, stride: int) -> Column:
        offsets = sequence(
            lit(stride - 1), lit(stride * _CUT_POINTS_PER_BLOCK - 1), lit(stride)
        )
        return size(
            F.filter(offsets, lambda i: get("cuts", start + i) < col("total_purchases"))
        )

    block_start = col("passed")
    return (
        customers.withColumn("cuts", cuts)
        .withColumn(
            "passed",
            count_cuts_below(lit(0), _CUT_POINTS_PER_BLOCK) * _CUT_POINTS_PER_BLOCK,
        )
        .withColumn(
            "percentile",
            (block_start + count_cuts_below(block_start, 1)) * 100 / num_cuts,
        )
        .drop("cuts", "passed")
    )


def sample_by_country(
    star: StarSchema, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of sales that covers every store country."""
    keys = ("customer_key", "product_key", "store_key", "date_key")
    output_columns = (
        "store_country",
        "source_sale_id",
        *keys,
        "sale_quantity",
        AMOUNT_PAID,
    )
    sales = enrich(star.sales.select(*output_columns[1:]), _store_country_lookup(star))
    return stratified_sample(
        sales.select(*output_columns), ["store_country"], downsample_factor, seed
    )
