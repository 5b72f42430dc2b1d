"""Market basket analysis.

A basket is the set of products that one customer bought in one store on one day. Walk-in sales
share one customer record, so a basket can be as large as the whole product catalog. This module
therefore avoids generating all pairs of a large basket just to count them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.lookups import (
    Lookup,
    enrich,
    fits_broadcast,
    group_totals_lookup,
    global_aggregate,
)
from tillhouse.operators.pairs import generate_blocked_pairs
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.shaping import add_row_ids, union_tables
from tillhouse.sources.scratch import RollingCheckpoint, materialize

# Up to this basket size, generating all pairs has a bounded cost per product.
ORDINARY_BASKET = 64
# Row IDs stay below this bit as long as a table has fewer than eight million partitions.
_TIER_SHIFT = 56


@dataclass(frozen=True)
class Baskets:
    """Baskets and products encoded as integer IDs, which are far cheaper to shuffle than keys."""

    # basket, basket_size, product, support; only for baskets of two or more products
    items: DataFrame
    # product, product_key, support (the number of baskets of any size containing the product)
    products: DataFrame
    # basket, basket_size; one row for every basket
    sizes: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> Baskets:
        visit_key = concat_ws(
            ":", "date_key", length("store_key"), "store_key", "customer_key"
        )
        line_items = materialize(
            sales.where(col("date_key").isNotNull())
            .select(unhex(sha2(visit_key, 256)).alias("visit"), "product_key")
            .distinct()
        )

        def count_and_assign_ids(column_names: tuple[str, str, str]) -> DataFrame:
            key, count_col, id_col = column_names
            return add_row_ids(
                line_items.groupBy(key).agg(count("*").alias(count_col)), id_col
            )

        sizes, products = run_concurrently(
            sales.sparkSession,
            count_and_assign_ids,
            [("visit", "basket_size", "basket"), ("product_key", "support", "product")],
        )
        # Give popular products the highest IDs. Itemsets are only extended with higher IDs, so a
        # best seller is rarely in a prefix and its many co-occurring products are not paired up.
        support_tier = shiftleft(floor(log2("support")), _TIER_SHIFT)
        products = products.withColumn("product", support_tier + col("product"))
        items = enrich(
            line_items,
            Lookup(sizes.where(col("basket_size") > 1), ("visit",)),
            Lookup(products, ("product_key",)),
        )
        return cls(materialize(items.drop("visit", "product_key")), products, sizes)

    def details(self, id_col: str, key_col: str, support_col: str) -> Lookup:
        """Build a lookup from product ID to product key and support, using these column names."""
        return Lookup(
            self.products.select("product", "product_key", "support").toDF(
                id_col, key_col, support_col
            ),
            (id_col,),
        )


def generate_basket_pairs(items: DataFrame) -> DataFrame:
    """Return ``basket`` and each product pair ``a`` < ``b`` among that basket's given items.

    Large baskets are split into blocks of about ``ORDINARY_BASKET`` products. Each pair of blocks
    is joined separately, which distributes the work across the cluster.
    """
    num_blocks = ceil(col("basket_size") / ORDINARY_BASKET)
    return generate_blocked_pairs(items, ["basket"], "product", num_blocks)


class _PrefixFilter:
    """Finds pairs in at least ``min_baskets`` baskets without self-joining every large basket.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A frequent pair shares at least one
    basket that is not among the ``min_baskets - 1`` largest of either product. Each product's
    largest oversized baskets are therefore excluded from pair generation and only probed for
    candidate pairs found in other baskets.
    """

    def __init__(self, items: DataFrame, min_baskets: int):
        items = items.where(col("support") >= min_baskets)
        is_oversized = col("basket_size") > ORDINARY_BASKET
        self._oversized = items.where(is_oversized)
        self._set_aside = None
        if not self._oversized.isEmpty():
            largest_baskets = top_k_per_group(
                self._oversized,
                ["product"],
                "basket_size",
                min_baskets - 1,
                key="basket",
            )
            self._set_aside = materialize(largest_baskets.select("basket", "product"))
            remaining_items = self._oversized.join(
                self._set_aside, ["basket", "product"], "anti"
            )
            items = items.where(~is_oversized).unionByName(remaining_items)
        self._paired = generate_basket_pairs(items)

    def counts(self) -> DataFrame:
        """Count ``baskets`` per pair (``a``, ``b``) without materializing each occurrence."""
        counts = self._paired.groupBy("a", "b").agg(count("*").alias("baskets"))
        if self._set_aside is None:
            return counts
        counts = materialize(counts)
        probe_counts = self._probe(counts).select("a", "b", lit(1).alias("baskets"))
        return (
            counts.union(probe_counts)
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return ``basket``, ``a`` and ``b`` for every occurrence of the given frequent pairs."""
        matches = enrich(
            self._paired, Lookup(pairs.select("a", "b"), ("a", "b"), "semi")
        )
        return (
            matches
            if self._set_aside is None
            else matches.unionByName(self._probe(pairs))
        )

    def _probe(self, pairs: DataFrame) -> DataFrame:
        # One row per product, with fewer than min_baskets baskets, so that hot keys can be salted.
        excluded_baskets = self._set_aside.groupBy("product").agg(
            collect_list("basket").alias("aside")
        )
        lookups = [
            Lookup(excluded_baskets.toDF(side, f"aside_{side}"), (side,), "left")
            for side in "ab"
        ]
        basket_ids = array_union(*[coalesce(f"aside_{side}", array()) for side in "ab"])
        candidates = enrich(pairs.select("a", "b"), *lookups).select(
            explode(basket_ids).alias("basket"), "a", "b"
        )
        items = self._oversized.select("basket", "product")
        return enrich(
            candidates,
            *[Lookup(items.toDF("basket", side), ("basket", side)) for side in "ab"],
        )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Find pairs that co-occur in at least ``min_baskets`` baskets, with each product's support.

    The columns are ``product_a`` < ``product_b``, ``baskets``, ``support_a`` and ``support_b``.
    """
    counts = _PrefixFilter(baskets.items, min_baskets).counts()
    counts = materialize(counts.where(col("baskets") >= min_baskets))
    pairs = enrich(
        counts, *[baskets.details(side, f"key_{side}", f"n_{side}") for side in "ab"]
    )
    products = [
        struct(col(f"key_{side}").alias("key"), col(f"n_{side}").alias("n"))
        for side in "ab"
    ]
    product_a = least(*products)
    product_b = greatest(*products)
    return pairs.select(
        product_a["key"].alias("product_a"),
        product_b["key"].alias("product_b"),
        "baskets",
        product_a["n"].alias("support_a"),
        product_b["n"].alias("support_b"),
    )


def compute_association_metrics(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute the lift of each frequent pair and its confidence in both directions."""
    baskets = Baskets.of(sales)
    confidence_ab = col("baskets") / col("support_a")
    return find_frequent_pairs(baskets, min_baskets).select(
        "product_a",
        "product_b",
        "baskets",
        confidence_ab.alias("confidence_ab"),
        (col("baskets") / col("support_b")).alias("confidence_ba"),
        (
            confidence_ab
            * global_aggregate(baskets.sizes, count("*"))
            / col("support_b")
        ).alias("lift"),
    )


def find_frequent_itemsets(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find all frequent itemsets of two or more products and flag the maximal ones.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets. Itemsets grow by one
    product per pass: two frequent itemsets in the same basket that differ only in their last
    product form a candidate in that basket. Large baskets use a blocked self-join, and candidates
    are counted before anything is materialized. No basket is ever collected into a single row,
    nor the frequent products into a single process.
    """
    baskets = Baskets.of(sales)
    is_frequent = col("baskets") >= min_baskets
    prefix_filter = _PrefixFilter(baskets.items, min_baskets)
    members = array("a", "b").alias("members")
    frequent_pairs = materialize(prefix_filter.counts().where(is_frequent))
    levels = [frequent_pairs.select(members, "baskets")]
    checkpoint = RollingCheckpoint()
    occurrences = prefix_filter.occurrences(frequent_pairs).select("basket", members)
    while not levels[-1].isEmpty():
        prefixes = checkpoint.keep(occurrences).select(
            "basket",
            F.slice("members", 1, size("members") - 1).alias("stem"),
            element_at("members", -1).alias("last"),
        )
        sized_prefixes = enrich(
            prefixes, group_totals_lookup(prefixes, ["basket", "stem"], size=count("*"))
        )
        num_blocks = ceil(col("size") / ORDINARY_BASKET)
        candidates = generate_blocked_pairs(
            sized_prefixes.where("size > 1"), ["basket", "stem"], "last", num_blocks
        )
        if fits_broadcast(frequent_pairs):
            # The last two products must be a frequent pair. Pruning only pays without a shuffle.
            candidates = candidates.join(frequent_pairs, ["a", "b"], "semi")
        candidates = candidates.select(
            "basket", concat("stem", array("a", "b")).alias("members")
        )
        counts = candidates.groupBy("members").agg(count("*").alias("baskets"))
        levels.append(materialize(counts.where(is_frequent)))
        occurrences = enrich(candidates, Lookup(levels[-1], ("members",), "semi"))

    itemsets = union_tables(levels)
    # Every subset of a frequent itemset is frequent, so the maximality check only needs supersets
    # that are one product larger.
    subsets = transform("members", lambda product: array_remove("members", product))
    non_maximal_df = itemsets.select(
        explode(subsets).alias("members"), lit(True).alias("contained")
    )
    memberships = itemsets.select("*", explode("members").alias("product"))
    return (
        enrich(memberships, Lookup(baskets.products, ("product",)))
        .groupBy("members", "baskets")
        .agg(sort_array(collect_list("product_key")).alias("products"))
        .join(non_maximal_df.distinct(), "members", "left")
        .select(
            "products",
            size("products").alias("set_size"),
            "baskets",
            col("contained").isNull().alias("maximal"),
        )
    )
