"""Changes introduced by a batch of staged sales: keys, attributes, prices and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.functions.keys import canonical_key
from tillhouse.model import ENTITIES, PRODUCT, Entity
from tillhouse.operators.lookups import enrich
from tillhouse.operators.ranking import rank_lookup
from tillhouse.operators.shaping import union_with_labels
from tillhouse.operators.survivors import get_latest_per_key
from tillhouse.plans.audits import count_sales_by_natural_key
from tillhouse.plans.star import extract_dimension_rows, entity_key
from tillhouse.sources.scratch import materialize


def get_latest_attributes(staging: DataFrame, entity: Entity) -> DataFrame:
    """Return each entity's attributes and ``last_sale_date`` from its most recent sale.

    Sales are ordered by ``sale_date`` and then ``loaded_at``, so a late-arriving sale cannot
    overwrite newer attributes. If the ``loaded_at`` column is missing, all sales are treated as
    loaded at the same time. Also supports streaming DataFrames.
    """
    if "loaded_at" not in staging.columns:
        staging = staging.withColumn("loaded_at", lit(None).cast("timestamp"))
    rows = extract_dimension_rows(staging, entity, extra=["sale_date", "loaded_at"])
    latest = get_latest_per_key(rows, entity.key, "sale_date", "loaded_at")
    return latest.drop("loaded_at").withColumnRenamed("sale_date", "last_sale_date")


def upserted(
    dimension: DataFrame, staging: DataFrame, entity: Entity, extra: Sequence[str] = ()
) -> DataFrame:
    """Upsert the latest staged attributes into a dimension and label each row's ``change`` type.

    The ``extra`` columns are preserved for existing rows and are null for inserted rows.
    """
    attributes = [name for name in entity.column_types if name != entity.key]
    existing = dimension.select(entity.key, struct(*attributes).alias("old"), *extra)
    updates = get_latest_attributes(staging, entity).select(
        entity.key, struct(*attributes).alias("new")
    )
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, entity.key, "full")
        .select(
            entity.key,
            coalesce("new", "old").alias("row"),
            change_type.alias("change"),
            *extra,
        )
        .select(entity.key, "row.*", *extra, "change")
    )


def build_price_history(staging: DataFrame) -> DataFrame:
    """Build the validity intervals of each product's list price; ``valid_to`` is exclusive.

    Each day's price comes from its last loaded sale. Sales are pre-aggregated by product and day,
    so window partition size is bounded by the number of days, regardless of sales volume.
    """
    daily_prices = (
        staging.dropna(subset=["sale_date", "product_price"])
        .groupBy(entity_key(PRODUCT), "sale_date")
        .agg(
            F.max(struct("loaded_at", "product_price"))["product_price"].alias(
                "product_price"
            ),
            count("*").alias("sales"),
        )
    )
    date_window = Window.partitionBy("product_key").orderBy("sale_date")
    reverse_date_window = Window.partitionBy("product_key").orderBy(desc("sale_date"))
    price_changes = daily_prices.withColumns(
        {
            "same_price": col("product_price").eqNullSafe(
                lag("product_price").over(date_window)
            ),
            "remaining": F.sum("sales").over(reverse_date_window),
        }
    ).where(~col("same_price"))
    return price_changes.select(
        "product_key",
        col("sale_date").alias("valid_from"),
        lead("sale_date").over(date_window).alias("valid_to"),
        "product_price",
        (col("remaining") - lead("remaining", default=0).over(date_window)).alias(
            "sales"
        ),
    )


def compute_rank_changes(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Rank products by units sold before and after a batch; new products have no prior rank."""
    sales = union_with_labels(
        {
            "stored": fact.select("product_key", "sale_quantity"),
            "staged": staging.select(entity_key(PRODUCT), "sale_quantity"),
        },
        "origin",
    )
    is_stored = col("origin") == "stored"
    products = materialize(
        sales.groupBy("product_key").agg(
            F.sum(when(is_stored, col("sale_quantity"))).alias("quantity_before"),
            F.sum("sale_quantity").alias("quantity_after"),
            bool_or(is_stored).alias("known"),
        )
    )
    # New products have a null quantity_before, which sorts last and does not affect other ranks.
    ranked = enrich(
        products,
        rank_lookup(products, "quantity_before", from_top="rank_before"),
        rank_lookup(products, "quantity_after", from_top="rank_after"),
    )
    return (
        ranked.withColumn("rank_before", when(col("known"), col("rank_before")))
        .withColumn("places_gained", col("rank_before") - col("rank_after"))
        .drop("known")
    )


def key_map(staging: DataFrame) -> DataFrame:
    """Map current keys to canonical keys, merging spelling variants and splitting collisions."""
    mappings = {
        entity.name: count_sales_by_natural_key(staging, entity).select(
            entity_key(entity).alias("old_key"),
            canonical_key(*entity.natural_key).alias("new_key"),
            "sales",
        )
        for entity in ENTITIES
    }
    return (
        union_with_labels(mappings, "entity")
        .groupBy("entity", "old_key", "new_key")
        .agg(F.sum("sales").alias("sales"))
    )
