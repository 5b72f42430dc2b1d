"""Convert the star schema to a denormalized table, a snowflake, JSON documents or a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    struct,
    when,
)

from tillhouse.functions.keys import fingerprint
from tillhouse.functions.money import total
from tillhouse.model import CUSTOMER, PRODUCT, STORE, SUPPLIER, Entity
from tillhouse.operators.codes import enrich_by_surrogate_keys
from tillhouse.operators.lookups import HotKeys, dimension_lookup, enrich
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans.marts import MARTS, AMOUNT_PAID
from tillhouse.sources.dataset import StarSchema

# Source entity of each graph relation; the target is always a product.
RELATIONS = {"bought": CUSTOMER, "sold": STORE, "supplied": SUPPLIER}
NODE_KINDS = (CUSTOMER, PRODUCT, STORE, SUPPLIER)


def denormalize_sales(star: StarSchema) -> DataFrame:
    """Left-join the most used columns of all six dimensions, keeping one row per sale."""
    lookup_specs = [
        (star.dates, "date_key", "full_date"),
        (
            star.customers,
            "customer_key",
            "customer_email",
            "customer_country",
            "customer_pet_type",
        ),
        (star.sellers, "seller_key", "seller_email"),
        (
            star.products,
            "product_key",
            "product_name",
            "product_category",
            "product_price",
        ),
        (star.stores, "store_key", "store_name", "store_city", "store_country"),
        (star.suppliers, "supplier_key", "supplier_name", "supplier_country"),
    ]
    date, customer, seller, product, store, supplier = (
        dimension_lookup(*spec, how="left") for spec in lookup_specs
    )
    enriched = enrich_by_surrogate_keys(
        star.sales, [customer], [product, supplier], [seller, store]
    )
    denormalized = enrich(enriched, date, hot_keys=HotKeys(star.sales))
    dimension_columns = [name for _, _, *names in lookup_specs for name in names]
    return denormalized.select(
        "source_sale_id", *dimension_columns, "sale_quantity", AMOUNT_PAID
    )


def _location_columns(entity: Entity) -> tuple[str, str]:
    return f"{entity.name}_country", f"{entity.name}_city"


def with_location_key(dimension: DataFrame, entity: Entity) -> DataFrame:
    """Replace country and city with a ``location_key`` in the store or supplier dimension."""
    keyed = dimension.withColumn(
        "location_key", fingerprint(dimension, _location_columns(entity))
    )
    return keyed.drop(*_location_columns(entity))


def build_location_dimension(star: StarSchema) -> DataFrame:
    """Build one row per country and city, with store and supplier counts."""
    locations = union_with_labels(
        {
            entity.name: star.table(entity.table)
            .select(*_location_columns(entity))
            .toDF("country", "city")
            for entity in (STORE, SUPPLIER)
        },
        "kind",
    )
    return locations.groupBy("country", "city").agg(
        fingerprint(locations, ("country", "city")).alias("location_key"),
        count_if(col("kind") == STORE.name).alias("stores"),
        count_if(col("kind") == SUPPLIER.name).alias("suppliers"),
    )


def _document_id(mart_name: str) -> Column:
    if MARTS[mart_name].key != ("year", "month"):
        return col(*MARTS[mart_name].key)
    year, month = (
        when(col(name).isNull(), "null").otherwise(format_string(fmt, name))
        for name, fmt in (("year", "%04d"), ("month", "%02d"))
    )
    return concat_ws("-", year, month)


def documents(mart: DataFrame, mart_name: str) -> DataFrame:
    """Convert each mart row to a ``document_id`` and a ``document`` struct of all its columns."""
    return mart.select(
        _document_id(mart_name).alias("document_id"), struct("*").alias("document")
    )


def edges(star: StarSchema, source: Entity) -> DataFrame:
    """Aggregate sales into one edge per entity-product pair, dropping pairs with orphaned keys."""
    pairs = star.sales.groupBy(source.key, PRODUCT.key).agg(
        count("*").alias("sales_count"),
        F.sum("sale_quantity").alias("total_quantity"),
        total(AMOUNT_PAID).alias("total_revenue"),
    )
    lookups = [
        dimension_lookup(star.table(entity.table), entity.key, how="semi")
        for entity in (source, PRODUCT)
    ]
    matched = enrich(pairs, *lookups, hot_keys=HotKeys(star.sales))
    return matched.withColumnsRenamed({source.key: "from_key", PRODUCT.key: "to_key"})
