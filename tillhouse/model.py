"""The retail data model: the sales feed schema and the entities it describes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The columns of a point-of-sale (POS) export, in file order, with their Spark types after loading.
FEED_TYPES: Mapping[str, str] = {
    "id": "string",
    "sale_date": "date",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "double",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_age": "int",
    "customer_email": "string",
    "customer_country": "string",
    "customer_postal_code": "string",
    "customer_pet_type": "string",
    "customer_pet_name": "string",
    "customer_pet_breed": "string",
    "seller_first_name": "string",
    "seller_last_name": "string",
    "seller_email": "string",
    "seller_country": "string",
    "seller_postal_code": "string",
    "product_name": "string",
    "product_category": "string",
    "pet_category": "string",
    "product_price": "double",
    "product_quantity": "int",
    "product_weight": "double",
    "product_color": "string",
    "product_size": "string",
    "product_brand": "string",
    "product_material": "string",
    "product_description": "string",
    "product_rating": "double",
    "product_reviews": "int",
    "product_release_date": "date",
    "product_expiry_date": "date",
    "store_name": "string",
    "store_location": "string",
    "store_city": "string",
    "store_state": "string",
    "store_country": "string",
    "store_phone": "string",
    "store_email": "string",
    "supplier_name": "string",
    "supplier_contact": "string",
    "supplier_email": "string",
    "supplier_phone": "string",
    "supplier_address": "string",
    "supplier_city": "string",
    "supplier_country": "string",
}
FEED_COLUMNS = tuple(FEED_TYPES)
CONVERTED_TYPES = {
    name: dtype for name, dtype in FEED_TYPES.items() if dtype != "string"
}

STAGING_TABLE = "staging"
FACT_TABLE = "fact_sales"
DATE_TABLE = "dim_date"


@dataclass(frozen=True)
class Entity:
    """A business entity referenced by a sale and stored as a dimension of the star schema.

    ``natural_key`` lists the feed columns that identify it. Their order affects the hashed
    surrogate key, so it must never change for an existing warehouse. The source system ID,
    ``feed_id``, is kept for lineage only, because POS terminals reuse IDs.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    feed_id: str | None = None
    parents: tuple[Entity, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def source_id(self) -> str:
        return f"source_{self.name}_id"

    @property
    def column_types(self) -> dict[str, str]:
        """The dimension's columns, in order, with their Spark types."""
        types = {entity.key: "string" for entity in (self, *self.parents)}
        if self.feed_id:
            types[self.source_id] = FEED_TYPES[self.feed_id]
        return types | {name: FEED_TYPES[name] for name in self.attributes}


def _columns_with_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(name for name in FEED_COLUMNS if name.startswith(prefixes))


CUSTOMER = Entity(
    "customer",
    natural_key=(
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
        "customer_pet_name",
    ),
    attributes=_columns_with_prefix("customer_"),
    feed_id="sale_customer_id",
)
SELLER = Entity(
    "seller",
    natural_key=(
        "seller_email",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
    ),
    attributes=_columns_with_prefix("seller_"),
    feed_id="sale_seller_id",
)
STORE = Entity(
    "store",
    natural_key=(
        "store_name",
        "store_email",
        "store_phone",
        "store_city",
        "store_country",
    ),
    attributes=_columns_with_prefix("store_"),
)
SUPPLIER = Entity(
    "supplier",
    natural_key=(
        "supplier_name",
        "supplier_email",
        "supplier_phone",
        "supplier_country",
    ),
    attributes=_columns_with_prefix("supplier_"),
)

# The columns that identify an article, regardless of supplier.
ARTICLE_COLUMNS = (
    "product_name",
    "product_category",
    "product_brand",
    "product_material",
    "product_color",
    "product_size",
)
PRODUCT = Entity(
    "product",
    natural_key=(*ARTICLE_COLUMNS, "supplier_email"),
    attributes=_columns_with_prefix("product_", "pet_"),
    feed_id="sale_product_id",
    parents=(SUPPLIER,),
)

ENTITIES = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
DIMENSION_KEYS = {entity.table: entity.key for entity in ENTITIES} | {
    DATE_TABLE: "date_key"
}
STAR_TABLES = (*DIMENSION_KEYS, FACT_TABLE)


def to_ddl(types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
