"""Build a star schema from typed sales: five entity dimensions, a date dimension and a fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse import model
from tillhouse.functions.conversions import to_integer
from tillhouse.functions.dates import calendar_parts, date_key
from tillhouse.functions.keys import surrogate_key
from tillhouse.model import ENTITIES, Entity
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.operators.shaping import convert_columns
from tillhouse.operators.survivors import deduplicate_by_key
from tillhouse.sources.dataset import StarSchema


def cast_feed_records(records: DataFrame) -> DataFrame:
    """Cast the feed's numeric and date columns; unparseable values become null."""
    return convert_columns(records, model.CONVERTED_TYPES)


def entity_key(entity: Entity) -> Column:
    """Return an entity's surrogate key, hashed from its natural key columns in the feed."""
    return surrogate_key(*entity.natural_key).alias(entity.key)


def add_dimension_keys(staging: DataFrame) -> DataFrame:
    """Add the six dimension keys to every sale."""
    keys = {entity.key: entity_key(entity) for entity in ENTITIES}
    return staging.withColumns(keys | {"date_key": date_key("sale_date")})


def extract_dimension_rows(
    staging: DataFrame, entity: Entity, extra: Sequence[str] = ()
) -> DataFrame:
    """Select an entity's dimension columns from each sale, followed by the ``extra`` columns."""
    keys = [entity_key(key_entity) for key_entity in (entity, *entity.parents)]
    source_id = [col(entity.feed_id).alias(entity.source_id)] if entity.feed_id else []
    return staging.select(*keys, *source_id, *entity.attributes, *extra)


def dimension(staging: DataFrame, entity: Entity) -> DataFrame:
    """Build a dimension with one row per key, keeping the smallest row for deterministic reruns."""
    return deduplicate_by_key(extract_dimension_rows(staging, entity), entity.key)


def build_date_dimension(staging: DataFrame) -> DataFrame:
    """Build one row per distinct sale date, plus a row of nulls if any sale is undated."""
    dates = staging.select(col("sale_date").alias("full_date")).distinct()
    keyed = dates.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed.withColumns(calendar_parts("full_date"))


def fact(staging: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per staged sale, including duplicates. Hashed keys avoid any shuffle."""
    return add_dimension_keys(staging).select(
        to_integer("id").alias("source_sale_id"),
        *model.DIMENSION_KEYS.values(),
        "sale_quantity",
        "sale_total_price",
        *extra,
    )


def star_table(staging: DataFrame, name: str) -> DataFrame:
    """Build the fact or dimension table with the given name."""
    if name == model.FACT_TABLE:
        return fact(staging)
    if name == model.DATE_TABLE:
        return build_date_dimension(staging)
    return dimension(staging, {entity.table: entity for entity in ENTITIES}[name])


def sale_date_lookup(star: StarSchema, how: str = "inner") -> Lookup:
    """Return a lookup for ``sale_date``. An inner join drops sales with no known date."""
    non_null_dates = star.dates.where(col("full_date").isNotNull())
    return Lookup(
        non_null_dates.select("date_key", col("full_date").alias("sale_date")),
        ("date_key",),
        how,
    )


def dated_sales(star: StarSchema, *lookups: Lookup) -> DataFrame:
    """Enrich sales with ``sale_date`` and any additional lookups, dropping undated sales."""
    return enrich(star.sales, sale_date_lookup(star), *lookups)
