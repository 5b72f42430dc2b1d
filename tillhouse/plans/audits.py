"""Data quality checks on staging and the star schema: data loss, duplicates, collisions, orphans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    when,
)

from tillhouse import model
from tillhouse.functions.dates import month_key
from tillhouse.functions.keys import comparable_text, fingerprint
from tillhouse.functions.money import exact_sum, overpayment, round_money, total
from tillhouse.functions.statistics import has_variation
from tillhouse.model import ENTITIES, FEED_COLUMNS, Entity
from tillhouse.operators.shaping import union_with_labels, pad_with_label_rows
from tillhouse.plans.marts import MARTS, AMOUNT_PAID
from tillhouse.plans.star import entity_key
from tillhouse.sources.dataset import StarSchema

_REVENUE_COLUMNS = {model.STAGING_TABLE: AMOUNT_PAID, model.FACT_TABLE: AMOUNT_PAID} | {
    name: mart.revenue for name, mart in MARTS.items()
}
_LONG_TEXT_THRESHOLD = 64


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    sizes = {
        name: df.agg(
            count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    }
    return union_with_labels(sizes, "table_name")


def null_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null values in each table, across all columns."""
    null_counts = {
        name: df.agg(
            sum(count("*") - count(c) for c in df.columns).alias("null_values")
        )
        for name, df in tables.items()
    }
    return union_with_labels(null_counts, "table_name")


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus total revenue for the staging, fact and mart tables."""

    def select_amounts(name: str) -> DataFrame:
        amount = col(_REVENUE_COLUMNS[name]) if name in _REVENUE_COLUMNS else lit(None)
        return tables[name].select(
            amount.cast("double").alias("amount"), lit(1).alias("row")
        )

    amounts = union_with_labels(
        {name: select_amounts(name) for name in tables}, "table_name"
    )
    return (
        pad_with_label_rows(amounts, "table_name", list(tables))
        .groupBy("table_name")
        .agg(count("row").alias("row_count"), total("amount").alias("total_revenue"))
    )


def figures(name: str, df: DataFrame) -> list[Column]:
    """Build aggregate expressions for row count, null count and revenue.

    Revenue is defined as in ``summarize_tables``.
    """
    revenue = total(_REVENUE_COLUMNS[name]) if name in _REVENUE_COLUMNS else lit(None)
    non_null_count_sql = " + ".join(f"count(`{column}`)" for column in df.columns)
    return [
        count("*").alias("row_count"),
        expr(f"{len(df.columns)} * count(*) - ({non_null_count_sql})").alias(
            "null_values"
        ),
        revenue.cast("double").alias("total_revenue"),
    ]


def compute_table_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``figures`` aggregates in a single pass over each table."""
    metrics = {name: df.agg(*figures(name, df)) for name, df in tables.items()}
    return union_with_labels(metrics, "table_name")


def reconcile(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue between the staging and fact tables.

    Sales without a date form their own group.
    """
    combined_df = union_with_labels(
        {
            "staging": staging.select(
                month_key("sale_date").alias("sale_month"), AMOUNT_PAID
            ),
            "fact": fact.select(
                floor(col("date_key") / 100).cast("int").alias("sale_month"),
                AMOUNT_PAID,
            ),
        },
        "side",
    )
    is_staging = col("side") == "staging"
    monthly_totals = combined_df.groupBy("sale_month").agg(
        count_if(is_staging).alias("staging_rows"),
        count_if(~is_staging).alias("fact_rows"),
        total(when(is_staging, col(AMOUNT_PAID))).alias("staging_revenue"),
        total(when(~is_staging, col(AMOUNT_PAID))).alias("fact_revenue"),
    )
    counts_match = col("staging_rows") == col("fact_rows")
    revenue_matches = col("staging_revenue").eqNullSafe(col("fact_revenue"))
    return monthly_totals.withColumn("balanced", counts_match & revenue_matches)


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Report sales with null or orphaned foreign keys, and unreferenced rows, per dimension."""

    def check_dimension(table_name: str, key: str) -> DataFrame:
        sales_by_key = star.sales.groupBy(key).agg(
            count("*").alias("sales"), exact_sum(AMOUNT_PAID).alias("paid")
        )
        dim_keys = (
            star.table(table_name).select(key, lit(True).alias("stored")).dropna()
        )
        is_unmatched = col("stored").isNull()
        is_orphan = is_unmatched & col(key).isNotNull()
        return sales_by_key.join(dim_keys, key, "full").select(
            when(col(key).isNull(), col("sales")).alias("null_key_sales"),
            when(is_orphan, col("sales")).alias("orphan_sales"),
            when(is_unmatched, col("paid")).alias("lost_revenue"),
            col("sales").isNull().alias("unused"),
        )

    checks = {
        key.removesuffix("_key"): check_dimension(table, key)
        for table, key in model.DIMENSION_KEYS.items()
    }
    return (
        pad_with_label_rows(
            union_with_labels(checks, "dimension"), "dimension", list(checks)
        )
        .groupBy("dimension")
        .agg(
            coalesce(F.sum("null_key_sales"), lit(0)).alias("null_key_sales"),
            coalesce(F.sum("orphan_sales"), lit(0)).alias("orphan_sales"),
            count("orphan_sales").alias("orphan_keys"),
            coalesce(round_money(F.sum("lost_revenue")), lit(0.0)).alias(
                "lost_revenue"
            ),
            count_if("unused").alias("unused_rows"),
        )
    )


def count_sales_by_natural_key(staging: DataFrame, entity: Entity) -> DataFrame:
    """Count ``sales`` per distinct natural key, so that each key is hashed only once."""
    return staging.groupBy(*entity.natural_key).agg(count("*").alias("sales"))


def find_key_collisions(staging: DataFrame) -> DataFrame:
    """Find hashed keys that map to more than one natural key."""
    keys_by_entity = {
        entity.name: count_sales_by_natural_key(staging, entity).select(
            entity_key(entity).alias("entity_key"), "sales"
        )
        for entity in ENTITIES
    }
    return (
        union_with_labels(keys_by_entity, "entity")
        .groupBy("entity", "entity_key")
        .agg(count("*").alias("natural_keys"), F.sum("sales").alias("sales"))
        .where(col("natural_keys") > 1)
    )


def find_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Count the entity keys with conflicting or partially null values for each attribute."""

    def check_entity(entity: Entity) -> DataFrame:
        findings = [
            struct(
                lit(name).alias("attribute"),
                has_variation(name).alias("conflicts"),
                count(name).between(1, count("*") - 1).alias("partly_null"),
            )
            for name in entity.attributes
        ]
        findings_by_key = staging.groupBy(entity_key(entity)).agg(
            array(*findings).alias("findings")
        )
        return (
            pad_with_label_rows(
                findings_by_key.select(inline("findings")),
                "attribute",
                entity.attributes,
            )
            .groupBy("attribute")
            .agg(
                count("conflicts").alias("entity_keys"),
                count_if("conflicts").alias("conflicting_keys"),
                count_if("partly_null").alias("partly_null_keys"),
            )
        )

    return union_with_labels(
        {entity.name: check_entity(entity) for entity in ENTITIES}, "entity"
    )


def find_duplicate_sales(staging: DataFrame) -> DataFrame:
    """Find sales loaded more than once, meaning rows that are equal in every feed column."""
    report_cols = ("id", "sale_date", "customer_email", "product_name", AMOUNT_PAID)
    return (
        staging.groupBy(fingerprint(staging, FEED_COLUMNS).alias("sale"), *report_cols)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(col("copies") > 1)
        .drop("sale")
    )


def compare_paid_to_list_price(staging: DataFrame) -> DataFrame:
    """Count each store's sales paid at, below or above list price times quantity."""
    sales = staging.select(
        entity_key(model.STORE),
        overpayment(AMOUNT_PAID, "product_price", "sale_quantity").alias("difference"),
    )
    difference = col("difference")
    return sales.groupBy("store_key").agg(
        count_if(difference == 0).alias("matching"),
        count_if(difference < 0).alias("below"),
        count_if(difference > 0).alias("above"),
        count_if(difference.isNull()).alias("unchecked"),
        total(difference).alias("net_difference"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count and top value frequency in one scan.

    String columns also get their maximum length and a count of values with leading or trailing
    spaces.
    """
    columns = df.columns
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_values = array(*[comparable_text(df, name) for name in columns])
    unpivoted_df = df.select(posexplode(row_values).alias("place", "text"))
    text = col("text")
    value_counts = unpivoted_df.groupBy(
        "place",
        # Hash long strings before the shuffle; grouping by length avoids clashes with short ones.
        when(octet_length(text) > _LONG_TEXT_THRESHOLD, sha2(text, 256))
        .otherwise(text)
        .alias("value"),
        length(text).alias("length"),
        (text.startswith(" ") | text.endswith(" ")).alias("padded"),
    ).agg(count("*").alias("rows"))
    labeled_counts = value_counts.withColumn("column_name", lit(columns)[col("place")])
    is_null = col("value").isNull()
    is_string = col("column_name").isin(string_cols)

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    return (
        pad_with_label_rows(labeled_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            count_rows_where(is_null).alias("null_count"),
            count("value").alias("distinct_count"),
            coalesce(F.max(when(~is_null, col("rows"))), lit(0)).alias("top_count"),
            when(is_string, F.max("length")).alias("max_length"),
            when(is_string, count_rows_where(col("padded"))).alias("padded_count"),
        )
    )
