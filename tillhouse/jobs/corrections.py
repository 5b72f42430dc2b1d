"""Correct a stored star schema: erase customers, repair orphaned keys and roll back loads.

Every job is idempotent and can be rerun at any time. A rerun completes an interrupted run and
changes nothing after a successful one.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lit, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import calendar_parts, date_from_key
from tillhouse.jobs.warehouse import build_reports
from tillhouse.model import (
    CUSTOMER,
    DATE_TABLE,
    DIMENSION_KEYS,
    FACT_TABLE,
    PRODUCT,
    SUPPLIER,
)
from tillhouse.operators.bloom import split_by_bloom_filter
from tillhouse.operators.lookups import (
    Lookup,
    enrich,
    global_aggregate,
    filter_new_rows,
)
from tillhouse.operators.shaping import align_schema, union_with_labels
from tillhouse.plans.marts import build_marts
from tillhouse.plans.star import sale_date_lookup, star_table
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize, temporarily
from tillhouse.sources.stores import BATCH_COLUMN, ParquetStore

log = logging.getLogger(__name__)

# The surrogate key of a customer with no attributes.
ANONYMOUS_CUSTOMER_KEY = hashlib.sha256(b"").hexdigest()
CUSTOMER_MART = "report_customer_sales"
ADDED_KEYS_TABLE = "added_keys"


class OrphanError(RuntimeError):
    """The fact table has foreign keys with no matching dimension row."""


def erase_inactive_customers(
    store: ParquetStore, retention_days: int = 730
) -> dict[str, int]:
    """Erase customers with no sale within ``retention_days`` of the latest sale date.

    Their dimension rows are deleted and their sales are anonymized. No previous version of the fact
    table, the dimension or the customer mart is retained. Rows keep their batch IDs, and batches
    stay marked as applied. If no sale has a date, no customer is erased. Returns the counts
    ``customers_erased`` and ``sales_made_anonymous``.
    """
    star = StarSchema(store.read_with_batch)
    key = CUSTOMER.key
    sales_with_date = enrich(
        star.sales.select(key, "date_key"), sale_date_lookup(star, how="left")
    )
    customer_activity = (
        sales_with_date.select(key, "sale_date", lit(1).alias("sales"))
        .unionByName(star.customers.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("sale_date").alias("last_sale"), count("sales").alias("sales"))
    )
    cutoff = date_sub(
        global_aggregate(sales_with_date, F.max("sale_date")), retention_days
    )
    is_active = coalesce(col("last_sale") > cutoff, cutoff.isNull())
    with temporarily(
        customer_activity.where(~is_active & (col(key) != ANONYMOUS_CUSTOMER_KEY))
    ) as inactive_customers:
        customer_count, sales_count = inactive_customers.agg(
            count("*"), F.sum("sales")
        ).first()
        store.swap_in(
            FACT_TABLE,
            _anonymize_sales(star.sales, inactive_customers),
            keep_previous=False,
        )

        # Sales from any batch may now reference the anonymous row, so a rollback must not remove it.
        batch_id_col = when(col(key) != ANONYMOUS_CUSTOMER_KEY, col(BATCH_COLUMN))
        retained_customers = star.customers.join(
            inactive_customers, key, "anti"
        ).withColumn(BATCH_COLUMN, batch_id_col)
        anonymous_customer = (
            store.read(FACT_TABLE)
            .where(col(key) == ANONYMOUS_CUSTOMER_KEY)
            .select(key)
            .distinct()
        )
        customers = retained_customers.unionByName(
            filter_new_rows(anonymous_customer, retained_customers, key),
            allowMissingColumns=True,
        )
        store.swap_in(CUSTOMER.table, customers, keep_previous=False)
    store.write(
        CUSTOMER_MART,
        build_marts(StarSchema(store.read), [CUSTOMER_MART])[CUSTOMER_MART],
    )
    metrics = {
        "customers_erased": customer_count,
        "sales_made_anonymous": sales_count or 0,
    }
    log.info("erased: %s", metrics)
    return metrics


def _anonymize_sales(sales: DataFrame, erased_customers: DataFrame) -> DataFrame:
    """Replace the keys of erased customers with the anonymous key.

    Only sales that match the Bloom filter are shuffled; the rest keep their order.
    """
    key = CUSTOMER.key
    candidate_sales, unaffected_sales = split_by_bloom_filter(
        sales, erased_customers, key
    )
    replacement_lookup = Lookup(
        erased_customers.select(key, lit(ANONYMOUS_CUSTOMER_KEY).alias("instead")),
        (key,),
        "left",
    )
    anonymized_sales = enrich(candidate_sales, replacement_lookup).withColumn(
        key, coalesce("instead", key)
    )
    return unaffected_sales.unionByName(anonymized_sales.drop("instead"))


def _build_placeholder_rows(star: StarSchema, name: str) -> DataFrame:
    """Build a row for each referenced key missing from a dimension. Unknown attributes are null."""
    key = DIMENSION_KEYS[name]
    dimension = star.table(name)
    referenced_keys = star.sales.select(key)
    if name == SUPPLIER.table:
        referenced_keys = referenced_keys.union(star.products.select(key))
    if name == PRODUCT.table:
        referenced_keys = star.sales.groupBy(key).agg(
            F.min(SUPPLIER.key).alias(SUPPLIER.key)
        )
    placeholders = filter_new_rows(
        referenced_keys.dropna(subset=[key]).distinct(), dimension, key
    )
    if name == DATE_TABLE:
        placeholders = placeholders.withColumn("full_date", date_from_key(key))
        placeholders = placeholders.withColumns(calendar_parts("full_date"))
    null_columns = {
        column: lit(None)
        for column in dimension.columns
        if column not in placeholders.columns
    }
    return align_schema(placeholders.withColumns(null_columns), like=dimension)


def repair_orphans(store: ParquetStore) -> dict[str, int]:
    """Insert placeholder dimension rows for orphaned keys, so that the marts include their sales.

    ``added_keys`` lists the placeholders from all runs. Existing rows are unchanged. Rebuilds the
    marts afterwards and returns their row counts.
    """
    star = StarSchema(store.read)
    dimension_names = list(DIMENSION_KEYS)
    placeholder_dfs = run_concurrently(
        store.spark,
        lambda name: materialize(_build_placeholder_rows(star, name)),
        dimension_names,
    )
    placeholders = dict(zip(dimension_names, placeholder_dfs))
    added_keys = union_with_labels(
        {
            name: df.select(col(DIMENSION_KEYS[name]).cast("string").alias("key"))
            for name, df in placeholders.items()
        },
        "table_name",
    )
    # Record the keys first: once a placeholder is inserted, a retry no longer sees its key as missing.
    store.declare(ADDED_KEYS_TABLE, added_keys.schema)
    store.swap_in(
        ADDED_KEYS_TABLE, added_keys.union(store.read(ADDED_KEYS_TABLE)).distinct()
    )

    def append_and_verify(name: str) -> bool:
        if not placeholders[name].isEmpty():
            store.write(name, placeholders[name], mode="append")
        key = DIMENSION_KEYS[name]
        return filter_new_rows(
            star.sales.select(key).dropna().distinct(), store.read(name), key
        ).isEmpty()

    if not all(run_concurrently(store.spark, append_and_verify, dimension_names)):
        raise OrphanError("keys are still missing; is another job writing to the star?")
    return build_reports(StarSchema(store.read), store)


def roll_back_loads(
    staging: DataFrame,
    store: ParquetStore,
    batch_id: str,
    is_faulty: Column,
    later_batches: DataFrame | None = None,
) -> str:
    """Remove a merged batch's faulty rows from the star schema, as if they were never loaded.

    ``staging`` is the batch as it was merged. ``later_batches`` holds the batches merged since,
    whose sales may reference dimension rows that this batch added. Only files containing the
    batch's rows are replaced; the originals are kept in ``_withdrawn``. Customers erased in the
    meantime stay erased. Returns the ID of the replacement batch.
    """
    valid_rows = staging.where(~is_faulty.eqNullSafe(True))
    replacement_batch_id = f"{batch_id}-kept"
    remaining_rows = (
        valid_rows
        if later_batches is None
        else valid_rows.unionByName(later_batches, allowMissingColumns=True)
    )

    def roll_back_table(name: str) -> None:
        if store.has_batch(name, replacement_batch_id):
            return
        stored_batch = store.read_batch(name, batch_id)
        df = star_table(valid_rows if name == FACT_TABLE else remaining_rows, name)
        if key := DIMENSION_KEYS.get(name):
            df = df.join(stored_batch, df[key].eqNullSafe(stored_batch[key]), "semi")
        else:
            df = _reapply_erasures(stored_batch, df)
        store.replace_batch(
            name, batch_id, replacement_batch_id, align_schema(df, like=stored_batch)
        )

    # Roll back the fact table first, so that no sale ever references a deleted dimension row.
    roll_back_table(FACT_TABLE)
    run_concurrently(store.spark, roll_back_table, DIMENSION_KEYS)
    return replacement_batch_id


def _reapply_erasures(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Anonymize sales whose customer key no longer appears in the ``stored`` fact rows."""
    key = CUSTOMER.key
    remaining_keys = stored.select(key, col(key).alias("remaining")).distinct()
    joined_sales = enrich(sales, Lookup(remaining_keys, (key,), "left"))
    return joined_sales.withColumn(
        key, coalesce("remaining", lit(ANONYMOUS_CUSTOMER_KEY))
    )
