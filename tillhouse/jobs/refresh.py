"""Refresh marts and distinct counts incrementally from staged sales, without reading the fact table.

Unrounded totals per customer, per store, and per supplier and product are stored alongside the
marts. They include keys that have no dimension row yet, so earlier sales are counted once a
late-arriving dimension row is merged. A refresh adds the batch to the totals, derives the marts
from them, and publishes both as one new run. Its cost scales with the number of keys, not with the
size of the sales history.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.jobs.increments import merge_dimensions
from tillhouse.jobs.publishing import Run
from tillhouse.jobs.rebuild import content_mark
from tillhouse.model import CUSTOMER, PRODUCT, STORE, SUPPLIER
from tillhouse.operators.distinct_sets import (
    aggregate_id_sets,
    assign_sequential_ids,
    compute_union_sizes,
)
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.operators.shaping import union_with_labels
from tillhouse.plans import marts
from tillhouse.plans.star import fact
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.releases import Releases
from tillhouse.sources.scratch import temporarily
from tillhouse.sources.stores import ParquetStore

MART_DIMENSIONS = (CUSTOMER.table, PRODUCT.table, STORE.table, SUPPLIER.table)
CUSTOMER_NUMBERS = "customer_numbers"
MONTHLY_BUYERS = "monthly_buyers"

_BATCHES_KEY = "batches"


def init_marts(
    star: StarSchema, releases: Releases, merged_batches: Iterable[str] = ()
) -> None:
    """Publish the five entity marts and their incremental state. This scans the fact table.

    List the batches already in the fact table in ``merged_batches`` to avoid double counting.
    Reinitialize after an erasure or a rollback.
    """
    source_version = " ".join(sorted(star.sales.inputFiles()))
    _publish(
        marts.build_incremental_state(star.sales),
        star,
        releases,
        "start",
        source_version,
        set(merged_batches),
    )


def refresh_marts(
    staging: DataFrame, warehouse: ParquetStore, releases: Releases, batch_id: str
) -> None:
    """Apply a batch to the published marts exactly once, however often it is submitted.

    The batch's new keys are inserted into the ``warehouse`` dimensions, as in a merge with the same
    batch ID, which may run before or after. The marts then match a full rebuild from the merged
    star schema.
    """
    current_release = releases.open()
    applied_batches = set(json.loads(current_release.read_note(_BATCHES_KEY)))
    if batch_id in applied_batches:
        return
    merge_dimensions(staging, warehouse, batch_id, MART_DIMENSIONS)
    source_version = f"{current_release.root} {content_mark(staging)}"
    with temporarily(fact(staging)) as sales:
        batch_state = marts.build_incremental_state(sales)
        state = {
            name: marts.merge_state(current_release.read(name), batch_state[name])
            for name in batch_state
        }
        _publish(
            state,
            StarSchema(warehouse.read),
            releases,
            batch_id,
            source_version,
            {*applied_batches, batch_id},
        )


def _publish(
    state: Mapping[str, DataFrame],
    dimensions: StarSchema,
    releases: Releases,
    run_suffix: str,
    source_version: str,
    applied_batches: set[str],
) -> None:
    run = Run(releases, f"{len(releases.history())}-{run_suffix}")
    run.write(
        {table: state[table] for table in run.pending(list(state), source_version)},
        source_version,
    )
    run.write(
        marts.build_marts_from_state(run.store.read, dimensions),
        run.version(list(state)),
    )
    run.store.write_note(_BATCHES_KEY, json.dumps(sorted(applied_batches)))
    run.publish([*state, *marts.ENTITY_MARTS])


def update_buyer_bitmaps(sales: DataFrame, store: ParquetStore, batch_id: str) -> None:
    """Record each month's distinct customers in ``sales`` as bitmaps. Undated rows are skipped.

    Pass the stored fact table once, and then each batch. Every customer gets a permanent sequential
    ID before any bitmap references it, so an interrupted batch can safely be resubmitted.
    """
    dated_sales = sales.dropna(subset=["date_key"])
    customer_months = dated_sales.selectExpr(
        "date_key div 100 AS sale_month", CUSTOMER.key
    ).distinct()
    store.declare(
        CUSTOMER_NUMBERS, StructType.fromDDL(f"{CUSTOMER.key} string, number bigint")
    )
    if store.has_batch(MONTHLY_BUYERS, batch_id):
        return
    with temporarily(customer_months) as buyers:
        new_ids = assign_sequential_ids(
            buyers, store.read(CUSTOMER_NUMBERS), CUSTOMER.key
        )
        store.append_once(CUSTOMER_NUMBERS, batch_id, new_ids)
        buyers_with_ids = enrich(
            buyers, Lookup(store.read(CUSTOMER_NUMBERS), (CUSTOMER.key,))
        )
        store.append_once(
            MONTHLY_BUYERS, batch_id, aggregate_id_sets(buyers_with_ids, ["sale_month"])
        )


def count_active_customers(store: ParquetStore) -> DataFrame:
    """Return exact distinct buyer counts per month, per year and overall, from the bitmaps."""
    year_expr = "int(sale_month div 100)"
    month_expr = "int(sale_month % 100)"
    null_expr = "int(NULL)"
    levels = {
        "month": (year_expr, month_expr),
        "year": (year_expr, null_expr),
        "all": (null_expr, null_expr),
    }
    bitmaps_by_level = {
        level: store.read(MONTHLY_BUYERS).selectExpr(
            f"{y} AS year", f"{m} AS month", "*"
        )
        for level, (y, m) in levels.items()
    }
    return compute_union_sizes(
        union_with_labels(bitmaps_by_level, "level"),
        ["level", "year", "month"],
        "customers",
    )
