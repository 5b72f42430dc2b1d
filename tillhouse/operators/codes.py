"""Lookup joins that replace wide join keys with compact surrogate keys to reduce shuffle size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.lookups import Lookup, enrich, fits_broadcast
from tillhouse.sources.scratch import materialize


def enrich_by_surrogate_keys(df: DataFrame, *groups: Sequence[Lookup]) -> DataFrame:
    """Apply ``enrich`` and drop the join keys. Lookup groups must not share key columns.

    A chain of shuffle joins carries the keys of all later joins through every shuffle. Instead,
    each group's lookups are resolved once per distinct key combination, and the result is joined
    back on an 8-byte surrogate key. For best results, group lookups whose keys are correlated.
    """
    keys = [
        list(dict.fromkeys(name for lookup in group for name in lookup.on))
        for group in groups
    ]
    if fits_broadcast(df):
        return enrich(df, *itertools.chain(*groups)).drop(*itertools.chain(*keys))

    def build_lookup(index: int) -> tuple[Column, Lookup]:
        name = f"_code_{index}"
        distinct_keys = materialize(df.select(*keys[index]).distinct())
        surrogate_key = _build_surrogate_key(distinct_keys).alias(name)
        enriched = enrich(
            distinct_keys.select("*", surrogate_key), *groups[index]
        ).drop(*keys[index])
        return surrogate_key, Lookup(materialize(enriched), (name,))

    surrogate_keys, lookups = zip(
        *run_concurrently(df.sparkSession, build_lookup, range(len(groups)))
    )
    encoded = df.select("*", *surrogate_keys).drop(*itertools.chain(*keys))
    # Run broadcast joins last so that their columns are not shuffled.
    ordered_lookups = sorted(lookups, key=lambda lookup: fits_broadcast(lookup.table))
    return enrich(encoded, *ordered_lookups).drop(*[lookup.on[0] for lookup in lookups])


def _code(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return xxhash64(lit(seed), *columns, *[col(name).isNull() for name in columns])


def _build_surrogate_key(distinct_keys: DataFrame) -> Column:
    """Return a hash of all columns that is verified to be collision-free on ``distinct_keys``."""
    for seed in itertools.count():
        surrogate_key = _code(distinct_keys.columns, seed)
        if distinct_keys.groupBy(surrogate_key).count().where("count > 1").isEmpty():
            return surrogate_key
