"""Many-to-one joins that handle heavy skew, such as one key holding a third of the rows."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, which also bounds their number.
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key (``on``), and its join options.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``match_nulls`` makes the join null-safe,
    so null keys match each other as they do in ``groupBy``.
    """

    table: DataFrame
    on: tuple[str, ...]
    how: str = "inner"
    match_nulls: bool = False


def dimension_lookup(
    dim_df: DataFrame, key: str, *columns: str, how: str = "inner"
) -> Lookup:
    """Build a lookup of dimension columns. With no columns, only check that the key exists."""
    return Lookup(dim_df.select(key, *columns), (key,), how)


def group_totals_lookup(
    rows: DataFrame, group_cols: Sequence[str], **measures: Column
) -> Lookup:
    """Build a lookup that adds group-level aggregates to every row of the group.

    Equivalent to an unordered window, but avoids sending each whole group to a single task.
    """
    totals = rows.groupBy(*group_cols).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return Lookup(totals, tuple(group_cols), match_nulls=True)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery, avoiding a collect or a join."""
    return rows.agg(aggregate).scalar()


class HotKeys:
    """Detects a table's hot keys on demand and caches the result per join key."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._hashes: dict[tuple[str, ...], list[int]] = {}

    def search(self, join_keys: Iterable[tuple[str, ...]]) -> None:
        """Find the hot values of all uncached join keys in one pass, using fixed-size sketches."""
        uncached_keys = [
            key for key in dict.fromkeys(join_keys) if key not in self._hashes
        ]
        if not uncached_keys:
            return
        limits = lit(MAX_HOT_KEYS), lit(8 * MAX_HOT_KEYS)
        sketches = [
            call_function("approx_top_k", self._hash(key), *limits)
            for key in uncached_keys
        ]
        row_count, *top_items = self._rows.agg(count("*"), *sketches).first()
        for key, item_counts in zip(uncached_keys, top_items):
            self._hashes[key] = [
                item for item, n in item_counts if n > max(1, row_count / MAX_HOT_KEYS)
            ]

    def condition(self, key: tuple[str, ...]) -> Column | None:
        """Return a predicate matching the hot values of ``key``, or None if there are none."""
        return self._hash(key).isin(self._hashes[key]) if self._hashes[key] else None

    def _hash(self, key: tuple[str, ...]) -> Column:
        """Hash the key consistently on both sides of a join, even if one uses a wider type."""
        return xxhash64(
            *[col(name).try_cast(self._rows.schema[name].dataType) for name in key]
        )


def enrich(
    rows: DataFrame, *lookups: Lookup, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each lookup to ``rows``, which must already contain every join key column.

    No broadcast is forced. If Spark estimates either side to be under its broadcast threshold,
    the join strategy is left to Spark. For all other lookups, one pass over ``rows`` finds the hot
    keys. These are salted across all shuffle partitions, and only their lookup rows are replicated.
    If ``rows`` is expensive to compute, pass the ``hot_keys`` of the table it was reduced from.
    """
    is_large = not fits_broadcast(rows)
    needs_shuffle = [
        is_large and not fits_broadcast(lookup.table) for lookup in lookups
    ]
    hot_keys = hot_keys or HotKeys(rows)
    hot_keys.search(lookup.on for lookup in compress(lookups, needs_shuffle))
    hot_conditions = [
        hot_keys.condition(lookup.on) if is_shuffled else None
        for lookup, is_shuffled in zip(lookups, needs_shuffle)
    ]
    if all(is_hot is None for is_hot in hot_conditions):
        return reduce(_join, lookups, rows)

    num_salts = _get_shuffle_partitions(rows.sparkSession)
    # The partition ID and keys are independent of row order, so task retries get the same salts.
    key_cols = [name for lookup in lookups for name in lookup.on]
    rows = rows.withColumn(
        "_spread", pmod(xxhash64(spark_partition_id(), *key_cols), num_salts)
    )
    for lookup, is_hot in zip(lookups, hot_conditions):
        rows = (
            _join(rows, lookup)
            if is_hot is None
            else _salted_join(rows, lookup, is_hot, num_salts)
        )
    return rows.drop("_spread")


def filter_new_rows(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a null-safe comparison.

    Keys must be unique on both sides. An anti join can broadcast only its right side, so it would
    shuffle a large existing table even for a small batch. In that case, a broadcast semi join
    first narrows the existing keys to those in the batch.
    """
    existing_keys = existing_df.select(col(key).alias("_known"))
    join_condition = col(key).eqNullSafe(col("_known"))
    if not fits_broadcast(existing_keys) and fits_broadcast(rows.select(key)):
        existing_keys = existing_keys.join(rows.select(key), join_condition, "semi")
    return rows.join(existing_keys, join_condition, "anti")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    # Without _jdf, getting the estimate would mean planning, printing and parsing the whole query.
    return threshold >= 0 and (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def parse_byte_size(setting: str) -> int:
    """Parse a Spark size setting, such as ``-1``, ``10485760b`` or ``10MB``, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    rows: DataFrame, lookup: Lookup, is_hot: Column, num_salts: int
) -> DataFrame:
    max_salt = when(is_hot, num_salts - 1).otherwise(0).cast("bigint")
    replicated_df = lookup.table.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    salted_df = rows.withColumn("_salt", when(is_hot, col("_spread")).otherwise(0))
    salted_lookup = Lookup(
        replicated_df, (*lookup.on, "_salt"), lookup.how, lookup.match_nulls
    )
    return _join(salted_df, salted_lookup).drop("_salt")


def _join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in lookup.on}
    conditions = [
        (
            col(left).eqNullSafe(col(right))
            if lookup.match_nulls
            else col(left) == col(right)
        )
        for left, right in key_aliases.items()
    ]
    lookup_df = lookup.table.withColumnsRenamed(key_aliases)
    return rows.join(lookup_df, reduce(operator.and_, conditions), lookup.how).drop(
        *key_aliases.values()
    )
