"""Exact, mergeable distinct counts using bitmaps over dense, stable integer IDs.

A set is stored as one ``bitmap`` row per non-empty ``bucket`` of 32,768 IDs. Sets of any size are
therefore distributed across tasks, and adding members is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tillhouse.operators.lookups import filter_new_rows
from tillhouse.operators.running import add_running_totals
from tillhouse.sources.scratch import materialize

_BAND_BITS = 14


def assign_sequential_ids(
    df: DataFrame, existing_ids: DataFrame, key: str
) -> DataFrame:
    """Return each ``key`` of ``df`` not in ``existing_ids`` with the next gapless ``number``."""
    new_keys = materialize(
        filter_new_rows(df.select(key).distinct(), existing_ids, key)
    )
    band = shiftright(xxhash64(key), 64 - _BAND_BITS)
    ranked = add_running_totals(
        new_keys.withColumn("keys", lit(1)), ["keys"], band=band, order=[key]
    )
    return ranked.select(
        key, (col("keys_before") + existing_ids.count() + 1).alias("number")
    )


def aggregate_id_sets(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate each group's ``number`` values into one bitmap per bucket."""
    bucket = bitmap_bucket_number("number").alias("bucket")
    bitmap = bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap")
    return df.groupBy(*group_by, bucket).agg(bitmap)


def compute_union_sizes(
    sets: DataFrame, group_by: Sequence[str], output_column: str
) -> DataFrame:
    """Compute the exact cardinality of the union of each group's sets."""
    counts = sets.groupBy(*group_by, "bucket").agg(
        bitmap_count(bitmap_or_agg("bitmap")).alias(output_column)
    )
    return counts.groupBy(*group_by).agg(F.sum(output_column).alias(output_column))
