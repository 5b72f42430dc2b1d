"""Deterministic deduplication that keeps one whole row per key, regardless of row order.

``dropDuplicates`` keeps an arbitrary row, and per-column minima would mix values from different
rows. These functions take the minimum of the row as a struct, which also partially aggregates
hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date, unix_micros


def deduplicate_by_key(
    df: DataFrame, key: str, prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep each key's smallest row, comparing ``prefer`` and then the columns from left to right.

    Nulls sort first and strings compare by code point. Also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name != key]
    sort_cols = [
        column.alias(f"_prefer_{index}") for index, column in enumerate(prefer)
    ]
    deduplicated_df = df.groupBy(key).agg(
        F.min(struct(*sort_cols, *value_cols)).alias("_row")
    )
    return deduplicated_df.select(key, *[f"_row.{name}" for name in value_cols])


def get_latest_per_key(
    df: DataFrame, key: str, date_col: str, timestamp_col: str
) -> DataFrame:
    """Return the latest row per key by date, then timestamp, keeping the smallest row on ties.

    A null date or timestamp counts as the earliest.
    """
    latest_first = [
        col(date_col).isNull(),
        -unix_date(date_col),
        col(timestamp_col).isNull(),
        -unix_micros(timestamp_col),
    ]
    return deduplicate_by_key(df, key, prefer=latest_first)
