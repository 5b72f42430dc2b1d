"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tillhouse.functions.conversions import DATE_PATTERN, convert
from tillhouse.functions.money import round_money
from tillhouse.sources.scratch import materialize

_REPEATS_PER_ROW = 10_000


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, leaving the values unchanged."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def convert_columns(
    df: DataFrame, column_types: Mapping[str, str], date_pattern: str = DATE_PATTERN
) -> DataFrame:
    """Replace string columns with parsed numbers and dates; invalid values become null."""
    return df.withColumns(
        {
            name: convert(name, dtype, date_pattern)
            for name, dtype in column_types.items()
        }
    )


def align_schema(df: DataFrame, like: DataFrame) -> DataFrame:
    """Select, reorder and cast columns to match the schema of ``like``."""
    return df.select(*[col(field.name).cast(field.dataType) for field in like.schema])


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pad_with_label_rows(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add an otherwise null row per label, so that every label appears when grouping by it."""
    padding_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def add_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique, non-negative row ID and materialize the result to keep the IDs stable."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row, numbering the copies from 1. Large repeat counts are split across tasks."""
    chunk_starts = sequence(lit(1), col("_times"), lit(_REPEATS_PER_ROW))
    chunk_end = least(col("_first") + (_REPEATS_PER_ROW - 1), col("_times"))
    return (
        df.withColumn("_times", num_copies.cast("bigint"))
        .where(col("_times") > 0)
        .withColumn("_first", explode(chunk_starts))
        .repartition(xxhash64(*df.columns, "_first"))
        .withColumn(index_col, explode(sequence("_first", chunk_end)))
        .drop("_times", "_first")
    )


def add_lag_and_delta(
    df: DataFrame,
    amount_col: str,
    order: Sequence[str],
    lag_col: str,
    delta_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's amount, defaulting to 0, and the change from that amount.

    Intended for tables with one row per period, where the calendar bounds the window size.
    """
    previous_amount = lag(amount_col).over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn(lag_col, coalesce(previous_amount, lit(0.0))).withColumn(
        delta_col, round_money(col(amount_col) - col(lag_col))
    )
