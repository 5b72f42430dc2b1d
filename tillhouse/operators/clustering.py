"""Z-order clustering, so Parquet statistics enable data skipping on any of several rank columns."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

_Z_ORDER_BITS = 48


def cluster_by_z_order(
    df: DataFrame, rank_columns: Sequence[str], key: str, rows_per_file: int
) -> DataFrame:
    """Sort rows by the Z-order of ``rank_columns``, with one partition per output file.

    Each segment of the curve covers a narrow range of every rank. Out of n row groups, a narrow
    range filter reads about one when clustered on one rank, and about sqrt(n) when clustered on
    two. Ranks are already evenly distributed, so they need no sampling. The unique ``key`` splits
    large groups of ties across files. Reads ``df`` three times.
    """
    n_rows = max(1, df.count())
    bits = _Z_ORDER_BITS // len(rank_columns)
    scaled_ranks = {
        f"_{rank}": floor((col(rank) - 1) / n_rows * (1 << bits))
        for rank in rank_columns
    }
    interleaved = " | ".join(
        f"(((`{column}` >> {bit}) & 1) << {bit * len(rank_columns) + axis})"
        for axis, column in enumerate(scaled_ranks)
        for bit in range(bits)
    )
    return (
        df.withColumns(scaled_ranks)
        .select(*df.columns, expr(interleaved).alias("_curve"))
        .repartitionByRange(ceil(n_rows / rows_per_file), "_curve", key)
        .sortWithinPartitions("_curve", key)
        .drop("_curve")
    )
