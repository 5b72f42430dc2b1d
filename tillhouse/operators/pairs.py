"""Pair generation within groups, using a blocked self-join to spread large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64


def generate_blocked_pairs(
    df: DataFrame, within: Sequence[str], item_col: str, num_blocks: Column
) -> DataFrame:
    """Return the ``within`` columns and all pairs ``a`` < ``b`` of ``item_col`` values per group.

    Each group is hashed into ``num_blocks`` blocks, and each join key covers one pair of blocks.
    """
    blocked_df = df.select(
        *within,
        item_col,
        pmod(xxhash64(item_col), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    left_df = blocked_df.toDF(*within, "a", "block_a", "block_b")
    right_df = blocked_df.toDF(*within, "b", "block_b", "block_a")
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it could
    # broadcast an arbitrarily large table.
    pairs = left_df.join(right_df.hint("merge"), [*within, "block_a", "block_b"])
    return pairs.where(col("a") < col("b")).select(*within, "a", "b")
