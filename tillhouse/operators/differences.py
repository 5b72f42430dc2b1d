"""The rows in which two large tables differ, found without matching all of their rows.

A row's hash is a path in a tree. The digest of a node is the sum of a second hash over its rows,
added for one table and subtracted for the other, so it ignores row order and is zero where the two
agree. Tasks add up digests locally, and only sums are shuffled. Each level looks only below the
nodes that differ, and only the rows below the last such nodes are matched one by one.

A reported difference is always real. One is missed only if 64-bit hashes cancel by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

_LEAF_ROWS = 16
_PATH_BITS = 56
# Suspects are stored once they are no more than this share of the rows that are being scanned.
_WORTH_STORING = 1 / 8
# A hash is summed in pieces this wide, so that a sum over 8e12 rows still fits in a long.
_PIECE_BITS = 20


@dataclass(frozen=True)
class Differences:
    """``rows`` has each differing row once, with ``source_rows``, ``copy_rows`` and ``status``.

    ``lost`` and ``gained`` count the rows that the copy has too few and too many. ``matched`` is
    how many rows of both tables had to be compared one by one.
    """

    rows: DataFrame
    lost: int
    gained: int
    matched: int


def row_differences(
    source: DataFrame,
    copy: DataFrame,
    *,
    fan_out_bits: int = 14,
    most_nodes: int = 1 << 21,
) -> Differences:
    """Compare two tables with the same columns as multisets of whole rows.

    Null equals null, and numbers are compared by value. A row is ``lost`` if the copy has it less
    often, else ``gained``, so an altered row shows as both. Differing nodes are broadcast, up to
    ``most_nodes`` of them. If a level has more, all rows below the level before are matched.
    """
    names = source.columns
    signed = source.withColumn("_sign", lit(1)).unionByName(
        copy.withColumn("_sign", lit(-1))
    )
    # Hashing skips nulls, so each value is preceded by whether it is one.
    values = [part for name in names for part in (isnull(name), col(name))]
    suspects = scanned = signed.withColumns(
        {"_path": xxhash64(*values), "_mark": xxhash64(lit("mark"), *values)}
    )
    n_suspects = n_scanned = signed.count()
    depth, n_nodes = 0, 1
    while n_suspects > _LEAF_ROWS * n_nodes and depth < _PATH_BITS:
        needed = ceil(log2(n_suspects / n_nodes / _LEAF_ROWS)) + 2
        depth = min(depth + min(needed, fan_out_bits), _PATH_BITS)
        node = shiftrightunsigned("_path", 64 - depth)
        nodes = materialize(_unbalanced(suspects, node))
        found, below = nodes.agg(count("*"), coalesce(F.sum("rows"), lit(0))).first()
        if found > most_nodes:
            break
        # If the nodes neither multiply nor shed a row, each holds copies of just one.
        is_bottom = (found, below) == (n_nodes, n_suspects)
        n_nodes, n_suspects = found, below
        suspects = scanned.join(
            broadcast(nodes.select("_node")), node == col("_node"), "semi"
        )
        if is_bottom:
            break
        if _LEAF_ROWS * n_nodes < n_suspects <= _WORTH_STORING * n_scanned:
            suspects = scanned = materialize(suspects)
            n_scanned = n_suspects

    surplus = col("copy_rows") - col("source_rows")
    rows = materialize(
        (suspects if n_suspects else suspects.limit(0))
        .groupBy(*names)
        .agg(
            count_if(col("_sign") > 0).alias("source_rows"),
            count_if(col("_sign") < 0).alias("copy_rows"),
        )
        .where(surplus != 0)
        .withColumn("status", when(surplus < 0, "lost").otherwise("gained"))
    )
    lost, gained = rows.agg(
        *[F.sum(greatest(n, lit(0))) for n in (-surplus, surplus)]
    ).first()
    return Differences(rows, lost or 0, gained or 0, n_suspects)


def _unbalanced(rows: DataFrame, node: Column) -> DataFrame:
    """Each ``_node`` whose digest is not zero, and the ``rows`` of both tables below it."""
    pieces = [
        shiftrightunsigned("_mark", shift).bitwiseAND((1 << _PIECE_BITS) - 1)
        for shift in range(0, 64, _PIECE_BITS)
    ]
    sums = [F.abs(F.sum(col("_sign") * piece)) for piece in (lit(1), *pieces)]
    digests = rows.groupBy(node.alias("_node")).agg(
        count("*").alias("rows"), greatest(*sums).alias("imbalance")
    )
    return digests.where("imbalance > 0").drop("imbalance")
