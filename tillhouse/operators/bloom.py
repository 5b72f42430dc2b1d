"""Bloom filters that drop non-matching rows before a join shuffles them.

Spark only injects runtime Bloom filters when the other side is nearly small enough to broadcast.
This filter uses 12 bits per key, even for a 64-character key, and its total size is capped. All of
a key's bits fall in one word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so testing a row takes a single lookup.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    get,
    shiftrightunsigned,
    when,
    xxhash64,
)

_BITS_PER_KEY, _PROBES = 12, 4
_BLOCK_WORDS = 16
_MAX_FILTER_BYTES = 32 << 20


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, max_bytes: int = _MAX_FILTER_BYTES
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` is in ``keys``, with a false positive rate of about 1%.

    ``keys`` is read twice. The broadcast bit array is capped at ``max_bytes``. Exceeding its
    capacity raises the false positive rate but never causes false negatives.
    """
    return split_by_bloom_filter(df, keys, key, max_bytes)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, max_bytes: int = _MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling either."""
    block_bits = 64 * _BLOCK_WORDS
    n_blocks = max(
        1, ceil(min(keys.count() * _BITS_PER_KEY, 8 * max_bytes) / block_bits)
    )
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType)).alias("_lot")
    mask = expr(
        " | ".join(f"(1L << int((_lot >> {6 * n}) & 63))" for n in range(_PROBES))
    )
    position = shiftrightunsigned("_lot", 6 * _PROBES)
    word = (position % _BLOCK_WORDS).cast("int")
    block = floor(position / _BLOCK_WORDS) % n_blocks

    words = [bit_or(when(word == n, mask).otherwise(0)) for n in range(_BLOCK_WORDS)]
    bloom = (
        keys.select(key_hash)
        .groupBy(block.alias("_block"))
        .agg(array(*words).alias("_words"))
    )
    might_contain = (block == col("_block")) & (
        get("_words", word).bitwiseAND(mask) == mask
    )
    candidates, unmatched = (
        df.select("*", key_hash).join(broadcast(bloom), might_contain, how).drop("_lot")
        for how in ("semi", "anti")
    )
    return candidates, unmatched
