"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.operators.running import add_running_totals
from tillhouse.operators.shaping import repeat_rows

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], interval: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``interval``) of each stratum's n rows and add their sampling ``weight``.

    Each stratum is ordered by a seeded row hash and then sampled systematically from a random
    offset, so every row has the same inclusion probability. Duplicate rows are adjacent in that
    order and are collapsed into one row with a count. The sample is therefore independent of row
    order and partitioning, and even a row with a billion duplicates is sampled proportionally.
    """
    columns = df.columns
    distinct_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    row_hash = xxhash64(lit(seed), *columns)
    cumulative_df = add_running_totals(
        distinct_df,
        ["_copies"],
        band=shiftright(row_hash, 64 - _BAND_BITS),
        order=[row_hash, *columns],
        within=strata,
    )
    stratum_size = col("_copies_overall")
    rows_before = col("_copies_before")
    sample_size = call_function("div", stratum_size + (interval - 1), lit(interval))
    offset = pmod(xxhash64(lit(seed), lit("start"), *strata), stratum_size)

    def count_draws_up_to(position: Column) -> Column:
        return call_function(
            "div", position.cast("decimal(19,0)") * sample_size + offset, stratum_size
        )

    draws = count_draws_up_to(rows_before + col("_copies")) - count_draws_up_to(
        rows_before
    )
    weighted_df = cumulative_df.select(
        *columns, (stratum_size / sample_size).alias("weight"), draws.alias("_draws")
    )
    return repeat_rows(weighted_df, col("_draws"), "_copy").drop("_draws", "_copy")
