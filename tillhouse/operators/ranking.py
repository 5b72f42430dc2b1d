"""Exact ranks, top-k lists and quantiles over tables too large for one task.

Null always sorts as the smallest value: last in descending order, first in ascending order.
Operators that rank every row scan their input more than once, so materialize it first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    substring,
    when,
)

from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.operators.running import (
    magnitude_band,
    add_running_totals,
    cumulative_value_counts,
)

_KEY_PREFIX_LENGTH = 3


def rank_lookup(
    df: DataFrame,
    measure: str,
    *,
    from_top: str | None = None,
    from_bottom: str | None = None,
    within: Sequence[str] = (),
    kind: str = "int",
) -> Lookup:
    """Build an ``enrich`` lookup with the SQL ``rank()`` of a numeric measure.

    Ties share a rank and leave gaps. ``from_top`` and ``from_bottom`` name the descending and
    ascending rank columns; set either, or both at no extra cost. Pass ``kind="bigint"`` to rank
    more than two billion rows.
    """
    num_smaller = col("rows_before")
    num_greater = col("rows_overall") - num_smaller - col("rows")
    rank_offsets = {from_top: num_greater, from_bottom: num_smaller}
    ranked_df = cumulative_value_counts(df, measure, within).select(
        *within,
        measure,
        *[(n + 1).cast(kind).alias(name) for name, n in rank_offsets.items() if name],
    )
    return Lookup(ranked_df, (*within, measure), match_nulls=True)


def quantile_score_lookup(
    df: DataFrame, measure: str, score_col: str, num_buckets: int
) -> Lookup:
    """Build an ``enrich`` lookup of quantile scores from 1 to ``num_buckets``.

    The score is based on the fraction of rows with a smaller measure, so unlike ``ntile``, equal
    values get equal scores.
    """
    score = 1 + floor(num_buckets * col("rows_before") / col("rows_overall"))
    scored_df = cumulative_value_counts(df, measure).select(
        measure, score.cast("int").alias(score_col)
    )
    return Lookup(scored_df, (measure,), match_nulls=True)


def number_rows(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Number rows by a non-null measure, descending, breaking ties by a unique hashed ``key``.

    Adds a 1-based ``position`` and the measure's sums over preceding rows (``amount_before``) and
    all rows (``amount_overall``). Ties are bucketed by key prefix, so that no single task has to
    number all the rows that share one value.
    """
    bucket_cols = (measure, "_prefix")
    df = df.withColumn("_prefix", substring(key, 1, _KEY_PREFIX_LENGTH))
    bucket_totals = add_running_totals(
        df.groupBy(*bucket_cols).agg(
            count("*").alias("rows"), F.sum(measure).alias("amount")
        ),
        ["rows", "amount"],
        band=-magnitude_band(measure),
        order=[desc(measure), "_prefix"],
    ).select(*bucket_cols, "rows_before", "amount_before", "amount_overall")
    bucket_window = Window.partitionBy(*bucket_cols).orderBy(key)
    preceding_sum = F.sum(measure).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(bucket_totals, list(bucket_cols))
        .withColumn("position", col("rows_before") + row_number().over(bucket_window))
        .withColumn(
            "amount_before", col("amount_before") + coalesce(preceding_sum, lit(0))
        )
        .drop("_prefix", "rows_before")
    )


def top_k(df: DataFrame, measure: str, k: int, *, key: str, rank: str) -> DataFrame:
    """Return the top ``k`` rows by measure with their rank; smaller keys win ties at the cutoff.

    Each task keeps only its local top ``k`` rows, and only ``k`` rows are ever ranked.
    """
    top_df = df.orderBy(desc(measure), key).limit(k)
    return top_df.withColumn(rank, F.rank().over(Window.orderBy(desc(measure))))


def top_k_with_ties(df: DataFrame, measure: str, k: int, *, rank: str) -> DataFrame:
    """Return every row with a rank of at most ``k``, including all ties."""
    top_values = top_k(
        df.select(measure), measure, k, key=measure, rank=rank
    ).distinct()
    return enrich(df, Lookup(top_values, (measure,), match_nulls=True))


def top_k_per_group(
    df: DataFrame, within: Sequence[str], measure: str, k: int, *, key: str
) -> DataFrame:
    """Return each group's top ``k`` rows by descending measure, then key, with their ``position``.

    For ``k`` up to 1,000, Spark keeps only each task's top rows per group before the shuffle.
    """
    window = Window.partitionBy(*within).orderBy(desc(measure), key)
    return df.withColumn("position", row_number().over(window)).where(
        col("position") <= k
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    within: Sequence[str],
    probabilities: Mapping[str, str],
) -> DataFrame:
    """Return each group's non-null count (``size``) and one quantile column per named probability.

    The quantile for a probability p, given as a string such as ``"0.9"``, is the value at position
    ceil(p * size) in ascending order, without interpolation.
    """
    counts = cumulative_value_counts(
        df.where(col(value_col).isNotNull()), value_col, within
    )
    group_size = col("rows_overall")
    cumulative_count = col("rows_before") + col("rows")
    quantiles = []
    for name, probability in probabilities.items():
        numerator, denominator = Fraction(probability).as_integer_ratio()
        reaches_quantile = cumulative_count * denominator >= group_size * numerator
        quantiles.append(F.min(when(reaches_quantile, col(value_col))).alias(name))
    return counts.groupBy(*within).agg(F.max(group_size).alias("size"), *quantiles)
