"""Statistical aggregates with well-defined results for degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tillhouse.functions import ColumnOrName, as_column


def has_variation(column: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct non-null values.

    Checking variance is unreliable: merging partial means can leave it slightly above zero.
    """
    return coalesce(F.min(column) < F.max(column), lit(False))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of a group's non-null pairs, or 0 if undefined.

    Spark's ``corr`` raises an error on a constant column when ANSI mode is on.
    """
    x, y = as_column(x), as_column(y)
    both_non_null = x.isNotNull() & y.isNotNull()
    x = when(both_non_null, x)
    y = when(both_non_null, y)
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = greatest(lit(-1.0), least(lit(1.0), coalesce(pearson, lit(0.0))))
    return when(has_variation(x) & has_variation(y), clamped).otherwise(0.0)
