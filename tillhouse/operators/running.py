"""Distributed running totals that avoid moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    floor,
    least,
    lit,
    log1p,
    nanvl,
    signum,
)

from tillhouse.functions import ColumnOrName, as_column

_BANDS_PER_LOG_UNIT = 64
_LOG_DOUBLE_BOUND = 711.0


def magnitude_band(value: ColumnOrName) -> Column:
    """Bucket numeric values into consecutive log-scale bands, each about 1.6% wide.

    The band depends only on the value, so it needs no sampling and is stable across task retries.
    The full range of doubles spans fewer than 100,000 bands, and typical amounts about a thousand.
    """
    number = as_column(value).cast("double")
    # Infinity and NaN, which Spark sorts last, are clamped to just beyond the largest double.
    sign = nanvl(signum(number), lit(1.0))
    magnitude = least(log1p(F.abs(number)), lit(_LOG_DOUBLE_BOUND))
    return floor(sign * magnitude * _BANDS_PER_LOG_UNIT)


def add_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    *,
    band: Column,
    order: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_overall``: sums over preceding rows and all rows.

    Rows are ordered by ascending ``band``, which must have bounded cardinality, and then by
    ``order``, which must have no ties. Each band is summed independently. Only the band totals go
    to a single partition per ``within`` group; they are unioned back as one offset row per band.
    """
    banded_df = df.withColumn("_band", band)
    group_window = Window.partitionBy(*within)
    preceding_bands = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_offsets = (
        banded_df.groupBy(*within, "_band")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .select(
            *within,
            "_band",
            lit(True).alias("_opens"),
            *[
                F.sum(measure).over(preceding_bands).alias(f"_{measure}")
                for measure in measures
            ],
            *[
                F.sum(measure).over(group_window).alias(f"{measure}_overall")
                for measure in measures
            ],
        )
    )
    addends = {f"_{measure}": col(measure) for measure in measures}
    preceding_rows = (
        Window.partitionBy(*within, "_band")
        .orderBy(desc_nulls_last("_opens"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {}
    for measure in measures:
        totals[f"{measure}_before"] = coalesce(
            F.sum(f"_{measure}").over(preceding_rows), lit(0)
        )
        totals[f"{measure}_overall"] = first(f"{measure}_overall").over(preceding_rows)
    return (
        banded_df.withColumns(addends)
        .unionByName(band_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .where(col("_opens").isNull())
        .drop("_band", "_opens", *addends)
    )


def cumulative_value_counts(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rows``, ``rows_before`` and ``rows_overall`` counts for each distinct value.

    Values are sorted ascending, nulls first. Pre-aggregating handles skew: even a value that
    makes up a third of the table is reduced to a single row.
    """
    counts = df.groupBy(*within, value_col).agg(count("*").alias("rows"))
    band = magnitude_band(value_col)
    return add_running_totals(
        counts, ["rows"], band=band, order=[value_col], within=within
    )
