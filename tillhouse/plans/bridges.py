"""Year-over-year revenue bridge (price-volume analysis)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when, year

from tillhouse.functions.money import exact_sum, round_money, times
from tillhouse.operators.lookups import Lookup, dimension_lookup, enrich
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize

_BRIDGE_COMPONENTS = (
    "previous_revenue",
    "total_revenue",
    "gained_revenue",
    "lost_revenue",
    "volume_effect",
)


def revenue_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's revenue change between consecutive years that both had sales.

    ``gained_revenue`` and ``lost_revenue`` come from products sold in only one of the years.
    ``volume_effect`` is the remaining products' change in units at prior-year prices, rounded per
    product. ``price_effect`` is the residual, so the rounded components sum to the total change.
    """
    yearly_sales = materialize(
        dated_sales(star)
        .where(col(AMOUNT_PAID).isNotNull())
        .groupBy("product_key", year("sale_date").alias("year"))
        .agg(
            exact_sum(AMOUNT_PAID).alias("revenue"),
            coalesce(F.sum("sale_quantity"), lit(0)).alias("units"),
        )
    )
    prior_year_sales = yearly_sales.withColumn("year", col("year") + 1)
    yoy_sales = yearly_sales.join(
        prior_year_sales.toDF("product_key", "year", "old_revenue", "old_units"),
        ["product_key", "year"],
        "full",
    )
    category_lookup = dimension_lookup(
        star.products, "product_key", "product_category", how="left"
    )
    comparable_years = yearly_sales.select("year").intersect(
        prior_year_sales.select("year")
    )
    units = col("units")
    old_units = col("old_units")
    components = (
        col("old_revenue"),
        col("revenue"),
        when(old_units.isNull(), col("revenue")),
        when(units.isNull(), col("old_revenue")),
        when(
            old_units > 0,
            _divide_to_cents(times("old_revenue", units - old_units), old_units),
        ),
    )
    totals = [
        coalesce(F.round(F.sum(component), 2), lit(0)) for component in components
    ]
    previous, current, gained, lost, volume = map(col, _BRIDGE_COMPONENTS)
    return (
        enrich(yoy_sales, category_lookup, Lookup(comparable_years, ("year",), "semi"))
        .groupBy("year", "product_category")
        .agg(*[amount.alias(name) for amount, name in zip(totals, _BRIDGE_COMPONENTS)])
        .withColumn("price_effect", current - previous - gained - volume + lost)
        .withColumns(
            {name: round_money(name) for name in (*_BRIDGE_COMPONENTS, "price_effect")}
        )
    )


def _divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide an exact amount by a positive integer, rounding to cents, half away from zero."""
    cents = call_function("div", F.abs(amount) * 200 + divisor, 2 * divisor)
    return when(amount < 0, -cents).otherwise(cents).cast("decimal(19,0)") / 100
