"""Product analytics: sales by market and period, revenue contribution and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    lag,
    least,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from tillhouse.functions.money import exact_sum, round_money
from tillhouse.functions.text import trim_and_lower
from tillhouse.model import ARTICLE_COLUMNS
from tillhouse.operators.lookups import (
    Lookup,
    dimension_lookup,
    enrich,
    global_aggregate,
)
from tillhouse.operators.ranking import exact_quantiles, number_rows, top_k_per_group
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import dated_sales
from tillhouse.sources.dataset import StarSchema
from tillhouse.sources.scratch import materialize


def sales_cube(star: StarSchema) -> DataFrame:
    """Build a cube of revenue, orders and distinct customers by category, country and year.

    ``rolled_up`` is the grouping ID bitmask: 4 for category, 2 for country and 1 for year. A
    distinct count inside the cube would shuffle the sales eight times. Instead, each customer is
    flagged once per group. The flags are additive, so the cube runs on pre-aggregated totals.
    """
    dimensions = ("product_category", "store_country", "year")
    customer_totals = (
        enrich(
            star.sales.select(
                "date_key", "store_key", "product_key", "customer_key", AMOUNT_PAID
            ),
            dimension_lookup(star.dates, "date_key", "year"),
            dimension_lookup(star.stores, "store_key", "store_country"),
            dimension_lookup(star.products, "product_key", "product_category"),
        )
        .groupBy(*dimensions, "customer_key")
        .agg(exact_sum(AMOUNT_PAID).alias("revenue"), count("*").alias("orders"))
        # Skew is bounded: each customer now has at most one row per cube cell.
        .repartition("customer_key")
    )
    # Every grouping set is a prefix of one of the three column rotations, so three sorts suffice.
    first_row_flags = {0: lit(True)}
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy("customer_key").orderBy(*sort_columns)
        for prefix_length in range(len(dimensions)):
            mask = sum(
                4 >> dimensions.index(name) for name in sort_columns[prefix_length:]
            )
            group = struct(lit(mask), *sort_columns[:prefix_length])
            first_row_flags.setdefault(mask, ~lag(group).over(window).eqNullSafe(group))
    cell_totals = (
        customer_totals.withColumns(
            {f"mark_{mask}": flag for mask, flag in first_row_flags.items()}
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            array(*[count_if(f"mark_{mask}") for mask in range(8)]).alias("marks"),
        )
    )
    cube = cell_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        round_money(F.sum("revenue")).alias("total_revenue"),
        F.sum("orders").alias("orders_count"),
        F.sum(col("marks")[grouping_id().cast("int")]).alias("customers"),
    )
    return cube.select(
        "rolled_up", *dimensions, "total_revenue", "orders_count", "customers"
    )


def top_products_by_market(star: StarSchema, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by units sold for each customer country and category."""
    units_sold = (
        enrich(
            star.sales.select("customer_key", "product_key", "sale_quantity"),
            dimension_lookup(star.customers, "customer_key", "customer_country"),
        )
        .groupBy("customer_country", "product_key")
        .agg(F.sum("sale_quantity").alias("total_quantity"))
        .join(
            star.products.select("product_key", "product_name", "product_category"),
            "product_key",
        )
    )
    market_keys = ["customer_country", "product_category"]
    return top_k_per_group(
        units_sold, market_keys, "total_quantity", k, key="product_key"
    ).select(*market_keys, "position", "product_key", "product_name", "total_quantity")


def category_seasonality(star: StarSchema) -> DataFrame:
    """Compute each category's average revenue and seasonal index per calendar month.

    The index is a month's average divided by the mean of the category's monthly averages. Each
    month is averaged over the years in which it had sales in any category, so closures are
    excluded, while a category with no sales in a trading month counts as zero.
    """
    calendar_month = [
        year("sale_date").alias("year"),
        month("sale_date").alias("month"),
    ]
    monthly = materialize(
        dated_sales(star)
        .groupBy("product_key", *calendar_month)
        .agg(exact_sum(AMOUNT_PAID).alias("revenue"))
        .join(star.products.select("product_key", "product_category"), "product_key")
        .groupBy("product_category", "year", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    year_counts = monthly.groupBy("month").agg(
        count_distinct("year").cast("int").alias("years")
    )
    trading_months = global_aggregate(
        year_counts, collect_list(struct("month", "years"))
    )
    grid = (
        monthly.select("product_category")
        .distinct()
        .withColumn("trading", trading_months)
    )
    averages = (
        grid.select("product_category", inline("trading"))
        .unionByName(monthly.drop("year"), allowMissingColumns=True)
        .groupBy("product_category", "month")
        .agg(
            F.max("years").alias("years"),
            coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
        )
        .withColumn("average", col("revenue") / col("years"))
    )
    category_window = Window.partitionBy("product_category")
    # Round off the precision error from dividing by years, so a zero total stays exactly zero.
    category_total = F.round(F.sum("average").over(category_window), 14).cast("double")
    category_mean = category_total / count("*").over(category_window)
    average = col("average").cast("double")
    return averages.select(
        "product_category",
        "month",
        "years",
        average.alias("avg_revenue"),
        try_divide(average, category_mean).alias("seasonal_index"),
    )


def assign_abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the revenue share of higher-ranked products."""
    product_revenue = materialize(
        star.sales.groupBy("product_key")
        .agg(F.round(exact_sum(AMOUNT_PAID), 2).alias("revenue"))
        .where(col("revenue") > 0)
        .join(star.products, "product_key", "semi")
    )
    preceding_total = col("amount_before")
    grand_total = col("amount_overall")
    share = (preceding_total + col("revenue")).cast("double") / grand_total.cast(
        "double"
    )
    abc_class = (
        when(preceding_total * 100 < grand_total * a_percent, "A")
        .when(preceding_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return number_rows(product_revenue, "revenue", "product_key").select(
        "product_key",
        col("revenue").cast("double").alias("total_revenue"),
        "position",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 5.0, min_sales: int = 5
) -> DataFrame:
    """Find sales whose unit price is over ``factor`` times above or below the product median."""
    columns = (
        "source_sale_id",
        "product_key",
        "store_key",
        "sale_quantity",
        AMOUNT_PAID,
    )
    priced_sales = sales.where(
        (col("sale_quantity") > 0) & (col(AMOUNT_PAID) > 0)
    ).select(*columns, (col(AMOUNT_PAID) / col("sale_quantity")).alias("unit_price"))
    medians = exact_quantiles(
        priced_sales, "unit_price", ["product_key"], {"usual_price": "0.5"}
    )
    baseline_prices = materialize(medians.where(col("size") >= min_sales).drop("size"))
    price_columns = ("unit_price", "usual_price")
    # The tolerance stops floating-point error from flagging a price exactly at the threshold.
    is_outlier = greatest(*price_columns) > least(*price_columns) * (
        factor * (1 + 1e-14)
    )
    return enrich(priced_sales, Lookup(baseline_prices, ("product_key",))).where(
        is_outlier
    )


def supplier_price_comparison(products: DataFrame) -> DataFrame:
    """Find the cheapest offer for articles with multiple suppliers, ignoring case and padding."""
    cheapest = F.min(struct("product_price", "supplier_key"))
    return (
        products.dropna(subset=["product_name"])
        .where(col("product_price").isNotNull())
        .groupBy(*[trim_and_lower(name).alias(name) for name in ARTICLE_COLUMNS])
        .agg(
            F.min("product_key").alias("article_key"),
            count("*").alias("offers"),
            count_distinct("supplier_key").alias("suppliers"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            cheapest["supplier_key"].alias("cheapest_supplier_key"),
        )
        .where(col("suppliers") > 1)
        .drop(*ARTICLE_COLUMNS)
    )
