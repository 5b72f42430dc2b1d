"""Tests that approximate queries stay within their error bounds of exact pandas results."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from support import collect_sorted_tuples, with_sales, write_dataset

from tillhouse.plans.estimates import (
    estimate_active_customers,
    category_overlap,
    customer_sketches,
)
from tillhouse.queries import estimates
from tillhouse.sources.dataset import Dataset

NUM_SALES = 150_000
COUNTRIES = ["big", "big", "small", None]
CATEGORIES = ["Toy", "toy ", "Food", "Cage", None]


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    """Generate sales skewed by customer, product and amount, exceeding customer sketch capacity."""
    rng = np.random.default_rng(0)
    is_hot = rng.random(NUM_SALES) < 1 / 3
    amounts = np.where(is_hot, 9.99, rng.lognormal(3, 1, NUM_SALES).round(2) - 5)
    return pd.DataFrame(
        {
            "source_sale_id": rng.integers(0, 100, NUM_SALES),
            "customer_key": np.where(
                is_hot, 0, rng.integers(0, 90_000, NUM_SALES)
            ).astype(str),
            "product_key": np.minimum(
                rng.zipf(1.15, NUM_SALES), rng.integers(1, 40_000, NUM_SALES)
            ).astype(str),
            "store_key": rng.choice(
                list("01234"), NUM_SALES, p=[0.6, 0.3, 0.001, 0.089, 0.01]
            ),
            "date_key": rng.integers(0, 5, NUM_SALES),
            "sale_total_price": pd.Series(amounts.round(2)).mask(
                rng.random(NUM_SALES) < 0.01
            ),
        }
    )


def date_for_key(key: int) -> dt.date:
    return dt.date(2022 + key // 2, 1 + key % 2, 1)


@pytest.fixture(scope="module")
def folder(sales, tmp_path_factory) -> str:
    tables = {
        "wh_sales": sales.astype(object).where(sales.notna(), None).to_dict("records"),
        "wh_dates": [
            {"date_key": key, "full_date": date_for_key(key)} for key in range(4)
        ],
        "wh_stores": [
            {"store_key": str(n), "store_country": c} for n, c in enumerate(COUNTRIES)
        ],
        "wh_products": [
            {"product_key": str(n), "product_category": CATEGORIES[n % 5]}
            for n in range(30_000)
        ],
        "wh_customers": [{"customer_key": str(n)} for n in range(80_000)],
    }
    return write_dataset(tmp_path_factory.mktemp("estimates"), tables)


def filter_by_country(sales: pd.DataFrame, country: str | None) -> pd.DataFrame:
    return sales[
        sales.store_key.isin([str(n) for n, c in enumerate(COUNTRIES) if c == country])
    ]


def filter_by_period(
    sales: pd.DataFrame, year: int | None, month: int | None = None
) -> pd.DataFrame:
    date_keys = [
        k
        for k in range(4)
        if year in (None, date_for_key(k).year)
        and month in (None, date_for_key(k).month)
    ]
    return sales[sales.date_key.isin(date_keys)]


def test_active_customers(spark, folder, sales):
    rows = collect_sorted_tuples(estimates.approx_active_customers(spark, folder))
    assert len(rows) == 3 * (4 + 2 + 1)
    for level, country, year, month, order_count, customer_count in rows:
        group_pdf = filter_by_period(filter_by_country(sales, country), year, month)
        assert level == ("month" if month else "year" if year else "all")
        assert order_count == len(group_pdf)
        assert customer_count == pytest.approx(
            group_pdf.customer_key.nunique(), rel=0.03
        )


def test_duplicate_sales_do_not_change_customer_estimates(spark, folder):
    def estimate_customer_counts(star):
        return estimate_active_customers(customer_sketches(star)).drop("orders_count")

    star = Dataset(spark, folder).star
    star_with_duplicates = with_sales(star, star.sales.union(star.sales).repartition(5))
    for estimator in (estimate_customer_counts, category_overlap):
        assert collect_sorted_tuples(
            estimator(star_with_duplicates)
        ) == collect_sorted_tuples(estimator(star))


def test_category_overlap(spark, folder, sales):
    product_ids = sales.product_key.astype(int)
    buyers = {
        category: set(
            sales.customer_key[(product_ids % 5 == index) & (product_ids < 30_000)]
        )
        for index, category in enumerate(CATEGORIES[:4])
    }
    rows = collect_sorted_tuples(estimates.approx_category_overlap(spark, folder))
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers), 2))
    for a, b, union_count, intersection_count in rows:
        tolerance = 0.03 * len(buyers[a] | buyers[b])
        assert union_count == pytest.approx(len(buyers[a] | buyers[b]), abs=tolerance)
        assert intersection_count == pytest.approx(
            len(buyers[a] & buyers[b]), abs=tolerance
        )


def test_sale_amount_quantiles(spark, folder, sales):
    rows = collect_sorted_tuples(estimates.approx_check_quantiles(spark, folder))
    assert len(rows) == 4 * 5
    for level, country, percentile, group_size, amount in rows:
        group_pdf = (
            sales[sales.store_key != "4"]
            if level == "all"
            else filter_by_country(sales, country)
        )
        values = group_pdf.sale_total_price.dropna()
        min_rank = (values < amount).sum() + 1
        max_rank = (values <= amount).sum()
        tolerance = 0.001 * group_size + 1
        assert group_size == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * group_size
            <= max_rank + tolerance
        )


def test_best_sellers(spark, folder, sales):
    rows = collect_sorted_tuples(estimates.approx_best_sellers(spark, folder))
    for year in (2022, 2023):
        counts = filter_by_period(sales, year).product_key.value_counts()
        total_count = counts.sum()
        reported = {
            product: (estimate, n) for y, product, estimate, n in rows if y == year
        }
        assert set(counts[counts >= 0.005 * total_count].index) <= set(reported)
        assert set(reported) <= set(counts[counts >= 0.003 * total_count].index)
        for product, metrics in reported.items():
            assert metrics == (
                pytest.approx(counts[product], abs=0.002 * total_count),
                total_count,
            )


def test_customer_percentiles(spark, folder, sales):
    result_pdf = estimates.approx_customer_percentiles(spark, folder).toPandas()
    valid_sales_pdf = sales[sales.customer_key.astype(int) < 80_000].dropna(
        subset="sale_total_price"
    )
    exact_totals = (
        valid_sales_pdf.groupby("customer_key").sale_total_price.sum().round(2)
    )
    assert (
        result_pdf.set_index("customer_key").total_purchases.to_dict()
        == exact_totals.to_dict()
    )
    exact_percentiles = (
        100 * (result_pdf.total_purchases.rank(method="min") - 1) / len(result_pdf)
    )
    assert (result_pdf.percentile - exact_percentiles).abs().max() < 0.5
    assert result_pdf.sort_values("total_purchases").percentile.is_monotonic_increasing
    assert result_pdf.groupby("total_purchases").percentile.nunique().max() == 1


def test_sample_by_country(spark, folder, sales):
    sample_pdf = estimates.sample_sales_by_country(spark, folder).toPandas()
    for country in set(COUNTRIES):
        stratum_size = len(filter_by_country(sales, country))
        stratum_sample_pdf = filter_by_country(sample_pdf, country)
        assert len(stratum_sample_pdf) == math.ceil(stratum_size / 100)
        assert set(stratum_sample_pdf.weight) == {
            stratum_size / len(stratum_sample_pdf)
        }
    population_pdf = sales[sales.store_key != "4"]
    for key in range(5):
        weighted_share = (
            sample_pdf.weight[sample_pdf.date_key <= key].sum()
            / sample_pdf.weight.sum()
        )
        assert weighted_share == pytest.approx(
            (population_pdf.date_key <= key).mean(), abs=3 / math.sqrt(len(sample_pdf))
        )
