"""Tests for audits and market basket analysis against hand-computed results."""

from __future__ import annotations

import datetime as dt

from support import frame, make_star, collect_sorted_tuples

from tillhouse import model
from tillhouse.plans import audits
from tillhouse.plans.baskets import compute_association_metrics, find_frequent_itemsets

KEYS = {entity.key: "known" for entity in model.ENTITIES}


def staged(spark, columns: str, *rows: tuple):
    return frame(
        spark, "staged_sales", [dict(zip(columns.split(), row)) for row in rows]
    )


def make_basket_sales(spark, *baskets):
    sales = [
        KEYS | {"date_key": date_key, "product_key": product}
        for date_key, basket in enumerate(baskets)
        for product in basket
    ]
    return frame(spark, "wh_sales", sales)


def test_reconcile_flags_month_with_missing_sale(spark):
    may = dt.date(2024, 5, 1)
    staged_df = staged(
        spark, "sale_date sale_total_price", (may, 0.1), (may, 0.2), (None, 5.0)
    )
    fact_rows = [
        {"date_key": 20240501, "sale_total_price": 0.3},
        {"sale_total_price": 5.0},
    ]
    assert collect_sorted_tuples(
        audits.reconcile(staged_df, frame(spark, "wh_sales", fact_rows))
    ) == [(202405, 2, 1, 0.3, 0.3, False), (None, 1, 1, 5.0, 5.0, True)]


def test_referential_integrity_reports_orphans_null_keys_and_unused_rows(spark):
    sales = [
        KEYS
        | {"customer_key": customer, "date_key": date_key, "sale_total_price": amount}
        for customer, date_key, amount in [
            ("known", 1, 1.0),
            ("lost", 1, 2.0),
            ("lost", None, 4.0),
        ]
    ]
    customers = [{"customer_key": "known"}, {"customer_key": "idle"}]
    star = make_star(
        spark, wh_sales=sales, wh_customers=customers, wh_dates=[{"date_key": 1}]
    )
    metrics = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(audits.check_referential_integrity(star))
    }
    assert metrics["customer"] == (0, 2, 1, 6.0, 1)
    assert metrics["date"] == (1, 0, 0, 4.0, 0)


def test_detects_key_collision_from_swapped_name_columns(spark):
    columns = "customer_first_name customer_last_name"
    staged_df = staged(
        spark, columns, ("Lee", None), ("Lee", None), (None, "Lee"), ("Kim", None)
    )
    collisions_df = audits.find_key_collisions(staged_df)
    assert collect_sorted_tuples(collisions_df, "entity", "natural_keys", "sales") == [
        ("customer", 2, 3)
    ]


def test_detects_conflicting_and_partially_null_attributes(spark):
    rows = [("a", 30), ("a", 31), ("b", 40), ("b", None), ("c", None)]
    conflicts_df = audits.find_attribute_conflicts(
        staged(spark, "customer_email customer_age", *rows)
    )
    assert collect_sorted_tuples(conflicts_df.where("attribute = 'customer_age'")) == [
        ("customer", "customer_age", 3, 1, 1)
    ]


def test_association_metrics_and_itemsets_include_oversized_baskets(spark):
    def make_oversized_basket(prefix: str) -> list[str]:
        return [*"abc", *(f"{prefix}{index}" for index in range(70))]

    sales_df = make_basket_sales(
        spark,
        "abc",
        make_oversized_basket("x"),
        make_oversized_basket("y"),
        "ab",
        "c",
        "cd",
    )
    assert collect_sorted_tuples(compute_association_metrics(sales_df)) == [
        ("a", "b", 4, 1.0, 1.0, 1.5),
        ("a", "c", 3, 0.75, 0.6, 0.9),
        ("b", "c", 3, 0.75, 0.6, 0.9),
    ]
    assert collect_sorted_tuples(
        find_frequent_itemsets(sales_df), "products", "baskets", "maximal"
    ) == [
        (["a", "b"], 4, False),
        (["a", "b", "c"], 3, True),
        (["a", "c"], 3, False),
        (["b", "c"], 3, False),
    ]
