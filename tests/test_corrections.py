"""Tests for star schema corrections and related queries against hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, sha2, xxhash64
from support import (
    SimulatedCrash,
    crash_at,
    frame,
    make_star,
    collect_sorted_tuples,
    write_dataset,
)

from tillhouse import model
from tillhouse.jobs import compaction, corrections, increments
from tillhouse.plans.bridges import revenue_bridge
from tillhouse.plans.estimates import category_overlap
from tillhouse.queries.building_blocks import dedup_by_key
from tillhouse.sources.folders import SharedPath

KEYS = {entity.key: "known" for entity in model.ENTITIES}
DATES = [
    {"date_key": year, "full_date": dt.date(year, 6, 1)} for year in range(2018, 2025)
]


def sale(
    date_key: int | None = 2024, amount: float | None = 1.0, quantity=None, **keys: str
) -> dict:
    return (
        KEYS
        | keys
        | {"date_key": date_key, "sale_total_price": amount, "sale_quantity": quantity}
    )


def test_erasure_is_idempotent_and_purges_previous_versions(spark, store):
    date_keys = {
        "active": [2018, 2023],
        "silent": [2018, None],
        "undated": [None],
        "orphan": [2024],
    }
    star = make_star(
        spark,
        wh_sales=[
            sale(date_key, customer_key=customer)
            for customer in date_keys
            for date_key in date_keys[customer]
        ],
        wh_customers=[
            {"customer_key": customer} for customer in ("active", "silent", "never")
        ],
        wh_dates=DATES,
    )
    increments.copy_star(star, store)
    metrics = corrections.erase_inactive_customers(store)
    assert metrics == {"customers_erased": 3, "sales_made_anonymous": 3}
    assert not any(corrections.erase_inactive_customers(store).values())
    mart_df = store.read(corrections.CUSTOMER_MART)
    assert collect_sorted_tuples(mart_df, "customer_key", "orders_count") == [
        ("active", 2),
        (corrections.ANONYMOUS_CUSTOMER_KEY, 3),
    ]
    for name in (model.FACT_TABLE, model.CUSTOMER.table):
        assert spark.read.parquet(str(store.root / "_previous" / name)).isEmpty()


def test_erasure_excludes_most_active_customer_sales_from_join(
    as_if_large, store, monkeypatch
):
    sales = [sale(2018 if n < 50 else 2024, customer_key=f"c{n}") for n in range(2000)]
    increments.copy_star(make_star(as_if_large, wh_sales=sales, wh_dates=DATES), store)
    original_enrich = corrections.enrich
    join_input_counts = []

    def enrich_spy(df, *lookups):
        if "sale_total_price" in df.columns:
            join_input_counts.append(df.count())
        return original_enrich(df, *lookups)

    monkeypatch.setattr(corrections, "enrich", enrich_spy)
    corrections.erase_inactive_customers(store)
    assert 50 <= sum(join_input_counts) < 150
    expected = [(corrections.ANONYMOUS_CUSTOMER_KEY,)] * 50 + [
        (f"c{n}",) for n in range(50, 2000)
    ]
    assert collect_sorted_tuples(
        store.read(model.FACT_TABLE), "customer_key"
    ) == sorted(expected)


def test_repeated_keys_are_stored_compactly(spark, store):
    key = sha2(pmod(xxhash64("id"), 40_000).cast("string"), 256)
    store.write("keys", spark.range(300_000, numPartitions=1).select(key.alias("key")))
    assert sum(store.file_sizes("keys").values()) < 40_000 * 64


def test_orphan_repair_inserts_placeholders_idempotently(spark, store):
    star = make_star(
        spark,
        wh_sales=[
            sale(20240229, 1.5, product_key="lost", supplier_key="b"),
            sale(20230229, 2.0, product_key="lost", supplier_key="a"),
            sale(None, 4.0),
        ],
        wh_products=[KEYS | {"supplier_key": "unsold"}],
        **{
            table: [KEYS]
            for table in ("wh_customers", "wh_sellers", "wh_stores", "wh_suppliers")
        },
    )
    increments.copy_star(star, store)
    assert corrections.repair_orphans(store) == corrections.repair_orphans(store)
    assert collect_sorted_tuples(store.read(corrections.ADDED_KEYS_TABLE)) == [
        *[("dim_date", "20230229"), ("dim_date", "20240229"), ("dim_product", "lost")],
        *[("dim_supplier", key) for key in ("a", "b", "unsold")],
    ]
    assert collect_sorted_tuples(store.read("dim_date")) == [
        (20230229, *[None] * 5),
        (20240229, dt.date(2024, 2, 29), 2024, 1, 2, 29),
    ]
    assert ("lost", "a") in collect_sorted_tuples(
        store.read("dim_product"), "product_key", "supplier_key"
    )
    assert (
        store.read("report_supplier_sales").agg(F.sum("total_revenue")).first()[0]
        == 7.5
    )


def test_rollback_recovers_from_crash_and_preserves_later_loads(spark, store):
    def make_staged_sales(*rows: tuple):
        columns = ("customer_first_name", "customer_age", "id")
        return frame(spark, "staged_sales", [dict(zip(columns, row)) for row in rows])

    batch_df = make_staged_sales(
        ("a", 20, "bad"), ("a", 30, "1"), ("b", 40, "bad"), ("c", 50, "bad")
    )
    later_batch_df = make_staged_sales(("c", 60, "2"))
    is_invalid = col("id") == "bad"
    increments.merge_batch(batch_df, store, "first")
    increments.merge_batch(later_batch_df, store, "second")
    with crash_at(SharedPath, "move_to", 2), pytest.raises(SimulatedCrash):
        corrections.roll_back_loads(
            batch_df, store, "first", is_invalid, later_batch_df
        )
    for _ in range(2):
        corrections.roll_back_loads(
            batch_df, store, "first", is_invalid, later_batch_df
        )
        assert collect_sorted_tuples(
            store.read(model.FACT_TABLE), "source_sale_id"
        ) == [(1,), (2,)]
        customers = collect_sorted_tuples(
            store.read("dim_customer"), "customer_first_name", "customer_age"
        )
        assert customers == [("a", 30), ("c", 60)]


def test_batch_ids_are_preserved_across_erasure_upsert_and_compaction(spark, store):
    def make_staged_sales(*rows: tuple):
        columns = ("customer_first_name", "customer_age", "id", "sale_date")
        return frame(spark, "staged_sales", [dict(zip(columns, row)) for row in rows])

    def collect_stored_sales() -> list[tuple]:
        joined_df = store.read(model.FACT_TABLE).join(
            store.read("dim_customer"), "customer_key", "full"
        )
        is_anonymous = col("customer_key") == corrections.ANONYMOUS_CUSTOMER_KEY
        return collect_sorted_tuples(
            joined_df, "source_sale_id", "customer_first_name", is_anonymous
        )

    old_date = dt.date(2018, 1, 1)
    recent_date = dt.date(2024, 1, 1)
    batch_df = make_staged_sales(
        ("silent", 20, "1", old_date),
        ("a", 30, "2", recent_date),
        ("b", 40, "3", recent_date),
    )
    later_batch_df = make_staged_sales(("c", 50, "4", recent_date))
    increments.merge_batch(batch_df, store, "first")
    increments.merge_batch(later_batch_df, store, "second")
    assert corrections.erase_inactive_customers(store)["customers_erased"] == 1
    increments.upsert_dimension(
        make_staged_sales(("c", 51, "5", recent_date)), store, model.CUSTOMER
    )
    compaction.compact(store, model.FACT_TABLE)
    increments.merge_batch(batch_df, store, "first")
    assert collect_stored_sales() == [
        (1, None, True),
        (2, "a", False),
        (3, "b", False),
        (4, "c", False),
    ]
    corrections.roll_back_loads(
        batch_df, store, "first", col("id") == "3", later_batch_df
    )
    increments.merge_batch(batch_df, store, "first")
    assert collect_stored_sales() == [(1, None, True), (2, "a", False), (4, "c", False)]
    assert collect_sorted_tuples(store.read("dim_customer"), "customer_age") == [
        (30,),
        (51,),
        (None,),
    ]


def test_revenue_bridge(spark):
    sales = [
        *[
            sale(2020, 10.0, 3, product_key="both"),
            sale(2021, 20.0, 4, product_key="both"),
        ],
        *[
            sale(2020, 0.01, 2, product_key="half"),
            sale(2021, 0.01, 1, product_key="half"),
        ],
        *[
            sale(2020, 7.0, 1, product_key="lost"),
            sale(2021, 5.0, product_key="gained"),
        ],
        *[
            sale(2021, None, 9, product_key="lost"),
            sale(2023, 99.0, 1, product_key="both"),
        ],
    ]
    assert collect_sorted_tuples(
        revenue_bridge(make_star(spark, wh_sales=sales, wh_dates=DATES))
    ) == [(2021, None, 17.01, 25.01, 5.0, 7.0, 3.32, 6.68)]


def test_dedup_keeps_customer_with_only_null_dates(spark, tmp_path):
    sales = [
        sale(None, customer_key="a"),
        sale(None, customer_key="b"),
        sale(customer_key="b"),
    ]
    deduplicated_df = dedup_by_key(spark, write_dataset(tmp_path, {"wh_sales": sales}))
    assert collect_sorted_tuples(deduplicated_df, "customer_key", "date_key") == [
        ("a", None),
        ("b", 2024),
    ]


def test_category_overlap_emits_each_pair_once_for_1000_categories(spark):
    rows = [
        sale(product_key=str(n), customer_key=str(n % 2))
        | {"product_category": f"{n:04}"}
        for n in range(1000)
    ]
    pairs_df = category_overlap(make_star(spark, wh_sales=rows, wh_products=rows))
    assert collect_sorted_tuples(pairs_df.groupBy("both_customers").count()) == [
        (0, 500 * 500),
        (1, 500 * 499),
    ]
