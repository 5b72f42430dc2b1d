"""Tests for batch job idempotency, crash recovery and side effects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import input_file_name, length, lit
from support import (
    INEXACT_COLUMNS,
    SimulatedCrash,
    assert_same_table,
    crash_at,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

from tillhouse import model
from tillhouse.jobs import exports, increments
from tillhouse.plans.changes import get_latest_attributes
from tillhouse.plans.marts import MARTS, STANDARD_MARTS
from tillhouse.queries.statements import statement
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import SharedPath
from tillhouse.sources.stores import ParquetStore


@pytest.fixture(scope="module")
def data(spark, awkward_data) -> Dataset:
    return Dataset(spark, awkward_data)


def list_data_files(store: ParquetStore, table: str) -> set[str]:
    return set(store.path(table).data_files())


def test_merge_recovers_from_crash_without_duplicating_or_modifying_rows(data, store):
    initial_counts = increments.copy_star(data.star, store)
    initial_files = {table: list_data_files(store, table) for table in initial_counts}
    with crash_at(SharedPath, "move_to", 5), pytest.raises(SimulatedCrash):
        increments.merge_batch(data.staged_sales, store, "monday")
    increments.merge_batch(data.staged_sales, store, "monday")
    increments.merge_batch(data.staged_sales, store, "tuesday")

    assert (
        store.count(model.FACT_TABLE)
        == initial_counts[model.FACT_TABLE] + 2 * data.staged_sales.count()
    )
    assert all(
        files <= list_data_files(store, table) for table, files in initial_files.items()
    )
    added_df = store.read(model.FACT_TABLE).where(length("customer_key") == 64)
    for table, key in model.DIMENSION_KEYS.items():
        keys = collect_sorted_tuples(store.read(table), key)
        assert len(keys) == len(set(keys))
        assert set(collect_sorted_tuples(added_df, key)) <= set(keys)


def test_dimension_upsert_is_idempotent(data, store):
    table = model.CUSTOMER.table
    customers_df = get_latest_attributes(data.staged_sales, model.CUSTOMER).drop(
        "last_sale_date"
    )
    store.write(
        table,
        customers_df.withColumn("customer_age", lit(-5))
        .limit(3)
        .union(data.star.customers),
    )
    first_upsert_df = increments.upsert_dimension(
        data.staged_sales, store, model.CUSTOMER
    )
    assert dict(
        collect_sorted_tuples(first_upsert_df.groupBy("change").count())
    ).keys() == {"inserted", "updated", "unchanged"}
    second_upsert_df = increments.upsert_dimension(
        data.staged_sales, store, model.CUSTOMER
    )
    assert collect_sorted_tuples(second_upsert_df.select("change").distinct()) == [
        ("unchanged",)
    ]
    assert_same_table(store.read(table), first_upsert_df.drop("change"))


def test_time_mart_refresh_is_idempotent(data, store):
    increments.init_time_mart(data.star, store)
    for _ in range(2):
        refreshed_df = increments.refresh_time_mart(data.staged_sales, store, "monday")
        assert_same_table(
            refreshed_df, run_sql(statement("refresh_time_mart"), data.folder)
        )


def test_monthly_partitions_are_appended_and_read_independently(data, store):
    increments.init_monthly_fact(data.star, store)
    files_before = list_data_files(store, increments.MONTHLY_FACT)
    december_df = data.staged_sales.where("sale_date = date '2021-12-20'")
    for _ in range(2):
        increments.append_to_monthly_fact(december_df, store, "late")
    files_after = list_data_files(store, increments.MONTHLY_FACT)
    assert files_before < files_after
    assert {file.split("/")[0] for file in files_after - files_before} == {
        "sale_month=202112"
    }
    assert (
        store.count(increments.MONTHLY_FACT)
        == data.star.sales.count() + december_df.count()
    )
    for month, partition_dir in (
        (202112, "sale_month=202112"),
        (None, "__HIVE_DEFAULT_PARTITION__"),
    ):
        files = collect_sorted_tuples(
            increments.read_month(store, month).select(input_file_name()).distinct()
        )
        assert files and all(partition_dir in file for (file,) in files)


def test_snowflake_export_joins_back_to_original_dimensions(data, store):
    exports.export_snowflake(data.star, store)
    locations_df = store.read(exports.LOCATION_TABLE)
    for entity in (model.STORE, model.SUPPLIER):
        original_df = data.star.table(entity.table)
        column_mapping = {
            column: f"{entity.name}_{column}" for column in ("country", "city")
        }
        joined_df = store.read(f"snowflake_{entity.name}").join(
            locations_df, "location_key"
        )
        assert_same_table(
            joined_df.withColumnsRenamed(column_mapping).select(original_df.columns),
            original_df,
        )


def test_document_export_round_trips_and_overwrites_previous_export(
    spark, data, tmp_path
):
    previous_export_dir = tmp_path / STANDARD_MARTS[0]
    previous_export_dir.mkdir()
    (previous_export_dir / "old.json").write_text(
        '{"document_id": "old", "document": {}}'
    )
    exports.export_documents(data.star, str(tmp_path))
    exported = collect_rows(exports.read_documents(spark, str(tmp_path)))

    def round_inexact_columns(row: dict) -> dict:
        return {k: round(v, 9) if k in INEXACT_COLUMNS else v for k, v in row.items()}

    def build_document_id(mart: str, row: dict) -> str:
        if mart != "report_time_sales":
            return row[MARTS[mart].key[0]]
        return "-".join(
            "null" if row[column] is None else f"{row[column]:02d}"
            for column in MARTS[mart].key
        )

    expected = {
        (mart, build_document_id(mart, row)): round_inexact_columns(row)
        for mart in STANDARD_MARTS
        for row in collect_rows(run_sql(statement(mart), data.folder))
    }
    assert len(exported) == len(expected)
    assert {
        (row["collection"], row["document_id"]): round_inexact_columns(
            json.loads(row["document"])
        )
        for row in exported
    } == expected
    assert not (previous_export_dir / "old.json").exists()


def test_graph_export_writes_dimension_rows_as_nodes(data, store):
    exports.export_graph(data.star, store)
    assert_same_table(store.read("nodes_product"), data.star.products)
    assert {name.split("_")[0] for name in store.names()} == {"nodes", "edges"}
    assert len(store.names()) == 7
