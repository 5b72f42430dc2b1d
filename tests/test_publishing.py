"""Test that publishing is atomic and incrementally refreshed marts match a full rebuild."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from support import (
    SimulatedCrash,
    assert_same_table,
    crash_at,
    frame,
    collect_sorted_tuples,
)

from tillhouse.jobs import increments, publishing, refresh
from tillhouse.model import FACT_TABLE
from tillhouse.plans.marts import ENTITY_MARTS, build_marts
from tillhouse.sources.dataset import Dataset, StarSchema
from tillhouse.sources.releases import Releases
from tillhouse.sources.stores import ParquetStore


@pytest.fixture
def releases(spark, tmp_path) -> Releases:
    return Releases(spark, str(tmp_path / "releases"))


def staged(spark, *amounts: float):
    return frame(
        spark, "staged_sales", [{"sale_total_price": amount} for amount in amounts]
    )


def test_corrupt_table_blocks_publish_and_is_marked_pending(spark, releases):
    run = publishing.Run(releases, "first")
    run.write(
        {FACT_TABLE: spark.sql("SELECT explode(array(1D, 2D, NULL)) sale_total_price")},
        "",
    )
    # Corrupt the data without changing the file name or row count.
    (file,) = Path(str(run.store.path(FACT_TABLE))).glob("*.parquet")
    corrupt_file = file.with_name("_damaged")
    pq.write_table(pq.read_table(file).take([0, 0, 2]), corrupt_file)
    (run.store.path(FACT_TABLE) / file.name).write_bytes(corrupt_file.read_bytes())
    assert run.pending([FACT_TABLE], "") == []
    with pytest.raises(
        publishing.CorruptRunError, match="1, 'total_revenue': 3.0} but holds"
    ):
        run.publish([FACT_TABLE])
    assert (releases.history(), run.pending([FACT_TABLE], "")) == ([], [FACT_TABLE])


def test_refreshed_marts_match_full_rebuild(spark, store, releases, awkward_data):
    data = Dataset(spark, awkward_data)
    sales = data.staged_sales
    in_first_batch = col("sale_quantity").eqNullSafe(1)
    batches = {
        "first": sales.where(in_first_batch),
        "next": sales.where(~in_first_batch),
    }
    increments.copy_star(data.star, store)
    refresh.init_marts(data.star, releases)
    store.path(FACT_TABLE).move_to(store.path("out_of_reach"))
    refresh.refresh_marts(batches["first"], store, releases, "first")
    with crash_at(ParquetStore, "write", 2), pytest.raises(SimulatedCrash):
        refresh.refresh_marts(batches["next"], store, releases, "next")
    for name in ("next", "first", "next"):
        refresh.refresh_marts(batches[name], store, releases, name)
    assert releases.history() == ["0-start", "1-first", "2-next"]

    store.path("out_of_reach").move_to(store.path(FACT_TABLE))
    for name, batch in batches.items():
        increments.merge_batch(batch, store, name)
    for name, rebuilt_df in build_marts(StarSchema(store.read), ENTITY_MARTS).items():
        assert releases.open().read(name).dtypes == rebuilt_df.dtypes
        assert_same_table(releases.open().read(name), rebuilt_df)


def test_distinct_buyer_counts_are_exact_across_batches_and_bitmaps(spark, store):
    def make_sales(start: int, end: int, date_key: int):
        return spark.range(start, end).selectExpr(
            "string(id) customer_key", f"{date_key} date_key"
        )

    refresh.update_buyer_bitmaps(make_sales(0, 70_000, 20231231), store, "stored")
    batch = make_sales(60_000, 80_000, 20231201).union(
        make_sales(79_000, 81_000, 20240101)
    )
    with crash_at(ParquetStore, "append_once", 1), pytest.raises(SimulatedCrash):
        refresh.update_buyer_bitmaps(batch, store, "batch")
    refresh.update_buyer_bitmaps(batch, store, "batch")
    assert collect_sorted_tuples(refresh.count_active_customers(store)) == [
        *[
            ("all", None, None, 81_000),
            ("month", 2023, 12, 80_000),
            ("month", 2024, 1, 2000),
        ],
        *[("year", 2023, None, 80_000), ("year", 2024, None, 2000)],
    ]
    assert (
        store.read(refresh.CUSTOMER_NUMBERS).agg(F.max("number")).first()[0] == 81_000
    )
