"""Streaming results match batch results despite out-of-order data, crashes and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from awkward import generate_edge_case_tables
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, datediff, explode, lit, md5, substring
from support import (
    SimulatedCrash,
    arrow_table,
    assert_same_table,
    crash_at,
    csv_text,
    count_scanned_rows,
    run_sql,
    collect_sorted_tuples,
)

from tillhouse import model
from tillhouse.jobs.load import REJECTED_FILES_TABLE
from tillhouse.queries.statements import statement
from tillhouse.sources.dataset import DATASET_TYPES, Dataset
from tillhouse.sources.folders import SharedPath
from tillhouse.sources.stores import ParquetStore
from tillhouse.streaming import ingest, live_tables, sinks

STAGED_TYPES = DATASET_TYPES["staged_sales"]

# Maps each query name to two callables: start_query(sales, store, customers), read_result(store).
STREAMS = {
    "stream_monthly_sales": (
        lambda sales, store, _: live_tables.upsert_monthly_sales(sales, store),
        lambda store: live_tables.monthly_sales_table(store).read(),
    ),
    "stream_product_upsert": (
        lambda sales, store, _: live_tables.upsert_dimension(
            sales, store, model.PRODUCT
        ),
        lambda store: live_tables.dimension_table(store, model.PRODUCT).read(),
    ),
    "stream_store_leaderboard": (
        lambda sales, store, _: live_tables.upsert_store_leaderboard(sales, store),
        lambda store: live_tables.leaderboard_table(store).read(),
    ),
    "stream_new_customer_revenue": (
        lambda sales, store, customers: live_tables.upsert_new_customer_revenue(
            sales, customers, store
        ),
        live_tables.read_new_customer_revenue,
    ),
    "stream_customer_spells": (
        lambda sales, store, _: live_tables.upsert_customer_sessions(sales, store),
        live_tables.read_customer_spells,
    ),
    "stream_drop_resent_sales": (
        lambda sales, store, _: ingest.deduplicate_sales(sales, store),
        lambda store: store.read(ingest.DISTINCT_SALES).select(*model.FEED_COLUMNS),
    ),
    "stream_route_late_sales": (
        lambda sales, store, _: ingest.route_late_sales(sales, store),
        ingest.lateness_report,
    ),
}


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a streaming DataFrame of staged sales and a function that adds an input batch."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def add_batch(sales: list[dict]) -> None:
        filename = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(STAGED_TYPES, sales), source_dir / filename)

    return (
        spark.readStream.schema(model.to_ddl(STAGED_TYPES)).parquet(str(source_dir)),
        add_batch,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, store, arrivals, awkward_data, monkeypatch, name
):
    start_query, read_result = STREAMS[name]
    stream_df, add_batch = arrivals
    customers_df = Dataset(spark, awkward_data).star.customers
    sales = generate_edge_case_tables()["staged_sales"]
    random.Random(name).shuffle(sales)

    def reopen_store() -> ParquetStore:
        return ParquetStore(spark, str(store.root))

    def start_failing_query(df, target, stream_name, write_batch, **options):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash

        return sinks.start(df, target, stream_name, write_then_crash, **options)

    add_batch(sales[:200])
    start_query(stream_df, reopen_store(), customers_df).awaitTermination()
    add_batch(sales[200:400])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        for module in (ingest, live_tables):
            patch.setattr(module, "start", start_failing_query)
        start_query(stream_df, reopen_store(), customers_df).awaitTermination()
    add_batch(sales[400:])
    start_query(stream_df, reopen_store(), customers_df).awaitTermination()
    assert_same_table(
        read_result(reopen_store()), run_sql(statement(name), awkward_data)
    )


def test_late_sale_merges_two_sessions(store, arrivals):
    stream_df, add_batch = arrivals

    def ingest_and_get_sessions(*day_offsets: int) -> list[tuple]:
        add_batch(
            [
                {"sale_date": dt.date(2024, 1, 1) + dt.timedelta(offset)}
                for offset in day_offsets
            ]
        )
        live_tables.upsert_customer_sessions(stream_df, store).awaitTermination()
        sessions_df = live_tables.read_customer_spells(store)
        return collect_sorted_tuples(
            sessions_df, datediff("last_day", "first_day"), "orders_count"
        )

    assert ingest_and_get_sessions(0, 60) == [(0, 1), (0, 1)]
    assert ingest_and_get_sessions(30) == [(60, 3)]


def test_refund_promotes_runner_up_to_leaderboard(store, arrivals):
    stream_df, add_batch = arrivals

    def ingest_and_get_top_revenue(**revenue_by_store: float) -> list[tuple]:
        sale_date = dt.date(2024, 1, 3)
        add_batch(
            [
                {"sale_date": sale_date, "store_name": name, "sale_total_price": amount}
                for name, amount in revenue_by_store.items()
            ]
        )
        live_tables.upsert_store_leaderboard(stream_df, store, k=1).awaitTermination()
        return collect_sorted_tuples(
            live_tables.leaderboard_table(store).read(), "total_revenue"
        )

    assert ingest_and_get_top_revenue(north=9.0, south=5.0) == [(9.0,)]
    assert ingest_and_get_top_revenue(north=-8.0) == [(5.0,)]


def test_keyed_table_reads_from_latest_snapshot_and_skips_uncommitted_batches(
    spark, store
):
    table = sinks.KeyedTable(store, "t", ["key"], snapshot_every=2)

    def make_batch(batch_id: int, *keys):
        return spark.range(1).select(
            explode(lit(list(keys)).cast("array<int>")).alias("key"), lit(batch_id)
        )

    for batch_id, keys in enumerate([(1, 2, None), (2, 3), (3,), (None,)]):
        table.replace(batch_id, make_batch(batch_id, *keys).toDF("key", "batch"))
    with crash_at(SharedPath, "write_text", 0), pytest.raises(SimulatedCrash):
        table.replace(4, make_batch(4, 1).toDF("key", "batch"))
    assert collect_sorted_tuples(table.read()) == [(1, 0), (2, 1), (3, 2), (None, 3)]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2
    assert collect_sorted_tuples(
        table.read(matching=make_batch(0, 2, None).select("key"))
    ) == [(2, 1), (None, 3)]


def test_keyed_table_prunes_partitions_and_expires_old_versions(spark, store):
    table = sinks.KeyedTable(store, "t", ["id"], part=col("id") % 4, snapshot_every=2)
    table.replace(0, spark.range(8).withColumn("batch", lit(0)))
    for batch_id in range(1, 7):
        table.replace(batch_id, spark.range(1, 2).withColumn("batch", lit(batch_id)))
    matched_df = table.read(matching=spark.range(2, 3))
    assert collect_sorted_tuples(matched_df) == [(2, 0)]
    assert {file.split("/")[-2] for file in matched_df.inputFiles()} == {"part=p2"}
    assert collect_sorted_tuples(table.read()) == [
        (key, 6 if key == 1 else 0) for key in range(8)
    ]
    assert sorted(name.lstrip("0") for name in store.path("t").names()) == [
        "2-snapshot",
        "4-snapshot",
        "5-changes",
        "6-changes",
        "6-snapshot",
    ]


def test_keyed_table_lookup_of_few_keys_skips_most_rows(spark, store):
    table = sinks.KeyedTable(store, "t", ["key"], part=substring("key", 1, 1))
    df = spark.range(1_000_000).select("id", md5(col("id").cast("string")).alias("key"))
    table.replace(0, df)
    matched_df = table.read(matching=df.where("id < 100").select("key"))
    assert count_scanned_rows(matched_df) <= 110_000
    assert collect_sorted_tuples(matched_df, "id") == [(n,) for n in range(100)]


def test_keyed_table_lookup_scan_stays_bounded_as_table_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sinks, "_MOST_SCANS", 0)
    table = sinks.KeyedTable(store, "t", ["key"], snapshot_every=1, file_rows=500)
    for batch_id, row_count in enumerate([2_000, 12_000], start=1):
        df = spark.range(row_count).selectExpr(
            "id", f"{batch_id} AS batch", "md5(string(id)) AS key"
        )
        table.replace(batch_id, df)
        matched_df = table.read(matching=df.where("id < 3").select("key"))
        assert count_scanned_rows(matched_df) <= 3 * 500
        assert collect_sorted_tuples(matched_df, "id", "batch") == [
            (n, batch_id) for n in range(3)
        ]
        assert table.read().count() == row_count


def test_keyed_table_returns_latest_value_per_key_across_snapshots(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sinks, "_KEYS_PER_SCAN", 7)
    table = sinks.KeyedTable(
        store, "t", ["key"], substring("key", 1, 1), 2, file_rows=2
    )
    batches = [["a1", "b1", "", None], ["c1"], [f"a{n}" for n in range(30)], ["b2"]]
    batches += [[f"b{n}" for n in range(2, 30)], ["a3", "b3", None]]
    expected = {}
    for batch_id, keys in enumerate(batches):
        df = spark.createDataFrame(pa.table({"key": keys}))
        table.replace(batch_id, df.withColumn("batch", lit(batch_id)))
        expected |= dict.fromkeys(keys, batch_id)
    assert Counter(collect_sorted_tuples(table.read())) == Counter(expected.items())
    file_scan_keys = [*filter(None, expected), "", "a99", "z"][::2]
    page_scan_keys = ["", "a3", "a4", "b9"]
    for keys in (file_scan_keys, page_scan_keys, [*page_scan_keys, None], ["z"], []):
        keys_df = spark.createDataFrame(pa.table({"key": pa.array(keys, pa.string())}))
        expected_rows = [(key, expected[key]) for key in keys if key in expected]
        assert Counter(collect_sorted_tuples(table.read(matching=keys_df))) == Counter(
            expected_rows
        )


def test_keyed_table_skips_pages_when_keys_span_multiple_scans(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sinks, "_KEYS_PER_SCAN", 10)
    table = sinks.KeyedTable(store, "t", ["key"], snapshot_every=1, file_rows=100_000)
    df = spark.range(300_000).select("id", md5(col("id").cast("string")).alias("key"))
    table.replace(1, df)
    matched_df = table.read(matching=df.where("id < 35").select("key"))
    assert count_scanned_rows(matched_df) <= 40_000
    assert collect_sorted_tuples(matched_df, "id") == [(n,) for n in range(35)]


def test_landing_file_listing_avoids_one_task_per_file(spark, store, tmp_path):
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    file_count = 3 * max(32, spark.sparkContext.defaultParallelism)
    for index in range(file_count):
        (tmp_path / f"{index}.csv").write_text(csv_text([{"id": index}]))
    query = ingest.feed_to_star(f"{tmp_path}/*.csv", store)
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < file_count
    assert collect_sorted_tuples(store.read(model.FACT_TABLE), "source_sale_id") == [
        (n,) for n in range(file_count)
    ]


def test_landing_files_are_ingested_exactly_once_despite_crash(store, tmp_path):
    def write_landing_file(
        filename: str, customers: str, columns=model.FEED_COLUMNS
    ) -> None:
        sales = [
            {"customer_first_name": customer, "sale_date": "1/2/2025"}
            for customer in customers
        ]
        (tmp_path / filename).write_text(csv_text(sales, columns))

    def run_ingestion() -> None:
        ingest.feed_to_star(f"{tmp_path}/*.csv", store).awaitTermination()

    write_landing_file("first.csv", "aab")
    write_landing_file("upload.csv.tmp", "x")
    run_ingestion()
    write_landing_file("second.csv", "bc")
    os.utime(tmp_path / "second.csv", (1e9, 1e9))
    write_landing_file("reordered.csv", "y", model.FEED_COLUMNS[::-1])
    with crash_at(SharedPath, "move_to", 6), pytest.raises(StreamingQueryException):
        run_ingestion()
    run_ingestion()

    assert store.count(model.FACT_TABLE) == 5
    assert collect_sorted_tuples(store.read("dim_customer"), "customer_first_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_tuples(store.read("dim_date"), "date_key") == [(20250102,)]
    assert collect_sorted_tuples(store.read(REJECTED_FILES_TABLE)) == [
        (f"file:{tmp_path}/reordered.csv",)
    ]
