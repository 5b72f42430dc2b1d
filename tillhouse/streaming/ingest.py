"""Streaming ingestion of sales into append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import month_key, utc_date
from tillhouse.functions.keys import fingerprint
from tillhouse.functions.money import total
from tillhouse.jobs.increments import merge_batch
from tillhouse.jobs.load import REJECTED_FILES_TABLE, log_files
from tillhouse.model import FACT_TABLE, FEED_COLUMNS
from tillhouse.operators.lookups import filter_new_rows
from tillhouse.plans.marts import AMOUNT_PAID
from tillhouse.plans.star import fact, cast_feed_records
from tillhouse.sources.exports import RejectedFileTracker, read_accepted_records
from tillhouse.sources.records import CsvFiles, escape_glob
from tillhouse.sources.scratch import temporarily
from tillhouse.sources.splits import limit_listing_parallelism
from tillhouse.sources.stores import ParquetStore
from tillhouse.streaming.sinks import start

DISTINCT_SALES = "distinct_sales"
ON_TIME_SALES = "on_time_sales"
IRREGULAR_SALES = "irregular_sales"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def feed_to_star(
    pattern: str,
    store: ParquetStore,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Stream incoming CSV exports directly into the fact table and its dimensions.

    Files with an invalid header are recorded in ``files_set_aside``. Each file is read only once,
    so an export's name must not match ``pattern`` until it is fully written.
    """
    spark = store.spark
    limit_listing_parallelism(spark)

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        batch_name = f"feed-{batch_id}"
        tracker = RejectedFileTracker(spark)
        # The stream carries only paths, at most ``files_per_batch``, so large files can be split.
        files = CsvFiles(spark, *[escape_glob(path) for (path,) in paths_df.collect()])
        with temporarily(
            cast_feed_records(read_accepted_records(files, tracker))
        ) as sales_df:
            log_files(tracker.files(), "set aside for its header", REJECTED_FILES_TABLE)
            store.append_once(REJECTED_FILES_TABLE, batch_name, tracker.files())
            merge_batch(sales_df, store, batch_name)

    # By default Spark would ignore an export that lands with a modification time over a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    stream_df = reader.load(pattern, "binaryFile", _BINARY_FILE_SCHEMA).select("path")
    store.declare(
        FACT_TABLE,
        fact(cast_feed_records(read_accepted_records(CsvFiles(spark)))).schema,
    )
    return start(stream_df, store, "feed_to_star", write_batch, every=every)


def deduplicate_sales(
    sales_df: DataFrame, store: ParquetStore, every: str | None = None
) -> StreamingQuery:
    """Append new sales to ``distinct_sales``, dropping duplicates however late they arrive.

    Batches are deduplicated against the target table, so no state store is needed. Duplicates share
    a sale date, so a batch is compared only with fingerprints in the matching month partitions.
    Duplicates within a batch are combined map-side, before any shuffle.
    """
    fingerprinted_df = sales_df.select(
        *FEED_COLUMNS,
        fingerprint(sales_df, FEED_COLUMNS).alias("fingerprint"),
        coalesce(month_key("sale_date"), lit(0)).alias("sale_month"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily(batch_df.distinct()) as incoming_df:
            if store.has_table(DISTINCT_SALES):
                months = incoming_df.agg(collect_set("sale_month")).first()[0]
                existing_df = store.read(DISTINCT_SALES).where(
                    col("sale_month").isin(months)
                )
                incoming_df = filter_new_rows(incoming_df, existing_df, "fingerprint")
            store.append_once(
                DISTINCT_SALES, f"stream-{batch_id}", incoming_df, ["sale_month"]
            )

    store.declare(DISTINCT_SALES, fingerprinted_df.schema)
    return start(fingerprinted_df, store, DISTINCT_SALES, write_batch, every=every)


def route_late_sales(
    sales_df: DataFrame,
    store: ParquetStore,
    grace_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Route sales to ``on_time_sales``, or to ``irregular_sales`` with a ``status`` column.

    A sale is ``late`` if it was loaded more than ``grace_days`` after its sale date, ``future`` if
    it was loaded before that date, and ``undated`` if the date is null.
    """
    delay_days = datediff(utc_date("loaded_at"), "sale_date")
    status = (
        when(col("sale_date").isNull(), "undated")
        .when(delay_days < 0, "future")
        .when(delay_days > grace_days, "late")
        .otherwise("on_time")
    )

    def split_by_status(df: DataFrame) -> dict[str, DataFrame]:
        irregular_df = df.where(status != "on_time").withColumn("status", status)
        return {
            ON_TIME_SALES: df.where(status == "on_time"),
            IRREGULAR_SALES: irregular_df,
        }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = split_by_status(batch_df)
        batch_name = f"stream-{batch_id}"
        run_concurrently(
            store.spark,
            lambda name: store.append_once(name, batch_name, tables[name]),
            tables,
        )

    for name, df in split_by_status(sales_df).items():
        store.declare(name, df.schema)
    return start(sales_df, store, "route_late_sales", write_batch, every=every)


def lateness_report(store: ParquetStore) -> DataFrame:
    """Aggregate order count, revenue and max delay by load date and status across both tables."""
    on_time_df = store.read(ON_TIME_SALES).withColumn("status", lit("on_time"))
    load_date = utc_date("loaded_at")
    return (
        on_time_df.unionByName(store.read(IRREGULAR_SALES))
        .groupBy(load_date.alias("load_date"), "status")
        .agg(
            count("*").alias("orders_count"),
            total(AMOUNT_PAID).alias("total_revenue"),
            F.max(datediff(load_date, "sale_date")).alias("max_delay_days"),
        )
    )
