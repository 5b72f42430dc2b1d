"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.sources.splits import limit_listing_parallelism

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen over all 50 feed columns produces methods too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off-heap: it holds one entry per product or per store and week.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression triples the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    limit_listing_parallelism(spark)
    return spark
