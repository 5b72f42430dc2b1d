"""Configuration of file listing parallelism and input split sizes."""

from __future__ import annotations

from pyspark.sql import DataFrameReader, SparkSession

_FILES_CONF_PREFIX = "spark.sql.files"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism based on cluster size, unless the session already sets it.

    By default Spark launches one task per path, which takes longer than the listing itself and
    returns ten times as much data. The setting persists because streams list files on every batch.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(32, 2 * spark.sparkContext.defaultParallelism)
        )


def create_split_reader(
    spark: SparkSession, part_bytes: int, *, packed: bool
) -> DataFrameReader:
    """Create a reader with input splits of ``part_bytes``, regardless of the executor count.

    If ``packed``, small files are combined into one task; otherwise each task reads one part of one
    file. Split sizes are session-level settings, so the reader uses a copy of the caller's session.
    """
    if part_bytes < 1:
        raise ValueError("a part must have at least one byte")
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(f"{_FILES_CONF_PREFIX}.maxPartitionBytes", part_bytes)
    session.conf.set(
        f"{_FILES_CONF_PREFIX}.openCostInBytes", 0 if packed else part_bytes
    )
    session.conf.set(f"{_FILES_CONF_PREFIX}.minPartitionNum", 1)
    session.conf.unset(f"{_FILES_CONF_PREFIX}.maxPartitionNum")
    return session.read
