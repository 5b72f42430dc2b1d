"""Replay archived data through the jobs that process live data, for example in backfills."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_extract, when

from tillhouse.sources.scratch import create_scratch_folder


def unpack_archive(feed_files: DataFrame) -> str:
    """Unpack archived exports into a new shared folder and return a glob for its CSV files.

    Files are written by the executors. Spark cannot set output file names, so each export becomes
    a partition folder ``export=<file_id>``, suffixed with ``.csv`` if the original name was. A glob
    matches the folder as it would a file. ``with_archived_names`` restores the original names.
    """
    spark = feed_files.sparkSession
    folder = create_scratch_folder(spark)
    suffix = when(col("file_name").endswith(".csv"), "csv")
    exports_df = feed_files.select(
        concat_ws(".", "file_id", suffix).alias("export"), "content"
    )
    repartitioned_df = exports_df.repartition(
        spark.sparkContext.defaultParallelism, "export"
    )
    repartitioned_df.write.mode("append").partitionBy("export").text(str(folder))
    return f"{folder}/*.csv"


def archived_file_id(path_col: str) -> Column:
    """Extract the ``file_id`` from the path of an export written by ``unpack_archive``."""
    return regexp_extract(path_col, r"/export=(-?\d+)[^/]*/[^/]*$", 1).try_cast(
        "bigint"
    )


def with_archived_names(feed_files: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``file``, the temporary path of an unpacked export, with its archived ID and name."""
    keyed_df = files.select(
        archived_file_id("file").alias("file_id"), *files.drop("file").columns
    )
    return feed_files.select("file_id", "file_name").join(keyed_df, "file_id")


def as_stream(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Stream the Parquet table read from ``path`` in roughly ``num_batches`` micro-batches.

    The files are streamed in place. If there are too few, the table is first rewritten as more
    files in a scratch folder.
    """
    spark = df.sparkSession
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = str(create_scratch_folder(spark))
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(path)
