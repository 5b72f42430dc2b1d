"""Readers for point-of-sale CSV exports.

Spark's CSV reader takes column names from one file and matches all others by position, so a
file with reordered columns would load with its values swapped. The readers here check each file's
own header instead.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    btrim,
    coalesce,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
    lower,
    replace,
    to_json,
    transform,
    url_decode,
    when,
)

from tillhouse.model import FEED_COLUMNS
from tillhouse.sources.records import CsvFiles, fields_of
from tillhouse.sources.splits import limit_listing_parallelism

# Quotes inside quoted fields are escaped by doubling; backslash is not an escape character.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv(
    spark: SparkSession,
    pattern: str,
    *,
    multi_line: bool = True,
    positional: bool = False,
) -> DataFrame:
    """Read CSV files with a common header as string columns, failing on a header mismatch.

    ``positional`` skips that check. Without ``multi_line``, quoted fields cannot span lines, but
    Spark can split a large file across tasks.
    """
    limit_listing_parallelism(spark)
    options = {"header": True, "multiLine": multi_line, "enforceSchema": positional}
    return spark.read.options(**_CSV_OPTIONS, **options).csv(pattern)


def normalize_header(fields: Column) -> Column:
    """Trim and lowercase an array of header fields for use as column names."""
    return transform(fields, lambda f: lower(btrim(coalesce(f, lit("")), lit(" \t"))))


def read_accepted_records(
    files: CsvFiles, tracker: RejectedFileTracker | None = None
) -> DataFrame:
    """Read records as strings from files whose normalized header equals ``FEED_COLUMNS``."""
    df = files.records(
        lambda header: normalize_header(fields_of(header)) == _texts(FEED_COLUMNS)
    )
    accepted_df = (tracker.watching(df) if tracker else df).where(
        "layout AND record_number > 0"
    )
    columns = [
        f"get(fields, {index}) AS {name}" for index, name in enumerate(FEED_COLUMNS)
    ]
    return accepted_df.select(fields_of("text").alias("fields")).selectExpr(*columns)


class RejectedFileTracker:
    """Tracks the files that ``read_accepted_records`` rejects, avoiding a second scan.

    Their paths are collected on the driver, which already holds the full file listing.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._seen = spark, Observation()

    def watching(self, df: DataFrame) -> DataFrame:
        rejected_path = when(
            expr("record_number = 0 AND NOT layout"), _decoded_file_path()
        )
        return df.observe(
            self._seen, to_json(collect_set(rejected_path)).alias("files")
        )

    def files(self) -> DataFrame:
        """Return one row per rejected ``file``. Call only after an action on the records."""
        paths = _texts(json.loads(self._seen.get["files"]))
        return self._spark.range(1, numPartitions=1).select(
            explode(paths).alias("file")
        )


def file_layouts(files: CsvFiles) -> DataFrame:
    """Return each ``file`` with the ``unknown_columns`` and ``missing_columns`` of its header."""
    headers_df = files.headers().withColumn(
        "names", normalize_header(fields_of("text"))
    )
    return headers_df.select(
        _decoded_file_path().alias("file"),
        array_except(array_remove("names", ""), _texts(FEED_COLUMNS)).alias(
            "unknown_columns"
        ),
        array_except(_texts(FEED_COLUMNS), "names").alias("missing_columns"),
    )


def read_records_by_header(
    files: CsvFiles, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read records from all files, resolving each column to the first matching header name.

    Returns ``file``, ``record_number``, the feed columns and ``extra_columns``. The extra columns
    are aliased ``added_0``, ``added_1`` and so on, so their names need not be valid identifiers.
    Columns missing from a file are null.
    """

    def get_column_indices(header: Column) -> Column:
        def find_indices(names: Column) -> Column:
            targets = _texts([*FEED_COLUMNS, *extra_columns])
            return transform(
                targets, lambda name: array_position(names, name).cast("int") - 1
            )

        # Bind the header to a lambda argument so it is parsed once rather than once per column.
        return transform(array(normalize_header(fields_of(header))), find_indices)[0]

    names = [*FEED_COLUMNS, *(f"added_{index}" for index in range(len(extra_columns)))]
    columns = [
        f"get(fields, layout[{index}]) AS {name}" for index, name in enumerate(names)
    ]
    return (
        files.records(get_column_indices)
        .where("record_number > 0")
        .withColumns({"file": _decoded_file_path(), "fields": fields_of("text")})
        .selectExpr("file", "record_number", *columns)
    )


def _texts(values: Sequence[str]) -> Column:
    """Build a constant string array with one JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def _decoded_file_path() -> Column:
    """Percent-decode the ``file`` column, which Spark reports as a URI."""
    return url_decode(replace("file", lit("+"), lit("%2B")))
