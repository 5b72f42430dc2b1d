"""Data quality checks on the raw feed: file structure and data loss from type conversion."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.functions.conversions import convert, has_fraction
from tillhouse.model import CONVERTED_TYPES, FEED_COLUMNS
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.sources.exports import normalize_header
from tillhouse.sources.scratch import materialize

# Matches a quoted span containing a comma or a line break. The first alternative captures and
# preserves all other quoted spans, so that a match never starts at a closing quote.
_QUOTED_SPAN_PATTERN = r'("[^",\n]*")|"[^"]*"'
_BYTE_ORDER_MARK = "\ufeff"


def _count_commas(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(",")))


def validate_feed_files(feed_files: DataFrame) -> DataFrame:
    """Report each archived file's header status, record counts and the first file it duplicates.

    ``status`` is ``ignored`` (no ``.csv`` extension), ``empty``, ``ok``, ``reordered`` or
    ``different``. A ragged record has more or fewer fields than its header. Spark's CSV reader
    pads or truncates such records, so field counts are derived from unquoted commas instead.
    """
    text = replace(ltrim("content", lit(_BYTE_ORDER_MARK)), lit("\r\n"), lit("\n"))
    masked = regexp_replace(text, _QUOTED_SPAN_PATTERN, '$1""')
    files = feed_files.select(
        "file_id",
        col("file_name").endswith(".csv").alias("is_csv"),
        sha2("content", 256).alias("digest"),
        array_remove(split(masked, "\n"), "").alias("lines"),
    )
    files = files.select(
        "*",
        normalize_header(split(translate(get("lines", 0), '"', ""), ",")).alias(
            "names"
        ),
        transform("lines", _count_commas).alias("widths"),
    )
    status = (
        when(~col("is_csv"), "ignored")
        .when(size("lines") == 0, "empty")
        .when(col("names") == lit(list(FEED_COLUMNS)), "ok")
        .when(array_sort("names") == lit(sorted(FEED_COLUMNS)), "reordered")
        .otherwise("different")
    )
    is_non_empty_csv = col("is_csv") & (size("lines") > 0)
    ragged_count = size(F.filter("widths", lambda width: width != get("widths", 0)))
    results = materialize(
        files.select(
            "file_id",
            status.alias("status"),
            when(is_non_empty_csv, size("lines") - 1)
            .otherwise(0)
            .cast("bigint")
            .alias("records"),
            when(is_non_empty_csv, ragged_count)
            .otherwise(0)
            .cast("bigint")
            .alias("ragged_records"),
            "digest",
        )
    )
    originals = results.groupBy("digest").agg(F.min("file_id").alias("original"))
    duplicate_of = when(col("original") < col("file_id"), col("original"))
    return (
        enrich(results, Lookup(originals, ("digest",)))
        .withColumn("copy_of", duplicate_of)
        .drop("digest", "original")
    )


def _is_non_empty(name: str) -> Column:
    return coalesce(col(name) != "", lit(False))


def _fails_conversion(name: str) -> Column:
    return _is_non_empty(name) & convert(name, CONVERTED_TYPES[name]).isNull()


def converts_cleanly() -> Column:
    """Return a predicate that is true if no non-empty value in a record silently converts to null."""
    return ~reduce(operator.or_, [_fails_conversion(name) for name in CONVERTED_TYPES])


def add_failure_details(records: DataFrame) -> DataFrame:
    """Add ``failed_columns``, in alphabetical order, and their raw ``failed_values``."""
    failures = [
        when(
            _fails_conversion(name),
            struct(lit(name).alias("column"), col(name).alias("text")),
        )
        for name in sorted(CONVERTED_TYPES)
    ]
    detail_columns = {
        "failed_columns": col("_failures.column"),
        "failed_values": col("_failures.text"),
    }
    with_failures = records.withColumn("_failures", array_compact(array(*failures)))
    return with_failures.withColumns(detail_columns).drop("_failures")


def summarize_conversion_losses(records: DataFrame) -> DataFrame:
    """Count the missing, converted, failed and truncated values in each typed column."""

    def count_outcomes(name: str, data_type: str) -> Column:
        is_converted = convert(name, data_type).isNotNull()
        is_truncated = (
            has_fraction(name) & is_converted
            if data_type in ("int", "bigint")
            else lit(False)
        )
        non_empty_count = count_if(_is_non_empty(name))
        converted_count = count_if(is_converted)
        return struct(
            lit(name).alias("column_name"),
            (count("*") - non_empty_count).alias("missing"),
            converted_count.alias("converted"),
            (non_empty_count - converted_count).alias("failed"),
            count_if(is_truncated).alias("truncated"),
        )

    column_stats = array(
        *[
            count_outcomes(name, data_type)
            for name, data_type in CONVERTED_TYPES.items()
        ]
    )
    return records.agg(column_stats.alias("columns")).select(inline("columns"))
