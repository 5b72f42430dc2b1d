"""Load the feed into staging: with a strict schema, by header, widened, or with a quarantine."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, get, lit, size

from tillhouse.model import FEED_COLUMNS, STAGING_TABLE
from tillhouse.operators.shaping import normalize_headers
from tillhouse.plans.feed_checks import converts_cleanly, add_failure_details
from tillhouse.plans.star import cast_feed_records
from tillhouse.sources import exports
from tillhouse.sources.records import PART_BYTES, CsvFiles, FileParts, fields_of
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stores import TableStore, publish

log = logging.getLogger(__name__)

REJECTED_FILES_TABLE = "files_set_aside"
RECORDS_TABLE = "feed_by_header"
LAYOUTS_TABLE = "file_layouts"
QUARANTINE_TABLE = "quarantine"
EXPORT_TABLE = "export_records"

_MAX_LOGGED_FILES = 50


def log_files(files: DataFrame, message: str, table: str) -> None:
    """Log a warning for each of the first few files; ``table`` holds the full list."""
    for row in files.orderBy(files.columns[0]).take(_MAX_LOGGED_FILES):
        log.warning("%s (see %s): %s", message, table, ", ".join(map(str, row)))


def load_feed(
    pattern: str,
    store: TableStore,
    *,
    required: bool = True,
    named: Callable[[DataFrame], DataFrame] = lambda files: files,
    part_bytes: int = PART_BYTES,
) -> dict[str, int]:
    """Overwrite the staging table with typed records from the CSV files that match a pattern.

    Files whose header does not match the feed schema are rejected and listed in
    ``files_set_aside``; empty files are skipped. If files are ``required``, a pattern that matches
    nothing is an error, so that a mistyped path cannot empty the table. ``named`` can map file
    paths to display names. Files larger than ``part_bytes`` are split across several tasks. Returns
    the stored row counts.
    """
    files = CsvFiles(store.spark, pattern, required=required, part_bytes=part_bytes)
    rejection_tracker = exports.RejectedFileTracker(store.spark)
    row_counts = publish(
        store,
        {
            STAGING_TABLE: cast_feed_records(
                exports.read_accepted_records(files, rejection_tracker)
            )
        },
    )
    row_counts |= publish(
        store, {REJECTED_FILES_TABLE: named(rejection_tracker.files())}
    )
    if row_counts[REJECTED_FILES_TABLE]:
        log_files(
            store.read(REJECTED_FILES_TABLE),
            "set aside for its header",
            REJECTED_FILES_TABLE,
        )
    return row_counts


def load_by_header(
    pattern: str,
    store: TableStore,
    *,
    typed: bool = True,
    required: bool = True,
    named: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> dict[str, int]:
    """Load files of any layout using their own headers, which recovers previously rejected files.

    The records overwrite the staging table or, if not ``typed``, go to ``feed_by_header`` as strings
    with their source file. ``file_layouts`` lists each file's unknown and missing columns.
    """
    files = CsvFiles(store.spark, pattern, required=required)
    layouts = _get_and_log_layouts(files, named)
    records = exports.read_records_by_header(files)
    if typed:
        tables = {STAGING_TABLE: cast_feed_records(records.select(*FEED_COLUMNS))}
    else:
        tables = {RECORDS_TABLE: records.select("file", *FEED_COLUMNS)}
    return publish(store, {**tables, LAYOUTS_TABLE: layouts})


def _get_and_log_layouts(
    files: CsvFiles, named: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    layouts = materialize(named(exports.file_layouts(files)))
    mismatched_layouts = layouts.where(
        size("unknown_columns") + size("missing_columns") > 0
    )
    log_files(mismatched_layouts, "unknown and missing columns", LAYOUTS_TABLE)
    return layouts


def load_widened(
    pattern: str,
    store: TableStore,
    *,
    required: bool = True,
    named: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> dict[str, int]:
    """Like ``load_by_header``, but merge the extra columns of all exports into the schema.

    The staging table holds the typed feed columns, then each record's ``source_file`` and its
    ``record_number`` in that file, then a string column for every other header name, in code point
    order. Extra columns are inferred from the headers alone, and are null where a file lacks them.
    If an extra column collides with either lineage column, both lineage names get trailing
    underscores.
    """
    files = CsvFiles(store.spark, pattern, required=required)
    layouts = _get_and_log_layouts(files, named)
    unknown_columns = layouts.select(explode("unknown_columns")).distinct()
    added_columns = sorted(name for (name,) in unknown_columns.collect())
    lineage_columns = ["source_file", "record_number"]
    while set(lineage_columns) & set(added_columns):
        lineage_columns = [f"{name}_" for name in lineage_columns]
    records = cast_feed_records(exports.read_records_by_header(files, added_columns))
    records = records.select(*FEED_COLUMNS, *records.drop(*FEED_COLUMNS).columns)
    staging = records.toDF(*FEED_COLUMNS, *lineage_columns, *added_columns)
    return publish(store, {STAGING_TABLE: staging, LAYOUTS_TABLE: layouts})


def pack_added_columns(staging: DataFrame) -> DataFrame:
    """Pack extra staging columns into ``added_columns`` and ``added_values`` for a fixed schema."""
    fixed_columns = [*FEED_COLUMNS, "source_file", "record_number"]
    added_columns = staging.columns[len(fixed_columns) :]
    aliases = [f"added_{index}" for index in range(len(added_columns))]
    return staging.toDF(*fixed_columns, *aliases).select(
        *fixed_columns,
        lit(added_columns).cast("array<string>").alias("added_columns"),
        array(*aliases).cast("array<string>").alias("added_values"),
    )


def load_large_export(
    path: str, store: TableStore, part_bytes: int = PART_BYTES
) -> dict[str, int]:
    """Overwrite ``export_records`` with one CSV file, read as strings in splits of ``part_bytes``.

    Each record has a 1-based ``record_number``, the ``first_line`` that it starts on, and its raw
    fields under the trimmed, lowercased header names. Returns the stored row count.
    """
    splits = FileParts(store.spark, [path], part_bytes)
    headers = splits.headers.select(exports.normalize_header(fields_of("text"))).take(2)
    if len(headers) != 1:
        raise ValueError(f"{path} must name exactly one file that has a header")
    column_names = headers[0][0]
    columns = [
        get("fields", column_names.index(n)).alias(n)
        for n in dict.fromkeys(column_names)
        if n
    ]
    records = (
        splits.records()
        .where("record_number > 0")
        .withColumn("fields", fields_of("text"))
    )
    return publish(
        store, {EXPORT_TABLE: records.select("record_number", "first_line", *columns)}
    )


def load_uniform_feed(
    pattern: str, store: TableStore, **csv_options: bool
) -> dict[str, int]:
    """Load files that all have the same header, in any column order, in a single pass.

    Extra columns are staged as strings. ``csv_options`` are passed to ``read_csv``.
    """
    records = normalize_headers(exports.read_csv(store.spark, pattern, **csv_options))
    return publish(store, {STAGING_TABLE: cast_feed_records(records)})


def load_with_quarantine(records: DataFrame, store: TableStore) -> dict[str, int]:
    """Stage records that cast losslessly; quarantine the rest unchanged, with failure reasons."""
    is_valid = converts_cleanly()
    valid_records = cast_feed_records(records.where(is_valid))
    quarantined_records = add_failure_details(records.where(~is_valid))
    return publish(
        store, {STAGING_TABLE: valid_records, QUARANTINE_TABLE: quarantined_records}
    )
