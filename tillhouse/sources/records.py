"""Parse CSV files of any size into numbered records, with support for multiline quoted fields.

Spark's CSV reader reads a multiline file in a single task and alters quoted carriage returns. This
module finds record boundaries first, then splits records into fields. A line break ends a record
if it follows an even number of quotes, so a large file can be split anywhere: a running sum of
quote counts determines whether each part starts inside a quoted field.

Fields are comma-delimited, quotes are escaped by doubling, and backslashes are literal. LF and
CRLF both end records. A byte-order mark and empty lines are skipped. The header is record 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    last,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions import ColumnOrName
from tillhouse.sources.scratch import materialize
from tillhouse.sources.splits import limit_listing_parallelism, create_split_reader

PART_BYTES = 16 << 20

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|\r(?!\n|\z)|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|")++'
_FIELD_PATTERN = rf'(?:"(?={_QUOTED_TEXT_PATTERN}"[ \t]*,))?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)[^,]*+,'
# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
# Each row of part or file metadata is a few hundred bytes.
_MAX_BROADCAST_ROWS = 200_000


def fields_of(record: ColumnOrName) -> Column:
    """Split a record into all of its fields, without trimming or casting; empty fields are null."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(fields, lambda f: when(f != "", replace(f, lit('""'), lit('"'))))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class CsvFiles:
    """CSV files matching the given glob patterns, which may match nothing unless ``required``.

    Files of up to ``part_bytes`` are parsed by the task that reads them, with no shuffle. Larger
    or compressed files are read with ``FileParts``. Both code paths produce the same records.
    """

    def __init__(
        self,
        spark: SparkSession,
        *patterns: str,
        required: bool = True,
        part_bytes: int = PART_BYTES,
    ):
        self.spark, self._large = spark, None
        self._small = spark.range(0).selectExpr("'' AS file", "'' AS content")
        limit_listing_parallelism(spark)
        try:
            files_df = spark.read.format("binaryFile").load(list(patterns))
        except AnalysisException as error:
            if required or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        is_large = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
        is_large |= col("_metadata.file_size") > part_bytes
        self._small = files_df.where(~is_large).select(
            col("_metadata.file_path").alias("file"),
            ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}")).alias(
                "content"
            ),
        )
        if not files_df.where(is_large).isEmpty():
            self._large = FileParts(spark, patterns, part_bytes, is_large)

    def headers(self) -> DataFrame:
        """Return the header ``text`` of each non-empty ``file``."""
        headers_df = self._small.select("file", _first_record().alias("text")).where(
            "text != ''"
        )
        return headers_df.union(self._large.headers) if self._large else headers_df

    def records(self, layout: Callable[[Column], Column]) -> DataFrame:
        """Return ``file``, ``layout``, ``record_number`` and ``text`` for every record.

        Headers are included. ``layout`` is computed once per file from the header text.
        """
        exploded = posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 0))
        records_df = (
            self._small.withColumn("layout", layout(_first_record()))
            .select("file", "layout", exploded.alias("record_number", "text"))
            .withColumn("record_number", col("record_number").cast("bigint"))
        )
        if not self._large:
            return records_df
        layouts_df = self._large.headers.select(
            "file", layout(col("text")).alias("layout")
        )
        large_file_records_df = self._large.records().join(
            _broadcast_if_small(layouts_df), "file"
        )
        return records_df.union(large_file_records_df.select(*records_df.columns))


class FileParts:
    """Reads files in parallel in parts of ``part_bytes``, shuffling their text once.

    Each record is reassembled by the task for the part where it starts. A stray quote in an
    unquoted field would hide subsequent record boundaries, so it fails the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        patterns: Sequence[str],
        part_bytes: int = PART_BYTES,
        file_filter: Column | None = None,
    ):
        df = create_split_reader(spark, part_bytes, packed=False).text(
            list(patterns), lineSep="\n"
        )
        quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
        # Each task reads one part, and the ID's lower 33 bits are the row index within that task.
        line_index = monotonically_increasing_id() % (1 << 33)
        self._lines = (df if file_filter is None else df.where(file_filter)).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("part"),
            line_index.alias("place"),
            quote_count.alias("quotes"),
            col("value").isin("", "\r").alias("is_blank"),
            col("value").alias("text"),
        )
        self._parts = _broadcast_if_small(
            materialize(_resolve_part_boundaries(_summarize_parts(self._lines)))
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The header ``text`` of each non-empty ``file``."""
        leading_records_df = _assemble_records(
            self._sent_home().where("records_before = 0")
        )
        return materialize(
            leading_records_df.where("record_number = 0").select("file", "text")
        )

    def records(self) -> DataFrame:
        """Return ``file``, ``record_number``, ``first_line`` and ``text`` for every record.

        ``first_line`` is 1-based, and ``text`` excludes the line terminator.
        """
        return _assemble_records(self._sent_home())

    def _sent_home(self) -> DataFrame:
        """Assign each ``line`` to the part where its record starts (``home``).

        ``records_before`` is the number of records that start before that part.
        """
        line_num = col("lines_before") + col("place") + 1
        owner = when(col("place") < col("borrowed"), col("lender")).otherwise(
            col("own")
        )
        df = self._lines.join(self._parts, ["file", "part"]).withColumn("its", owner)
        return df.select(
            "file", "its.*", line_num.alias("line"), "quotes", "is_blank", "text"
        )


def _first_record() -> Column:
    return regexp_extract("content", _RECORD_PATTERN, 0)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def _sum_preceding(value: ColumnOrName, keys: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def _summarize_parts(lines_df: DataFrame) -> DataFrame:
    """Compute per-part counts for both possible starting states: outside and inside quotes."""
    odd_quotes = col("flipped")
    has_text = ~col("is_blank")
    return (
        lines_df.withColumn(
            "flipped", _sum_preceding("quotes", ["file", "part"], "place") % 2 == 1
        )
        .groupBy("file", "part")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quotes").alias("quotes"),
            count_if(has_text & ~odd_quotes).alias("records_if_outside"),
            count_if(has_text & odd_quotes).alias("records_if_inside"),
            coalesce(F.min(when(odd_quotes, col("place"))), F.count("*")).alias(
                "until_closed"
            ),
        )
    )


def _resolve_part_boundaries(parts_df: DataFrame) -> DataFrame:
    """Resolve records that span part boundaries.

    ``borrowed`` counts a part's leading lines that continue an earlier record, and ``lender``
    identifies the part where that record starts.
    """
    in_quotes = col("inside")
    count = when(in_quotes, col("records_if_inside")).otherwise(
        col("records_if_outside")
    )
    records_before = _sum_preceding(count, ["file"], "part").alias("records_before")
    window = (
        Window.partitionBy("file")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_owner = when(col("borrowed") < col("lines"), col("own"))
    return (
        parts_df.withColumn(
            "inside", _sum_preceding("quotes", ["file"], "part") % 2 == 1
        )
        .withColumn("borrowed", when(in_quotes, col("until_closed")).otherwise(0))
        .withColumn("own", struct(col("part").alias("home"), records_before))
        .withColumn("lender", last(candidate_owner, ignorenulls=True).over(window))
        .withColumn("lines_before", _sum_preceding("lines", ["file"], "part"))
        .select("file", "part", "lines_before", "borrowed", "own", "lender")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    keys, text = ["file", "home"], col("text")
    records_started = count_if(~col("inside")).over(
        Window.partitionBy(*keys).orderBy("line")
    )
    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    is_malformed = text.contains("\n") & ~text.rlike(rf"\A{_RECORD_PATTERN}\r?\z")
    error_message = format_string(
        "a quote in line %d of %s opens no field", "first_line", "file"
    )
    return (
        lines_df.withColumn("inside", _sum_preceding("quotes", keys, "line") % 2 == 1)
        .where("inside OR NOT is_blank")
        .withColumn("record_number", col("records_before") + records_started - 1)
        .groupBy(*keys, "record_number")
        .agg(
            F.min("line").alias("first_line"),
            array_join(sorted_lines, "\n").alias("text"),
        )
        .withColumn(
            "text", when(is_malformed, raise_error(error_message)).otherwise(stripped)
        )
        .drop("home")
    )
