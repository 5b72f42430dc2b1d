"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, deduplicating payloads.

An archive folder contains:

- ``bundles/*.warc.zst``: a ``warcinfo`` record followed by page records, grouped into independent
  frames, with a seek table as the footer. Any zstd tool decompresses a bundle to a plain WARC file.
- ``index``: a Parquet table mapping each ``record_id`` to its ``bundle``, its ``frame``, and its
  ``offset`` and ``length`` in the decompressed frame. A page lookup reads the footer and one frame.

Each task attempt writes uniquely named bundles, and only the attempt that Spark commits is indexed.
Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    regexp_replace,
    sha1,
    sha2,
    struct,
    unhex,
)

from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.llm.steps import broadcast_or_shuffle, freeing_shuffles, settle
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batch,
    cast_to_long,
    map_batches,
    resolve_filesystem,
    iter_rows,
)
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.sources.folders import SharedPath

RESPONSE, REVISIT = "response", "revisit"

# The WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"

_INDEX_SCHEMA = (
    "record_id string, page_id long, url string, refers_to string, "
    "bundle string, frame long, offset long, length long"
)
_RECORDS_SCHEMA = (
    "record_id string, page_id long, url string, refers_to string, "
    "record_type string, payload binary"
)
_IDENTIFIER_FIELDS = {
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
}
_INDEX_ARROW_SCHEMA = pa.schema(
    _IDENTIFIER_FIELDS
    | dict.fromkeys(("refers_to", "bundle"), pa.string())
    | dict.fromkeys(("frame", "offset", "length"), pa.int64())
)
_RECORDS_ARROW_SCHEMA = pa.schema(
    _IDENTIFIER_FIELDS
    | {"refers_to": pa.string(), "record_type": pa.string(), "payload": pa.binary()}
)
_BATCH_BYTES = 2 << 20
_FRAMES_PER_READ = 32
_BYTES_PER_READER = 64 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings. Small frames speed up lookups; large ones compress better."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from: int = 1000,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``revisit_from`` bytes are
    deduplicated: the page with the largest ID is written as a response, and its duplicates as
    revisits that refer to it. All other pages are responses. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, and a page larger than a frame gets its own frame. A null
    or empty URL becomes ``about:blank``; otherwise spaces, control characters and non-ASCII
    characters are percent-encoded. Null IDs sort lowest. Rows that tie for the largest ID are all
    responses, and duplicate rows produce duplicate records with the same record ID. Other columns
    are ignored, regardless of name. Empty input produces a readable, empty archive.
    """
    output_path = SharedPath(pages.sparkSession, folder)
    if any(output_path.names()):
        raise FileExistsError(f"{folder} is not empty")
    captures = _build_captures(pages)
    revisits = settle(_find_revisits(captures, revisit_from))
    # Avoid shuffling payloads unless there are too many revisit IDs to broadcast.
    revisit_ids = broadcast_or_shuffle(
        revisits.select("record_id"), 128 * revisits.count()
    )
    records = captures.join(revisit_ids, "record_id", "anti").unionByName(
        revisits, allowMissingColumns=True
    )
    (output_path / "bundles").make_folder()
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_bundles,
        folder=(output_path / "bundles").uri(),
        date=capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        layout=layout,
    )
    with freeing_shuffles(pages.sparkSession):
        index = map_batches(
            records.select(*_Capture._fields), write_partition, _INDEX_SCHEMA
        )
        index.write.parquet(str(output_path / "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``url``, ``refers_to`` and location."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        str(SharedPath(spark, folder) / "index")
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read and parse records from the bundles. A corrupt record fails the read.

    Each row has ``record_id``, ``page_id``, ``url``, ``record_type``, and either ``payload``
    (responses) or ``refers_to`` (revisits). ``where`` is a predicate on the index; only frames
    containing matching records are fetched.
    """
    index = read_index(spark, folder)
    return _fetch_records(index if where is None else index.where(where), folder)


def read_pages(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html``, resolving revisits to their original payloads."""
    index = read_index(spark, folder)
    filtered_index = index if where is None else index.where(where)
    revisits = filtered_index.where("refers_to IS NOT NULL").select(
        "page_id", "url", "refers_to"
    )
    referenced = index.join(
        revisits.selectExpr("refers_to AS record_id").distinct(), "record_id"
    )
    # Materialize so the join below is planned from the payloads' size, not the index rows' size.
    originals = settle(
        _fetch_records(referenced.dropDuplicates(["record_id"]), folder).selectExpr(
            "record_id AS refers_to", "payload"
        )
    )
    columns = ("page_id", "url", col("payload").cast("string").alias("html"))
    responses = _fetch_records(
        filtered_index.where("refers_to IS NULL"), folder
    ).select(*columns)
    return responses.union(
        enrich(revisits, Lookup(originals, ("refers_to",))).select(*columns)
    )


def compute_payload_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bundles and return each page's ``payload_bytes`` and SHA-1 ``payload_digest``.

    A revisit takes both values from its original response, whose page ID is in ``refers_to``.
    """
    size = F.length("payload").cast("long")
    digest = sha1("payload")
    records = settle(
        read_records(spark, folder).select(
            *("record_id", "page_id", "record_type", "refers_to"),
            struct(size.alias("payload_bytes"), digest.alias("payload_digest")).alias(
                "content"
            ),
        )
    )
    is_revisit = col("record_type") == REVISIT
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("content")
    originals = (
        responses.selectExpr("record_id AS refers_to", "page_id AS original", "content")
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .distinct()
    )
    resolved = enrich(revisits, Lookup(settle(originals), ("refers_to",), "left"))
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id", "content.*", "record_type", "original AS refers_to"
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build captures with deterministic record IDs that are stable across retries and reruns."""
    url, payload = (
        coalesce(col(name).cast("string"), lit("")).cast("binary")
        for name in ("url", "html")
    )
    captures = pages.select(
        cast_to_long("page_id"), url.alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    record_hash = sha2(concat_ws(" ", F.hex("content"), F.hex("url"), "page_id"), 256)
    record_id = regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$",
        "urn:uuid:$1-$2-8$3-8$4-$5",
    )
    return captures.withColumn("record_id", record_id)


def _find_revisits(captures: DataFrame, revisit_from: int) -> DataFrame:
    """Return revisit record fields for duplicate payloads, shuffling digests but no payloads."""
    size = F.length("payload").cast("long")
    candidates = settle(
        captures.where(size >= revisit_from).select(
            *("record_id", "page_id", "url", "content"),
            unhex(sha1("payload")).alias("digest"),
            size.alias("size"),
        )
    )
    originals = settle(
        candidates.groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("last"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        enrich(candidates, Lookup(originals, ("content",)))
        .where(~col("page_id").eqNullSafe(col("last.page_id")))
        .selectExpr(
            *candidates.columns,
            "last.record_id AS refers_to",
            "last.url AS refers_to_url",
        )
    )


class _Capture(NamedTuple):
    """A page to archive. Responses set ``payload``; revisits set the fields after it."""

    record_id: str
    page_id: int | None
    url: bytes
    payload: bytes | None
    digest: bytes | None
    size: int | None
    refers_to: str | None
    refers_to_url: bytes | None


def _encode_uri(url: bytes) -> str:
    return quote(url, safe=string.punctuation) or _PLACEHOLDER_URL


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def _build_warcinfo_record(bundle_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": bundle_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: _Capture, date: str) -> bytes:
    if page.refers_to is None:
        record_type = RESPONSE
        digest = hashlib.sha1(page.payload).digest()
        size = len(page.payload)
        revisit_fields = {}
    else:
        record_type = REVISIT
        digest = page.digest
        size = page.size
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": f"<{page.refers_to}>",
            "WARC-Refers-To-Target-URI": _encode_uri(page.refers_to_url),
            "WARC-Refers-To-Date": date,
        }
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{page.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": _format_digest(digest),
        **revisit_fields,
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % size
    )
    return _serialize_record(
        fields, b"".join([http_header, _DOUBLE_CRLF, page.payload or b""])
    )


def _write_bundles(
    batches: Batches, folder: str, date: str, layout: ArchiveLayout
) -> Batches:
    def write_and_index_records() -> Iterator[tuple]:
        fs, path = resolve_filesystem(folder)
        pages = map(_Capture._make, iter_rows(batches))
        for first_page in pages:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{path}/{bundle_name}", None, buffer_size=1 << 20
            ) as file:
                writer = FrameWriter(file, layout.frame_bytes, layout.level)
                writer.add(_build_warcinfo_record(bundle_name, date))
                for page in chain([first_page], pages):
                    record = _build_page_record(page, date)
                    ids = (
                        page.record_id,
                        page.page_id,
                        _encode_uri(page.url),
                        page.refers_to,
                    )
                    yield *ids, bundle_name, *writer.add(record), len(record)
                    if writer.stored_bytes >= layout.bundle_bytes:
                        break
                writer.finish()

    return _batch_rows(write_and_index_records(), _INDEX_ARROW_SCHEMA, "url")


def _batch_rows(rows: Iterator[tuple], schema: pa.Schema, large_column: str) -> Batches:
    """Group rows into size-bounded batches, assuming only ``large_column`` holds large values."""
    buffer = []
    buffer_bytes = 0
    column_index = schema.get_field_index(large_column)
    for row in rows:
        buffer.append(row)
        buffer_bytes += 512 + len(row[column_index] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield rows_to_batch(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield rows_to_batch(buffer, schema)


def _fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index``, splitting each bundle across tasks by frame range."""
    spark = index.sparkSession
    # Size partitions by record length: the much smaller index rows would yield too few tasks.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / _BYTES_PER_READER)
    )
    locations = (
        index.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    bundles_uri = (SharedPath(spark, folder) / "bundles").uri()
    return map_batches(
        locations,
        partial(_read_records_at_offsets, folder=bundles_uri),
        _RECORDS_SCHEMA,
    )


def _read_records_at_offsets(batches: Batches, folder: str) -> Batches:
    def iter_records() -> Iterator[tuple]:
        fs, path = resolve_filesystem(folder)
        for bundle_name, bundle_rows in groupby(iter_rows(batches), itemgetter(0)):
            with fs.open_input_file(f"{path}/{bundle_name}") as file:
                try:
                    reader = FrameReader(file)
                    for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                        frame = reader.frame(frame_index)
                        for _, _, offset, length in frame_rows:
                            yield _parse_record(frame[offset : offset + length])
                except ValueError as error:
                    raise ValueError(f"{bundle_name}: {error}") from error

    return _batch_rows(iter_records(), _RECORDS_ARROW_SCHEMA, "payload")


def _parse_record(record: bytes) -> tuple:
    header, _, rest = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    block = rest[: -len(_DOUBLE_CRLF)]
    if version != "WARC/1.1" or fields.get("Content-Length") != str(len(block)):
        raise ValueError("the index does not point at a whole record")
    record_type = fields["WARC-Type"]
    page_id = fields.get("Page-ID")
    payload = None
    if record_type == RESPONSE:
        payload = block.partition(_DOUBLE_CRLF)[2]
        if (
            _format_digest(hashlib.sha1(payload).digest())
            != fields["WARC-Payload-Digest"]
        ):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (
        fields["WARC-Record-ID"].strip("<>"),
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        record_type,
        payload,
    )
