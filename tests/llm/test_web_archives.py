"""WARC round-trip tests, including with a standard zstd reader. All pages and URLs are synthetic."""

from __future__ import annotations

import hashlib
import io
import random
from datetime import datetime, timezone
from email.parser import BytesHeaderParser
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from corpora import EDGE_CASE_TEXTS, generate_text, table, with_conflicting_columns
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from support import collect_rows, collect_sorted_tuples

from tillhouse.llm import steps
from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.llm.web_archives import (
    ArchiveLayout,
    compute_payload_digests,
    read_index,
    read_pages,
    read_records,
    write_archives,
)

PAGE_TYPES = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
SMALL_LAYOUT = ArchiveLayout(frame_bytes=4000, bundle_bytes=6000)


def generate_pages() -> list[tuple]:
    rng = random.Random(11)
    shared_html = generate_text(rng, 400)
    fake_warc = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40
    texts = [*EDGE_CASE_TEXTS, fake_warc, fake_warc, generate_text(rng, 200_000)]
    texts += ["é" * 500] * 2 + ["e" * 999] * 2 + [shared_html] * 60
    texts += [generate_text(rng, rng.randrange(400)) for _ in range(100)]
    rows = [(n - 5, f"https://site.test/{n}", html) for n, html in enumerate(texts)]
    rows += [
        (900, None, shared_html),
        (900, None, shared_html),
        (None, "", shared_html),
        rows[30],
    ]
    return [*rows, (901, "https://site.test/a b\r\nWARC-Type: é", "short")]


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def reference_digests(rows: list[tuple]) -> list[tuple]:
    results = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        latest_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        revisit_fields = (
            ("revisit", latest_id)
            if len(payload) >= 1000 and page_id != latest_id
            else None
        )
        digest = hashlib.sha1(payload).hexdigest()
        results.append(
            (page_id, len(payload), digest, *(revisit_fields or ("response", None)))
        )
    return sort_nulls_last(results)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("archives"))
    pages = with_conflicting_columns(table(spark, PAGE_TYPES, generate_pages()))
    captured_at = datetime(2025, 3, 4, 5, 6, 7, tzinfo=timezone.utc)
    write_archives(pages, output_dir, captured_at=captured_at, layout=SMALL_LAYOUT)
    return output_dir


@given(st.lists(st.binary(min_size=1, max_size=40), max_size=12))
def test_chunks_are_addressable_by_frame_and_offset(chunks):
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=30, level=1)
    locations = [writer.add(chunk) for chunk in chunks]
    writer.finish()
    reader = FrameReader(pa.BufferReader(sink.getvalue()))
    assert len(reader) == len({frame for frame, _ in locations})
    for chunk, (frame, offset) in zip(chunks, locations):
        assert reader.frame(frame)[offset : offset + len(chunk)] == chunk


def test_digests_and_revisits_match_reference(spark, folder):
    assert collect_sorted_tuples(
        compute_payload_digests(spark, folder)
    ) == reference_digests(generate_pages())


def test_digests_match_reference_with_broadcast_disabled(
    as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", 0)
    write_archives(table(as_if_large, PAGE_TYPES, generate_pages()), str(tmp_path))
    assert collect_sorted_tuples(
        compute_payload_digests(as_if_large, str(tmp_path))
    ) == reference_digests(generate_pages())


def test_read_pages_resolves_revisits_to_original_html(spark, folder):
    expected = sort_nulls_last(
        (page_id, html or "") for page_id, _, html in generate_pages()
    )
    assert (
        collect_sorted_tuples(read_pages(spark, folder), "page_id", "html") == expected
    )
    edge_cases_df = read_pages(spark, folder, col("page_id").isin(25, 900, 901))
    assert {url for (url,) in collect_sorted_tuples(edge_cases_df, "url")} == {
        *(
            "https://site.test/30",
            "about:blank",
            "https://site.test/a%20b%0D%0AWARC-Type:%20%C3%A9",
        )
    }


def test_standard_zstd_stream_reader_yields_valid_warc_records(folder):
    bundles = list(Path(folder, "bundles").glob("*.warc.zst"))
    records = []
    assert len(bundles) > 3
    for bundle in bundles:
        zstd_reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), 1 << 16, True
        )
        stream = io.BufferedReader(zstd_reader)
        record_types = []
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            block = stream.read(int(headers["Content-Length"]))
            assert (
                stream.read(4) == b"\r\n\r\n"
                and headers["WARC-Date"] == "2025-03-04T05:06:07Z"
            )
            record_types.append(headers["WARC-Type"])
            records.append((headers, block))
        assert record_types[0] == "warcinfo" and "warcinfo" not in record_types[1:]
    assert len(records) == len(bundles) + len(generate_pages())
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    for headers, block in records:
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response" and block.endswith(b"\r\n\r\n")
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_reads_only_requested_frame_and_detects_corruption(spark, tmp_path):
    rng = random.Random(2)
    rows = [(n, f"https://site.test/{n}", generate_text(rng, 500)) for n in range(6)]
    write_archives(
        table(spark, PAGE_TYPES, rows).coalesce(1),
        str(tmp_path),
        layout=ArchiveLayout(1000),
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Corrupt a byte near the end of the last frame, before the seek table.
    content = bytearray(bundle.read_bytes())
    content[-300] ^= 0xFF
    bundle.write_bytes(content)
    first_entry = collect_rows(read_index(spark, str(tmp_path)).orderBy("frame"))[0]
    record_df = read_records(
        spark, str(tmp_path), col("record_id") == first_entry["record_id"]
    )
    assert collect_sorted_tuples(record_df, "payload") == [
        (rows[first_entry["page_id"]][2].encode(),)
    ]
    with pytest.raises(PythonException, match="frame 6 is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_rejects_truncated_bundle_without_seek_table():
    for content in (b"", zstandard.compress(b"no table follows")):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(pa.BufferReader(content))


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_archives(table(spark, PAGE_TYPES, []), str(tmp_path))
    assert compute_payload_digests(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGE_TYPES, []), str(tmp_path))
