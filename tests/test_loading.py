"""Test loading CSV files from disk. All data, including malformed records, is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from functools import partial
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from support import csv_text, frame, collect_sorted_tuples

from tillhouse.jobs import load
from tillhouse.model import FEED_COLUMNS, STAGING_TABLE
from tillhouse.sources.exports import read_accepted_records, read_csv
from tillhouse.sources.records import CsvFiles
from tillhouse.sources.replay import unpack_archive, with_archived_names


@pytest.fixture
def land(tmp_path):
    """Provide a helper that writes CSV files to a landing folder and returns their glob pattern."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_files(**contents: str) -> str:
        for name, text in contents.items():
            (landing_dir / f"{name.replace('_', ' ')}.csv").write_bytes(text.encode())
        return f"{landing_dir}/*.csv"

    return write_files


def test_preserves_text_across_quoting_styles_and_line_endings(land, store):
    texts = [
        'a "b", c',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        " padded ",
        "#é😀",
    ]
    texts += ["ends in\r", "\r", "\r\r\n"]
    records = [
        {"product_description": text, "supplier_country": text} for text in texts
    ]
    pattern = land(
        unix=csv_text(records),
        windows="﻿" + csv_text(records, lineterminator="\r\n"),
        quoted=csv_text(records, quoting=csv.QUOTE_ALL, lineterminator="\r\n").rstrip(),
    )
    load.load_feed(pattern, store)
    stored = collect_sorted_tuples(
        store.read(STAGING_TABLE), "product_description", "supplier_country"
    )
    assert stored == sorted([(text, text) for text in texts] * 3)


def test_preserves_quoted_carriage_return_before_empty_fields(land, store):
    rows_template = '"x\r",,7{0}"y\r",,{0}"z\r"{0}w{0}'
    pattern = land(
        unix=csv_text([]) + rows_template.format("\n"),
        windows="\r\n"
        + csv_text([], lineterminator="\r\n")
        + rows_template.format("\r\n"),
    )
    load.load_feed(pattern, store)
    stored = collect_sorted_tuples(store.read(STAGING_TABLE), "id")
    assert stored == sorted([("x\r",), ("y\r",), ("z\r",), ("w",)] * 2)


def test_preserves_all_combinations_of_carriage_returns_and_empty_fields(spark, land):
    raw_to_parsed = {"": None, "x": "x", '"\r"': "\r", '"x\r"': "x\r"}
    rows = list(product(raw_to_parsed, repeat=3))
    unix, windows = (
        "".join(",".join(row) + eol for row in rows) for eol in ("\n", "\r\n")
    )
    pattern = land(unix=csv_text([]) + unix, windows=csv_text([]) + windows)
    records_df = read_accepted_records(CsvFiles(spark, pattern))
    expected = [tuple(map(raw_to_parsed.get, row)) for row in rows] * 2
    assert Counter(collect_sorted_tuples(records_df, *FEED_COLUMNS[:3])) == Counter(
        expected
    )


def test_pads_short_records_and_truncates_long_records(land, store):
    load.load_feed(
        land(ragged=csv_text([]) + "1,1/2/2021\r\n\n" + "2" + ",x" * 70 + '\n"",'),
        store,
    )
    assert collect_sorted_tuples(
        store.read(STAGING_TABLE), "id", "sale_date", "supplier_country"
    ) == [
        ("1", dt.date(2021, 1, 2), None),
        ("2", None, "x"),
        (None, None, None),
    ]


def test_rejects_and_logs_files_with_mismatched_headers(land, store, caplog):
    records = [{"id": "1"}]
    pattern = land(
        good=csv_text(records),
        reordered_export=csv_text(records, FEED_COLUMNS[::-1]),
        wider=csv_text(records, [*FEED_COLUMNS, "note"]),
    )
    assert load.load_feed(pattern, store) == {
        STAGING_TABLE: 1,
        load.REJECTED_FILES_TABLE: 2,
    }
    rejected_names = [
        path.rsplit("/", 1)[1]
        for (path,) in collect_sorted_tuples(store.read(load.REJECTED_FILES_TABLE))
    ]
    assert rejected_names == ["reordered export.csv", "wider.csv"]
    assert "reordered export.csv" in caplog.text


def test_rejected_archive_files_keep_original_names(spark, store):
    name = "выгрузка/" + "x" * 300 + ".csv"
    archive = frame(
        spark, "feed_files", [{"file_id": 7, "file_name": name, "content": "a,b\n"}]
    )
    load.load_feed(
        unpack_archive(archive), store, named=partial(with_archived_names, archive)
    )
    assert collect_sorted_tuples(store.read(load.REJECTED_FILES_TABLE)) == [(7, name)]


def test_load_overwrites_table_unless_glob_matches_nothing(land, store):
    load.load_feed(land(day=csv_text([{"id": "1"}] * 100)), store)
    pattern = land(day=csv_text([{"id": "2"}] * 7))
    assert load.load_feed(pattern, store)[STAGING_TABLE] == 7
    with pytest.raises(AnalysisException):
        load.load_feed(pattern.replace("*.csv", "*.cvs"), store)
    assert store.count(STAGING_TABLE) == 7


def test_load_by_header_reports_unknown_and_missing_columns(land, store):
    records = [{"id": "1", "sale_quantity": "2", "note": "x"}]
    pattern = land(
        reordered=csv_text(records, FEED_COLUMNS[::-1]),
        changed=csv_text(records, ["note", *FEED_COLUMNS[:-1]]),
    )
    load.load_by_header(pattern, store)
    assert (
        collect_sorted_tuples(store.read(STAGING_TABLE), "id", "sale_quantity")
        == [("1", 2)] * 2
    )
    layouts = collect_sorted_tuples(
        store.read(load.LAYOUTS_TABLE), "unknown_columns", "missing_columns"
    )
    assert layouts == [([], []), (["note"], ["supplier_country"])]


def test_schema_evolution_handles_arbitrary_column_names(land, store):
    pattern = land(
        one="Z,id, a.b ,z,,record_number\n1,2, 3 ,4,5,6,surplus\n\n7\n",
        two='sale_quantity,`é`\r\n12.7,"x,\r\n"\r\n',
        header_only="only here",
    )
    assert load.load_widened(pattern, store) == load.load_widened(pattern, store)
    added_columns = ["`é`", "a.b", "only here", "record_number", "z"]
    staging_df = store.read(STAGING_TABLE)
    assert staging_df.columns == [
        *FEED_COLUMNS,
        "source_file_",
        "record_number_",
        *added_columns,
    ]
    packed_df = load.pack_added_columns(staging_df)
    assert collect_sorted_tuples(
        packed_df, "record_number", "id", "sale_quantity", "added_values"
    ) == [
        (1, "2", None, [None, " 3 ", None, "6", "1"]),
        (1, None, 12, ["x,\r\n", None, None, None, None]),
        (2, None, None, [None, None, None, None, "7"]),
    ]


def test_uniform_feed_accepts_reordered_and_extra_columns(land, store):
    text = csv_text(
        [{"id": "1", "sale_quantity": "12.7", "Note": "x"}],
        ["Note", *FEED_COLUMNS[::-1]],
    )
    load.load_uniform_feed(land(one=text, two=text), store)
    assert (
        collect_sorted_tuples(store.read(STAGING_TABLE), "note", "id", "sale_quantity")
        == [("x", "1", 12)] * 2
    )


def test_read_csv_rejects_reordered_header_unless_positional(spark, land):
    pattern = land(one="a,b\n1,2\n", two="b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header|FAILED_READ_FILE"):
        read_csv(spark, pattern).collect()
    assert collect_sorted_tuples(read_csv(spark, pattern, positional=True)) == [
        ("1", "2"),
        ("2", "1"),
    ]


def test_quarantines_invalid_records_without_data_loss(spark, store):
    records = [
        {"record_id": 1, "id": "void", "sale_quantity": " 3. ", "sale_date": ""},
        {
            "record_id": 2,
            "sale_quantity": "1e3",
            "product_price": " ",
            "store_name": " as is ",
        },
    ]
    counts = load.load_with_quarantine(frame(spark, "feed_records", records), store)
    assert counts == {STAGING_TABLE: 1, load.QUARANTINE_TABLE: 1}
    assert collect_sorted_tuples(
        store.read(STAGING_TABLE), "record_id", "sale_quantity"
    ) == [(1, 3)]
    quarantined_df = store.read(load.QUARANTINE_TABLE)
    assert collect_sorted_tuples(
        quarantined_df, "store_name", "failed_columns", "failed_values"
    ) == [(" as is ", ["product_price", "sale_quantity"], [" ", "1e3"])]
