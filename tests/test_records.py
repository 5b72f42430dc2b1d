"""Test that CSV parsing matches csv.reader for any split boundary. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import length, substring_index
from support import collect_sorted_tuples

from tillhouse.jobs import load
from tillhouse.sources.records import CsvFiles, FileParts, fields_of, escape_glob
from tillhouse.sources.splits import create_split_reader

CSV_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\r",
    "\n",
    "\r\n",
    "\\",
    "é",
    "😀",
    "\uffff",
    "\x00",
    "#",
]


def random_csv(rng: random.Random, num_records: int) -> str:
    def generate_field() -> str:
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 5])))
        text += "many\n\n" * 40 * (rng.random() < 0.01)
        is_quoted = rng.random() < 0.2 or any(
            character in text for character in ',"\r\n'
        )
        return '"{}"'.format(text.replace('"', '""')) if is_quoted else text

    rows = [
        ",".join(generate_field() for _ in range(rng.randrange(7)))
        for _ in range(num_records)
    ]
    return (
        '"head\ner",b\r\n'
        + "".join(row + rng.choice(["\n", "\r\n"]) for row in rows)
        + "end"
    )


def reference_csv_records(text: str) -> list[tuple]:
    """Parse with csv.reader and return (record number, first line number, fields) per record."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    first_line = 1
    for fields in reader:
        if fields:
            records.append(
                (len(records), first_line, [field or None for field in fields])
            )
        first_line = reader.line_num + 1
    return records


@pytest.mark.parametrize(("part_bytes", "records"), [(7, 12), (61, 250), (3001, 4000)])
def test_parses_records_across_arbitrary_split_boundaries(
    spark, tmp_path, part_bytes, records
):
    text = random_csv(random.Random(part_bytes), records)
    file = tmp_path / "large.csv"
    file.write_bytes(text.encode("utf-8-sig"))
    records_df = FileParts(spark, [str(file)], part_bytes).records()
    assert collect_sorted_tuples(
        records_df, "record_number", "first_line", fields_of("text")
    ) == reference_csv_records(text)


def test_small_large_and_compressed_files_match_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    contents = {
        "a.csv": random_csv(rng, 3000),
        "b.csv": "\r\n" + random_csv(rng, 9000),
        "c.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    contents["d.csv.gz"] = random_csv(rng, 50)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(contents["d.csv.gz"].encode()))
    files = CsvFiles(
        spark, f"{tmp_path}/*", part_bytes=(tmp_path / "a.csv").stat().st_size
    )
    file_name_col = substring_index("file", "/", -1)
    actual = collect_sorted_tuples(
        files.records(fields_of),
        file_name_col,
        "record_number",
        "layout",
        fields_of("text"),
    )
    assert actual == [
        (name, record_number, ["head\ner", "b"], fields)
        for name, text in contents.items()
        for record_number, _, fields in reference_csv_records(text)
    ]
    assert collect_sorted_tuples(files.headers(), "text") == [('"head\ner",b',)] * 3


def test_split_reader_applies_split_size_without_changing_session_config(
    spark, tmp_path
):
    (tmp_path / "lines.txt").write_text("123456789\n" * 100)
    original_conf = spark.conf.getAll
    lines_df = create_split_reader(spark, 50, packed=False).text(str(tmp_path))
    assert lines_df.rdd.getNumPartitions() == 20
    assert spark.conf.getAll == original_conf


def test_unescaped_quote_does_not_silently_drop_records(spark, tmp_path):
    file = tmp_path / "bowls [1].csv"
    file.write_text('name\n12" bowl\nrope\n14" bowl\n')
    pattern = escape_glob(str(file))
    assert CsvFiles(spark, pattern).records(length).count() == 4
    with pytest.raises(Exception, match="a quote in line 2 of"):
        FileParts(spark, [pattern], 10).records().collect()


def test_large_export_is_stored_with_record_and_line_numbers(store, tmp_path):
    (tmp_path / "one.csv").write_bytes(b' ID ,note\r\n1,"a\r\nb"\r\n2,\r\n2,\r\n')
    assert load.load_large_export(f"{tmp_path}/one.csv", store, 9) == {
        load.EXPORT_TABLE: 3
    }
    stored = collect_sorted_tuples(
        store.read(load.EXPORT_TABLE), "record_number", "first_line", "id", "note"
    )
    assert stored == [(1, 2, "1", "a\r\nb"), (2, 4, "2", None), (3, 5, "2", None)]
