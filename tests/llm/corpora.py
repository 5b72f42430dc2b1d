"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu")
DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "size",
        "words",
        "count",
        "shingle",
        "set_id",
        "part",
        "span",
        "row",
        "id",
        "shard",
    ),
    *(
        "position",
        "row_key",
        "n_tokens",
        "host",
        "path",
        "rank",
        "label",
        "start",
        "_salt",
    ),
    *(
        "record_id",
        "payload",
        "content",
        "phrase",
        "bucket",
        "a",
        "n",
        "pool",
        "windows",
        "vector",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "it's they'RE 12,345.6 a1b2 don't?'s",
    "  leading and trailing   \n\n\n spaces \u00a0 no-break\u2003em\x1cseparator\x85next ",
    "ΟΔΟΣ İstanbul ǅ straße J\u030c e\u0301 \u0301alone",
    "漢字かな 한국어 ١٢٣ ½ Ⅷ 👩\u200d👧 \U0001e4d0\U00031350. \u180e\u200b",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "nul\x00inside \\ back\\!slash",
    "x" * 3000,
)


def table(
    spark: SparkSession, column_types: dict, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a three-partition DataFrame with the given schema, padding short rows with nulls."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``.

    Extra columns that collide with internal column names are added and must not affect results.
    """
    return with_conflicting_columns(table(spark, DOCUMENT_TYPES, rows))


def generate_text(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(words))
    return " ".join(
        "".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\t-\r ]+", text or "")


def run_duckdb_query(sql: str, folder: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))
