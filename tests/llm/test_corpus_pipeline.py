"""Test that each stage drops exactly the rows injected to trigger it. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)
from support import collect_sorted_tuples

import corpus_pipeline
from tillhouse.llm.steps import settle

LABEL_TYPES = {"doc_id": pa.int64(), "toxic": pa.int32()}
ITEM_TYPES = {"item_id": pa.int64(), "text": pa.string()}


def write_corpus(spark, folder, rows: list, labels: list, benchmark_items: list) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, LABEL_TYPES, labels).write.parquet(f"{folder}/labels.parquet")
    table(spark, ITEM_TYPES, benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(14)
    texts = dict(
        enumerate(generate_text(rng, rng.randrange(80, 200)) for _ in range(300))
    )
    toxic_ids = set(range(0, 300, 7))
    benchmark_item = generate_text(rng, 30)
    texts |= {
        n: f"{texts[n]} grumbdolt {generate_text(rng, 9)} zorkface" for n in toxic_ids
    }
    texts |= {
        400: texts[1],
        401: apply_random_edits(rng, texts[2], 1),
        402: texts[2].upper(),
    }
    texts |= {
        500: f"{generate_text(rng, 20_000)} {benchmark_item}",
        **dict(enumerate(EDGE_CASE_TEXTS, 600)),
    }
    rows = [(n, text, ("web", "books", None)[n % 3]) for n, text in texts.items()]
    rows += [rows[3], (None, generate_text(rng, 50), "web")]
    labels = [(n, int(n in toxic_ids)) for n in range(250)]
    folder = write_corpus(
        spark, tmp_path, rows, labels, [(1, benchmark_item), (2, None)]
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs_df.columns
    expected_id_counts = Counter(row[0] for row in rows)
    *filter_stages, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, (toxic_ids, {400, 401, 402}, {500})
    ):
        docs_df = settle(stage(spark, docs_df, folder))
        expected_id_counts -= Counter(dropped_ids)
        assert docs_df.columns == columns
        assert (
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
            == expected_id_counts
        )

    mixed_df = settle(mix(spark, docs_df, folder))
    word_counts = Counter()
    assert mixed_df.columns == columns
    for text, source in collect_sorted_tuples(mixed_df, "text", "source"):
        word_counts[source] += len(split_words(text))
    proportions = [
        word_counts[source] / word_counts.total() for source in ("books", "web", None)
    ]
    assert proportions == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.001)

    token_spans = sorted(
        collect_sorted_tuples(
            encode(spark, mixed_df, folder), "start", "n_tokens", "doc_id"
        )
    )
    assert Counter(row[2] for row in token_spans) == Counter(
        i for (i,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert [row[2] for row in token_spans] == [
        row.doc_id for row in mixed_df.select("doc_id").collect()
    ]
    assert all(
        prev[0] + prev[1] == curr[0] for prev, curr in zip(token_spans, token_spans[1:])
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [(1, "a b c d e f")])
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.count() == 0
