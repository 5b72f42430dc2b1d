"""Test the predefined queries on a sample corpus against reference SQL and held-out labels."""

from __future__ import annotations

import pytest
from corpora import run_duckdb_query
from pyspark.sql.functions import col, when
from support import assert_same_table, dataset_folder, collect_sorted_tuples

from tillhouse.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (
            queries.similar_document_groups,
            statements.SIMILAR_DOCUMENT_GROUPS_SQL,
            "documents",
        ),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL, "embeddings"),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL, "pages"),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL, "pages"),
        (queries.collocations, statements.COLLOCATIONS_SQL, "documents"),
    ],
    ids=["groups", "vectors", "urls", "archives", "collocations"],
)
def test_queries_match_reference_sql(spark, query, statement, table):
    folder = dataset_folder("sf0.01")
    assert_same_table(query(spark, folder), run_duckdb_query(statement, folder, table))


@pytest.mark.parametrize(
    ("query", "decision", "label"),
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_scores, "keep", "quality"),
    ],
)
def test_classifier_recall_per_class_on_held_out_labels(spark, query, decision, label):
    folder = dataset_folder("sf0.1")
    scored_df = query(spark, folder).join(
        queries.table(spark, folder, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    for class_id in (0, 1):
        assert (
            held_out_pdf[held_out_pdf[label] == class_id][decision] == class_id
        ).mean() > 0.9


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    folder = dataset_folder("sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_labels = {
        name: when(queries.is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    labels_df = queries.table(spark, folder, "labels").withColumns(flipped_labels)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        query(spark, str(path)).select("doc_id", "score") for path in (folder, tmp_path)
    )
    assert dict(collect_sorted_tuples(flipped_df)) == pytest.approx(
        dict(collect_sorted_tuples(baseline_df))
    )
