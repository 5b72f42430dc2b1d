"""Tests that table diffs report injected differences while comparing few rows individually."""

from __future__ import annotations

import pytest
from support import collect_sorted_tuples

from tillhouse.operators.differences import diff_tables


@pytest.fixture(scope="module")
def sales(spark):
    """Return skewed sales in which a third of the rows are duplicates of a single row."""
    return spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS id", "1.5D AS paid")


@pytest.mark.parametrize(
    ("tree", "most_matched"),
    [({}, 100), ({"fan_out_bits": 5}, 100), ({"most_nodes": 2}, 180_000)],
    ids=["wide", "deep", "too many nodes"],
)
def test_detects_differences_when_count_and_revenue_match(
    spark, sales, tree, most_matched
):
    added_df = spark.sql("FROM VALUES (2L, 1.5D), (4L, 1D), (5L, 2D) SELECT *")
    target_df = sales.where("id NOT IN (1, 4, 5)").union(added_df).repartition(5)
    diff = diff_tables(sales, target_df, **tree)
    assert collect_sorted_tuples(diff.rows) == [
        *[(1, 1.5, 1, 0, "lost"), (2, 1.5, 1, 2, "gained"), (4, 1.0, 0, 1, "gained")],
        *[(4, 1.5, 1, 0, "lost"), (5, 1.5, 1, 0, "lost"), (5, 2.0, 0, 1, "gained")],
    ]
    assert (diff.lost, diff.gained) == (3, 3)
    assert diff.matched <= most_matched


def test_detects_extra_duplicate_of_frequent_row(sales):
    diff = diff_tables(sales, sales.union(sales.limit(1)))
    assert collect_sorted_tuples(diff.rows) == [(0, 1.5, 30_000, 30_001, "gained")]


def test_equal_tables_skip_row_level_comparison(sales):
    diff = diff_tables(sales, sales.selectExpr("paid", "int(id) AS id").repartition(3))
    assert (diff.rows.count(), diff.matched) == (0, 0)


def test_diff_compares_floats_by_value_and_distinguishes_null_positions(spark):
    def make_table(*rows: str):
        values_df = spark.sql(f"FROM VALUES {', '.join(rows)} AS t(a, b, c) SELECT *")
        return values_df.union(spark.range(500).selectExpr("string(id)", "''", "1D"))

    source_df = make_table(
        "('x', NULL, 1D)", "('z', '', 0D)", "('n', '', double('nan'))"
    )
    target_df = make_table(
        "(NULL, 'x', 1D)", "('z', '', double('-0.0'))", "('n', '', double('nan'))"
    )
    diff_rows = collect_sorted_tuples(
        diff_tables(source_df, target_df).rows, "a", "b", "status"
    )
    assert diff_rows == [("x", None, "lost"), (None, "x", "gained")]
