"""Tests for the shared operator helpers, including restoring the session configuration."""

from __future__ import annotations

import pytest
from corpora import documents
from support import collect_sorted_tuples

from tillhouse.llm import steps, tasks

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_contexts_restore_shuffle_conf_on_last_exit(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    first = steps.freeing_shuffles(spark)
    second = steps.freeing_shuffles(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert collect_sorted_tuples(steps.settle(spark.range(3))) == [(0,), (1,), (2,)]
    second.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_restores_shuffle_conf_on_exception(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with pytest.raises(ZeroDivisionError), steps.freeing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        raise ZeroDivisionError
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value


def test_id_filters_match_duplicate_rows_but_not_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    ids_df = documents(spark, [(1,), (1,), (None,), (9,)])
    assert collect_sorted_tuples(steps.only(docs, ids_df), "text") == [("a",), ("a",)]
    assert collect_sorted_tuples(steps.exclude_docs(docs, ids_df), "text") == [
        ("b",),
        ("c",),
    ]


def test_worker_cache_evicts_object_only_when_unused_by_non_empty_task():
    get_cached = tasks.kept_while_used(object)

    def use_cache(batches):
        return (get_cached() for _ in batches)

    (instance,) = tasks._run_with_cleanup(use_cache, ["rows"])
    assert list(tasks._run_with_cleanup(use_cache, [])) == []
    assert list(tasks._run_with_cleanup(use_cache, ["rows"])) == [instance]
    assert list(tasks._run_with_cleanup(iter, ["rows"])) == ["rows"]
    assert get_cached() is not instance
