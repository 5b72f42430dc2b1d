"""Tests that compaction meets the target file size and preserves rows and batch IDs on a crash."""

from __future__ import annotations

import pytest
from support import SimulatedCrash, crash_at, collect_sorted_tuples

from tillhouse.jobs.compaction import compact
from tillhouse.sources.folders import SharedPath
from tillhouse.sources.stores import BATCH_COLUMN


def rows(spark, start: int, end: int, batch_expr: str = "string(id % 3)"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS key", f"{batch_expr} AS {BATCH_COLUMN}"
    )


def test_compaction_produces_files_near_target_size_and_is_idempotent(spark, store):
    target_bytes = 100_000
    store.write("t", rows(spark, 0, 8000).drop(BATCH_COLUMN))
    store.append_once("t", "fitting", rows(spark, 8000, 9000))
    store.append_each_once("t", rows(spark, 9000, 15_000, "string(id % 30)"))
    sizes_before = store.file_sizes("t")
    expected_rows = collect_sorted_tuples(store.read_with_batch("t"))
    metrics = compact(store, "t", target_bytes)
    sizes_after = store.file_sizes("t")
    assert (
        metrics == {"files_before": 32, "files_after": len(sizes_after)}
        and len(sizes_after) < 14
    )
    assert (
        max(sizes_after.values()) <= 2 * target_bytes
        and sorted(sizes_after.values())[1] >= target_bytes / 4
    )
    assert len(sizes_before.keys() & sizes_after.keys()) == 1
    compact(store, "t", target_bytes)
    store.append_once("t", "29", rows(spark, 0, 5))
    assert store.file_sizes("t") == sizes_after
    assert collect_sorted_tuples(store.read_with_batch("t")) == expected_rows
    assert store.read("t").columns == ["id", "key"]


@pytest.mark.parametrize("moves_done", [0, 1, 3, 4, 5])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, store, moves_done
):
    store.append_each_once("t", rows(spark, 0, 30))
    with crash_at(SharedPath, "move_to", moves_done), pytest.raises(SimulatedCrash):
        compact(store, "t")
    assert collect_sorted_tuples(store.read_with_batch("t")) == collect_sorted_tuples(
        rows(spark, 0, 30)
    )
    assert compact(store, "t")["files_after"] == 1
    assert store.count("t") == 30


@pytest.mark.parametrize("moves_done", [1, 2, 7])
def test_retried_backfill_appends_each_batch_exactly_once(spark, store, moves_done):
    with crash_at(SharedPath, "move_to", moves_done), pytest.raises(SimulatedCrash):
        store.append_each_once("t", rows(spark, 0, 30))
    assert (
        store.append_each_once("t", rows(spark, 0, 30))
        == store.batches("t")
        == ["0", "1", "2"]
    )
    assert collect_sorted_tuples(store.read_with_batch("t")) == collect_sorted_tuples(
        rows(spark, 0, 30)
    )


def test_partitions_are_compacted_independently(spark, store):
    for batch_id in ("a", "b"):
        store.append_once(
            "t", batch_id, spark.range(4).selectExpr("id", "id % 2 AS odd"), ["odd"]
        )
    expected_rows = collect_sorted_tuples(store.read_with_batch("t"))
    assert compact(store, "t") == {"files_before": 4, "files_after": 2}
    assert collect_sorted_tuples(store.read_with_batch("t")) == expected_rows
