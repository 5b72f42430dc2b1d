from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from support import SimulatedCrash, crash_at, collect_sorted_tuples
from tillhouse.sources.folders import SharedPath
from tillhouse.sources.scratch import create_scratch_folder, temporarily
from tillhouse.sources.stores import ParquetStore, publish


def ids(store, table_name="t") -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(store.read(table_name), "id")]


def test_publish_overwrites_tables_and_returns_row_counts(spark, store):
    publish(store, {"t": spark.range(100)})
    assert publish(store, {"t": spark.range(7), "none": spark.range(0)}) == {
        "t": 7,
        "none": 0,
    }
    assert ParquetStore(spark, str(store.root)).read("none").columns == ["id"]


@pytest.mark.parametrize("name", ["", "..", "../t", "a/b", "t; DROP TABLE t"])
def test_write_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError):
        store.write(name, spark.range(1))


def test_append_interrupted_before_commit_restarts_on_retry(spark, store):
    store.write("t", spark.range(2))
    with crash_at(SharedPath, "move_to", 0), pytest.raises(SimulatedCrash):
        store.append_once("t", "first", spark.range(2, 10))
    assert ids(store) == [0, 1]
    store.append_once("t", "second", spark.range(10, 12))
    store.append_once("t", "first", spark.range(2, 10))
    assert ids(store) == list(range(12))


@pytest.mark.parametrize("moves_done", [1, 2, 3, 4, 5])
def test_interrupted_append_resumes_idempotently(spark, store, moves_done):
    store.write("t", spark.range(2))
    batch_df = spark.range(2, 10, numPartitions=4)
    with crash_at(SharedPath, "move_to", moves_done), pytest.raises(SimulatedCrash):
        store.append_once("t", "first", batch_df)
    with pytest.raises(RuntimeError, match="unfinished"):
        store.append_once("t", "second", batch_df)
    with pytest.raises(RuntimeError, match="unfinished"):
        store.swap_in("t", store.read("t"))
    for _ in range(2):
        store.append_once("t", "first", batch_df)
        assert ids(store) == list(range(10))


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_interrupted_swap_leaves_old_or_new_table(spark, store, moves_done):
    store.append_once("t", "first", spark.range(3))
    with crash_at(SharedPath, "move_to", moves_done), pytest.raises(SimulatedCrash):
        store.swap_in("t", store.read("t").withColumn("id", col("id") + 10))
    store.append_once("t", "first", spark.range(3))
    assert ids(store) == ([10, 11, 12] if moves_done else [0, 1, 2])
    store.swap_in("t", spark.range(1))
    assert (ids(store), store.batches("t")) == ([0], ["first"])


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert str(create_scratch_folder(spark)).startswith(checkpoint_dir)
    with temporarily(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()
