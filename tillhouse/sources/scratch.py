"""Intermediate tables, materialized in the cluster's shared checkpoint folder.

They are written as Parquet rather than cached: they survive executor loss, downstream steps benefit
from column pruning, and Spark has accurate size statistics when it chooses a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import SharedPath


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a uniquely named shared folder that is deleted when the application exits."""
    folder = (
        SharedPath(spark, _get_checkpoint_folder(spark))
        / f"tillhouse-{uuid.uuid4().hex}"
    )
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _write_and_read_back(rows: DataFrame, folder: SharedPath) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet to avoid recomputation and truncate lineage."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files after the block, as long-running streams need."""
    scratch_folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, scratch_folder)
    finally:
        remove_owned_folder(scratch_folder)


class RollingCheckpoint:
    """Checkpoints a DataFrame between iterations, deleting the previous checkpoint each time."""

    def __init__(self):
        self._own_folder: SharedPath | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        old_folder, self._own_folder = self._own_folder, create_scratch_folder(
            rows.sparkSession
        )
        checkpointed_df = _write_and_read_back(rows, self._own_folder)
        if old_folder:
            remove_owned_folder(old_folder)
        return checkpointed_df


def remove_owned_folder(folder: SharedPath) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, path = folder.hadoop()
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)
