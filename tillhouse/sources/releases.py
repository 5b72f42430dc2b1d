"""Atomic publishing of a set of tables.

Each run writes its tables to its own folder under ``runs``, hidden from readers until published.
Publishing creates an empty marker file under ``published``, named with the next sequence number and
the run ID. File creation is atomic on every file system, and readers use the highest number.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.sources.folders import SharedPath
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.stores import ParquetStore, validate_name


class Releases:
    """Versioned runs in a folder. Single writer; published runs are never modified or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Releases:
        """Create an empty releases folder that is deleted when the application exits."""
        return cls(spark, str(create_scratch_folder(spark)))

    def run(self, run_id: str) -> ParquetStore:
        """Return the store for a run, whether or not it is published."""
        return ParquetStore(self.spark, str(self.root / "runs" / validate_name(run_id)))

    def history(self) -> list[str]:
        """Return run IDs in publication order; the last is the current run."""
        pointers = (
            name.partition("-") for name in sorted((self.root / "published").names())
        )
        return [run_id for sequence, _, run_id in pointers if sequence.isdigit()]

    def open(self) -> ParquetStore:
        """Return the current run's store, a snapshot unaffected by later releases."""
        if not (history := self.history()):
            raise FileNotFoundError(f"nothing is published in {self.root} yet")
        return self.run(history[-1])

    def publish(self, run_id: str) -> None:
        """Publish a completed run as the current release."""
        pointer = f"{len(self.history()):012d}-{validate_name(run_id)}"
        (self.root / "published" / pointer).write_text()

    def roll_back(self) -> str:
        """Republish the run preceding the current run's first publication, and return its ID."""
        history = self.history()
        if not history or not history.index(history[-1]):
            raise FileNotFoundError(f"{self.root} has no earlier run")
        previous_run_id = history[history.index(history[-1]) - 1]
        self.publish(previous_run_id)
        return previous_run_id
