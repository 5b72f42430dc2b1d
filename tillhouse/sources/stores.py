"""A Parquet-backed table store, and concurrent publishing of multiple tables."""

from __future__ import annotations

import hashlib
import json
import logging
import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.folders import SharedPath
from tillhouse.sources.scratch import remove_owned_folder, create_scratch_folder

log = logging.getLogger(__name__)

# Holds the batch ID of each appended row. Dropped by ``read``.
BATCH_COLUMN = "_batch"

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
# Total dictionary size budget across all string columns while writing a Parquet file.
_DICTIONARY_BYTES = 64 << 20


class TableStore(Protocol):
    """The table storage interface used by jobs."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None: ...

    def append_once(self, name: str, batch_id: str, df: DataFrame) -> None: ...

    def has_table(self, name: str) -> bool: ...

    def has_batch(self, name: str, batch_id: str) -> bool: ...

    def count(self, name: str) -> int: ...

    def version(self, name: str) -> str: ...

    def read_note(self, name: str) -> str: ...

    def write_note(self, name: str, text: str) -> None: ...


def validate_name(name: str) -> str:
    """Reject table or batch names that could allow path traversal or SQL injection."""
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


class ParquetStore:
    """One plain Parquet folder per table, readable by any tool. One writer per table at a time.

    Operations that remove files from a table record their intent before moving any file. The next
    access completes an interrupted operation, so a crash cannot lose or duplicate rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store that is deleted when the application exits."""
        return cls(spark, str(create_scratch_folder(spark)))

    def path(self, name: str) -> SharedPath:
        return self.root / validate_name(name)

    def names(self) -> list[str]:
        return sorted(
            name for name in self.root.names() if _VALID_NAME_PATTERN.fullmatch(name)
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Register a schema so a table is readable before its first append; no-op if it exists."""
        if not self.has_table(name):
            self.path(name).make_folder()
            self._schemas[name] = schema

    def has_table(self, name: str) -> bool:
        """Return whether the table has any data files."""
        return next(self._settled(name).data_files(), None) is not None

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Return whether ``append_once`` has committed this batch."""
        return (self._settled(name) / "_applied" / validate_name(batch_id)).exists()

    def batches(self, name: str) -> list[str]:
        """Return the IDs of all batches committed since the table was last overwritten."""
        return sorted(
            filter(
                _VALID_NAME_PATTERN.fullmatch,
                (self._settled(name) / "_applied").names(),
            )
        )

    def file_sizes(self, name: str) -> dict[str, int]:
        """Return each data file's size in bytes, keyed by its path relative to the table folder."""
        table = self._settled(name)
        files = list(table.data_files())
        return dict(
            zip(
                files,
                run_concurrently(self.spark, lambda file: (table / file).size(), files),
            )
        )

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(str(self._settled(name))).drop(BATCH_COLUMN)

    def read_with_batch(self, name: str) -> DataFrame:
        """Read the table with its ``_batch`` column, which is null for rows with no batch ID."""
        schema = StructType(
            [*self.read(name).schema, StructField(BATCH_COLUMN, StringType())]
        )
        return self.spark.read.schema(schema).parquet(str(self.path(name)))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def version(self, name: str) -> str:
        """Hash the data file names. Spark generates unique names, so every write changes this."""
        return hashlib.sha256(
            " ".join(sorted(self.path(name).data_files())).encode()
        ).hexdigest()

    def read_note(self, name: str) -> str:
        """Read a job's sidecar metadata file, or return an empty string if it does not exist."""
        note_path = self.root / f"_{validate_name(name)}.json"
        return note_path.read_text() if note_path.exists() else ""

    def write_note(self, name: str, text: str) -> None:
        (self.root / f"_{validate_name(name)}.json").write_text(text)

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """Read a batch committed by ``append_once``, even if it has since been replaced."""
        df = self.read_with_batch(name)
        withdrawn_dir = self.path(name) / "_withdrawn" / batch_id
        if not self.has_batch(name, batch_id):
            raise FileNotFoundError(f"{name} has no batch {batch_id}")
        if withdrawn_dir.exists():
            df = self.spark.read.schema(df.schema).parquet(str(withdrawn_dir))
        return df.where(col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write ``df`` to the table, by default overwriting all data and batch history."""
        _write_parquet(df, self._settled(name), mode, partition_by, sort_by, **options)
        if mode == "overwrite":
            self._schemas[name] = df.schema

    def swap_in(self, name: str, df: DataFrame, keep_previous: bool = True) -> None:
        """Safely replace a table that could not be rebuilt after a partial write.

        ``df``, which may be derived from the table itself, is staged and then renamed into place.
        The old version stays in ``_previous`` until the next swap, or is immediately overwritten
        with an empty table if ``keep_previous`` is false. Batch commit markers are preserved;
        derive ``df`` from ``read_with_batch`` to preserve each row's batch ID as well.
        """
        _check_no_pending_batches(self._settled(name))
        _write_parquet(df, self.root / "_previous" / name)
        self.path(name).move_to(self.root / "_swapping" / name)
        self._settled(name)
        self._schemas[name] = df.schema
        if not keep_previous:
            _write_parquet(self.read(name).limit(0), self.root / "_previous" / name)

    def append_once(
        self, name: str, batch_id: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch idempotently, skipping it if ``batch_id`` is already committed.

        The batch is written to a hidden staging folder and its files are then moved into the table.
        A retry rewrites the batch if staging was incomplete, and otherwise moves the remaining
        files. Existing data files are never rewritten.
        """
        if self.has_batch(name, batch_id):
            return
        table = self.path(name)
        staging_dir = table / "_incoming" / batch_id
        _check_no_pending_batches(table, but=batch_id)
        if not (staging_dir / "_WRITTEN").exists():
            _write_parquet(
                df.withColumn(BATCH_COLUMN, lit(batch_id)),
                staging_dir,
                partition_by=partition_by,
            )
            _write_atomically(
                staging_dir / "_WRITTEN", "\n".join(staging_dir.data_files())
            )
        _move_files(staging_dir, table, list(staging_dir.data_files()))
        staging_dir.move_to(table / "_applied" / batch_id)

    def append_each_once(self, name: str, df: DataFrame) -> list[str]:
        """Apply ``append_once`` to every batch in the ``_batch`` column, in one pass over ``df``.

        Each batch gets its own files, as if appended separately. Returns the sorted batch IDs.
        """
        table = self._settled(name)
        temp_dir = table / f"_dividing-{uuid.uuid4().hex}"
        try:
            _write_parquet(
                df.withColumn("batch", col(BATCH_COLUMN)),
                temp_dir,
                partition_by=["batch"],
            )
            partitions = sorted(
                entry for entry in temp_dir.names() if entry.startswith("batch=")
            )
            batch_ids = [
                validate_name(entry.removeprefix("batch=")) for entry in partitions
            ]
            for partition, batch_id in zip(partitions, batch_ids):
                batch_dir, staging_dir = (
                    temp_dir / partition,
                    table / "_incoming" / batch_id,
                )
                if not (self.has_batch(name, batch_id) or staging_dir.exists()):
                    _check_no_pending_batches(table)
                    # A task reuses file names across partitions; prefix them to avoid collisions.
                    for file in list(batch_dir.data_files()):
                        (batch_dir / file).move_to(batch_dir / f"{batch_id}-{file}")
                    (batch_dir / "_WRITTEN").write_text(
                        "\n".join(batch_dir.data_files())
                    )
                    batch_dir.move_to(staging_dir)
                self.append_once(
                    name, batch_id, df.where(col(BATCH_COLUMN) == batch_id)
                )
        finally:
            remove_owned_folder(temp_dir)
        return batch_ids

    def replace_batch(
        self, name: str, batch_id: str, new_batch_id: str, df: DataFrame
    ) -> None:
        """Idempotently replace a batch with ``new_batch_id`` in an unpartitioned table.

        Only files containing the old batch are rewritten. The originals are kept in ``_withdrawn``.
        """
        if self.has_batch(name, new_batch_id):
            return
        existing_df = self.read_with_batch(name)
        file_name = col("_metadata.file_name")
        is_old_batch = col(BATCH_COLUMN).eqNullSafe(batch_id)
        # Safe to collect: this is a subset of the file listing already on the driver.
        files = existing_df.where(is_old_batch).agg(collect_set(file_name)).first()[0]
        df = df.withColumn(BATCH_COLUMN, lit(new_batch_id))
        df = df.unionByName(existing_df.where(file_name.isin(files) & ~is_old_batch))
        self._exchange(
            name, files, df, f"_withdrawn/{batch_id}", f"_applied/{new_batch_id}"
        )

    def replace_files(self, name: str, files: Sequence[str], df: DataFrame) -> None:
        """Replace files from a single folder with ``df``, moving the originals to ``_replaced``."""
        archive_dir = f"_replaced/{uuid.uuid4().hex}"
        self._exchange(name, files, df, archive_dir, f"{archive_dir}/_exchange.json")

    def _exchange(
        self,
        name: str,
        files: Sequence[str],
        df: DataFrame,
        archive_dir: str,
        commit_marker: str,
    ) -> None:
        table = self._settled(name)
        staging_dir = f"_rewritten/{uuid.uuid4().hex}"
        _check_no_pending_batches(table)
        _write_parquet(
            df, table / staging_dir / posixpath.dirname(files[0] if files else "")
        )
        plan = {
            "leaving": list(files),
            "aside": archive_dir,
            "written": staging_dir,
            "receipt": commit_marker,
        }
        _write_atomically(table / "_exchange.json", json.dumps(plan))
        self._settled(name)

    def _settled(self, name: str) -> SharedPath:
        """Complete any pending table swap or file replacement, and return the table's path."""
        table = self.path(name)
        swap_dir = self.root / "_swapping" / name
        previous_dir = self.root / "_previous" / name
        if swap_dir.exists():
            if (swap_dir / "_applied").exists():
                (swap_dir / "_applied").move_to(previous_dir / "_applied")
            if not table.exists():
                previous_dir.move_to(table)
            swap_dir.move_to(previous_dir)
        if (plan_file := table / "_exchange.json").exists():
            plan = json.loads(plan_file.read_text())
            archive_dir = table / plan["aside"]
            staging_dir = table / plan["written"]
            _move_files(
                table,
                archive_dir,
                list(set(plan["leaving"]) - set(archive_dir.data_files())),
            )
            _move_files(staging_dir, table, list(staging_dir.data_files()))
            plan_file.move_to(table / plan["receipt"])
        return table


def _check_no_pending_batches(table: SharedPath, but: str | None = None) -> None:
    for batch_id in (table / "_incoming").names():
        if batch_id != but and (table / "_incoming" / batch_id / "_WRITTEN").exists():
            raise RuntimeError(
                f"batch {batch_id} of {table} is unfinished; submit it again first"
            )


def _write_atomically(file: SharedPath, text: str) -> None:
    """Write to a temporary file and rename it, so readers never see partial content."""
    temp_file = SharedPath(file.spark, f"{file}.draft")
    temp_file.write_text(text)
    temp_file.move_to(file)


def _move_files(source: SharedPath, target: SharedPath, files: Sequence[str]) -> None:
    run_concurrently(
        source.spark, lambda file: (source / file).move_to(target / file), files
    )


def _compression_options(df: DataFrame, sort_by: Sequence[str]) -> dict[str, str]:
    """Return options tuned for hashed keys, which Snappy cannot compress and Zstandard halves.

    By default Parquet also falls back from dictionary encoding at about 15,000 such keys. Sorted
    files keep that limit: they are read by individual page, and each read loads the full dictionary.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    num_string_cols = sum(dtype == "string" for _, dtype in df.dtypes)
    if sort_by or not num_string_cols:
        return {"compression": codec}
    return {
        "compression": codec,
        "parquet.dictionary.page.size": str(_DICTIONARY_BYTES // num_string_cols),
    }


def _write_parquet(
    df: DataFrame,
    folder: SharedPath,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    **options: str,
) -> None:
    if partition_by:
        # Rebalance to avoid small files; adaptive query execution splits skewed partitions.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    options = {
        "partitionOverwriteMode": "static",
        **_compression_options(df, sort_by),
        **options,
    }
    writer = df.write.mode(mode).options(**options)
    writer.partitionBy(*partition_by).parquet(str(folder))


def publish(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Overwrite each table, then log and return the stored row counts."""

    def overwrite_table(name: str) -> int:
        store.write(name, tables[name])
        row_count = store.count(name)
        log.info("%s: %d rows stored", name, row_count)
        return row_count

    return dict(zip(tables, run_concurrently(store.spark, overwrite_table, tables)))
