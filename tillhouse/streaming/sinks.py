"""Streaming sinks: a ``foreachBatch`` query launcher and a Parquet table with upserts by key."""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import remove_owned_folder
from tillhouse.sources.stores import ParquetStore, validate_name

# Limits on the keys pushed down to one Parquet scan, which reads one page per key, and on the
# number of scans. Multiple scans are worthwhile when a table has many pages.
_KEYS_PER_SCAN, _MOST_SCANS = 200, 16
_PAGE_ROWS = 1000


def start(
    stream_df: DataFrame,
    store: ParquetStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .option(
            "checkpointLocation", str(store.root / "_checkpoints" / validate_name(name))
        )
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


class _FileStats(NamedTuple):
    """A snapshot file's path, min and max of its leading key column, and row count."""

    file: str
    lowest: str
    highest: str
    rows: int

    def spans_any(self, sorted_keys: Sequence[str]) -> bool:
        return bisect_left(sorted_keys, self.lowest) < bisect_right(
            sorted_keys, self.highest
        )


class _ScanSpec(NamedTuple):
    """Partitions or files to scan, as (folder, relative path) pairs, and a pushdown predicate."""

    paths: list[tuple[str, str]]
    condition: str = "true"


class KeyedTable:
    """A Parquet table in which each micro-batch replaces all rows for the keys it writes.

    Rewriting the whole table for every batch would cost more as the table grows, so it uses
    merge-on-read: each batch is written to a changes folder, and readers take each key from the
    latest folder that contains it.

    ``part`` is a partition expression over the key with a bounded set of simple values, such as a
    month. Every folder is partitioned by it, and a batch reads only the partitions containing its
    keys. Files are sorted by key, so a batch with few string keys reads only the matching pages.

    Every ``snapshot_every`` batches, the partitions changed since the last snapshot are compacted
    into a new one. Superseded folders are retained for active readers until the next snapshot,
    which deletes those written by this instance. A folder is visible only once marked complete.

    A snapshot splits its partitions into files of at most ``file_rows`` rows, and records their
    key ranges if the leading key column is a string. The number of ranges grows with the table,
    and a batch skips files whose range covers none of its keys, so its cost depends on the batch
    size rather than the table size.
    """

    def __init__(
        self,
        store: ParquetStore,
        name: str,
        key: Sequence[str],
        part: Column | None = None,
        snapshot_every: int = 20,
        file_rows: int = 1_000_000,
    ):
        self.name = name
        self._spark = store.spark
        self._folder = store.path(name)
        self._key = list(key)
        self._part = concat_ws(
            "", lit("p"), *[] if part is None else [part.cast("string")]
        )
        self._snapshot_every = snapshot_every
        self._sizes = {
            "maxRecordsPerFile": file_rows,
            "parquet.page.row.count.limit": _PAGE_ROWS,
        }
        self._own_folders: set[str] = set()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        if not (live_partitions := self._live_parts()):
            raise FileNotFoundError(f"{self._folder} has no complete batch yet")
        return self._current(live_partitions, matching)

    def with_stored(
        self, df: DataFrame, keys_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Union ``df`` with rows stored for ``keys_df`` before ``batch_id``, even on a replay."""
        live_partitions = self._live_parts(before=batch_id)
        return (
            df.unionByName(self._current(live_partitions, keys_df))
            if live_partitions
            else df
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch, replacing all stored rows that have the same keys."""
        df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        if (self._folder / f"{batch_id:012d}-changes" / "_COMPLETE").exists():
            # A replayed batch must still be evaluated, or Spark's state store would not advance.
            df.write.format("noop").mode("overwrite").save()
            return
        self._store(f"{batch_id:012d}-changes", df)
        if batch_id and batch_id % self._snapshot_every == 0:
            live_partitions = self._live_parts()
            changed_partitions = {
                part
                for name in live_partitions
                if name.endswith("changes")
                for part in live_partitions[name]
            }
            self._store(
                f"{batch_id:012d}-snapshot",
                self._open(live_partitions, changed_partitions),
            )
            for name in self._own_folders - {
                *live_partitions,
                f"{batch_id:012d}-snapshot",
            }:
                remove_owned_folder(self._folder / name)
                self._own_folders.remove(name)

    def _store(self, name: str, df: DataFrame) -> None:
        folder = self._folder / name
        leading_key = self._key[0]
        partitioned_df = df.withColumn("part", self._part)
        if name.endswith("snapshot"):
            partitioned_df = partitioned_df.repartitionByRange("part", *self._key)
        else:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        writer = partitioned_df.sortWithinPartitions("part", *self._key).write.options(
            **self._sizes
        )
        writer.mode("overwrite").partitionBy("part").parquet(str(folder))
        if name.endswith("snapshot") and (leading_key, "string") in df.dtypes:
            file_stats_df = (
                self._spark.read.schema(df.schema)
                .parquet(str(folder))
                .where(col(leading_key).isNotNull())
                .groupBy(substring_index("_metadata.file_path", "/", -2))
                .agg(F.min(leading_key), F.max(leading_key), count("*"))
            )
            file_stats = [
                (unquote(file), *stats) for file, *stats in file_stats_df.collect()
            ]
            (folder / "_ranges.json").write_text(json.dumps(file_stats))
        (folder / "_schema.json").write_text(df.schema.json())
        (folder / "_COMPLETE").write_text()
        self._own_folders.add(name)

    def _live_parts(self, before: int | None = None) -> dict[str, set[str]]:
        """Map folders to partitions no later snapshot supersedes. Always list the latest folder."""
        live_partitions: dict[str, set[str]] = {}
        snapshot_partitions: set[str] | None = None
        for name in sorted(self._folder.names(), reverse=True):
            batch_prefix, _, folder_type = name.partition("-")
            is_candidate = batch_prefix.isdigit() and (
                before is None or int(batch_prefix) < before
            )
            is_candidate &= folder_type == "snapshot" or snapshot_partitions is None
            if is_candidate and (self._folder / name / "_COMPLETE").exists():
                partitions = {
                    part
                    for part in (self._folder / name).names()
                    if part.startswith("part=")
                }
                partitions -= snapshot_partitions or set()
                if partitions or not live_partitions:
                    live_partitions[name] = partitions
                if folder_type == "snapshot":
                    snapshot_partitions = partitions | (snapshot_partitions or set())
        return live_partitions

    def _ranges(
        self, live_partitions: dict[str, set[str]]
    ) -> dict[str, list[_FileStats]]:
        """Load statistics for the live files of each snapshot that records key ranges."""
        stats_paths = {
            name: self._folder / name / "_ranges.json"
            for name in live_partitions
            if name.endswith("snapshot")
        }
        return {
            name: [
                _FileStats(file, *stats)
                for file, *stats in json.loads(stats_path.read_text())
                if posixpath.dirname(file) in live_partitions[name]
            ]
            for name, stats_path in stats_paths.items()
            if stats_path.exists()
        }

    def _open(
        self,
        live_partitions: dict[str, set[str]],
        partition_filter: Collection[str] | None,
    ) -> DataFrame:
        """Read the latest rows from the partitions in ``partition_filter``, or from all if None."""
        paths = [
            (name, part)
            for name in live_partitions
            for part in live_partitions[name]
            if partition_filter is None or part in partition_filter
        ]
        return self._scanned(live_partitions, [_ScanSpec(paths)])

    def _scanned(
        self, live_partitions: dict[str, set[str]], scans: Sequence[_ScanSpec]
    ) -> DataFrame:
        """Union the scans and keep the latest rows per key. The scans must return disjoint keys."""
        schema_json = (self._folder / max(live_partitions) / "_schema.json").read_text()
        reader = self._spark.read.schema(StructType.fromJson(json.loads(schema_json)))

        def read_scan(scan: _ScanSpec) -> DataFrame:
            paths = [str(self._folder / name / path) for name, path in scan.paths]
            return reader.parquet(*paths).where(scan.condition)

        df = reduce(DataFrame.union, map(read_scan, scans))
        folders = {name for scan in scans for name, _ in scan.paths}
        return self._newest(df) if len(folders) > 1 else df

    def _current(
        self, live_partitions: dict[str, set[str]], matching: DataFrame | None
    ) -> DataFrame:
        if matching is None:
            return self._open(live_partitions, None).drop("_batch")
        # Null struct fields compare equal, so joining on a struct is null-safe.
        join_key = struct(*matching.columns)
        keys_df = matching.select(join_key.alias("_key")).distinct()
        if scans := self._scans_for(live_partitions, matching):
            df = self._scanned(live_partitions, scans)
        else:
            partition_rows = matching.select(self._part).distinct().collect()
            df = self._open(
                live_partitions, {f"part={part}" for (part,) in partition_rows}
            )
        return df.join(keys_df, join_key == col("_key"), "semi").drop("_batch")

    def _scans_for(
        self, live_partitions: dict[str, set[str]], keys_df: DataFrame
    ) -> list[_ScanSpec]:
        """Plan scans pruned to the keys' pages, or else their files; empty if pruning won't help.

        The driver collects at most a few thousand keys or two per file, whichever is greater.
        """
        leading_key = self._key[0]
        if (leading_key, "string") not in keys_df.dtypes:
            return []
        stats_by_folder = self._ranges(live_partitions)
        file_stats = [
            stats for folder_stats in stats_by_folder.values() for stats in folder_stats
        ]
        half_page_count = sum(stats.rows for stats in file_stats) // _PAGE_ROWS // 2
        max_pushdown_keys = min(
            max(half_page_count, _KEYS_PER_SCAN), _MOST_SCANS * _KEYS_PER_SCAN
        )
        collect_limit = max(max_pushdown_keys, 2 * len(file_stats))
        key_rows = (
            keys_df.select(leading_key, self._part).distinct().take(collect_limit)
        )
        partitions_by_key = defaultdict(set)
        for key, part in key_rows:
            partitions_by_key[key].add(f"part={part}")
        if len(key_rows) == collect_limit or None in partitions_by_key:
            return []

        def find_paths(keys: Sequence[str]) -> list[tuple[str, str]]:
            partitions = {part for key in keys for part in partitions_by_key[key]}
            partition_paths = [
                (name, part)
                for name in live_partitions.keys() - stats_by_folder
                for part in live_partitions[name] & partitions
            ]
            return partition_paths + [
                (name, stats.file)
                for name in stats_by_folder
                for stats in stats_by_folder[name]
                if stats.spans_any(keys)
            ]

        sorted_keys = sorted(partitions_by_key)
        if len(sorted_keys) > max_pushdown_keys:
            return [_ScanSpec(find_paths(sorted_keys))]
        key_chunks = [
            sorted_keys[i : i + _KEYS_PER_SCAN]
            for i in range(0, len(sorted_keys), _KEYS_PER_SCAN)
        ]
        return [
            _ScanSpec(
                find_paths(chunk), _build_membership_predicate(leading_key, chunk)
            )
            for chunk in key_chunks
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("_batch").over(Window.partitionBy(*self._key))
        return (
            df.withColumn("_newest", latest_batch_id)
            .where("_batch = _newest")
            .drop("_newest")
        )


def _build_membership_predicate(column: str, texts: Sequence[str]) -> str:
    """Build a SQL predicate that tests membership in the sorted ``texts`` by binary search.

    With a long IN list, only the min and max values would be pushed down to Parquet.
    """
    mid = len(texts) // 2
    pivot_literal = f"string(X'{texts[mid].encode().hex()}')"
    if not mid:
        return f"`{column}` = {pivot_literal}"
    lower_predicate = _build_membership_predicate(column, texts[:mid])
    upper_predicate = _build_membership_predicate(column, texts[mid:])
    return f"(`{column}` < {pivot_literal} AND {lower_predicate} OR `{column}` >= {pivot_literal} AND {upper_predicate})"
