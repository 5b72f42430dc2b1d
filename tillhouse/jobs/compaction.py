"""Compact the small files left by frequent loads, so that readers open fewer, larger files."""

from __future__ import annotations

import logging
import posixpath
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.sources.splits import create_split_reader
from tillhouse.sources.stores import ParquetStore

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20

# More passes are only needed if the target is close to the size of an empty Parquet file.
_MAX_PASSES = 8


def compact(
    store: ParquetStore, table_name: str, target_bytes: int = TARGET_BYTES
) -> dict[str, int]:
    """Rewrite a table's small and oversized files, and return ``files_before`` and ``files_after``.

    Afterwards no file exceeds twice the target size, and each directory has at most one file under
    a quarter of it. Files within that range are never rewritten, so a second run is a no-op. Row
    values, batch IDs and the record of applied batches are preserved. An interrupted run is
    completed on the next access to the table. Replaced files remain in the table's ``_replaced``
    directory and must be deleted manually.
    """
    file_sizes = store.file_sizes(table_name)
    metrics = {"files_before": len(file_sizes)}
    # The compressed size is only known after writing, so this may take several passes.
    for _ in range(_MAX_PASSES):
        if not (file_groups := _find_files_to_compact(file_sizes, target_bytes)):
            break
        for files in file_groups:
            store.replace_files(
                table_name,
                list(files),
                _repartition_to_target_size(store, table_name, files, target_bytes),
            )
        file_sizes = store.file_sizes(table_name)
    if _find_files_to_compact(file_sizes, target_bytes):
        log.warning(
            "files of %s cannot be brought near %d bytes", table_name, target_bytes
        )
    metrics["files_after"] = len(file_sizes)
    log.info("%s compacted: %s", table_name, metrics)
    return metrics


def _find_files_to_compact(
    file_sizes: Mapping[str, int], target_bytes: int
) -> list[dict[str, int]]:
    """Return each directory's oversized files or, failing that, its small files if it has several."""
    large_files = defaultdict(dict)
    small_files = defaultdict(dict)
    for file, size in file_sizes.items():
        if not target_bytes / 4 <= size <= 2 * target_bytes:
            (large_files if size > target_bytes else small_files)[
                posixpath.dirname(file)
            ][file] = size
    mergeable_files = {
        folder: files for folder, files in small_files.items() if len(files) > 1
    }
    return list((mergeable_files | large_files).values())


def _repartition_to_target_size(
    store: ParquetStore,
    table_name: str,
    file_sizes: Mapping[str, int],
    target_bytes: int,
) -> DataFrame:
    """Read the files into partitions of the target size. Small files are packed without a shuffle."""
    reader = create_split_reader(store.spark, target_bytes, packed=True).option(
        "mergeSchema", True
    )
    df = reader.parquet(*[str(store.path(table_name) / file) for file in file_sizes])
    if max(file_sizes.values()) < target_bytes:
        return df
    return df.repartition(round(sum(file_sizes.values()) / target_bytes))
