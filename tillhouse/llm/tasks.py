"""Helpers for running Python functions over Arrow batches of text in bounded memory."""

from __future__ import annotations

import ctypes
import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

import tillhouse
from tillhouse.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_ZIP_NAME = "tillhouse-for-tasks.zip"
_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_worker_setup_lock = threading.Lock()
_caches = []


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def cast_to_long(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, which may not have it, and cap the Arrow batch size.

    Workers would hold several off-heap copies of Spark's default 64 MB batches. The limit takes
    effect at execution time, after the operator returns, so it is set for the whole session
    unless the user has already configured it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    with _worker_setup_lock:
        if package_dir.is_dir() and not any(
            file.endswith(_PACKAGE_ZIP_NAME) for file in sc.listFiles
        ):
            zip_path = create_scratch_folder(spark) / _PACKAGE_ZIP_NAME
            zip_path.write_bytes(_zip_package(package_dir))
            sc.addPyFile(zip_path.uri())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, handling worker setup and memory cleanup."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_with_cleanup(func, batches), schema)


def kept_while_used(make: Callable) -> Callable:
    """Cache expensive objects per worker, evicting them after a non-empty task that uses none."""
    _caches.append(lru_cache(maxsize=4)(make))
    return _caches[-1]


def _run_with_cleanup(func: Callable[[Batches], Batches], batches: Batches) -> Batches:
    initial_stats = [cache.cache_info() for cache in _caches]
    batches = iter(batches)
    head = list(islice(batches, 1))
    yield from func(chain(head, batches))
    for cache, stats in zip(_caches, initial_stats):
        if head and cache.cache_info() == stats:
            cache.cache_clear()
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def iter_text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each. An oversized text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Batches:
    """Split batches so that each holds up to about ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, 256).columns]
            )


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(c, field.type) for c, field in zip(columns, schema)], schema
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct words, flattened word indices and per-text word counts."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, translation: bytes | None) -> TokenizedTexts:
    """Apply an optional ``bytes.maketrans`` table to ASCII bytes and split on ASCII whitespace."""
    mapped = [
        text.translate(translation)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(mapped, pa.large_binary()).view(pa.large_string())
    )
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    words = tokens.values.filter(is_word).dictionary_encode()
    word_offsets = np.r_[0, np.cumsum(is_word.to_numpy(zero_copy_only=False))]
    counts = np.diff(word_offsets[tokens.offsets.to_numpy()])
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    # Avoid to_pylist: building an Arrow scalar per word costs several times more than hashing it.
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
