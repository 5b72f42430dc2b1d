"""Shared operator helpers for materializing results, joining and filtering documents."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_previous_batch_setting: dict[SparkSession, str] = {}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection.

    Contexts may nest and overlap across threads; the last to exit restores the session config.
    """
    with _conf_lock:
        _previous_batch_setting.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _previous_batch_setting.pop(spark)
                )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def broadcast_if_small(table: DataFrame, most_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``most_bytes``, a guaranteed size bound, is within the threshold."""
    return broadcast(table) if most_bytes <= BROADCAST_BYTES else table


def broadcast_or_shuffle(exploded: DataFrame, most_bytes: int) -> DataFrame:
    """Like ``broadcast_if_small``, but force a sort-merge join above the threshold.

    Spark estimates the size of an explode from its input, so it could broadcast a huge result.
    """
    return exploded.hint("broadcast" if most_bytes <= BROADCAST_BYTES else "merge")


def bloom_filtered_join(
    df: DataFrame, table: DataFrame, key: str, row_bytes: int
) -> DataFrame:
    """Run a selective inner join that shuffles few of the unmatched rows in ``df``.

    If ``table`` is too large to broadcast, ``df`` is prefiltered with a fixed-size Bloom filter.
    """
    max_bytes = row_bytes * table.count()
    if max_bytes > BROADCAST_BYTES:
        df = apply_bloom_filter(df, table, key)
    return df.join(broadcast_or_shuffle(table, max_bytes), key)


def _join_on_doc_id(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    ids = settle(filter_df.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids, 16 * ids.count()), docs.doc_id == ids.doc_id, how
    )


def only(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``selected``.

    Small id sets are broadcast to avoid shuffling the text.
    """
    return _join_on_doc_id(docs, selected, "semi")


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected``. Documents with a null id are kept."""
    return _join_on_doc_id(docs, rejected, "anti")
