"""Exact counts of all frequent phrases, using multikey quicksort on suffixes.

Every word of a text starts a suffix, truncated to the maximum phrase length. Suffixes are hash
partitioned by their first two words, so all occurrences of a phrase land in the same bucket. Within
a bucket, suffix pointers are partitioned three ways on one word at a time (Bentley and Sedgewick,
"Fast Algorithms for Sorting and Searching Strings", 1997). The size of an equal partition is the
count of a phrase, and partitions below the minimum count are pruned.

Duplicate suffixes in a batch are combined into one weighted suffix before the shuffle. A bucket
that is still skewed, such as the one for "of the", is salted across tasks. These tasks emit partial
counts for the prefix only, which Spark sums, and repartition the suffixes by a prefix one word
longer. Hashes are only used for partitioning, so collisions do not affect the counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    spark_partition_id,
)

from tillhouse.llm.steps import broadcast_or_shuffle, settle
from tillhouse.llm.tasks import (
    Batches,
    split_batches,
    build_list_array,
    map_batches,
    positions_within_runs,
    release_memory,
    split_words,
    sanitize_text,
    hash_words,
)
from tillhouse.operators.shaping import union_tables

UNKNOWN_LANG = "und"

# Characters that end a text segment. Phrases never span segments.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Sentinel token appended to each segment and each shuffled suffix. No real word can contain it.
_END_MARKER = "."
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + _END_MARKER.encode() * len(_SEGMENT_DELIMITERS),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_SUFFIX = 6
_SLICE_BYTES = 2 << 20
_SUFFIXES_PER_BATCH = 1 << 19

# A row is either a ``phrase`` with its ``count``, or ``count`` packed ``suffixes`` of a ``bucket``.
_ROW_DDL = "lang string, phrase string, bucket long, count long, suffixes string, weights binary"
_ROW_SCHEMA = pa.schema(
    dict.fromkeys(("lang", "phrase"), pa.string())
    | dict.fromkeys(("bucket", "count"), pa.int64())
    | {"suffixes": pa.string(), "weights": pa.binary()}
)


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts (``lang``, ``phrase``, ``count``) and word totals (``lang``, ``n``)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    most_words: int = 4,
    min_count: int = 30,
    *,
    bucket_suffixes: int = 1 << 18,
) -> PhraseCounts:
    """Count phrases of 1 to ``most_words`` words that occur at least ``min_count`` times per lang.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, then
    into words at spaces and tabs. All occurrences within a segment count, including overlaps.
    ``bucket_suffixes`` only affects performance: a task sorts at most about twice that many
    suffixes at once.

    A null ``lang`` becomes ``und``. Null and blank texts have no words, and long texts are not
    truncated. Rows are not deduplicated. Only ``lang`` and ``text`` are read, so other columns
    cannot cause name collisions. Empty input produces empty counts.
    """
    if most_words < 2 or min(min_count, bucket_suffixes) < 1:
        raise ValueError(
            "most_words must be at least 2, and the other sizes at least 1"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANG)))
    texts = docs.select(lang.alias("lang"), sanitize_text())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    route = _SuffixPartitioner(
        2, most_words, 1 + total_bytes // (_TEXT_BYTES_PER_SUFFIX * bucket_suffixes)
    )
    initial_counts = settle(
        map_batches(texts, partial(_count_words_and_buckets, route=route), _ROW_DDL)
        .groupBy("lang", "phrase", "bucket")
        .agg(F.sum("count").alias("count"))
        .where(col("phrase").isNull() | (col("count") >= min_count))
    )
    results = [initial_counts]
    suffixes = map_batches(texts, partial(_partition_suffixes, route=route), _ROW_DDL)
    while True:
        skewed_buckets = settle(_find_skewed_buckets(results[-1], bucket_suffixes))
        n_skewed, skewed_load = skewed_buckets.agg(count("*"), F.sum("load")).first()
        next_route = _SuffixPartitioner(
            route.leading + 1, most_words, ceil((skewed_load or 1) / bucket_suffixes)
        )
        salt_counts = broadcast_or_shuffle(skewed_buckets.drop("load"), 32 * n_skewed)
        results.append(
            settle(_sort_buckets(suffixes, salt_counts, route, next_route, min_count))
        )
        if not n_skewed or route.leading == most_words:
            break
        suffixes = results[-1].where("bucket IS NOT NULL")
        route = next_route
    phrases = (
        union_tables(
            df.where("phrase IS NOT NULL").select("lang", "phrase", "count")
            for df in results
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
    totals = initial_counts.where("phrase IS NULL AND bucket IS NULL").selectExpr(
        "lang", "count AS n"
    )
    return PhraseCounts(settle(phrases), totals)


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Settings for hashing suffixes of up to ``depth`` words by their first ``leading`` words."""

    leading: int
    depth: int
    buckets: int


def _find_skewed_buckets(df: DataFrame, bucket_suffixes: int) -> DataFrame:
    """Return each ``bucket`` too large for one task, its ``load`` and salt count (``shares``)."""
    return (
        df.where("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.sum("count").alias("load"))
        .where(col("load") > 2 * bucket_suffixes)
        .withColumn("shares", F.ceil(col("load") / bucket_suffixes))
    )


def _sort_buckets(
    suffixes: DataFrame,
    salt_counts: DataFrame,
    route: _SuffixPartitioner,
    next_route: _SuffixPartitioner,
    min_count: int,
) -> DataFrame:
    def sort_bucket(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsalted_batches = []
        for batch in group:
            if not batch["share"][0].is_valid:
                unsalted_batches.append(batch)
                continue
            # These prefixes also occur in other tasks, so their partial counts must not be pruned.
            salted = _Suffixes.unpack(batch)
            for table in (
                salted.phrases(route.leading, route.leading, 1),
                *salted.parcels(next_route),
            ):
                yield from table.to_batches()
        if unsalted_batches:
            bucket = _Suffixes.unpack(pa.concat_batches(unsalted_batches))
            yield from bucket.phrases(
                route.leading, route.depth, min_count
            ).to_batches()
        release_memory()

    # The salt depends only on the source partition ID, so it is deterministic across task retries.
    return (
        suffixes.withColumn("sender", spark_partition_id())
        .join(salt_counts, "bucket", "left")
        .select(
            "bucket",
            pmod("sender", "shares").alias("share"),
            "lang",
            "suffixes",
            "weights",
        )
        .groupBy("bucket", "share")
        .applyInArrow(sort_bucket, _ROW_DDL)
    )


def _rows(**columns) -> pa.Table:
    n_rows = len(columns["count"])
    all_columns = {
        name: columns.get(name, pa.nulls(n_rows)) for name in _ROW_SCHEMA.names
    }
    return pa.table(all_columns).cast(_ROW_SCHEMA)


def _count_words_and_buckets(batches: Batches, route: _SuffixPartitioner) -> Batches:
    """Yield partial word counts, suffix counts per bucket and word totals per language."""
    for batch in split_batches(batches, _SLICE_BYTES):
        suffixes = _Suffixes.of_texts(batch)
        vocab_size = len(suffixes.vocabulary)
        keys, counts = np.unique(
            suffixes.lang * vocab_size + suffixes.words[suffixes.pointers],
            return_counts=True,
        )
        lang = suffixes.langs.take(keys // vocab_size)
        word = suffixes.vocabulary.take(keys % vocab_size)
        buckets, bucket_sizes = np.unique(suffixes.routes(route)[1], return_counts=True)
        yield from _rows(lang=lang, phrase=word, count=counts).to_batches()
        yield from _rows(bucket=buckets, count=bucket_sizes).to_batches()
        totals = np.bincount(suffixes.lang, minlength=len(suffixes.langs))
        yield from _rows(lang=suffixes.langs, count=totals).to_batches()


def _partition_suffixes(batches: Batches, route: _SuffixPartitioner) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        for packed in _Suffixes.of_texts(batch).parcels(route):
            yield from packed.to_batches()


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes = (hashes + values.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


class _Suffixes:
    """Suffixes stored as ``pointers`` into a word ID array, each with a language ID and weight."""

    def __init__(self, texts: pa.Array, langs: pa.Array, weights: np.ndarray | None):
        """Index one suffix per word, or one per segment if per-segment ``weights`` are given."""
        self.vocabulary, self.words, counts = split_words(texts, None)
        self.end = pc.index(self.vocabulary, _END_MARKER).as_py()
        is_end = self.words == self.end
        self.pointers = np.flatnonzero(
            ~is_end if weights is None else np.r_[True, is_end[:-1]]
        )
        self.weights = (
            np.ones(len(self.pointers), np.int64) if weights is None else weights
        )
        encoded_langs = langs.dictionary_encode()
        suffixes_per_text = np.diff(
            np.searchsorted(self.pointers, np.r_[0, np.cumsum(counts)])
        )
        self.langs = encoded_langs.dictionary
        self.lang = np.repeat(
            encoded_langs.indices.to_numpy().astype(np.int64), suffixes_per_text
        )

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> _Suffixes:
        end = _END_MARKER.encode()
        padded_end = f" {_END_MARKER} ".encode()
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        normalized = [
            text.translate(_NORMALIZATION_TABLE).replace(end, padded_end) + padded_end
            for text in texts
        ]
        return cls(pa.array(normalized, pa.large_binary()), batch["lang"], None)

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> _Suffixes:
        weights = np.frombuffer(b"".join(batch["weights"].to_pylist()), "<i8")
        return cls(batch["suffixes"], batch["lang"], weights)

    def _word(self, pointers: np.ndarray, offset: int) -> np.ndarray:
        return self.words.take(pointers + offset, mode="clip")

    def _spelled(self, words: np.ndarray, lengths: np.ndarray) -> pa.Array:
        vocabulary = self.vocabulary.cast(pa.string())
        return pc.binary_join(build_list_array(vocabulary.take(words), lengths), " ")

    def routes(self, route: _SuffixPartitioner) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and buckets of suffixes with at least ``route.leading`` words."""
        hashes = hash_words(self.langs)[self.lang]
        word_hashes = hash_words(self.vocabulary)
        has_prefix = np.full(len(hashes), route.leading <= route.depth)
        for offset in range(route.leading):
            word_ids = self._word(self.pointers, offset)
            hashes = _combine_hashes(hashes, word_hashes[word_ids])
            has_prefix = has_prefix & (word_ids != self.end)
        return np.flatnonzero(has_prefix), (
            hashes[has_prefix] % np.uint64(route.buckets)
        ).view(np.int64)

    def parcels(self, route: _SuffixPartitioner) -> Iterator[pa.Table]:
        """Yield tables of suffixes serialized as text, with one row per bucket and language."""
        indices, buckets = self.routes(route)
        for start in range(0, len(indices), _SUFFIXES_PER_BATCH):
            chunk = slice(start, start + _SUFFIXES_PER_BATCH)
            yield self._pack(indices[chunk], buckets[chunk], route.depth)

    def _pack(self, indices: np.ndarray, buckets: np.ndarray, depth: int) -> pa.Table:
        pointers = self.pointers[indices]
        group_keys = buckets * len(self.langs) + self.lang[indices]
        words = np.full((depth + 1, len(indices)), self.end, np.int32)
        hashes = np.zeros(len(indices), np.uint64)
        in_segment = True
        for offset in range(depth):
            np.copyto(words[offset], self._word(pointers, offset), where=in_segment)
            hashes = _combine_hashes(hashes, words[offset])
            in_segment = words[offset] != self.end
        # Sort by hash to make duplicates adjacent. A collision only leaves some of them uncombined.
        order = np.argsort(group_keys << 24 | (hashes >> np.uint64(40)).view(np.int64))
        words = words.take(order, axis=1)
        group_keys = group_keys[order]
        is_group_start = np.r_[True, group_keys[1:] != group_keys[:-1]]
        run_starts = np.flatnonzero(
            is_group_start | np.r_[True, (words[:, 1:] != words[:, :-1]).any(0)]
        )
        weights = np.add.reduceat(self.weights[indices[order]], run_starts).astype(
            "<i8"
        )

        words = words.take(run_starts, axis=1)
        group_starts = np.flatnonzero(is_group_start[run_starts])
        word_mask = np.vstack([np.ones(len(run_starts), bool), words[:-1] != self.end])
        bounds = np.r_[group_starts, len(run_starts)]
        buffers = [
            None,
            pa.py_buffer((8 * bounds).astype(np.int32)),
            pa.py_buffer(weights),
        ]
        bucket, lang = np.divmod(group_keys[is_group_start], len(self.langs))
        return _rows(
            lang=self.langs.take(lang),
            bucket=bucket,
            count=np.diff(bounds),
            suffixes=self._spelled(
                words.T[word_mask.T], np.add.reduceat(word_mask.sum(0), group_starts)
            ),
            weights=pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        )

    def phrases(self, min_words: int, most_words: int, min_count: int) -> pa.Table:
        """Count suffix prefixes in the given length range that occur ``min_count`` times or more."""
        lang_order = np.argsort(self.lang, kind="stable")
        sizes = np.unique(self.lang, return_counts=True)[1]
        partitions = multikey_quicksort(
            self.words,
            _Partitions(
                self.pointers[lang_order],
                self.weights[lang_order],
                sizes,
                np.zeros_like(sizes),
            ),
            end=self.end,
            most_words=most_words,
            min_count=min_count,
        )
        results = np.hstack(list(partitions))
        pointers, lengths, counts = results[:, results[1] >= min_words]
        words = self.words[
            np.repeat(pointers, lengths) + positions_within_runs(lengths)
        ]
        lang = self.langs.take(self.lang[np.searchsorted(self.pointers, pointers)])
        return _rows(lang=lang, phrase=self._spelled(words, lengths), count=counts)


@dataclass(frozen=True)
class _Partitions:
    """Contiguous partitions of weighted pointers; ``depths`` are their common prefix lengths."""

    pointers: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray


def multikey_quicksort(
    words: np.ndarray,
    pending: _Partitions,
    *,
    end: int,
    most_words: int,
    min_count: int,
) -> Iterator[np.ndarray]:
    """Yield a pointer, depth and total weight for each equal partition that meets ``min_count``.

    Each pass splits all pending partitions at once, pivoting each on the next word of one of its
    suffixes. The less-than and greater-than parts keep their depth; the equal part advances a word.
    """
    rng = np.random.default_rng(0)
    while len(pending.sizes):
        pointers = pending.pointers
        weights = pending.weights
        sizes = pending.sizes
        depths = pending.depths
        starts = np.cumsum(sizes) - sizes
        keys = words[pointers + np.repeat(depths, sizes)]
        pivots = starts + rng.integers(sizes)
        pivot_keys = np.repeat(keys[pivots], sizes)
        parts = []
        for compare in (np.less, np.equal, np.greater):
            mask = compare(keys, pivot_keys)
            counts = np.add.reduceat(weights * mask, starts)
            is_active = counts >= min_count
            next_depths = depths
            if compare is np.equal:
                is_active = is_active & (keys[pivots] != end)
                next_depths = depths + 1
                yield np.vstack([pointers[pivots], next_depths, counts])[:, is_active]
                is_active &= next_depths < most_words
            indices = np.flatnonzero(mask & np.repeat(is_active, sizes))
            next_sizes = np.diff(
                np.searchsorted(indices, starts[is_active]), append=len(indices)
            )
            parts.append(
                (
                    pointers[indices],
                    weights[indices],
                    next_sizes,
                    next_depths[is_active],
                )
            )
        pending = _Partitions(*map(np.concatenate, zip(*parts)))
