"""Exact, size-aware Jaccard self-join on word shingles.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), with
prefix filtering. At threshold t, at most ``n - ceil(t * n)`` of a set's n shingles can be missing
from a matching set. This bound is the set's slack.

1. Prune documents that have more corpus-unique shingles than their slack, since they cannot match.
   This covers most documents, and only requires counting a slice of the hash space over the corpus.
2. Deduplicate the remaining sets, so that exact duplicates add no cost to later stages.
3. Sort shingles by ascending frequency. Small sets enumerate fixed-size subsets of their rarest
   shingles, while large sets use an inverted index on theirs. The boundary between small and large
   is chosen to minimize the estimated cost.
4. Group sets that share a subset or posting list by its minimum set id, the pivot. Exact overlaps
   are counted within each group, in tiles of bounded size. A pair is counted only at its smallest
   common pivot. If only the components are needed, sets that match a hot pivot (its core) are
   already known to be connected and are not compared with each other.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.steps import freeing_shuffles, only, settle, exclude_docs
from tillhouse.llm.tasks import (
    Batches,
    split_batches,
    build_list_array,
    cast_to_long,
    map_batches,
    positions_within_runs,
    split_words,
    sanitize_text,
    hash_words,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.sources.scratch import temporarily

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Percentage of the hash space to count on top of the slack percentage.
_SLICE_MARGIN = 15
# Subset enumeration never pays off above this size, which bounds the cost table.
_MAX_SMALL_SET_SIZE = 1024
# Comparing this many pairs inside a tile costs about as much as shuffling one signature.
_PAIRS_PER_SIGNATURE = 100
# A pivot with more than _CROWD_SETS sets is hot. It is split into up to _FINE_BLOCKS blocks of that
# size to spread the work across tasks. Only beyond that do blocks grow to their full size.
_CROWD_SETS, _FINE_BLOCKS = 32, 16
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles are at least ``percent`` similar.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``words``
    words yields one shingle. Null or blank text yields none and never matches. The threshold is
    inclusive. If several rows share a ``doc_id``, the largest set is used; rows with a null id are
    ignored. Text is never truncated. Other columns are ignored, regardless of their names. Empty
    input produces an empty result.

    The remaining settings only affect performance: ``boundary`` overrides the maximum size of sets
    that enumerate subsets of ``subset_size``, and a tile compares two blocks of up to
    ``block_sets`` sets, or fewer if the sets are large.
    """

    words: int = 5
    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    block_sets: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.subset_size, self.block_sets) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and sizes at least 1")

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` is the
        number of other documents matched. Tiles emit a spanning forest and counts instead of pairs.
        Disabling ``count_links`` omits ``n_links`` and makes large near-duplicate clusters much
        cheaper to process.
        """
        singletons, members, sets = self._prepare(docs)
        assignments = self._visits(sets, each_link_once=count_links)
        if not count_links:
            assignments = self._with_cores(assignments, sets)
        tile_forests = self._in_tiles(
            assignments,
            sets,
            _build_spanning_forest,
            "set_id long, root long, links long",
        )
        forest = settle(
            tile_forests.union(
                assignments.where("in_core").selectExpr("set_id", "pivot", "0L")
            )
        )
        edges = forest.where("set_id != root").selectExpr(
            "set_id AS source", "root AS target"
        )
        with freeing_shuffles(docs.sparkSession):
            # Roots and pivots are local minimum ids, so merging towards them converges fastest.
            components = connected_components(edges, ordered_passes=3)
            labels = settle(components.toDF("set_id", "component"))
        min_ids = labels.groupBy("component").agg(F.min("set_id").alias("smallest"))
        linked = enrich(labels, Lookup(min_ids, ("component",))).join(
            forest.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id"
        )
        labeled_members = enrich(members, Lookup(linked, ("set_id",), "left")).select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "set_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        result = labeled_members.union(
            singletons.selectExpr("doc_id", "n_shingles", "doc_id", "0L")
        )
        return result if count_links else result.drop("n_links")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matching pairs of distinct sets and the document-to-set mapping.

        The first DataFrame has one row per pair: ``left_id``, the larger ``right_id`` and
        ``similarity``. The second has ``doc_id`` and ``set_id``, the smallest id with the same set.
        """
        singletons, members, sets = self._prepare(docs)
        schema = "left_id long, right_id long, similarity double"
        links = self._in_tiles(
            self._visits(sets, each_link_once=True), sets, _extract_pairs, schema
        )
        return links, members.select("doc_id", "set_id").union(
            singletons.select("doc_id", "doc_id")
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping rows with their component's smallest id or a null id."""
        components = self.components(docs, count_links=False)
        return exclude_docs(docs, components.where("doc_id != component_id"))

    def _slack(self, size: Column) -> Column:
        return floor(size * (100 - self.percent) / 100).cast("int")

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return pruned singletons, the set membership of other documents, and the sets to join."""
        texts = docs.select(cast_to_long(), sanitize_text()).where(
            col("doc_id").isNotNull()
        )
        sizes = settle(self._prove_loners(texts))
        singletons = sizes.where(col("n_shingles").isNotNull())
        shingled = map_batches(
            only(texts, sizes.where(col("n_shingles").isNull())),
            partial(_build_full_sets, words=self.words),
            "doc_id long, n_shingles long, fingerprint binary, shingles array<long>",
        )
        with freeing_shuffles(docs.sparkSession), temporarily(shingled) as sets:
            members = settle(_group_identical_sets(sets))
            representatives = members.where("doc_id = set_id AND n_shingles > 0").drop(
                "doc_id"
            )
            shingles = sets.select("fingerprint", "shingles").dropDuplicates(
                ["fingerprint"]
            )
            with temporarily(
                representatives.join(shingles, "fingerprint")
            ) as distinct_sets:
                return singletons, members, settle(self._by_rarity(distinct_sets))

    def _prove_loners(self, texts: DataFrame) -> DataFrame:
        """Return every ``doc_id``, with ``n_shingles`` if it provably has no match, else null."""
        slice_percent = min(100, 100 - self.percent + _SLICE_MARGIN)
        sliced = map_batches(
            texts,
            partial(_build_sliced_sets, words=self.words, percent=slice_percent),
            "doc_id long, n_shingles int, shingles array<long>",
        )
        # Skip map-side aggregation: nearly all keys are distinct, and batches are deduplicated.
        singletons = (
            sliced.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
            .repartition("shingle")
            .groupBy("shingle")
            .agg(
                F.count("*").alias("n"),
                *[F.max(c).alias(c) for c in ("doc_id", "n_shingles")],
            )
            .where("n = 1 AND doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("own"),
                F.max("n_shingles").cast("long").alias("n_shingles"),
            )
            .where(col("own") > self._slack(col("n_shingles")))
        )
        return (
            texts.groupBy("doc_id")
            .count()
            .join(singletons, "doc_id", "left")
            .select(
                "doc_id", when(col("count") == 1, col("n_shingles")).alias("n_shingles")
            )
        )

    def _by_rarity(self, sets: DataFrame) -> DataFrame:
        """Return candidate sets with their shared shingles sorted by ascending frequency.

        The first ``reach`` shingles form the prefix, which every matching set must overlap.
        ``longest_list`` is the posting list length of the last shingle in the prefix.
        """
        postings = sets.select("set_id", explode("shingles").alias("shingle"))
        frequencies = settle(postings.groupBy("shingle").count().where("count > 1"))
        ordered = (
            enrich(postings, Lookup(frequencies, ("shingle",)))
            .groupBy("set_id")
            .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
        )
        size = col("n_shingles")
        prefix_len = self._slack(size) + 1 - (size - F.size("shared")).cast("int")
        return (
            ordered.join(sets.select("set_id", "n_shingles", "copies"), "set_id")
            .withColumn("reach", prefix_len)
            .where("reach > 0")
            .withColumn("longest_list", get("shared", col("reach") - 1)["count"])
            .withColumn("shared", col("shared.shingle"))
        )

    def cheapest_boundary(self, sets: DataFrame) -> int:
        """Estimate the set size up to which subset enumeration is cheaper than index scans."""
        scan_cost_expr = col("reach") + col("longest_list") / _PAIRS_PER_SIGNATURE
        size_stats = (
            sets.where(col("n_shingles") <= _MAX_SMALL_SET_SIZE)
            .groupBy("n_shingles")
            .agg(F.count("*"), avg("reach"), F.sum(scan_cost_expr))
            .collect()
        )
        subset_costs, scan_costs = np.zeros((2, _MAX_SMALL_SET_SIZE + 1))
        for size, count, prefix_len, scan_cost in size_stats:
            subset_costs[size] = count * comb(
                round(prefix_len) + self.subset_size - 1, self.subset_size
            )
            scan_costs[size] = scan_cost

        def estimate_cost(boundary: int) -> float:
            index_costs = scan_costs[self._least_listed(boundary) :]
            return subset_costs[: boundary + 1].sum() + index_costs.sum()

        return min(range(_MAX_SMALL_SET_SIZE + 1), key=estimate_cost)

    def _least_listed(self, boundary: int) -> int:
        """Return the smallest set size that can match a large set and so must be indexed."""
        return -(-(boundary + 1) * self.percent // 100)

    def _signatures(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id`` and ``signature`` rows; any two similar sets share a signature."""
        boundary = (
            self.cheapest_boundary(sets) if self.boundary is None else self.boundary
        )
        size = col("n_shingles")
        too_small_for_subsets = size - self._slack(size) < self.subset_size
        postings = sets.where(
            (size >= self._least_listed(boundary)) | too_small_for_subsets
        ).select(
            "set_id", explode(F.slice("shared", 1, col("reach"))).alias("signature")
        )
        subsets = sets.where(size <= boundary).select(
            "set_id",
            lit(0).cast("long").alias("signature"),
            F.slice("shared", 1, col("reach") + self.subset_size - 1).alias("rest"),
        )
        for _ in range(self.subset_size):
            subsets = subsets.select(
                "*", posexplode("rest").alias("place", "shingle")
            ).select(
                "set_id",
                xxhash64("signature", "shingle").alias("signature"),
                F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
            )
        return postings.union(subsets.drop("rest"))

    def _visits(self, sets: DataFrame, each_link_once: bool) -> DataFrame:
        """Return one row per set and assigned ``pivot``, with the set's ``weight``.

        ``earlier`` lists the set's smaller pivots and is used to deduplicate pairs across pivots.
        It is empty unless ``each_link_once`` is set.
        """
        earlier_pivots = F.slice("pivots", 1, "place" if each_link_once else 0).alias(
            "earlier"
        )
        signatures = settle(self._signatures(sets))
        signature_pivots = (
            signatures.groupBy("signature")
            .agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
            .where("pivot < last")
        )
        weight = greatest(col("n_shingles") / 1024, lit(1.0))
        return settle(
            enrich(signatures, Lookup(signature_pivots, ("signature",)))
            .groupBy("set_id")
            .agg(sort_array(collect_set("pivot")).alias("pivots"))
            .join(sets.select("set_id", ceil(weight).alias("weight")), "set_id")
            .select("*", posexplode("pivots").alias("place", "pivot"))
            .select("set_id", "weight", "pivot", earlier_pivots)
            .withColumn("in_core", lit(False))
        )

    def _with_cores(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        """Flag sets as ``in_core`` where they are assigned to a hot pivot and match it."""
        hot_pivots = settle(
            assignments.groupBy("pivot")
            .agg(F.sum("weight").alias("total"))
            .where(col("total") > min(self.block_sets, _CROWD_SETS))
        )
        if hot_pivots.isEmpty():
            return assignments
        candidates = sets.select("set_id", "n_shingles", "shared")
        pivot_sets = candidates.toDF("pivot", "pivot_size", "pivot_shared").join(
            hot_pivots, "pivot", "semi"
        )
        overlap = F.size(array_intersect("shared", "pivot_shared")).cast("long")
        is_match = 100 * overlap >= self.percent * (
            col("n_shingles") + col("pivot_size") - overlap
        )
        joined = enrich(
            assignments.join(candidates, "set_id"),
            Lookup(pivot_sets, ("pivot",), "left"),
        )
        in_core = col("pivot_size").isNotNull() & is_match
        return settle(
            joined.withColumn("in_core", in_core).select(*assignments.columns)
        )

    def _in_tiles(
        self, assignments: DataFrame, sets: DataFrame, tile_fn: Callable, schema: str
    ):
        """Apply ``tile_fn`` to each pair of a pivot's blocks, unless both are core blocks."""
        in_core = col("in_core")
        n_outer = col("outer_blocks")
        n_core = col("core_blocks")
        sizes = [
            F.sum(when(cond, col("weight")).otherwise(0))
            for cond in (~in_core, in_core)
        ]
        min_blocks = [least(size / _CROWD_SETS, lit(_FINE_BLOCKS)) for size in sizes]
        n_blocks = [
            ceil(greatest(size / self.block_sets, n))
            for size, n in zip(sizes, min_blocks)
        ]
        hot_pivots = (
            assignments.groupBy("pivot")
            .agg(n_blocks[0].alias("outer_blocks"), n_blocks[1].alias("core_blocks"))
            .where((n_outer > 1) | (n_core > 0))
        )
        set_hash = xxhash64("set_id")
        block = when(in_core, n_outer + pmod(set_hash, n_core)).otherwise(
            pmod(set_hash, n_outer)
        )
        n_tiles = when(in_core, n_outer).otherwise(n_outer + n_core)
        tiled = (
            enrich(assignments, Lookup(hot_pivots, ("pivot",), "left"))
            .fillna({"outer_blocks": 1, "core_blocks": 0})
            .where(n_outer > 0)
            .join(sets.select("set_id", "n_shingles", "copies", "shared"), "set_id")
            .withColumn("block", block)
            .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .drop("weight", "in_core", "outer_blocks", "core_blocks", "other")
        )
        percent = self.percent

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_fn(_Tile(tile, percent))

        return tiled.groupBy("pivot", "low", "high").applyInArrow(process_tile, schema)


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return each document's ``set_id`` and ``copies`` count. Empty sets are not grouped."""
    members = (
        sets.groupBy("doc_id")
        .agg(F.max(struct("n_shingles", "fingerprint")).alias("largest"))
        .select("doc_id", "largest.*")
    )
    groups = (
        members.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )
    return enrich(members, Lookup(groups, ("fingerprint",), "left")).withColumns(
        {"set_id": coalesce("set_id", "doc_id"), "copies": coalesce("copies", lit(1))}
    )


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    tokens = split_words(texts, _LOWER_CASE)
    # Zero-pad each text so that shingles never cross document boundaries.
    offsets = np.cumsum(tokens.counts + words) - (tokens.counts + words)
    padded = np.zeros(len(tokens.codes) + words * (len(offsets) + 1), np.uint64)
    positions = np.repeat(offsets, tokens.counts) + positions_within_runs(tokens.counts)
    padded[positions] = hash_words(tokens.vocabulary)[tokens.codes]
    hashes = np.zeros(len(padded) - words, np.uint64)
    for step in range(words):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    for start, count in zip(offsets.tolist(), tokens.counts.tolist()):
        end = start + max(count - words + 1, min(count, 1))
        shingles = np.sort(hashes[start:end].view(np.int64))
        yield np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )


def _build_sliced_sets(batches: Batches, words: int, percent: int) -> Batches:
    """Yield each set's shingles that fall in the lowest ``percent`` of the hash space.

    A shingle repeated within a batch cannot be unique, so it is emitted once, with a null id.
    """
    max_hash = -(1 << 63) + ((1 << 64) - 1) * percent // 100
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], words))
        sizes = np.array([len(shingles) for shingles in sets], np.int32)
        shingles, doc_indices = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), sizes
        )
        shingles, doc_indices = (
            shingles[shingles <= max_hash],
            doc_indices[shingles <= max_hash],
        )
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_unique = counts[inverse] == 1
        duplicates = distinct[counts > 1]
        lengths = np.r_[
            np.bincount(doc_indices[is_unique], minlength=len(sets)), len(duplicates)
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays([batch["doc_id"], pa.nulls(1, pa.int64())]),
                "n_shingles": np.append(sizes, np.int32(0)),
                "shingles": build_list_array(
                    np.r_[shingles[is_unique], duplicates], lengths
                ),
            }
        )


def _build_full_sets(batches: Batches, words: int) -> Batches:
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], words))
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "shingles": build_list_array(np.concatenate(sets), sizes),
            }
        )


def _count_overlaps(lists: pa.ChunkedArray, left: slice, right: slice) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` lists.

    Builds an inverted index and scans its posting lists as the columns of a binary matrix.
    """
    lists = lists.combine_chunks()
    items = lists.flatten().to_numpy()
    order = np.argsort(items)
    items = items[order]
    rows = lists.value_parent_indices().to_numpy()[order]
    is_repeat = items[1:] == items[:-1]
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    if not is_repeat.any():
        return counts
    is_shared = np.r_[is_repeat, False] | np.r_[False, is_repeat]
    columns = np.cumsum(np.r_[True, ~is_repeat][is_shared]) - 1
    rows = rows[is_shared]
    width = min(max(1, _MAX_MATRIX_CELLS // len(lists)), columns[-1] + 1)
    for offset in range(0, columns[-1] + 1, width):
        start, end = np.searchsorted(columns, [offset, offset + width])
        matrix = np.zeros((len(lists), width), np.float32)
        matrix[rows[start:end], columns[start:end] - offset] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


class _Tile:
    """Matching pairs between two of a pivot's blocks, or within one, as indices into ``ids``."""

    def __init__(self, sets: pa.Table, percent: int):
        sets = sets.sort_by("block")
        self.ids = sets["set_id"].to_numpy()
        self.copies = sets["copies"].to_numpy()
        low = sets["low"][0].as_py()
        high = sets["high"][0].as_py()
        split_index = int(np.searchsorted(sets["block"].to_numpy(), low, "right"))
        left = slice(0, split_index)
        right = slice(0 if low == high else split_index, len(sets))
        sizes = sets["n_shingles"].to_numpy()
        overlap = _count_overlaps(sets["shared"], left, right)
        union = sizes[left, None] + sizes[None, right] - overlap
        is_match = (100 * overlap >= percent * union) & (
            _count_overlaps(sets["earlier"], left, right) == 0
        )
        rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        self.left = rows
        self.right = columns + right.start
        self.similarity = overlap[rows, columns] / union[rows, columns]


def _extract_pairs(tile: _Tile) -> pa.Table:
    ids = tile.ids[tile.left], tile.ids[tile.right]
    return pa.table(
        {
            "left_id": np.minimum(*ids),
            "right_id": np.maximum(*ids),
            "similarity": tile.similarity,
        }
    )


def _build_spanning_forest(tile: _Tile) -> pa.Table:
    """Return each matched set's component root and matching document count within the tile."""
    src = np.r_[tile.left, tile.right]
    dst = np.r_[tile.right, tile.left]
    roots = np.arange(len(tile.ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    link_counts = np.bincount(src, tile.copies[dst], len(roots)).astype(np.int64)
    min_ids = tile.ids.copy()
    np.minimum.at(min_ids, roots, tile.ids)
    forest = pa.table(
        {"set_id": tile.ids, "root": min_ids[roots], "links": link_counts}
    )
    return forest.filter(link_counts > 0)
