"""Mine hard negatives for contrastive training: rows of another label scoring just below a positive.

Both positives and negatives are the top-k rows within a score window, found by threshold joins
based on Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds"
(2014). The inverted index omits a row's trailing dimensions as long as their norm alone cannot
reach the threshold. Partial scores are accumulated from the posting lists, and a pair is pruned as
soon as the suffix norms show it cannot reach the threshold. An anchor whose windows are not yet
full is joined again at lower thresholds, down to the windows' lower bounds. The result is exact.

Anchors and candidates are both split into blocks, so no vector is broadcast and task size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.steps import settle
from tillhouse.llm.tasks import cast_to_long, positions_within_runs, prepare_workers
from tillhouse.operators.lookups import Lookup, enrich

_INT64_INFO = np.iinfo(np.int64)
# Number of dimensions per band. Indexing and bound checks work one band at a time.
_BAND_WIDTH = 8
# Thresholds as fractions of anchor norm times median candidate norm. None disables this cutoff.
_THRESHOLD_LEVELS = (0.8, 0.55, 0.4, 0.3, 0.2, 0.1, None)
# Inflate norms by this fraction of the full vector norm to cover all rounding errors.
_MARGIN = 1e-4
_PAIRS_PER_BATCH = 1 << 18
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "tag", "ceiling", "vec_id", "score"), pa.int64())
)


def quantize_labelled_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` as floor(scale * x), returning ``vec_id``, ``label`` and ``vector``.

    Vectors that are null or contain a null or non-finite component are dropped. Values are clamped
    to the range of a long.
    """
    values = col("embedding").cast("array<double>")
    vector = transform(values, lambda x: F.floor(x * scale))
    finite = embeddings.where(forall(values, lambda x: F.abs(x) < float("inf")))
    return finite.select(cast_to_long("vec_id"), "label", vector.alias("vector"))


@dataclass(frozen=True)
class NegativeMiner:
    """Finds an anchor's top ``positives`` and the top ``negatives`` scoring just below each.

    Scores are inner products. Positives are other rows with the anchor's label. Negatives have a
    different label and score between ``floor_percent`` and 100 percent of the positive's score;
    higher-scoring rows are likely to be mislabelled. Block sizes affect performance only.

    Ties go to the smaller id. If fewer rows qualify than requested, all are returned. A positive
    with a negative score has no negatives. Rows with a null id, label, vector or component are
    ignored. Rows are deduplicated by id, keeping the smallest label and vector. Short or empty
    vectors are zero-padded, and scores are clamped to the range of a long. Extra columns are
    ignored, regardless of their names. An empty table returns no rows.
    """

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    block_anchors: int = 4096
    block_rows: int = 8192

    def __post_init__(self):
        sizes = (self.positives, self.negatives, self.block_anchors, self.block_rows)
        if not 0 <= self.floor_percent < 100 or min(sizes) < 1:
            raise ValueError("floor_percent must be from 0 to 99, and sizes at least 1")

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine training triplets from rows of ``vec_id``, ``label`` and an integer ``vector``.

        ``is_anchor`` is a predicate on those columns. Returns ``anchor_id``, ``positive_id``,
        ``rank`` (one-based), ``negative_id``, ``positive_score`` and ``negative_score``.
        """
        content = struct("label", col("vector").cast("array<long>").alias("vector"))
        candidates = settle(
            vectors.where(
                forall("vector", lambda x: x.isNotNull()) & isnotnull("label")
            )
            .select(cast_to_long("vec_id"), content.alias("content"))
            .where("vec_id IS NOT NULL")
            .groupBy("vec_id")
            .agg(F.min("content").alias("content"))
            .select("vec_id", "content.*")
        )
        anchors = candidates.where(is_anchor)
        unbounded = _score_window(
            lit(0), lit(int(_INT64_INFO.min)), lit(int(_INT64_INFO.max))
        )
        positives = self._best_in_windows(
            anchors.withColumn("windows", array(unbounded)),
            candidates,
            self.positives,
            alike=True,
        )
        scaled = col("score").cast("decimal(20,0)") * self.floor_percent
        negative_window = _score_window(
            col("vec_id"), call_function("div", scaled + 99, lit(100)), "score"
        )
        windows = (
            positives.where("score >= 0")
            .groupBy("anchor_id")
            .agg(collect_list(negative_window).alias("windows"))
            .withColumnRenamed("anchor_id", "vec_id")
        )
        negatives = self._best_in_windows(
            settle(anchors.join(windows, "vec_id")),
            candidates,
            self.negatives,
            alike=False,
        )
        return negatives.selectExpr(
            *("anchor_id", "tag AS positive_id", "rank", "vec_id AS negative_id"),
            *("ceiling AS positive_score", "score AS negative_score"),
        )

    def _best_in_windows(
        self, anchors: DataFrame, candidates: DataFrame, k: int, alike: bool
    ):
        """Return the top ``k`` candidates in each of an anchor's score ``windows``.

        Candidates must have the anchor's label if ``alike`` is true, and a different one otherwise.
        """
        block_specs = {
            "anchor_blocks": (anchors, self.block_anchors),
            "row_blocks": (candidates, self.block_rows),
        }
        # Same-label searches use one pool per label, each with its own block count. Otherwise all
        # rows share a single pool.
        if alike:
            counts = [
                df.groupBy("label").agg(F.ceil(count("*") / size).alias(name))
                for name, (df, size) in block_specs.items()
            ]
            pools = (
                counts[0].join(counts[1], "label").withColumn("pool", xxhash64("label"))
            )
            lookups, constants = [Lookup(settle(pools), ("label",))], {}
        else:
            n_blocks = {
                name: ceil(df.count() / size) or 1
                for name, (df, size) in block_specs.items()
            }
            lookups, constants = [], {
                name: lit(n) for name, n in (n_blocks | {"pool": 0}).items()
            }

        def hash_to_block(count_col: str) -> Column:
            return pmod(xxhash64("vec_id"), col(count_col))

        def explode_blocks(count_col: str) -> Column:
            return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

        def group_by_blocks(df: DataFrame, anchor_block: Column, row_block: Column):
            pooled = enrich(df, *lookups).withColumns(constants)
            with_blocks = pooled.withColumn(
                "label", col("label").cast("string")
            ).select(
                *[col(name).alias(name) for name in (*df.columns, "pool")],
                anchor_block.alias("anchor_block"),
                row_block.alias("row_block"),
            )
            return with_blocks.groupBy("pool", "anchor_block", "row_block")

        def search(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [
                    _HIT_SCHEMA.empty_table(),
                    *_search_block(anchor_table, candidate_table, k, alike),
                ]
            )

        prepare_workers(candidates.sparkSession)
        hits = (
            group_by_blocks(
                anchors, hash_to_block("anchor_blocks"), explode_blocks("row_blocks")
            )
            .cogroup(
                group_by_blocks(
                    candidates,
                    explode_blocks("anchor_blocks"),
                    hash_to_block("row_blocks"),
                )
            )
            .applyInArrow(
                search, ", ".join(f"{name} long" for name in _HIT_SCHEMA.names)
            )
        )
        by_score = Window.partitionBy("anchor_id", "tag").orderBy(
            desc("score"), "vec_id"
        )
        return hits.withColumn("rank", row_number().over(by_score)).where(
            col("rank") <= k
        )


def _score_window(tag: Column, floor: Column, ceiling: Column | str) -> Column:
    return struct(tag, floor, ceiling).cast(
        "struct<tag: long, floor: long, ceiling: long>"
    )


def _to_padded_matrix(
    lists: pa.ListArray, values: np.ndarray, width: int, fill_value: int = 0
) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[
        np.repeat(np.arange(len(lists)), lengths), positions_within_runs(lengths)
    ] = values
    return matrix


class BandedVectors:
    """Vectors split into ``bands`` of dimensions, with the suffix norm at each band in ``rest``."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        padded = np.pad(
            vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % _BAND_WIDTH))
        )
        self.bands = (
            padded.reshape(len(vectors), -1, _BAND_WIDTH).transpose(1, 0, 2).copy()
        )
        squared_norms = np.vstack([(self.bands**2).sum(2), np.zeros(len(vectors))])
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        self.rest = suffix_norms + _MARGIN * suffix_norms[0]
        self.norms = self.rest[0]


class PrefixIndex:
    """Inverted index for joins with thresholds of at least ``norm_cutoff`` times the anchor's norm.

    Only a row's first ``depths`` bands are indexed, since its remaining suffix norm is below
    ``norm_cutoff``. Rows are sorted by descending depth, so each posting list is a prefix of them.
    """

    def __init__(self, candidates: BandedVectors, norm_cutoff: float):
        self._rows = candidates
        depths = (candidates.rest[:-1] >= norm_cutoff).sum(0)
        self._listed = np.argsort(-depths, kind="stable")[: np.count_nonzero(depths)]
        self.depths = depths[self._listed]
        self._lists = [
            band[self._listed[self.depths > i]].T
            for i, band in enumerate(candidates.bands)
        ]

    def join(
        self,
        anchors: BandedVectors,
        anchor_indices: np.ndarray,
        thresholds: np.ndarray,
        allowed: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the allowed pairs whose scores meet their thresholds.

        Returns their positions in ``anchor_indices``, candidate row indices and scores.
        """
        candidates = self._rows
        partial_scores = np.zeros((len(anchor_indices), len(self._listed)))
        for band, postings in zip(anchors.bands, self._lists):
            partial_scores[:, : postings.shape[1]] += band[anchor_indices] @ postings
        min_scores = np.where(thresholds == _INT64_INFO.min, -np.inf, thresholds)
        suffix_bounds = (
            anchors.rest[:, anchor_indices].T[:, self.depths]
            * candidates.rest[self.depths, self._listed]
        )
        is_viable = (partial_scores + suffix_bounds >= min_scores[:, None]) & allowed[
            :, self._listed
        ]
        pos, posting_idx = np.nonzero(is_viable)
        score = partial_scores[pos, posting_idx]
        row = self._listed[posting_idx]
        depth = self.depths[posting_idx]

        for i in range(depth.min(initial=len(candidates.bands)), len(candidates.bands)):
            active = np.flatnonzero(depth == i)
            anchor = anchor_indices[pos]
            anchor_values = anchors.bands[i][anchor[active]]
            candidate_values = candidates.bands[i][row[active]]
            score[active] += np.einsum("ij,ij->i", anchor_values, candidate_values)
            depth[active] += 1
            keep = (
                score + anchors.rest[depth, anchor] * candidates.rest[depth, row]
                >= min_scores[pos]
            )
            pos = pos[keep]
            row = row[keep]
            score = score[keep]
            depth = depth[keep]

        # Doubles represent integers exactly only up to 2**53, so use Python ints for large scores.
        may_lose_precision = (
            anchors.norms[anchor_indices[pos]] * candidates.norms[row] >= 2**52
        )
        exact_scores = np.where(may_lose_precision, 0, score).astype(np.int64)
        for pair in np.flatnonzero(may_lose_precision):
            anchor_values = anchors.exact[anchor_indices[pos[pair]]]
            candidate_values = candidates.exact[row[pair]]
            product = anchor_values.astype(object) @ candidate_values.astype(object)
            exact_scores[pair] = min(max(product, _INT64_INFO.min), _INT64_INFO.max)
        meets_threshold = exact_scores >= thresholds[pos]
        return pos[meets_threshold], row[meets_threshold], exact_scores[meets_threshold]


def _search_block(
    anchor_table: pa.Table, candidate_table: pa.Table, k: int, alike: bool
) -> Iterator[pa.Table]:
    """Yield hits for one anchor block against one candidate block, at decreasing thresholds."""
    if not anchor_table.num_rows or not candidate_table.num_rows:
        return
    candidate_table = candidate_table.sort_by("vec_id")
    anchor_ids = anchor_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    anchors, candidates = _split_into_bands(anchor_table, candidate_table)
    labels = pa.chunked_array(
        anchor_table["label"].chunks + candidate_table["label"].chunks
    ).combine_chunks()
    anchor_labels, labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(anchor_table)]
    )
    tags, floors, ceilings = _unpack_score_windows(
        anchor_table["windows"].combine_chunks()
    )

    is_open = floors <= ceilings
    batch_size = max(1, _PAIRS_PER_BATCH // len(candidate_ids))
    for level in _THRESHOLD_LEVELS:
        norm_cutoff = -1.0
        thresholds = np.where(is_open, floors, _INT64_INFO.max).min(1)
        if level is not None:
            norm_cutoff = min(
                level * np.median(candidates.norms), 2**62 / max(anchors.norms.max(), 1)
            )
            thresholds = np.maximum(
                thresholds, (norm_cutoff * anchors.norms).astype(np.int64) + 1
            )
        pending = np.flatnonzero((is_open & (ceilings >= thresholds[:, None])).any(1))
        if not len(pending):
            continue
        index = PrefixIndex(candidates, norm_cutoff)
        for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
            label_mask = (anchor_labels[batch, None] == labels) == alike
            allowed = label_mask & (anchor_ids[batch, None] != candidate_ids)
            pos, row, score = index.join(anchors, batch, thresholds[batch], allowed)
            order = np.lexsort((row, ~score, pos))
            pos = pos[order]
            row = row[order]
            score = score[order]
            anchor = batch[pos]
            in_window = (score[:, None] >= floors[anchor]) & (
                score[:, None] <= ceilings[anchor]
            )
            cum_hits = np.vstack(
                [np.zeros(in_window.shape[1], int), np.cumsum(in_window, axis=0)]
            )
            offsets = cum_hits[np.searchsorted(pos, np.arange(len(batch) + 1))]
            is_complete = (np.diff(offsets, axis=0) >= k) | (
                floors[batch] >= thresholds[batch, None]
            )
            newly_complete = is_open[batch] & is_complete
            is_open[batch] &= ~newly_complete
            hit, slot = np.nonzero(
                in_window & newly_complete[pos] & (cum_hits[1:] - offsets[pos] <= k)
            )
            window_idx = anchor[hit], slot
            columns = (
                anchor_ids[anchor[hit]],
                tags[window_idx],
                ceilings[window_idx],
                candidate_ids[row[hit]],
            )
            yield pa.table([*columns, score[hit]], schema=_HIT_SCHEMA)


def _split_into_bands(
    anchor_table: pa.Table, candidate_table: pa.Table
) -> tuple[BandedVectors, BandedVectors]:
    """Split both sides into bands, largest dimensions first so that suffix norms shrink quickly."""
    sides = [
        side["vector"].combine_chunks() for side in (anchor_table, candidate_table)
    ]
    width = max(1, *(int(side.value_lengths().to_numpy().max()) for side in sides))
    anchors, candidates = (
        _to_padded_matrix(side, side.flatten().to_numpy(), width) for side in sides
    )
    order = np.argsort(-(candidates.astype(float) ** 2).sum(0), kind="stable")
    return BandedVectors(anchors[:, order]), BandedVectors(candidates[:, order])


def _unpack_score_windows(windows: pa.ListArray) -> list[np.ndarray]:
    """Return tag, floor and ceiling matrices with one row per anchor, padded with empty windows."""
    width = int(windows.value_lengths().to_numpy().max())
    fields = windows.flatten()
    fill_values = {"tag": 0, "floor": 1, "ceiling": 0}
    return [
        _to_padded_matrix(windows, fields.field(n).to_numpy(), width, v)
        for n, v in fill_values.items()
    ]
