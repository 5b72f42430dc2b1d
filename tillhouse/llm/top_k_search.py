"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
Each dimension has a list of rows sorted by their value in that dimension. The lists are scanned
from both ends because query weights can be positive or negative. Unread values lie between the two
cursors, which gives lower and upper bounds on every row's score. A query terminates once no other
row can outrank its current top k, and exact scores are then computed for only those k rows.

Queries and rows are both partitioned into blocks, which avoids broadcasts and bounds task size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.llm.tasks import cast_to_long, positions_within_runs, prepare_workers

_INT64_INFO = np.iinfo(np.int64)
_MAX_BOUND_CELLS = 1 << 20
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Vectors that are null or contain a null or non-finite component are dropped. Values are
    clamped to the int64 range.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    vector = transform(values, lambda x: floor(x * scale))
    return embeddings.where(is_finite).select(
        cast_to_long("vec_id"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    block_queries: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have ``vec_id`` and an integer ``vector``. ``skip_own`` excludes the row with the
    same id as the query. Ties are broken by ascending ``vec_id``. A query with fewer than ``k``
    candidates returns all of them, so empty input returns an empty result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Short vectors are zero-padded. Scores are exact, but clamped
    to the int64 range. Other columns are ignored regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    queries, vectors = (
        df.select(cast_to_long("vec_id"), col("vector").cast("array<long>")).where(
            is_valid
        )
        for df in (queries, vectors)
    )
    n_query_blocks = max(1, ceil(queries.count() / block_queries))
    n_row_blocks = max(1, ceil(vectors.count() / block_rows))

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_tile(df: DataFrame, query_block: Column, row_block: Column):
        tiled_df = df.select(
            "*", query_block.alias("query_block"), row_block.alias("row_block")
        )
        return tiled_df.groupBy("query_block", "row_block")

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, vector_table, k, skip_own)

    hits = (
        group_by_tile(
            queries, hash_to_block(n_query_blocks), explode_blocks(n_row_blocks)
        )
        .cogroup(
            group_by_tile(
                vectors, explode_blocks(n_query_blocks), hash_to_block(n_row_blocks)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    ids = table["vec_id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), n_dims), np.int64)
    matrix[np.repeat(np.arange(len(ids)), lengths), positions_within_runs(lengths)] = (
        vectors.flatten()
    )
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], matrix[order]


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    if not query_table.num_rows or not vector_table.num_rows:
        return _HITS_SCHEMA.empty_table()
    lengths = (
        table["vector"].combine_chunks().value_lengths().to_numpy()
        for table in (query_table, vector_table)
    )
    n_dims = max(1, *(int(vector_lengths.max()) for vector_lengths in lengths))
    (query_ids, queries), (ids, vectors) = _to_matrix(query_table, n_dims), _to_matrix(
        vector_table, n_dims
    )
    # float64 represents integers exactly up to 2**53; fall back to Python ints for larger scores.
    score_bound = (
        np.abs(queries.astype(float)).sum(1).max() * np.abs(vectors.astype(float)).max()
    )
    dtype = float if score_bound < 2**52 else object
    queries = queries.astype(dtype)
    vectors = vectors.astype(dtype)

    excluded = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    excluded[(ids[excluded] != query_ids) | (not skip_own)] = -1
    hits = []
    for query_idx, row_idx in search_no_random_access(queries, vectors, excluded, k):
        scores = _clip_to_int64((queries[query_idx] * vectors[row_idx]).sum(1)).astype(
            np.int64
        )
        hits.append(
            pa.table([query_ids[query_idx], ids[row_idx], scores], schema=_HITS_SCHEMA)
        )
    return pa.concat_tables(hits)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )


def search_no_random_access(
    queries: np.ndarray, vectors: np.ndarray, excluded: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and their top ``k`` row indices as each query's result becomes final.

    ``excluded`` holds a row index to skip for each query, or -1 for none. Each iteration scans
    half of the remaining entries in the sorted lists.
    """
    n_rows = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    sorted_idx = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_idx, axis=0)
    seen_values = np.zeros_like(vectors)
    is_seen = np.zeros(vectors.shape, bool)
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    pending = np.arange(len(queries))
    low = 0
    high = n_rows
    batch_size = max(1, _MAX_BOUND_CELLS // n_rows)
    while len(pending):
        step = ceil((high - low) / 4)
        for scan_range in (slice(low, low + step), slice(high - step, high)):
            seen_values[sorted_idx[scan_range], dimensions] = sorted_values[scan_range]
            is_seen[sorted_idx[scan_range], dimensions] = True
        low, high = low + step, high - step
        min_values = np.where(is_seen, seen_values, sorted_values[low - 1])
        max_values = np.where(is_seen, seen_values, sorted_values[high])
        worst = np.hstack([min_values, max_values]).T
        best = np.hstack([max_values, min_values]).T

        next_pending = []
        for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
            lower = _clip_to_int64(weights[batch] @ worst)
            upper = _clip_to_int64(weights[batch] @ best)
            masked = np.flatnonzero(excluded[batch] >= 0)
            lower[masked, excluded[batch[masked]]] = upper[
                masked, excluded[batch[masked]]
            ] = -np.inf
            in_top_k, is_final = _select_top_candidates(lower, upper, min(k, n_rows))
            query_idx, row_idx = np.nonzero(in_top_k & is_final[:, None])
            is_candidate = row_idx != excluded[batch[query_idx]]
            yield batch[query_idx[is_candidate]], row_idx[is_candidate]
            next_pending.append(batch[~is_final])
        pending = np.concatenate(next_pending)


def _select_top_candidates(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each query's top ``k`` rows by lower bound, and whether that set is final."""
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    is_above = lower > threshold
    is_tied = lower == threshold
    tie_rank = np.cumsum(is_tied, axis=1, dtype=np.int32) - is_tied
    wins_tiebreak = tie_rank < k - is_above.sum(1, keepdims=True)
    in_top_k = is_above | (is_tied & wins_tiebreak)
    could_qualify = (upper > threshold) | ((upper == threshold) & wins_tiebreak)
    return in_top_k, ~(could_qualify & ~in_top_k).any(1)
