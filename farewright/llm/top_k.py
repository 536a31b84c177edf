"""Exact top-k inner-product search using Fagin's threshold algorithm.

Each task indexes one block of candidates as a sorted list per dimension. A query scans each list
in descending order for a positive weight, or ascending for a negative one, and scores every vector
it visits. The values at the current depth give an upper bound on the score of all unseen vectors,
and the query stops once that bound cannot beat its k-th result. A task emits at most k results
per query and block.

Early termination requires the vectors' magnitude to be concentrated in a few dimensions or rows.
For evenly distributed high-dimensional vectors, nearly every candidate has to be scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.llm.common.vectors import as_matrix, compare_blocks, is_finite_vector
from farewright.operators.ordering import top_n_per_group
from farewright.sources.workspace import materialize

VALUES_PER_BLOCK = 2**20

_SCORE_BATCH_SIZE = 2**21
_INT64_INFO = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    scaled = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(is_finite_vector(vector), scaled)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_numbers: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Ties are broken by ascending id, and
    a query never matches its own id. Rows with a null id, vector or component are dropped. Repeated
    ids are deduplicated, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. ``block_numbers`` is the approximate
    number of vector components per block of either input and does not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    vector_dfs = [
        materialize(_prepare_vectors(df), "vectors") for df in (queries, candidates)
    ]
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first() for df in vector_dfs
    ]
    dim = max(max_length or 1 for _, max_length in shapes)
    num_blocks = tuple(
        F.lit(max(math.ceil(count * dim / block_numbers), 1)) for count, _ in shapes
    )

    def search(query_block, candidate_block):
        return _search_block(query_block, candidate_block, dim, k)

    hits = compare_blocks(
        *vector_dfs, num_blocks, search, ", ".join(f"{c} long" for c in _HIT_COLUMNS)
    )
    ranked_df = top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.col("embedding").cast("array<long>")).alias("embedding"))
    )


@dataclass(frozen=True)
class Hits:
    """Each query's top-k row indices and scores, best first, and the number of vectors scored.

    If a query has fewer than k hits, its scores are padded with negative infinity.
    """

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


class SortedLists:
    """Vectors in ascending id order, with their row indices sorted by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0)
        self._falling = self._rising[::-1]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
        """Run the threshold algorithm for a batch of queries in one shared scan of the lists."""
        num_vectors = len(self._ids)
        dimensions = np.arange(queries.shape[1])
        shape = (len(queries), k)
        hits = Hits(
            np.zeros(shape, int),
            np.full(shape, -np.inf, queries.dtype),
            np.zeros(shape[0], int),
        )
        active = np.arange(len(queries))
        unseen = np.ones(num_vectors, bool)
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            depth_range = slice(depth, min(max(2 * depth, k), num_vectors))
            # Also scan in id order, to break ties and to handle all-zero queries.
            visited = np.zeros(num_vectors, bool)
            visited[depth_range] = True
            visited[self._falling[depth_range, (weights > 0).any(axis=0)]] = True
            visited[self._rising[depth_range, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows], depth = False, depth_range.stop

            scores = weights @ self._vectors[new_rows].T
            scores[query_ids[active, None] == self._ids[new_rows]] = -np.inf
            _merge(hits, active, new_rows, scores)

            highest = self._vectors[self._falling[depth - 1], dimensions]
            lowest = self._vectors[self._rising[depth - 1], dimensions]
            upper_bound = (weights * np.where(weights > 0, highest, lowest)).sum(axis=1)
            kth_score = hits.scores[active, -1]
            kth_row = hits.rows[active, -1]
            can_tie = (upper_bound == kth_score) & (unseen.argmax() < kth_row)
            active = active[(upper_bound > kth_score) | can_tie]
        return hits


def _merge(
    hits: Hits, active: np.ndarray, new_rows: np.ndarray, scores: np.ndarray
) -> None:
    """Merge new scores into the active queries' top-k in place. ``new_rows`` must be ascending."""
    k = hits.rows.shape[1]
    hits.scored[active] += len(new_rows)
    rows = np.broadcast_to(new_rows, scores.shape)
    if len(new_rows) > k:
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        free_slots = k - is_above.sum(axis=1, keepdims=True)
        is_top_k = is_above | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= free_slots)
        )
        rows = rows[is_top_k].reshape(-1, k)
        scores = scores[is_top_k].reshape(-1, k)
    rows = np.hstack([hits.rows[active], rows])
    scores = np.hstack([hits.scores[active], scores])
    order = np.lexsort((rows, -scores))[:, :k]
    hits.rows[active] = np.take_along_axis(rows, order, axis=1)
    hits.scores[active] = np.take_along_axis(scores, order, axis=1)


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, dim: int, k: int
) -> pa.Table:
    blocks = (query_block, candidate_block.sort_by("id"))
    query_ids, ids = (block["id"].to_numpy() for block in blocks)
    matrices = [as_matrix(block["embedding"], dim, np.int64) for block in blocks]
    # Doubles are fast to multiply and exact below 2**53; larger sums need Python integers.
    max_score = dim * math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    )
    queries, vectors = (
        matrix.astype(float if max_score < 2**53 else object) for matrix in matrices
    )

    index = SortedLists(ids, vectors)
    results = [np.empty((3, 0), np.int64)]
    batch_size = max(_SCORE_BATCH_SIZE // max(len(ids), 1), 1)
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        hits = index.search(batch_ids, queries[start : start + batch_size], k)
        is_hit = hits.scores != -np.inf
        scores = np.clip(hits.scores[is_hit], _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )
        results.append(
            np.stack([batch_ids[np.nonzero(is_hit)[0]], ids[hits.rows[is_hit]], scores])
        )
    return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(results), strict=True)))
