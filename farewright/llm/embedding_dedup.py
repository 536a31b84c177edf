"""Near-duplicate detection for embeddings, partitioned into spherical k-means cells.

Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated to every
cell with a nearby boundary. Two similar vectors from different cells are compared once, in the cell
nearer to their midpoint. The other vector is then at most half their distance from that cell's
boundary, so no pair is missed.

Exact duplicates are collapsed before comparison, large cells are split into blocks, and each block
emits one row per linked vector rather than one per pair. To avoid skew, no join sends all rows of a
large cell or of a heavily duplicated vector to a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.llm.common.components import connected_components, find_local_roots
from farewright.llm.common.samples import bounded_sample
from farewright.llm.common.tasks import ship_package
from farewright.llm.common.vectors import as_matrix, compare_blocks, is_finite_vector
from farewright.llm.common.words import lengths_to_offsets
from farewright.operators.joins import lookup_join
from farewright.sources.workspace import ScratchSpace, materialize

# A task compares two blocks of about VALUES_PER_BLOCK values, CHUNK_ROWS rows of each at a time.
VALUES_PER_BLOCK = 2**20
CHUNK_ROWS = 512

# Unit vectors are quantized to this step for cell assignment. Their dot products are then exact,
# so assignment is deterministic across tasks regardless of the BLAS summation order.
_GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for partitioning vectors into cells.

    One cell is created per ``cell_rows`` distinct vectors of the largest label, clamped between
    ``min_cells`` and ``max_cells``. Centroids are fitted in ``iterations`` passes over a sample
    of at most ``sample_numbers`` values in total. None of these settings affects the result.

    By default the search is exact, at the cost of replicating uniformly distributed,
    high-dimensional vectors to a large fraction of the cells. However, only a small part of the
    difference between two such vectors is perpendicular to any one boundary. A finite ``sigmas``
    limits replication to that many standard deviations of this projection: 4 avoids most
    replication and misses very few pairs, all close to the threshold.
    """

    cell_rows: int = 2048
    min_cells: int = 8
    max_cells: int = 8192
    sample_numbers: int = 2**22
    iterations: int = 10
    sigmas: float = math.inf


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float, config: CellIndexConfig = CellIndexConfig()
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    the row has that id).

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Shorter vectors are zero-padded. Duplicate rows are linked
    to each other. A row with a null id has no component and is kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, not at {threshold}"
        )
    vec_id = F.col("vec_id").cast("long")
    label = F.col("label")
    vector = F.col("embedding")
    is_valid_vector = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    is_eligible = vec_id.isNotNull() & label.isNotNull() & is_valid_vector
    hashes = {
        name: F.xxhash64(F.lit(name), label, vector)
        for name in ("high_hash", "low_hash")
    }

    with ScratchSpace(vectors.sparkSession) as scratch:
        deduplicated = (
            vectors.filter(is_eligible)
            .groupBy("label", "embedding")
            .agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"))
        )
        distinct = scratch.store(deduplicated, "distinct-vectors")
        edges = scratch.store(
            _find_edges_by_cell(distinct, threshold, config, scratch), "vector-links"
        )
        duplicates = (
            distinct.join(
                edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(connected_components(edges.select("id", "root")), "id", "left")
            .select(
                *(expr.alias(name) for name, expr in hashes.items()),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("root", "id").alias("root"),
            )
        )
        duplicates = materialize(
            duplicates.filter(F.col("links") > 0), "vector-classes"
        )

    join_keys = (F.when(is_eligible, expr).alias(name) for name, expr in hashes.items())
    keyed_rows = vectors.select(vec_id.alias("vec_id"), *join_keys)
    component_id = F.coalesce("root", "vec_id")
    return lookup_join(keyed_rows, duplicates, list(hashes), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def spherical_kmeans(points: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Fit unit centroids to shuffled unit vectors, initialized from the first ``n_cells``."""
    centroids = points[:n_cells].copy()
    chunks = [points[rows] for rows in _chunk_slices(len(points))]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = _normalize_rows(sums[non_empty])
    return centroids


def _find_edges_by_cell(
    distinct: DataFrame,
    threshold: float,
    config: CellIndexConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``links`` count and smallest reachable ``root`` per block pair and linked id."""
    spark = distinct.sparkSession
    schema = "id long, links long, root long"
    label_stats = distinct.groupBy("label").agg(
        F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    )
    max_rows, dim = label_stats.agg(F.max("rows"), F.max("width")).first()
    if not max_rows:
        return spark.createDataFrame([], schema)

    sample = bounded_sample(distinct, "id", max(config.sample_numbers // dim, 1))
    points = _to_unit_matrix(sample.select("embedding").toArrow()["embedding"], dim)
    n_cells = min(
        max(math.ceil(max_rows / config.cell_rows), config.min_cells), config.max_cells
    )
    ship_package(spark)
    centroids = spark.sparkContext.broadcast(
        _snap_to_grid(spherical_kmeans(points, n_cells, config.iterations))
    )
    effective_dim = len(points) ** 2 / np.square(points.T @ points).sum()
    margin_scale = min(config.sigmas / math.sqrt(effective_dim), 1)
    margin = (
        margin_scale * math.sqrt(2 - 2 * threshold) / 2 + math.sqrt(dim) * _GRID_STEP
    )

    def assign_batch(vectors):
        chunks = (vectors[rows] for rows in _chunk_slices(len(vectors)))
        return pa.concat_arrays(
            [_assign_cells(chunk, centroids.value, margin) for chunk in chunks]
        )

    def compare(members, candidates):
        return _compare_cell_blocks(members, candidates, centroids.value, threshold)

    assignment = F.arrow_udf(assign_batch, "home long, cells array<long>")("embedding")
    assigned = (
        distinct.withColumn("place", assignment).select("*", "place.*").drop("place")
    )
    replicas = (
        scratch.store(assigned, "cells")
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )
    is_home = F.col("cell") == F.col("home")
    block_counts = replicas.groupBy("label", "cell").agg(
        F.ceil(F.count_if(is_home) * dim / VALUES_PER_BLOCK).alias("resident_blocks"),
        F.ceil(F.count("*") * dim / VALUES_PER_BLOCK).alias("guest_blocks"),
    )
    non_empty_cells = scratch.store(
        block_counts.filter(F.col("resident_blocks") > 0), "cell-sizes"
    )
    candidates = lookup_join(replicas, non_empty_cells, ["label", "cell"])
    return compare_blocks(
        candidates.filter(is_home),
        candidates,
        (F.col("resident_blocks"), F.col("guest_blocks")),
        compare,
        schema,
        within=["label", "cell"],
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS)]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute value first so that squaring does not overflow or underflow.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return _normalize_rows(as_matrix(vectors, dim, np.float64))


def _snap_to_grid(matrix: np.ndarray) -> np.ndarray:
    return np.round(matrix / _GRID_STEP) * _GRID_STEP


def _assign_cells(vectors: pa.Array, centroids: np.ndarray, margin: float) -> pa.Array:
    """Return each vector's home cell and all cells within ``margin`` of it, including home."""
    similarity = (
        _snap_to_grid(_to_unit_matrix(vectors, centroids.shape[1])) @ centroids.T
    )
    home = similarity.argmax(axis=1)
    sq_norms = np.square(centroids).sum(axis=1)
    centroid_dist = np.sqrt(
        sq_norms[home, None] + sq_norms - 2 * centroids[home] @ centroids.T
    )
    in_margin = (
        similarity.max(axis=1, keepdims=True) - similarity <= margin * centroid_dist
    )
    cells = pa.ListArray.from_arrays(
        lengths_to_offsets(in_margin.sum(axis=1)), np.nonzero(in_margin)[1]
    )
    return pa.StructArray.from_arrays([pa.array(home), cells], ["home", "cells"])


def _compare_cell_blocks(
    members: pa.Table, candidates: pa.Table, centroids: np.ndarray, threshold: float
) -> pa.Table:
    """Compare a block of a cell's members with a block of its candidates.

    Members have this cell as their home. Candidates are the members plus the vectors replicated
    from other cells.
    """
    ids = np.union1d(members["id"], candidates["id"])
    link_counts = np.zeros(len(ids), np.int64)
    star_edges = [np.empty((2, 0), np.int64)]
    for slices in product(_chunk_slices(len(members)), _chunk_slices(len(candidates))):
        lhs, rhs = (
            table[part]
            for table, part in zip((members, candidates), slices, strict=True)
        )
        lhs_rows, rhs_rows = _find_similar_pairs(lhs, rhs, centroids, threshold)
        src = ids.searchsorted(lhs["id"])[lhs_rows]
        dst = ids.searchsorted(rhs["id"])[rhs_rows]
        np.add.at(link_counts, src, rhs["copies"].to_numpy()[rhs_rows])
        np.add.at(link_counts, dst, lhs["copies"].to_numpy()[lhs_rows])
        star_edges.append(np.stack(find_local_roots(src, dst)))
    nodes, roots = find_local_roots(*np.hstack(star_edges))
    return pa.table({"id": ids[nodes], "links": link_counts[nodes], "root": ids[roots]})


def _find_similar_pairs(
    members: pa.Table, candidates: pa.Table, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar (member, candidate) pairs.

    A pair is included only if its midpoint is nearer to this cell than to the candidate's home
    cell, with ties broken by id.
    """
    dim = centroids.shape[1]
    lhs, rhs = (
        _to_unit_matrix(table["embedding"], dim) for table in (members, candidates)
    )
    is_match = lhs @ rhs.T >= threshold
    if is_match.any():
        normals = (
            centroids[candidates["cell"].to_numpy()]
            - centroids[candidates["home"].to_numpy()]
        )
        projection = _snap_to_grid(lhs) @ normals.T + (
            _snap_to_grid(rhs) * normals
        ).sum(axis=1)
        has_lower_id = members["id"].to_numpy()[:, None] < candidates["id"].to_numpy()
        is_match &= (projection > 0) | ((projection == 0) & has_lower_id)
    return np.nonzero(is_match)
