"""Connected components: contract locally within each task, then merge across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.operators.joins import lookup_join
from farewright.sources.workspace import ScratchSpace, materialize


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vertex ids and the minimum id in each vertex's component.

    Edge ``i`` connects ``src[i]`` and ``dst[i]``. Emitting the result instead of the edges
    preserves connectivity with only one row per vertex.
    """
    ids, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = inverse.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[parent]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id to its component's minimum id, given edges from ``id`` to a smaller ``root``.

    The minimum id of a component has no output row. Each id is first merged into its minimum root.
    This resolves components whose members all link directly to the minimum id, such as pairs and
    cliques, so only edges between different roots need iterative contraction.

    To avoid skew, the edges of a high-degree vertex are never collected in one task: minima are
    aggregated map-side, then joined back with a size-checked broadcast or with hot keys salted.
    Every step is materialized.
    """
    scratch = ScratchSpace(links.sparkSession)
    with ScratchSpace(links.sparkSession) as staging:
        links = staging.store(
            links.filter(F.col("id") != F.col("root")).distinct(), "links"
        )
        min_roots = materialize(_min_root_per_id(links), "least-roots")
        contracted_edges = scratch.store(
            _contract_edges(links, min_roots, staging), "bridges"
        )
    root_mapping = _run_star_contraction(contracted_edges, scratch)
    members = lookup_join(
        min_roots, root_mapping.withColumnRenamed("id", "least"), ["least"], "left"
    )
    merged_roots = root_mapping.join(min_roots, "id", "anti")
    return members.select("id", F.coalesce("root", "least").alias("root")).union(
        merged_roots
    )


def _min_root_per_id(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(F.min("root").alias("least"))


def _contract_edges(
    links: DataFrame, least: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Replace each endpoint with its minimum root, if any, and drop self-loops and duplicates."""
    relabelled = lookup_join(links, least, ["id"]).select(
        F.col("least").alias("near"), "root"
    )
    relabelled = scratch.store(relabelled, "links")
    src = F.col("near")
    dst = F.coalesce("least", "root")
    return (
        lookup_join(relabelled, least.withColumnRenamed("id", "root"), ["root"], "left")
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("id"), F.least(src, dst).alias("root"))
        .distinct()
    )


def _run_star_contraction(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Alternate small-star and large-star steps (Kiveris et al., 2014) until convergence.

    Long chains converge in few iterations, and the edge count never grows.
    """
    changed_edges = links
    while not changed_edges.isEmpty():
        min_roots = scratch.store(_min_root_per_id(links), "least-roots")
        star_edges = scratch.store(_small_star(links, min_roots), "stars")
        links = scratch.store(_large_star(star_edges, min_roots), "links")
        scratch.keep_only(links)
        changed_edges = links.filter("moved")
    return links.select("id", "root")


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each id and all of its other roots to that id's minimum root."""
    is_moved = F.col("root") != F.col("least")
    return lookup_join(links, least, ["id"]).select(
        F.when(is_moved, F.col("root")).otherwise(F.col("id")).alias("id"),
        F.col("least").alias("root"),
        is_moved.alias("moved"),
    )


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum root, if there is one."""
    return (
        lookup_join(links, least.withColumnRenamed("id", "root"), ["root"], "left")
        .groupBy("id", F.coalesce("least", "root").alias("root"))
        .agg(F.max(F.col("moved") | F.col("least").isNotNull()).alias("moved"))
    )
