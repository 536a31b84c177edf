"""Near-duplicate detection using SimHash and pigeonring filtering (Qin and Xiao, 2018).

The 64 bits of a fingerprint form a ring of segments. If two fingerprints are within Hamming
distance ``max_distance``, there is a starting segment from which every chain of consecutive
segments stays within its proportional share of that distance. In short chains most segments must
therefore match exactly, and those segments become join keys: 24 keys of 32 bits each at distance
3. Candidate pairs that share a key are filtered by the distance bounds of longer chains before the
full Hamming distance is checked. The filter has no false negatives.

Fingerprints are deduplicated before the join, skewed buckets are split into blocks, and tasks emit
one row per matched fingerprint instead of one per pair. No join shuffles all copies of a text to a
single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.llm.common.components import connected_components, find_local_roots
from farewright.llm.common.tasks import apply_text_udf, ship_package
from farewright.llm.common.words import hash_strings
from farewright.operators.joins import lookup_join
from farewright.operators.ordering import top_n_per_group
from farewright.sources.workspace import ScratchSpace, materialize

HASH_SEED = 42
NUM_SEGMENTS = 8
SEGMENT_BITS = 64 // NUM_SEGMENTS

# Length of the chains used as join keys, and of the longest chain used to filter candidate pairs.
KEY_CHAIN_LENGTH = 5
CHECKED_CHAIN_LENGTH = 7

BLOCK_ROWS = 512

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_MAX_PENDING_EDGES = 2**19
_SAMPLES_PER_BLOCK = 32


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, the strict bitwise majority of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces; a shorter text forms a single shingle. Repeated shingles
    count each time. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    fingerprint = apply_text_udf(
        docs, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return docs.withColumn("fingerprint", fingerprint)


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Texts without words are
    matched like any others. Rows that share an id are treated as one document. Rows with a null id
    match nothing and have a null component.
    """
    fingerprints = with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id and then by text.

    Rows with a null id are always kept. Rows are selected using only their ids, so texts are
    shuffled only when they share an id, or when the measured set of ids to drop is too large to
    broadcast.
    """
    doc_id = F.col("doc_id")
    is_canonical = F.col("leads")
    duplicate_ids = materialize(
        find_simhash_duplicates(docs, shingle_words, max_distance)
        .filter(doc_id.isNotNull())
        .groupBy("doc_id", (doc_id == F.col("component_id")).alias("leads"))
        .count()
        .filter(~is_canonical | (F.col("count") > 1))
        .drop("count"),
        "contested-ids",
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    retained_rows = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left")
        .filter(is_canonical.isNull())
        .select("row.*")
    )
    if duplicate_ids.filter(is_canonical).isEmpty():
        return retained_rows
    tied_rows = lookup_join(rows, duplicate_ids.filter(is_canonical), ["doc_id"])
    return retained_rows.union(
        top_n_per_group(tied_rows, ["doc_id"], ["row.text"], 1, "place").select("row.*")
    )


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < NUM_SEGMENTS:
        raise ValueError(
            f"max_distance must be from 0 to {NUM_SEGMENTS - 1}, not {max_distance}"
        )
    has_id = F.col("doc_id").isNotNull()
    rows_with_id = fingerprints.filter(has_id)
    fingerprint_stats = rows_with_id.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n")
    )
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.store(
            fingerprint_stats, "distinct-fingerprints"
        )
        edges = _build_fingerprint_edges(
            distinct_fingerprints, max_distance, scratch
        ).union(_build_shared_id_edges(rows_with_id, distinct_fingerprints, scratch))
        clusters = (
            distinct_fingerprints.join(connected_components(edges), "id", "left")
            .filter((F.col("n") > 1) | F.col("root").isNotNull())
            .select("fingerprint", F.coalesce("root", "id").alias("root"))
        )
        clusters = materialize(clusters, "fingerprint-classes")
    return lookup_join(fingerprints, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.when(has_id, F.coalesce("root", "doc_id")).alias("component_id"),
    )


def max_chain_distance(length: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
    return length * max_distance // NUM_SEGMENTS


def chain_keys(max_distance: int) -> list[tuple[int, int]]:
    """Return each join key as its chain's start segment and a mask of the bits that must match."""
    keys = []
    for differing in combinations(
        range(KEY_CHAIN_LENGTH), max_chain_distance(KEY_CHAIN_LENGTH, max_distance)
    ):
        if all(
            n <= max_chain_distance(offset + 1, max_distance)
            for n, offset in enumerate(differing, 1)
        ):
            matching = [
                offset for offset in range(KEY_CHAIN_LENGTH) if offset not in differing
            ]
            for start in range(NUM_SEGMENTS):
                shifts = (
                    (start + offset) % NUM_SEGMENTS * SEGMENT_BITS
                    for offset in matching
                )
                keys.append(
                    (start, sum((2**SEGMENT_BITS - 1) << shift for shift in shifts))
                )
    return keys


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten()
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    num_windows = max(len(words) - shingle_words + 1, 0)
    shifted_words = (
        words[offset : offset + num_windows] for offset in range(shingle_words)
    )
    hashes = hash_strings(pc.binary_join_element_wise(*shifted_words, " "), HASH_SEED)
    in_same_text = text_idx[:num_windows] == text_idx[shingle_words - 1 :]
    fingerprints = _majority_bits(
        hashes[in_same_text], text_idx[:num_windows][in_same_text], len(texts)
    )

    short_idx = np.flatnonzero(
        pc.list_value_length(word_lists).to_numpy() < shingle_words
    )
    fingerprints[short_idx] = hash_strings(
        pc.binary_join(word_lists.take(short_idx), " "), HASH_SEED
    )
    fingerprints[pc.binary_length(trimmed).to_numpy() == 0] = 0
    return pa.array(fingerprints.view(np.int64))


def _majority_bits(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    shingle_counts = np.bincount(text_idx, minlength=num_texts)
    row_offsets = text_idx * 256
    majority = []
    for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            row_offsets + byte, minlength=num_texts * 256
        ).reshape(num_texts, 256)
        majority.append(2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[:, None])
    return np.packbits(np.hstack(majority), bitorder="little").view("<u8")


def _build_shared_id_edges(
    fingerprints: DataFrame, distinct_fingerprints: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Connect each ``id`` with multiple fingerprints to the smallest id (``root``) of each one."""
    has_multiple = (F.min("fingerprint") < F.max("fingerprint")).alias("varies")
    shared_ids = scratch.store(
        fingerprints.groupBy("doc_id").agg(has_multiple).filter("varies"), "shared-ids"
    )
    versions = (
        lookup_join(fingerprints, shared_ids, ["doc_id"])
        .select("doc_id", "fingerprint")
        .distinct()
    )
    edges = lookup_join(
        scratch.store(versions, "versions"), distinct_fingerprints, ["fingerprint"]
    )
    return edges.select(F.col("doc_id").alias("id"), F.col("id").alias("root"))


def _build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Build (``id``, ``root``) edges connecting exactly the ids of near-duplicate fingerprints."""
    ship_package(distinct_fingerprints.sparkSession)
    start_segments, masks = (
        np.array(values, np.uint64) for values in zip(*chain_keys(max_distance))
    )
    join_keys = (
        F.col("fingerprint").bitwiseAND(mask) for mask in masks.view(np.int64).tolist()
    )
    keyed = distinct_fingerprints.select(
        "*", F.posexplode(F.array(*join_keys)).alias("chain", "key")
    )
    skewed_buckets = scratch.store(_find_skewed_buckets(keyed), "crowded-buckets")

    # A tile is either a pair of blocks from a skewed bucket or an entire non-skewed bucket.
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    paired_block = (block + F.col("ahead")) % num_blocks
    tiles = (
        lookup_join(keyed, skewed_buckets, ["chain", "key"], "left")
        .withColumn(
            "ahead",
            F.explode(F.sequence(F.lit(1), F.greatest(num_blocks - 1, F.lit(1)))),
        )
        .withColumn(
            "tile",
            F.least(block, paired_block) * num_blocks + F.greatest(block, paired_block),
        )
        .select("chain", "key", "tile", "fingerprint", "id")
        .repartition("chain", "key", "tile")
        .sortWithinPartitions("key", "chain", "tile")
    )

    def find_partition_edges(batches):
        for rows in _rebatch_by_tile(batches):
            ids, roots = _find_edges_in_tiles(rows, start_segments, max_distance)
            yield pa.record_batch({"id": ids, "root": roots})

    return tiles.mapInArrow(find_partition_edges, "id long, root long")


def _find_skewed_buckets(keyed: DataFrame) -> DataFrame:
    """Return the buckets that need splitting and the number of ``blocks`` for each.

    Sizes are estimated from a sample, because exact counts would shuffle every key a second time.
    The estimates only affect load balancing: all pairs in a bucket are compared regardless of its
    block count.
    """
    is_sampled = (
        draws.uniform("bucket-sizes", "fingerprint") * BLOCK_ROWS < _SAMPLES_PER_BLOCK
    )
    num_blocks = F.ceil(F.count("*") / _SAMPLES_PER_BLOCK).alias("blocks")
    return (
        keyed.filter(is_sampled)
        .groupBy("chain", "key")
        .agg(num_blocks)
        .filter(F.col("blocks") > 1)
    )


def _assign_tile_ids(rows: np.ndarray) -> np.ndarray:
    is_tile_start = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return np.concatenate([[0], np.cumsum(is_tile_start)])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    buffered_rows = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        tile_ids = _assign_tile_ids(rows)
        complete_tiles, buffered_rows = np.split(
            rows, [np.searchsorted(tile_ids, tile_ids[-1])]
        )
        yield complete_tiles
    yield buffered_rows


def _find_edges_in_tiles(
    rows: np.ndarray, start_segments: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find edges by comparing rows at offsets 1, 2, ... within a tile, vectorized across tiles."""
    chain_idx, _, _, fingerprints, ids = rows.T
    fingerprints = fingerprints.astype(np.uint64)
    start_bits = start_segments[chain_idx] * SEGMENT_BITS
    tile_ids = np.append(_assign_tile_ids(rows)[: len(rows)], -1)
    edges = [np.empty((2, 0), np.int64)]
    num_pending = 0
    left_idx = np.arange(len(rows))
    for offset in count(1):
        left_idx = left_idx[tile_ids[left_idx] == tile_ids[left_idx + offset]]
        if not len(left_idx):
            break
        diff_bits = fingerprints[left_idx] ^ fingerprints[left_idx + offset]
        matched_idx = left_idx[
            _find_close_pairs(diff_bits, start_bits[left_idx], max_distance)
        ]
        edges.append(np.stack([ids[matched_idx], ids[matched_idx + offset]]))
        num_pending += len(matched_idx)
        if num_pending > _MAX_PENDING_EDGES:
            edges = [np.stack(find_local_roots(*np.hstack(edges)))]
            num_pending = 0
    return find_local_roots(*np.hstack(edges))


def _find_close_pairs(
    diff_bits: np.ndarray, start_bits: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs that pass the chain filters and the Hamming distance check."""
    rotated = (diff_bits >> start_bits) | (diff_bits << (64 - start_bits) % 64)
    candidates = np.arange(len(diff_bits))
    for length in range(CHECKED_CHAIN_LENGTH, 0, -1):
        chain_bits = rotated[candidates] & np.uint64(2 ** (length * SEGMENT_BITS) - 1)
        candidates = candidates[
            np.bitwise_count(chain_bits) <= max_chain_distance(length, max_distance)
        ]
    return candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
