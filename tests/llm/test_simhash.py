import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farewright.llm import simhash
from farewright.llm.queries import simhash_near_duplicates
from farewright.sources.tables import create_small_dataframe
from tests.compare import rows_of


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_chain_keys_find_all_pairs_within_hamming_distance_three():
    bit_flips = (
        bits for distance in range(4) for bits in combinations(range(64), distance)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    is_detected = np.zeros(len(differences), bool)
    for first_segment, mask in simhash.chain_keys(3):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        first_bit = np.full(
            len(candidates), first_segment * simhash.SEGMENT_BITS, np.uint64
        )
        is_detected[
            candidates[simhash._find_close_pairs(differences[candidates], first_bit, 3)]
        ] = True
    assert (
        is_detected.all()
        and [mask.bit_count() for _, mask in simhash.chain_keys(3)] == [32] * 24
    )


def test_only_skewed_buckets_are_split_into_blocks_near_target_size(spark):
    row_id = F.col("id")
    hot_key_rows = 100 * simhash.BLOCK_ROWS
    key = F.when(row_id < hot_key_rows, -1).otherwise(row_id % 1000)
    keyed_df = spark.range(3 * hot_key_rows).withColumns(
        {"chain": F.lit(0), "key": key, "fingerprint": row_id}
    )
    (bucket,) = simhash._find_skewed_buckets(keyed_df).collect()
    assert bucket.key == -1 and bucket.blocks == pytest.approx(100, rel=0.1)


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_texts_do_not_skew_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    fingerprint = F.when(F.col("id") % 2 == 1, 7).otherwise(F.xxhash64("id"))
    fingerprints_df = spark.range(0, 4000, 1, 32).select(
        F.col("id").alias("doc_id"), fingerprint.alias("fingerprint")
    )
    result_pdf = (
        simhash.cluster_fingerprints(fingerprints_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    duplicates_pdf = result_pdf[result_pdf.component_id == 1]
    assert (
        len(duplicates_pdf) == 2000 and duplicates_pdf.task.value_counts().max() < 800
    )


def test_shared_doc_id_merges_components(spark):
    rows = [(1, 0), (2, -1), (3, 0), (3, -1), (4, 0xFFFF), (None, 0xFFFF)]
    result_df = simhash.cluster_fingerprints(
        create_small_dataframe(spark, rows, "doc_id long, fingerprint long")
    )
    assert set(rows_of(result_df.drop("fingerprint"))) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (None, None),
    }
