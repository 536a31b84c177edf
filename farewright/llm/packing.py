"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks of the maximum length, and the remainder is split by its binary
representation: 2,061 tokens become 2,048 + 8 + 4 + 1. Each chunk is a separate sequence, and
sequences of equal length form a bucket from which batches are sampled. No padding is needed, and
no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farewright.llm.common.columns import sanitize_text
from farewright.llm.common.tasks import split_batches, ship_package
from farewright.llm.common.token_ids import TokenEncoder
from farewright.operators.joins import lookup_join
from farewright.operators.ordering import with_running_totals
from farewright.sources.workspace import materialize

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "task", "place")
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("token_ids", pa.binary())]
)


def chunk_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return the power-of-two chunk lengths for a document of ``num_tokens``, longest first."""
    num_full_chunks, remainder = divmod(num_tokens, max_length)
    powers_of_two = (
        1 << exponent for exponent in reversed(range(remainder.bit_length()))
    )
    return [max_length] * num_full_chunks + [
        length for length in powers_of_two if remainder & length
    ]


def pack_documents(
    docs: DataFrame, encoder: TokenEncoder, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into sequences whose lengths are powers of two.

    Returns one row per sequence with ``doc_id``, ``start`` (token offset in the document),
    ``length`` (its bucket), ``token_ids`` (see :func:`~farewright.llm.common.token_ids.unpack_ids`),
    ``doc_tokens``, ``sequence_id`` and ``bucket_position``. Sequence ids start at 0 and are
    consecutive across buckets, longest first, so any range of positions in a bucket is a batch of
    equal-length sequences.

    A null or empty text produces one sequence containing only the EOS token. All rows are packed,
    including duplicates and rows with a null id. Token ids are materialized once and never sorted,
    so the order within a bucket is the order in which the tasks read the documents.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def chunk_partition(batches):
        return _split_into_chunks(
            batches,
            broadcast_encoder.value,
            max_length,
            TaskContext.get().partitionId(),
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    chunks = materialize(
        texts.mapInArrow(chunk_partition, from_arrow_schema(_CHUNK_SCHEMA)), "sequences"
    )
    return lookup_join(
        chunks, _compute_sequence_offsets(chunks), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "token_ids",
        "doc_tokens",
        (F.col("first_id") + F.col("place")).alias("sequence_id"),
        (F.col("first_id") + F.col("place") - F.col("bucket_start")).alias(
            "bucket_position"
        ),
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    max_length: int,
    partition_id: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's chunks, with ``place`` numbering the chunks of each length from 0."""
    counts_by_length: Counter[int] = Counter()
    for batch in split_batches(batches):
        rows, bytes_per_id = [], encoder.id_type.itemsize
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            start = 0
            num_tokens = len(token_ids) // bytes_per_id
            for length in chunk_lengths(num_tokens, max_length):
                chunk = token_ids[
                    start * bytes_per_id : (start + length) * bytes_per_id
                ]
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        partition_id,
                        counts_by_length[length],
                        chunk,
                    )
                )
                counts_by_length[length] += 1
                start += length
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the first sequence id of each (bucket, partition) pair and of each bucket."""
    chunk_counts = chunks.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    offsets = with_running_totals(
        chunk_counts, [], [F.desc("length"), "task"], ["pieces"]
    ).select(
        "length", "task", (F.col("running_pieces") - F.col("pieces")).alias("first_id")
    )
    bucket_starts = offsets.groupBy("length").agg(
        F.min("first_id").alias("bucket_start")
    )
    # Safe to broadcast: there is only one bucket per power of two.
    return materialize(
        offsets.join(F.broadcast(bucket_starts), "length"), "sequence-numbers"
    )
