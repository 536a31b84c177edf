"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory containing ``shards`` and a Parquet ``index``. A shard is a sequence of
records, each followed by a sync marker that makes the shard splittable across tasks. All numbers
are little-endian:

    record   uint64 size | uint32 size checksum | payload | uint32 payload checksum
    payload  uint64 record offset | int64 doc_id | bool doc_id is not null |
             uint8 bytes per token id | token ids

Checksums are CRC-32 values, masked so they remain reliable for data with embedded checksums.
Shards are written with Spark's own writer and commit protocol, so any file system Spark supports
works, and failed or re-executed tasks leave no partial or duplicate shards.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farewright.llm.common.columns import sanitize_text
from farewright.llm.common.tasks import split_batches, ship_package
from farewright.llm.common.token_ids import TokenEncoder
from farewright.operators.ordering import with_running_totals
from farewright.sources.files import join_path
from farewright.sources.workspace import ScratchSpace

# 16 bytes. If a record ever contains this marker, indexing sees it truncated and the write fails.
SYNC_MARKER = "\U0010fffd\uf8ffrecord\ue000"

_CRC_MASK_DELTA = 0xA282EAD8
_SIZE_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_STRUCT = struct.Struct("<Qq?B")

_INT_COLUMNS = ("size", "offset", "doc_id", "n_tokens")
_STORED_RECORD_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        *((name, pa.int64()) for name in _INT_COLUMNS),
        ("token_ids", pa.binary()),
    ]
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


class Record(NamedTuple):
    """A tokenized document. Decode ids with :func:`~farewright.llm.common.token_ids.unpack_ids`."""

    offset: int
    doc_id: int | None
    n_tokens: int
    token_ids: bytes


def write_records(docs: DataFrame, folder: str, encoder: TokenEncoder) -> None:
    """Write one record per row to a new directory, in ascending order of ``doc_id``.

    Each shuffle partition becomes a shard. A null or empty text produces a record containing only
    the EOS token. Duplicate rows are all written, and null ids sort last. The index is written
    last, so a directory without one is incomplete.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches):
        return _encode_frames(batches, broadcast_encoder.value)

    # Break ties on the input partition id so even exact duplicates spread across range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "task"]
    frames = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns({"digest": F.xxhash64("text"), "task": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, "frame binary")
    )
    # The text writer emits each value's bytes unchanged, followed by the line separator.
    writer = frames.select(F.col("frame").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(join_path(folder, "shards"), compression="none", lineSep=SYNC_MARKER)
    _write_index(spark, folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify all records, returning ``shard``, ``size`` and the :class:`Record` fields."""
    ship_package(spark)
    raw_records = spark.read.text(join_path(folder, "shards"), lineSep=SYNC_MARKER)
    frames = raw_records.select(
        raw_records.metadataColumn("_metadata")["file_name"].alias("shard"),
        F.col("value").cast("binary").alias("frame"),
    )
    return frames.mapInArrow(_parse_frames, from_arrow_schema(_STORED_RECORD_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``shard``, ``offset``, ``size``, ``n_tokens`` and ``start``.

    ``offset`` and ``size`` are in bytes within the shard. ``start`` is the total token count of all
    preceding records.
    """
    return spark.read.parquet(join_path(folder, "index"))


def read_shuffled_index(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the index in a seeded random order, for one epoch of :func:`read_record` calls."""
    return read_index(spark, folder).orderBy(F.xxhash64(F.lit(seed), "start"), "start")


def read_record(shard: BinaryIO, offset: int) -> Record:
    """Read and verify the record at ``offset``, leaving the stream positioned just after it."""
    shard.seek(offset)
    (size,) = _SIZE_STRUCT.unpack(_read_and_verify(shard, _SIZE_STRUCT.size))
    payload = _read_and_verify(shard, size)
    stored_offset, doc_id, has_id, bytes_per_id = _HEADER_STRUCT.unpack_from(payload)
    token_ids = payload[_HEADER_STRUCT.size :]
    return Record(
        stored_offset,
        doc_id if has_id else None,
        len(token_ids) // bytes_per_id,
        token_ids,
    )


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) % 2**32)


def _read_and_verify(shard: BinaryIO, size: int) -> bytes:
    position, data = shard.tell(), shard.read(size)
    if len(data) < size or shard.read(_CHECKSUM_STRUCT.size) != _checksum(data):
        raise CorruptRecordError(
            f"the {size} bytes at offset {position} are damaged or missing"
        )
    return data


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[pa.RecordBatch]:
    """Tokenize one shard's documents and serialize them as framed records."""
    offset, bytes_per_id = 0, encoder.id_type.itemsize
    for batch in split_batches(batches):
        frames = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            payload = (
                _HEADER_STRUCT.pack(
                    offset, doc_id or 0, doc_id is not None, bytes_per_id
                )
                + token_ids
            )
            size_prefix = _SIZE_STRUCT.pack(len(payload))
            frames.append(
                b"".join(
                    [size_prefix, _checksum(size_prefix), payload, _checksum(payload)]
                )
            )
            offset += len(frames[-1]) + len(SYNC_MARKER.encode())
        yield pa.record_batch({"frame": frames})


def _parse_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "frame"):
        rows = []
        for shard, frame in zip(*(column.to_pylist() for column in batch.columns)):
            try:
                record = read_record(stream := io.BytesIO(frame), 0)
            except CorruptRecordError as error:
                raise CorruptRecordError(f"a record of {shard} is damaged") from error
            if stream.tell() < len(frame):
                raise CorruptRecordError(f"a sync marker of {shard} is damaged")
            rows.append((shard, len(frame), *record))
        yield pa.record_batch(list(zip(*rows)), schema=_STORED_RECORD_SCHEMA)


def _write_index(spark: SparkSession, folder: str) -> None:
    """Build the index by reading back the committed shards, which also verifies every record."""
    with ScratchSpace(spark) as scratch:
        entries = scratch.store(
            read_records(spark, folder).drop("token_ids"), "record-offsets"
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "shard", "offset"]
        start = (F.col("running_n_tokens") - F.col("n_tokens")).alias("start")
        index = with_running_totals(entries, [], sort_keys, ["n_tokens"]).select(
            "doc_id", "shard", "offset", "size", "n_tokens", start
        )
        index.write.parquet(join_path(folder, "index"))
