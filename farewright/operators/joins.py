"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from farewright.operators.concurrency import get_shuffle_partitions
from farewright.sources.tables import create_small_dataframe

BROADCAST_LIMIT_CONF_KEY = "spark.farewright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Skip measuring a scan whose estimated size exceeds the broadcast limit by this factor.
_OVERSIZE_FACTOR = 100

# Rows sampled per shuffle partition to detect hot keys.
_SAMPLES_PER_TASK = 500

# Use several salts per task, because hash partitioning does not spread salted keys evenly.
_SALTS_PER_TASK = 8

# Hash table overhead per row and per value, excluding the payload.
_ROW_BYTES = 32
_VALUE_BYTES = 8


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    overhead = F.lit(_VALUE_BYTES).cast("long")
    if isinstance(data_type, StringType):
        return overhead + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            overhead,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, overhead)
    if isinstance(data_type, (MapType, StructType)):
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
    return overhead


def _scan_size_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of the columns a simple scan reads; return 0 for other plans."""
    node = plan = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        int(plan.stats().sizeInBytes()) if node.nodeName() == "LogicalRelation" else 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    if _scan_size_bytes(df) > limit * _OVERSIZE_FACTOR:
        return False
    value_sizes = (
        _value_size_bytes(df[field.name], field.dataType) for field in df.schema
    )
    (total_bytes,) = df.agg(F.sum(sum(value_sizes, F.lit(_ROW_BYTES)))).first()
    return (total_bytes or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Join ``fact_df`` (``inner`` or ``left``) to a lookup table with one row per join key.

    The lookup is broadcast if its measured size allows. Otherwise a shuffle join is used, with
    each hot key salted in proportion to its share of the rows. Measuring re-reads the inputs, so
    they should be simple scans or materialized results. Set ``has_copies`` if the lookup may
    contain duplicate rows; it is then deduplicated here, after its size is measured.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is 'inner' or 'left', not {how!r}")
    join_keys = list(on)
    deduped_df = lookup_df.dropDuplicates(join_keys) if has_copies else lookup_df
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(deduped_df), join_keys, how)
    # A stream's keys cannot be counted in advance; the micro-batch size bounds the skew instead.
    hot_keys = [] if fact_df.isStreaming else _find_hot_keys(fact_df, join_keys)
    if not hot_keys:
        return fact_df.join(deduped_df, join_keys, how)

    hot_keys_df = F.broadcast(
        create_small_dataframe(
            fact_df.sparkSession, hot_keys, "_hash bigint, _salts bigint"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            hot_keys_df, F.xxhash64(*join_keys) == F.col("_hash"), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    fact_salt = F.pmod(F.spark_partition_id(), num_salts)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    # Equal keys produce the same hash only if their types match.
    key_casts = {
        key: F.col(key).try_cast(fact_df.schema[key].dataType) for key in join_keys
    }
    replicated_df = with_salt(deduped_df.withColumns(key_casts), lookup_salts)
    return (
        with_salt(fact_df, fact_salt)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(fact_df: DataFrame, join_keys: list[str]) -> list[Row]:
    """Return the hash and salt count of each key that would fill at least half a partition.

    The number of hot keys is at most about twice the number of shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    row_count = max(fact_df.count(), 1)
    sample_size = min(row_count, _SAMPLES_PER_TASK * num_partitions)
    partitions_filled = F.count("*") * num_partitions / sample_size
    return (
        fact_df.sample(sample_size / row_count, seed=0)
        .groupBy(F.xxhash64(*join_keys).alias("hash"))
        .agg(partitions_filled.alias("filled"))
        .filter(F.col("filled") >= 0.5)
        .select("hash", F.ceil(F.col("filled") * _SALTS_PER_TASK))
        .collect()
    )
