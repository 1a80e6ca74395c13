"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.llm.frames import row_hash, unique_column_name
from signalwatch.runtime import broadcast_if_small

# The multiplier of the algorithm's linear congruential generator, and its two halves. The low half
# is treated as signed so that no partial product overflows a long.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER + (1 << 31)) >> 32
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_MASK = (1 << 32) - 1
# A key takes about ln(n_shards) jumps. With 2^31 shards, fewer than 1 in 10^50 reach this limit.
_MAX_JUMPS = 128
_LANE_BITS = 17


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, exactly matching the published algorithm."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive int")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "ahead": next_shard}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        low = state.low * _MULTIPLIER_LOW + 1
        cross_terms = (state.low * _MULTIPLIER_HIGH).bitwiseAND(_LOW_32_MASK) + (
            state.high * _MULTIPLIER_LOW
        ).bitwiseAND(_LOW_32_MASK)
        high = (F.shiftright(low, 32) + cross_terms).bitwiseAND(_LOW_32_MASK)
        next_shard = (state.ahead + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        next_state = make_state(
            high, low.bitwiseAND(_LOW_32_MASK), state.ahead, next_shard
        )
        return F.when(state.ahead < n_shards, next_state).otherwise(state)

    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    iterations = F.array_repeat(F.lit(0), min(n_shards, _MAX_JUMPS))
    return F.aggregate(
        iterations, initial_state, jump, lambda state: state.shard.cast("int")
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys hash as strings, so 7 and ``"7"`` co-locate."""
    key = F.col(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of ``id_cols``, giving a deterministic pseudorandom order. All rows
    are kept. Equal keys share a shard, as do null keys; duplicate rows get adjacent slots. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input gives empty output.

    To avoid skew from hot keys, rows are numbered per hash-range bucket rather than per shard.
    Each bucket's starting offset comes from counts that read only the key and id columns.
    """
    order_col, bucket_col, offset_col = (
        unique_column_name(df, name) for name in ("order", "lane", "first_slot")
    )
    bucket_bits = max(_LANE_BITS - n_shards.bit_length(), 1)
    sharded_df = df.withColumns(
        {order_col: F.xxhash64(*id_cols), "shard": shard_for_key(key, n_shards)}
    )
    sharded_df = sharded_df.withColumn(
        bucket_col, F.shiftright(order_col, 64 - bucket_bits)
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    buckets = sharded_df.groupBy("shard", bucket_col).count()
    buckets = buckets.select(
        "shard", bucket_col, (running_count - F.col("count")).alias(offset_col)
    )
    bucket_window = Window.partitionBy("shard", bucket_col).orderBy(
        order_col, row_hash(df)
    )
    numbered_df = sharded_df.join(
        broadcast_if_small(buckets), ["shard", bucket_col], "left"
    ).withColumn("slot", F.col(offset_col) + F.row_number().over(bucket_window) - 1)
    return numbered_df.drop(order_col, bucket_col, offset_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key, n_shards),
        "new_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")
