"""Document sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count; no hash ring or lookup table is needed.
Resharding from n to m shards moves a fraction 1 - n/m of the keys, all into the new shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unpack_row_with_fields
from tillhouse.operators.running import with_running_sums

# Multiplier of the 64-bit linear congruential generator in the published algorithm.
LCG_MULTIPLIER = 2862933555777941757
# A key takes about ln(n) jumps. The probability of exceeding this is below 1e-50 for any int n.
MAX_JUMPS = 128

_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards`` - 1."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive int, not {num_shards}"
        )

    def make_state(shard: Column, target: Column, seed: Column) -> Column:
        return F.struct(
            shard.alias("shard"), target.alias("target"), seed.alias("seed")
        )

    def jump(state: Column, _: Column) -> Column:
        scale = F.lit(float(2**31)) / (F.shiftrightunsigned(state["seed"], 33) + 1)
        target = ((state["target"] + 1) * scale).cast("bigint")
        next_state = make_state(state["target"], target, _next_seed(state["seed"]))
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("bigint")
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    return F.aggregate(jumps, make_state(zero, zero, _next_seed(key)), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is a valid key."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, derived from column ``key``, and its ``slot`` within the shard.

    Slots are contiguous from 0, in a deterministic pseudorandom order of the ids. Rows with the
    same id get adjacent slots. Each shard is split into blocks that are numbered in parallel.
    """
    blocks_per_shard = math.isqrt(docs.count() // num_shards) + 1
    sharded_df = docs.select(
        F.struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), "doc_id").alias("draw"),
    )
    block = F.shiftright("draw", 64 - blocks_per_shard.bit_length())
    numbered_df = with_running_sums(
        sharded_df, ["shard"], ["draw"], {"place": F.lit(1)}, block
    )
    return unpack_row_with_fields(
        numbered_df, shard=F.col("shard"), slot=F.col("place") - 1
    )


def find_resharding_moves(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows moved by resharding, with their old ``shard`` and new ``grown_shard``."""
    assigned_df = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned_df.filter("shard != grown_shard")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous slot range per file."""
    partitioned_df = assign_shards(docs, num_shards, key).repartitionByRange(
        "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * LCG_MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid overflow."""
    factor_high, factor_low = divmod(LCG_MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    high = F.shiftright(seed, 32)
    low = seed.bitwiseAND(_LOW_32_BITS_MASK)
    new_low = low * factor_low + 1
    new_high = high * factor_low + low * factor_high + F.shiftright(new_low, 32)
    return F.shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_32_BITS_MASK))
