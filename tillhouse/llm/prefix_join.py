"""A sort-merge range join that matches keys to their prefixes.

In byte order, the keys that share a prefix form an interval, and any two such intervals are
either nested or disjoint. A sweep over the sorted keys and interval endpoints can therefore track
the open intervals on a stack. The key space is partitioned into ranges of roughly equal row count,
which are swept in parallel. Each interval is replicated to every range it overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

RANGES_PER_PARTITION = 4
# Keys sampled per range to pick boundaries. Boundaries only affect which task processes a key.
SAMPLE_KEYS_PER_RANGE = 20

# Neither byte occurs in valid UTF-8.
_SEPARATOR = b"\xfe"
_MAX_KEY_SENTINEL = b"\xff"


def composite_key(*parts: Column | str) -> Column:
    """Concatenate columns into a binary key, delimited so a prefix can't match across parts."""
    binary_parts = [
        (F.col(part) if isinstance(part, str) else part).cast("binary")
        for part in parts
    ]
    return F.concat(
        binary_parts[0],
        *(F.concat(F.lit(_SEPARATOR), part) for part in binary_parts[1:]),
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to every prefix that its key starts with.

    Both inputs must have a unique ``key`` built with ``composite_key``. The result contains their
    remaining columns, whose names must not collide.
    """
    entries_df = materialize(
        points.select(
            "key", F.struct(*points.drop("key").columns).alias("point")
        ).unionByName(
            prefixes.select(
                "key", F.struct(*prefixes.drop("key").columns).alias("prefix")
            ),
            allowMissingColumns=True,
        )
    )
    events_df = _build_sweep_events(entries_df, _sample_range_boundaries(entries_df))

    def running_window(*partition_cols: str):
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            "key", F.desc("change")
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    with_height_df = events_df.withColumn(
        "height", F.sum("change").over(running_window("range"))
    )
    # An interval start writes the top stack level; a point reads every level.
    levels = F.expr("sequence(IF(change = 1, height, 1), height)")
    return (
        with_height_df.filter("change >= 0 AND height > 0")
        .withColumn("level", F.explode(levels))
        .withColumn(
            "prefix",
            F.last("prefix", ignorenulls=True).over(running_window("range", "level")),
        )
        .filter("change = 0")
        .select("point.*", "prefix.*")
    )


def _build_sweep_events(entries: DataFrame, boundaries: Sequence[bytes]) -> DataFrame:
    """Build an event per point and interval endpoint, with its ``change`` in stack height."""
    key = F.col("key")
    end = F.concat(key, F.lit(_MAX_KEY_SENTINEL))
    point_events_df = entries.filter("point IS NOT NULL").select(
        _range_index(key, boundaries).alias("range"),
        "key",
        F.lit(0).alias("change"),
        "point",
    )
    overlapping_ranges = F.sequence(
        _range_index(key, boundaries), _range_index(end, boundaries)
    )
    endpoints = F.stack(F.lit(2), key, F.lit(1), end, F.lit(-1)).alias("key", "change")
    interval_events_df = (
        entries.filter("prefix IS NOT NULL")
        .withColumn("range", F.explode(overlapping_ranges))
        .select("range", "prefix", endpoints)
    )
    return point_events_df.unionByName(interval_events_df, allowMissingColumns=True)


def _sample_range_boundaries(entries: DataFrame) -> list[bytes]:
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * RANGES_PER_PARTITION * SAMPLE_KEYS_PER_RANGE
    sample_df = entries.select("key").sample(
        min(1.0, sample_size / max(1, entries.count())), seed=0
    )
    return sorted(bytes(row.key) for row in sample_df.collect())[
        ::SAMPLE_KEYS_PER_RANGE
    ][1:]


def _range_index(key: Column, boundaries: Sequence[bytes]) -> Column:
    """Count the boundaries less than or equal to the key, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(
        "array({})".format(", ".join(f"X'{boundary.hex()}'" for boundary in boundaries))
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
