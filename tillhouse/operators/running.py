"""Running sums, ranks and medians over groups too large for one task.

A window function sorts each whole group in a single task. Here a group is split into consecutive
blocks, the window runs within each block, and the totals of preceding blocks are added as offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint

_BLOCK = "_block"


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """For each of ``sums``, add its running sum as ``name`` and its group total as ``name_total``.

    Keys and summands must not be null. ``block`` must be non-decreasing along ``order_by`` and
    have a bounded number of rows per value. If it is omitted, blocks come from range
    partitioning, which adapts to any distribution at the cost of a shuffle and a checkpoint.
    """
    if block is None:
        partitioned = rows.repartitionByRange(*keys, *order_by)
        blocks = checkpoint(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    else:
        blocks = rows.withColumn(_BLOCK, block)

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(*(F.sum(summand).alias(name) for name, summand in sums.items()))
        .select(
            *keys,
            _BLOCK,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_carried")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(summand).over(running_window)
        + F.coalesce(f"{name}_carried", F.lit(0))
        for name, summand in sums.items()
    }
    joined = blocks.join(block_offsets, [*keys, _BLOCK]).withColumns(running_sums)
    return joined.drop(_BLOCK, *(f"{name}_carried" for name in sums))


def ranked(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``, and the group size as ``rank_total``."""
    return with_running_sums(rows, keys, order_by, {"rank": F.lit(1)})


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency: Column | None = None,
) -> DataFrame:
    """Return the exact ``median`` of a non-null column and the ``row_count`` for each key.

    For pre-aggregated input, ``frequency`` is the number of original rows each row represents.
    """
    weight = F.count("*") if frequency is None else F.sum(frequency)
    histogram = rows.groupBy(*keys, value_col).agg(weight.alias("repeats"))
    cumulative = with_running_sums(
        histogram, keys, [value_col], {"reached": F.col("repeats")}
    )
    running_count = F.col("reached")
    total = F.col("reached_total")
    median_rows = cumulative.filter(
        (2 * running_count >= total) & (2 * (running_count - F.col("repeats")) <= total)
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max(total).alias("row_count")
    )
