"""First-row and top-N selection per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(columns: Sequence[str], nullable: Collection[str] = ()) -> Column:
    """Build a struct that sorts by ``columns``, with nulls last for those in ``nullable``."""
    fields = (
        f"{name} IS NULL AS {name}_is_null, {name}" if name in nullable else name
        for name in columns
    )
    return F.expr(f"struct({', '.join(fields)})")


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nullable: Collection[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts first per key, plus ``extra_aggs``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    min_row = F.min(sort_key(order_by, nullable)).alias("least")
    grouped = rows.groupBy(*keys).agg(
        min_row, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return grouped.selectExpr(
        *keys, *(f"least.{name}" for name in order_by), *extra_aggs
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position``.

    For limits up to 1000, Spark applies the limit in every task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)
