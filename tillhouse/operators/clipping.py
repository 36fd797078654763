"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.session import checkpoint

# Prevents rounding error from dropping a value that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-9


def sigma_clip(df: DataFrame, key: str, column: str, sigmas: float = 3) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` sample standard deviations from the group mean.

    For each non-null key, returns the ``total`` and ``kept`` row counts, the number of ``passes``
    that removed outliers, and the ``mean``, ``low`` and ``high`` of the retained values. Each pass
    processes the distinct values of unconverged groups, and never collects a group into one task.
    """
    threshold = sigmas * (1 + _ROUNDING_TOLERANCE)
    value = F.col("value")
    frequency = F.col("repeats")

    def is_outlier(column_name: str) -> Column:
        squared_deviation = F.pow(F.col(column_name) - F.col("mean"), 2)
        return squared_deviation * (F.col("kept") - 1) > threshold**2 * F.col("squares")

    value_counts = checkpoint(
        df.groupBy(key, F.col(column).alias("value")).agg(F.count("*").alias("repeats"))
    )
    stats_history = []
    for iteration in itertools.count():
        means = value_counts.groupBy(key).agg(
            F.sum(frequency).alias("kept"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        )
        stats = checkpoint(
            Lookup(means, key)
            .join(value_counts)
            .groupBy(key)
            .agg(
                F.first("kept").alias("kept"),
                F.first("mean").alias("mean"),
                F.sum(F.pow(value - F.col("mean"), 2) * frequency).alias("squares"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        stats_history.append(stats.withColumn("passes", F.lit(iteration)))
        unconverged = Lookup(stats.filter(is_outlier("low") | is_outlier("high")), key)
        if unconverged.is_empty:
            break
        inliers = unconverged.join(value_counts).filter(~is_outlier("value"))
        value_counts = checkpoint(inliers.select(*value_counts.columns))

    output_columns = ("kept", "passes", "mean", "low", "high")
    final_stats = (F.max_by(name, "passes").alias(name) for name in output_columns)
    return (
        reduce(DataFrame.union, stats_history)
        .groupBy(key)
        .agg(F.max("kept").alias("total"), *final_stats)
    )
