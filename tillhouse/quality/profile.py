"""Column profiling for the seven raw order fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import ORDER_FIELDS


def count_nulls(records: DataFrame) -> DataFrame:
    """Return the null count for each field and the total across all fields."""
    counts = records.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in ORDER_FIELDS)
    )
    return (
        counts.withColumn("total_null_cells", sum(map(F.col, ORDER_FIELDS)))
        .unpivot("total_null_cells", list(ORDER_FIELDS), "column_name", "null_count")
        .select("column_name", "null_count", "total_null_cells")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute each field's exact null count, distinct count, min/max length and mode."""
    value, frequency = F.col("value"), F.col("copies")
    value_counts = (
        records.unpivot([], list(ORDER_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    # Add a zero-count null row per field so that all seven appear even when the input is empty.
    zero_counts = records.sparkSession.range(1).select(
        F.explode(F.lit(list(ORDER_FIELDS))), F.lit(None), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
