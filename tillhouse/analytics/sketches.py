"""Approximate aggregations using mergeable sketches whose size is bounded for any row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_year_month, month_start, utc_date
from tillhouse.session import checkpoint
from tillhouse.sources.table import Table

ALL = "ALL"
PERCENTILES = (25, 50, 75, 90, 99)

# A HyperLogLog sketch of 2**bits buckets has a standard error of 1.04 / sqrt(2**bits).
_PRODUCT_SKETCH_BITS = 13
_ORDER_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 5000


def unique_products(orders: DataFrame) -> DataFrame:
    """Count each store's orders and distinct products (~1% error), per month and for ``ALL``."""
    # Hash first so that empty product names are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product"), _PRODUCT_SKETCH_BITS)
    monthly_sketches = orders.groupBy(
        "store_id", month_start("order_date").alias("month")
    ).agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    return (
        monthly_sketches.withColumn(
            "order_month", F.explode(F.array(format_year_month("month"), F.lit(ALL)))
        )
        .groupBy("store_id", "order_month")
        .agg(
            F.sum("orders").alias("total_orders"),
            _merged_estimate().alias("unique_products"),
        )
    )


class DailyOrderSketches:
    """Persisted HyperLogLog sketches of order ids per load date, mergeable over any period."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {
            "day": "date",
            "row_count": "bigint",
            "sketch": "binary",
            "month": "string",
        }
        self.table = Table(spark, folder, schema, ["month"])

    def record(self, feed: DataFrame) -> None:
        """Upsert one sketch per load date. ``feed`` must contain all rows for those dates."""
        daily_sketches = (
            feed.filter(F.isnotnull("order_id"))
            .groupBy(utc_date("ingested_at").alias("day"))
            .agg(
                F.count("*").alias("row_count"),
                F.hll_sketch_agg("order_id", _ORDER_SKETCH_BITS).alias("sketch"),
            )
        )
        self.table.upsert(
            checkpoint(daily_sketches.withColumn("month", format_year_month("day"))),
            "day",
        )

    def rollup(self) -> DataFrame:
        """Count rows and distinct orders (~0.4% error) per day, per month and for ``ALL``."""
        periods = F.array(F.col("day").cast("string"), "month", F.lit(ALL))
        return (
            self.table.read()
            .withColumn("period", F.explode(periods))
            .groupBy("period")
            .agg(
                F.sum("row_count").alias("row_count"),
                _merged_estimate().alias("distinct_orders"),
            )
        )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate ``percentiles`` per region as observed order values, within 0.02% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    region_stats = orders.groupBy("region").agg(
        F.count("*").alias("total_orders"),
        F.percentile_approx("revenue", fractions, _QUANTILE_ACCURACY).alias("values"),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    )
    quantiles = region_stats.select(
        "*", exploded_percentiles.alias("percent", "order_value")
    )
    return quantiles.select("region", "percent", "total_orders", "order_value")


def find_frequent_pairs(feed: DataFrame, one_in: int = 5000) -> DataFrame:
    """Find heavy-hitter store-product pairs.

    Returns every pair with a frequency of at least ``1 / one_in``, and none below half of that.

    Each input partition emits only its top ``4 * one_in`` pairs from a sketch, so the shuffle size
    doesn't grow with product name cardinality. A partition's undercount or overcount is at most a
    quarter of the frequency threshold applied to its rows, so the total error is at most a
    quarter of the threshold.
    """
    pairs = feed.select("store_id", "product").dropna()
    total_rows = pairs.count()
    # The sketch's count error is at most 3.5 / capacity of its rows; it omits pairs below twice that.
    top_k = F.lit(4 * one_in)
    capacity = F.lit(28 * one_in)
    partition_top_pairs = (
        pairs.select(
            F.spark_partition_id().alias("partition"),
            F.concat_ws("|", "store_id", "product").alias("pair"),
        )
        .groupBy("partition")
        .agg(
            F.call_function("approx_top_k", F.col("pair"), top_k, capacity).alias(
                "leaders"
            )
        )
        .select(F.inline("leaders"))
    )
    key_parts = F.split("item", r"\|", 2)
    return (
        partition_top_pairs.groupBy(
            key_parts[0].cast("bigint").alias("store_id"), key_parts[1].alias("product")
        )
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
        .filter(F.col("estimated_rows") >= 0.75 * total_rows / one_in)
    )


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
