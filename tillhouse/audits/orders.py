"""Order-level audits across all feed rows, both valid and invalid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import utc_date
from tillhouse.functions.text import is_known_region, normalise_region
from tillhouse.functions.validity import (
    has_usable_price,
    is_valid,
    matching_condition_names,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.selection import min_row_per_key
from tillhouse.quality.rules import MAX_QUANTITY
from tillhouse.schemas import ORDER_FIELDS, VALUE_FIELDS
from tillhouse.session import checkpoint

# Bit shifts that bucket ids into progressively coarser ranges, each with at most 2**23 rows.
_GAP_SEARCH_SHIFTS = (18, 41)


def quarantine_recovery(feed: DataFrame) -> DataFrame:
    """Report whether and when a valid row arrived for each order with a rejected row."""
    ingested_at = F.col("ingested_at")
    rejected_orders = (
        feed.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count_if(~is_valid()).alias("rejected_rows"),
            F.min(F.when(~is_valid(), ingested_at)).alias("first_rejected_at"),
            F.min(F.when(is_valid(), ingested_at)).alias("first_valid_at"),
        )
        .filter(F.col("rejected_rows") > 0)
    )
    is_recovered = F.col("first_valid_at") > F.col("first_rejected_at")
    outcome = (
        F.when(is_recovered, "RECOVERED")
        .when(~is_recovered, "ALREADY_LOADED")
        .otherwise("LOST")
    )
    recovery_days = F.date_diff(
        utc_date("first_valid_at"), utc_date("first_rejected_at")
    )
    return rejected_orders.withColumns(
        {"outcome": outcome, "days_to_recover": F.when(is_recovered, recovery_days)}
    )


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Report the conflicting columns and revenue range for each order with multiple valid rows.

    Duplicates are rare, so they are identified by id before any values are compared.
    """

    def build_conflict_sql(name: str) -> str:
        return f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"

    valid_rows = feed.filter(is_valid())
    duplicate_ids = (
        valid_rows.groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .select("order_id")
    )
    variants = (
        Lookup(checkpoint(duplicate_ids), "order_id")
        .join(valid_rows, "semi")
        .withColumn("region", normalise_region())
        .groupBy(*ORDER_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    return (
        variants.withColumn("revenue", money.revenue())
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            matching_condition_names(
                {name: build_conflict_sql(name) for name in VALUE_FIELDS}
            ).alias("differing_columns"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
    )


def validity_rule_gap(feed: DataFrame) -> DataFrame:
    """Return order ids that pass silver validation but fail the quality rules, or vice versa."""
    earliest_rows = min_row_per_key(
        feed,
        ["order_id"],
        ("ingested_at", *VALUE_FIELDS),
        VALUE_FIELDS,
        in_silver=F.some(is_valid()),
        row_count=F.count("*"),
    )
    passes_quality_rules = (
        F.coalesce(F.col("quantity").between(1, MAX_QUANTITY), F.lit(False))
        & has_usable_price()
        & F.isnotnull("order_date")
        & is_known_region()
    )
    validation_results = earliest_rows.select(
        "order_id",
        "in_silver",
        passes_quality_rules.alias("quality_valid"),
        "row_count",
    )
    return validation_results.filter(F.col("in_silver") != F.col("quality_valid"))


def find_id_gaps(feed: DataFrame) -> DataFrame:
    """Find every range of missing order ids between two received ids.

    Gaps are first found within small id buckets. Each bucket is then reduced to its minimum and
    maximum id for the search within coarser buckets, so no single task sorts all ids.
    """
    ids = feed.select("order_id").dropna().distinct()
    spans = ids.select(F.col("order_id").alias("low"), F.col("order_id").alias("high"))
    bounds_by_level = []
    for shift_bits in _GAP_SEARCH_SHIFTS:
        spans = spans.withColumn("range", F.shiftright("low", shift_bits))
        bounds_by_level.append(
            _adjacent_span_bounds(spans, Window.partitionBy("range"))
        )
        spans = spans.groupBy("range").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    bounds_by_level.append(_adjacent_span_bounds(spans, Window.partitionBy()))

    bounds = reduce(DataFrame.union, bounds_by_level)
    gap_start = F.col("below") + 1
    gap_end = F.try_subtract("above", F.lit(1))
    gap_size = F.try_add(F.try_subtract(gap_end, gap_start), F.lit(1))
    return bounds.filter(gap_start <= gap_end).select(
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        gap_size.alias("missing_count"),
    )


def _adjacent_span_bounds(spans: DataFrame, window: WindowSpec) -> DataFrame:
    previous_high = F.lag("high").over(window.orderBy("low"))
    return spans.select(previous_high.alias("below"), F.col("low").alias("above"))
