"""Reconciliation of row counts and revenue across all layers, from the feed to gold."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.plans.daily_load import Lakehouse
from tillhouse.plans.silver import enrich_orders, deduplicate_orders
from tillhouse.session import checkpoint, small_splits

_ROLLUPS = ("product_summary", "region_summary", "region_kpi", "store_performance")
# The rollup tables store doubles, which lose cent precision for very large totals.
_DOUBLE_PRECISION = 2**-50


class ReconciliationError(RuntimeError):
    """Raised when row counts or revenue do not reconcile between two layers."""


def reconcile(feed_df: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Return row count and revenue per layer. Raises :class:`ReconciliationError` on a mismatch."""
    with small_splits(feed_df.sparkSession):
        totals_df = checkpoint(_compute_layer_totals(feed_df, lakehouse))
    layer_totals = totals_df.collect()
    row_counts = {row.layer: row.row_count for row in layer_totals}
    cents = {row.layer: row.cents for row in layer_totals}
    revenue = {row.layer: row.total_revenue for row in layer_totals}
    checks = {
        "raw rows": (row_counts["raw"], row_counts["rejected"] + row_counts["bronze"]),
        "bronze rows": (
            row_counts["bronze"],
            row_counts["duplicates"] + row_counts["silver"],
        ),
        "bronze cents": (
            cents["bronze"],
            int(cents["duplicates"]) + int(cents["silver"]),
        ),
        **{
            f"{name} cents": (cents[name], cents["silver"])
            for name in _ROLLUPS
            if not math.isclose(
                revenue[name], revenue["silver"], rel_tol=_DOUBLE_PRECISION
            )
        },
    }
    mismatches = [
        f"{check}: {a} against {b}" for check, (a, b) in checks.items() if a != b
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
    return totals_df.select("layer", "row_count", "total_revenue")


def _compute_layer_totals(feed_df: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    bronze_df = lakehouse.bronze.sales.read().withColumn("revenue", money.revenue())
    rollup_tables = (
        lakehouse.silver.product_summary,
        lakehouse.silver.region_summary,
        lakehouse.gold.region_kpi,
        lakehouse.gold.store_performance,
    )
    rollup_dfs = [
        table.read().withColumnRenamed("total_revenue", "revenue")
        for table in rollup_tables
    ]
    null_amounts = F.lit(None), F.lit(None)
    totals_dfs = [
        _totals("raw", feed_df, F.count("*"), *null_amounts),
        _totals(
            "rejected", lakehouse.bronze.quarantine.read(), F.count("*"), *null_amounts
        ),
        _compute_totals_with_revenue("bronze", bronze_df),
        _compute_duplicate_totals(bronze_df),
        _compute_totals_with_revenue("silver", lakehouse.silver.sales.read()),
        *map(_compute_totals_with_revenue, _ROLLUPS, rollup_dfs),
    ]
    return reduce(DataFrame.union, totals_dfs)


def _compute_duplicate_totals(bronze_df: DataFrame) -> DataFrame:
    """Total the duplicates silver should drop, using only bronze so the check is independent."""
    cents = money.to_exact_cents("revenue")
    excess = money.excess("revenue")
    candidates_df = KeyBloomFilter.of_repeats("order_id", bronze_df).candidates(
        bronze_df
    )
    orders_df = enrich_orders(
        deduplicate_orders(
            candidates_df,
            copies=F.count("*"),
            all_cents=F.sum(cents),
            all_excess=F.sum(excess),
        )
    )
    duplicate_metrics = (
        F.col("copies") - 1,
        F.col("all_cents") - cents,
        F.col("all_excess") - excess,
    )
    return _totals(
        "duplicates",
        orders_df,
        *(F.zeroifnull(F.sum(metric)) for metric in duplicate_metrics),
    )


def _compute_totals_with_revenue(layer: str, rows: DataFrame) -> DataFrame:
    amounts = money.to_exact_cents("revenue"), money.excess("revenue")
    return _totals(
        layer, rows, F.count("*"), *(F.zeroifnull(F.sum(amount)) for amount in amounts)
    )


def _totals(
    layer: str, rows: DataFrame, row_count: Column, cents: Column, excess: Column
) -> DataFrame:
    return rows.agg(
        F.lit(layer).alias("layer"),
        row_count.alias("row_count"),
        cents.alias("cents"),
        (money.from_cents(cents) + excess).alias("total_revenue"),
    )
