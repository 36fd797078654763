"""Audits of the completeness and timeliness of each store's order data.

Window functions run over daily counts, so partition size is bounded by the number of days rather
than by a store's order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import (
    format_year_month,
    month_start,
    utc_date,
    utc_midnight,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.selection import top_n_per_key
from tillhouse.operators.weekly import with_weekday_median
from tillhouse.session import checkpoint

EXPECTED_LAG_DAYS = 1


def compute_arrival_lag(orders: DataFrame) -> DataFrame:
    """Compute each store's ingestion lag in days: exact median, 95th percentile and maximum."""
    lag, frequency = F.col("lag"), F.col("copies")
    histogram = orders.groupBy(
        "store_id", F.date_diff(utc_date("ingested_at"), "order_date").alias("lag")
    ).agg(F.count("*").alias("copies"))
    window = Window.partitionBy("store_id")
    valid_count = F.when(lag >= 0, frequency)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(valid_count).over(window.orderBy("lag")),
            "all": F.sum(valid_count).over(window),
        }
    )

    def count_orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("all"), lag))

    return cumulative.groupBy("store_id").agg(
        F.sum(frequency).alias("total_orders"),
        count_orders_where(lag < 0).alias("future_orders"),
        count_orders_where(lag > EXPECTED_LAG_DAYS).alias("late_orders"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        percentile(100).alias("max_lag"),
    )


def month_close_restatement(orders: DataFrame) -> DataFrame:
    """Compare regional totals at month close (the 2nd of the next month) with current totals."""
    closes_at = utc_midnight(F.date_add(F.last_day("order_date"), 2))
    is_on_time = F.col("ingested_at") < closes_at
    closing_cents = money.revenue_cents(is_on_time)
    current_cents = money.revenue_cents()
    return (
        orders.groupBy(month_start("order_date").alias("order_month"), "region")
        .agg(
            F.count_if(is_on_time).alias("orders_at_close"),
            money.from_cents(closing_cents).alias("revenue_at_close"),
            F.count("*").alias("orders_now"),
            money.from_cents(current_cents).alias("revenue_now"),
            money.percent(current_cents - closing_cents, closing_cents).alias(
                "restated_pct"
            ),
            F.max("ingested_at").alias("last_change_at"),
        )
        .withColumn("order_month", format_year_month("order_month"))
    )


def find_region_mismatches(orders: DataFrame) -> DataFrame:
    """Summarise each store's sales outside its home region, the one with most of its orders."""
    region_totals = checkpoint(
        orders.filter(F.isnotnull("store_id"))
        .groupBy("store_id", "region")
        .agg(
            F.count("*").alias("total_orders"),
            money.total_revenue().alias("total_revenue"),
        )
    )
    home_regions = region_totals.groupBy("store_id").agg(
        F.min(F.struct(-F.col("total_orders"), "region"))["region"].alias(
            "home_region"
        ),
        F.sum("total_orders").alias("store_orders"),
    )
    mismatches = (
        Lookup(home_regions, "store_id")
        .join(region_totals)
        .filter(F.col("region") != F.col("home_region"))
    )
    share = (F.col("total_orders") / F.col("store_orders")).alias("order_share")
    return mismatches.select(
        "store_id", "region", "home_region", "total_orders", "total_revenue", share
    )


def reconcile_store_list(orders: DataFrame, store_list: DataFrame) -> DataFrame:
    """Return the ``status`` and doubtful revenue of every store in the list or in the orders.

    All revenue is doubtful if the store id is null or unlisted. Otherwise, only revenue from
    orders before the opening date or after the closing date is. A null date is unbounded.
    """
    stores = store_list.select(
        "store_id", "opened_on", "closed_on", F.lit(True).alias("listed")
    )
    joined = Lookup(stores, "store_id").join(
        orders.withColumn("sold", F.lit(True)), "left"
    )
    before_opening = F.expr("order_date < opened_on")
    after_closing = F.expr("order_date > closed_on")
    status = (
        F.when(F.isnull("store_id"), "NO_STORE_ID")
        .when(F.count("listed") == 0, "UNLISTED")
        .when(F.count("sold") == 0, "NO_ORDERS")
        .when(F.some(before_opening | after_closing), "OUTSIDE_DATES")
        .otherwise("OK")
    )
    return (
        joined.unionByName(stores, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(
            status.alias("status"),
            F.count("sold").alias("total_orders"),
            F.count_if(before_opening).alias("orders_before_opening"),
            F.count_if(after_closing).alias("orders_after_closing"),
            money.total_revenue(
                F.isnull("listed") | before_opening | after_closing
            ).alias("doubtful_revenue"),
        )
    )


def find_inactive_periods(
    orders: DataFrame, start: date, end: date, min_days: int = 7
) -> DataFrame:
    """Find gaps of ``min_days`` or more between a store's first order in the period and ``end``."""
    in_period = F.col("order_date").between(start, end) & F.isnotnull("store_id")
    active_days = orders.filter(in_period).select("store_id", "order_date").distinct()
    next_date = F.lead("order_date").over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    return (
        active_days.select(
            "store_id",
            F.date_add("order_date", 1).alias("first_day"),
            F.coalesce(F.date_sub(next_date, 1), F.lit(end)).alias("last_day"),
        )
        .withColumn("silent_days", F.date_diff("last_day", "first_day") + 1)
        .withColumn("ongoing", F.col("last_day") == F.lit(end))
        .filter(F.col("silent_days") >= min_days)
    )


def find_order_spikes(
    orders: DataFrame, weeks: int = 8, factor: int = 4, margin: int = 4
) -> DataFrame:
    """Find days when a store's orders reach ``factor`` times its baseline and ``margin`` above it.

    The baseline is the median for the same weekday over the preceding ``weeks``, including days
    with no orders.
    """
    daily_counts = (
        orders.filter(F.isnotnull("store_id"))
        .groupBy("store_id", "order_date")
        .agg(F.count("*").alias("total_orders"))
    )
    total = F.col("total_orders")
    baseline = F.col("usual_orders")
    return (
        with_weekday_median(
            daily_counts, ["store_id"], "order_date", "total_orders", weeks
        )
        .withColumnRenamed("usual", "usual_orders")
        .filter(
            (baseline > 0) & (total >= factor * baseline) & (total >= baseline + margin)
        )
    )


def audit_sample(orders: DataFrame, size: int = 25, seed: int = 42) -> DataFrame:
    """Return a uniform sample of each store's orders, with sampling weights.

    Orders are ranked by a hash of their id, so a seed gives the same sample on any cluster.
    """
    store_key = F.struct("store_id").alias("store")
    population = orders.select(
        store_key, "order_id", "store_id", "order_date", "product", "revenue"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "order_id"), "order_id"]
    sample = top_n_per_key(population, ["store"], sort_keys, size)
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = population.groupBy("store").agg(weight.alias("weight"))
    return sample.join(weights, "store").drop("store", "position")
