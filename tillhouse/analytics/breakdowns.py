"""Revenue breakdowns by month, region, store and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import format_year_month, month_start
from tillhouse.operators.running import ranked, with_running_sums
from tillhouse.plans.totals import aggregate_totals

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, units and stores by month, region and product, with all subtotals.

    Orders are pre-aggregated per store, so the cube expands only the aggregated rows.
    """
    dimensions = ("order_month", "region", "product")
    orders_with_month = orders.withColumn("order_month", month_start("order_date"))
    return (
        aggregate_totals(orders_with_month, *dimensions, "store_id")
        .cube(*dimensions)
        .agg(
            (money.from_cents(F.sum("cents")) + F.sum("excess")).alias("total_revenue"),
            F.sum("orders").alias("total_orders"),
            F.sum("units").alias("total_units_sold"),
            F.count_distinct("store_id").alias("store_count"),
        )
        .withColumn("order_month", format_year_month("order_month"))
    )


def rank_top_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue per region and month, with their previous month's rank."""
    monthly_revenue = orders.groupBy(
        "region", month_start("order_date").alias("month"), "product"
    ).agg(money.total_revenue().alias("total_revenue"))
    ranks = ranked(
        monthly_revenue, ["region", "month"], [F.desc("total_revenue"), "product"]
    )
    previous_ranks = ranks.select(
        "region",
        F.add_months("month", 1).alias("month"),
        "product",
        F.col("rank").alias("previous_rank"),
    )
    return (
        ranks.filter(F.col("rank") <= top_n)
        .join(previous_ranks, ["region", "month", "product"], "left")
        .withColumn("order_month", format_year_month("month"))
        .select(
            "region", "order_month", "rank", "product", "total_revenue", "previous_rank"
        )
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Assign each store's products an ABC class based on cumulative revenue share."""
    product_revenue = _store_revenue(orders, "product")
    cents = F.col("cents")
    cumulative_cents = F.col("reached")
    running_totals = with_running_sums(
        product_revenue, ["store_id"], [cents.desc(), "product"], {"reached": cents}
    )
    class_exprs = (
        F.when(
            100 * (cumulative_cents - cents) < threshold * F.col("reached_total"),
            abc_class,
        )
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return running_totals.select(
        "store_id",
        "product",
        money.from_cents(cents).alias("total_revenue"),
        money.from_cents(cumulative_cents).alias("cumulative_revenue"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def compute_store_concentration(orders: DataFrame) -> DataFrame:
    """Compute top-store and top-decile revenue shares and Herfindahl and Gini indexes per region.

    Gini is derived from ranks to avoid pairwise comparisons: the store at rank r of n is the
    larger in n - r pairs and the smaller in r - 1.
    """
    ranked_stores = ranked(
        _store_revenue(orders, "region"), ["region"], [F.desc("cents"), "store_id"]
    )
    cents = F.col("cents")
    rank = F.col("rank")
    store_count = F.col("rank_total")

    def divide_by_total(numerator: Column) -> Column:
        return F.try_divide(numerator.cast("double"), F.sum(cents).cast("double"))

    return ranked_stores.groupBy("region").agg(
        F.count("*").alias("store_count"),
        divide_by_total(F.max(cents)).alias("top_store_share"),
        divide_by_total(F.sum(F.when(rank <= F.ceil(store_count / 10), cents))).alias(
            "top_decile_share"
        ),
        divide_by_total(divide_by_total(F.sum(F.pow(cents, 2)))).alias("hhi"),
        (
            divide_by_total(F.sum((store_count + 1 - 2 * rank) * cents)) / F.count("*")
        ).alias("gini"),
    )


def _store_revenue(orders: DataFrame, group_col: str) -> DataFrame:
    store_orders = orders.filter(F.isnotnull("store_id"))
    return store_orders.groupBy("store_id", group_col).agg(
        money.revenue_cents().alias("cents")
    )
