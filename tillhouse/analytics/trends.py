"""Revenue and product mix trends over time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import format_year_month, month_start


def aggregate_with_previous_month(
    orders: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate each measure by key and ``month``, with the previous month as ``NAME_before``.

    Either value is null if the key had no orders in that month. Each aggregate is exploded into
    its own month and the next, which takes one pass over the orders and avoids a self-join.
    """
    monthly_totals = orders.groupBy(
        *keys, month_start("order_date").alias("month")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    month_offset = F.col("ahead")
    return (
        monthly_totals.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*keys, F.add_months("month", month_offset).alias("month"))
        .agg(
            *(
                F.max(F.when(month_offset == 0, F.col(name))).alias(name)
                for name in measures
            ),
            *(
                F.max(F.when(month_offset == 1, F.col(name))).alias(f"{name}_before")
                for name in measures
            ),
        )
    )


def compute_region_growth(orders: DataFrame) -> DataFrame:
    """Compute each region's monthly and year-to-date revenue, with MoM and YoY growth."""
    monthly_revenue = orders.groupBy(
        "region", month_start("order_date").alias("month")
    ).agg(money.revenue_cents().alias("cents"))
    month_window = Window.partitionBy("region").orderBy(
        12 * F.year("month") + F.month("month")
    )
    ytd_window = Window.partitionBy("region", F.year("month")).orderBy("month")

    def compute_growth_pct(lag_months: int) -> Column:
        baseline = F.max("cents").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return money.percent(F.col("cents") - baseline, baseline)

    return monthly_revenue.select(
        "region",
        format_year_month("month").alias("order_month"),
        money.from_cents(F.col("cents")).alias("total_revenue"),
        money.from_cents(F.sum("cents").over(ytd_window)).alias("ytd_revenue"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute each store's daily revenue, 7- and 28-day rolling sums and 28-day product count.

    Each sale emits a +1 event, and a -1 event after 28 days or at the product's next sale,
    whichever is earlier. Their running sum is an exact distinct count that avoids exploding each
    row 28 times.
    """
    daily_sales = (
        orders.filter(F.isnotnull("store_id"))
        .groupBy("store_id", "product", F.unix_date("order_date").alias("day"))
        .agg(money.revenue_cents().alias("cents"))
    )
    next_sale_day = F.lead("day").over(
        Window.partitionBy("store_id", "product").orderBy("day")
    )
    sale_event = F.struct("day", F.lit(1).alias("step"), "cents")
    expiry_event = F.struct(
        F.col("expiry").alias("day"),
        F.lit(-1).alias("step"),
        F.lit(None).alias("cents"),
    )
    daily_totals = (
        daily_sales.withColumn("expiry", F.least(F.col("day") + 28, next_sale_day))
        .select("store_id", F.inline(F.array(sale_event, expiry_event)))
        .groupBy("store_id", "day")
        .agg(F.sum("step").alias("step"), F.sum("cents").alias("cents"))
    )
    day_window = Window.partitionBy("store_id").orderBy("day")

    def sum_trailing_revenue(num_days: int) -> Column:
        return money.from_cents(
            F.sum("cents").over(day_window.rangeBetween(1 - num_days, 0))
        )

    return daily_totals.select(
        "store_id",
        F.date_from_unix_date("day").alias("order_date"),
        money.from_cents(F.col("cents")).alias("day_revenue"),
        sum_trailing_revenue(7).alias("revenue_7d"),
        sum_trailing_revenue(28).alias("revenue_28d"),
        F.sum("step").over(day_window).alias("products_28d"),
    ).filter(F.isnotnull("day_revenue"))


def compute_product_mix_drift(orders: DataFrame) -> DataFrame:
    """Compute the total variation distance between a store's product shares in consecutive months.

    Products with the same pair of order counts contribute equally and are pre-aggregated, so each
    store-month window partition stays small even when product names have high cardinality.
    """
    store_orders = orders.filter(F.isnotnull("store_id"))
    count_histogram = (
        aggregate_with_previous_month(
            store_orders, ["store_id", "product"], sold=F.count("*")
        )
        .fillna(0, ["sold", "sold_before"])
        .groupBy("store_id", "month", "sold", "sold_before")
        .agg(F.count("*").alias("products"))
    )
    curr_orders = F.col("sold")
    prev_orders = F.col("sold_before")
    product_count = F.col("products")
    store_month_window = Window.partitionBy("store_id", "month")
    totals = {
        "total_orders": F.sum(curr_orders * product_count).over(store_month_window),
        "previous_orders": F.sum(prev_orders * product_count).over(store_month_window),
    }
    share_diff = F.abs(
        curr_orders / F.col("total_orders") - prev_orders / F.col("previous_orders")
    )
    return (
        count_histogram.withColumns(totals)
        .filter(F.least(*totals) > 0)
        .groupBy("store_id", "month", *totals)
        .agg(F.least(F.sum(product_count * share_diff) / 2, F.lit(1.0)).alias("drift"))
        .select(
            "store_id",
            format_year_month("month").alias("order_month"),
            *totals,
            "drift",
        )
    )


def price_volume_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each region's monthly revenue change into volume, price, new and dropped products."""
    product_totals = aggregate_with_previous_month(
        orders,
        ["region", "product"],
        cents=money.revenue_cents(),
        units=F.sum("quantity"),
    )
    curr_cents = F.col("cents")
    prev_cents = F.col("cents_before")
    curr_units = F.col("units")
    prev_units = F.col("units_before")

    def sum_revenue(cents: Column) -> Column:
        return money.from_cents(F.zeroifnull(F.sum(cents)))

    def compute_effect(numerator_fn: Callable[[Column, Column], Column]) -> Column:
        """Sum ``numerator_fn(curr_cents, prev_cents) / prev_units`` as revenue, to six decimals."""
        is_exact = F.greatest(curr_cents, prev_cents) < money.EXACT_AMOUNT_LIMIT
        numerator = numerator_fn(
            *(
                F.when(is_exact, col).cast("decimal(15,0)")
                for col in (curr_cents, prev_cents)
            )
        )
        # A lower-precision numerator lets Spark keep a larger scale in the decimal quotient.
        exact_cents = F.zeroifnull(F.sum(numerator.cast("decimal(28,0)") / prev_units))
        approx_cents = F.when(
            ~is_exact, numerator_fn(curr_cents, prev_cents) / prev_units
        )
        return (F.round(exact_cents, 4) / 100).cast("double") + sum_revenue(
            approx_cents
        )

    return (
        product_totals.groupBy(
            "region", format_year_month("month").alias("order_month")
        )
        .agg(
            sum_revenue(F.zeroifnull(curr_cents) - F.zeroifnull(prev_cents)).alias(
                "revenue_change"
            ),
            compute_effect(lambda _, prev: (curr_units - prev_units) * prev).alias(
                "volume_effect"
            ),
            compute_effect(
                lambda curr, prev: curr * prev_units - prev * curr_units
            ).alias("price_effect"),
            sum_revenue(F.when(prev_cents.isNull(), curr_cents)).alias(
                "new_product_effect"
            ),
            sum_revenue(F.when(curr_cents.isNull(), -prev_cents)).alias(
                "dropped_product_effect"
            ),
            (F.least(F.count(curr_cents), F.count(prev_cents)) > 0).alias(
                "in_both_months"
            ),
        )
        .filter("in_both_months")
        .drop("in_both_months")
    )
