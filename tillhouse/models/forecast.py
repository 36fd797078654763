"""Daily order forecasts per store, modelled as its recent level times its weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint

HALF_LIFE_DAYS = 14
# Pseudocount added to every weekday to keep seasonality nearly flat for low-volume stores.
PRIOR_ORDERS = 10

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per store and ``day``. Days without orders are omitted."""
    store_orders = orders.filter(F.isnotnull("store_id"))
    by_day = store_orders.groupBy("store_id", F.col("order_date").alias("day"))
    return by_day.agg(F.count("*").alias("orders"))


def fit(daily_orders: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate each store's orders after ``end`` as a Monday-to-Sunday array, ``by_weekday``.

    The level is an exponentially weighted mean over all days since the store's first order,
    including zero-order days, so it tracks growth and decays after the store closes.
    """
    age = F.date_diff(F.lit(end), "day")
    orders = F.col("orders")
    weekday_totals = (
        F.sum(F.when(F.weekday("day") == day, orders).otherwise(0)) for day in range(7)
    )
    store_stats = (
        daily_orders.filter(F.col("day").between(start, end))
        .groupBy("store_id")
        .agg(
            F.array(*(count + PRIOR_ORDERS for count in weekday_totals)).alias(
                "rhythm"
            ),
            F.sum(orders * F.pow(F.lit(_DAILY_DECAY), age)).alias("recent_orders"),
            F.max(age).alias("oldest_age"),
            (F.sum(orders) / ((end - start).days + 1)).alias("baseline_orders"),
        )
    )

    def sum_decay_weights(weekday: int) -> Column:
        """Sum this weekday's decay weights since the store's first order, as a geometric series."""
        min_age = (end.weekday() - weekday) % 7
        weeks = F.floor((F.col("oldest_age") - min_age) / 7) + 1
        weekly_decay = _DAILY_DECAY**7
        return (
            _DAILY_DECAY**min_age
            * (1 - F.pow(F.lit(weekly_decay), weeks))
            / (1 - weekly_decay)
        )

    exposure = sum(F.col("rhythm")[day] * sum_decay_weights(day) for day in range(7))
    with_level = store_stats.withColumn("level", F.col("recent_orders") / exposure)
    by_weekday = F.transform("rhythm", lambda factor: factor * F.col("level"))
    return with_level.select(
        "store_id", "baseline_orders", by_weekday.alias("by_weekday")
    )


def backtest(orders: DataFrame, start: date, end: date, horizon_days: int) -> DataFrame:
    """Fit on ``start`` to ``end`` and return predicted and actual orders over the horizon.

    ``baseline_orders`` is the unweighted daily mean, included as a naive baseline.
    """
    daily_orders = checkpoint(count_daily_orders(orders))
    horizon = F.sequence(
        F.lit(end + timedelta(1)), F.lit(end + timedelta(horizon_days))
    )
    forecasts = fit(daily_orders, start, end).withColumn("day", F.explode(horizon))
    return forecasts.join(
        daily_orders.filter(F.col("day") > end), ["store_id", "day"], "left"
    ).select(
        "store_id",
        F.col("day").alias("forecast_date"),
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        "baseline_orders",
        F.col("by_weekday")[F.weekday("day")].alias("predicted_orders"),
    )
