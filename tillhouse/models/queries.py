"""Queries that fit and evaluate the models on a directory of export tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import forecast, like_for_like, segments
from tillhouse.models.expected_price import PriceModel
from tillhouse.plans.silver import read_orders
from tillhouse.session import checkpoint, create_scratch_folder
from tillhouse.sources.exports import read_export

TRAINING_START = date(2024, 1, 1)
HOLDOUT_START = date(2025, 4, 1)
FORECAST_DAYS = 30


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly revenue index adjusted for store openings and closures.

    Each store is compared only with itself, so the index reflects same-store sales growth.
    """
    return like_for_like.revenue_index(read_orders(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by product family mix.

    Stores in a segment can share a product range and be compared fairly. Segment ids are unordered.
    """
    orders = read_orders(spark, data_dir, through="product")
    return segments.cluster_stores(orders, read_export(spark, data_dir, "product_list"))


def store_order_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual daily orders per store for a holdout month.

    Each store's unweighted daily mean is included as a baseline for evaluating the forecast.
    """
    orders = read_orders(spark, data_dir, through="store_id")
    return forecast.backtest(
        orders, TRAINING_START, holdout_start - timedelta(1), FORECAST_DAYS
    )


def expected_price_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the expected and actual price of each order in the holdout set.

    Useful for imputing missing prices or flagging suspicious ones. Unseen products get a price too.
    """
    orders = checkpoint(read_orders(spark, data_dir).drop("ingested_at", "revenue"))
    model = PriceModel(spark, create_scratch_folder(spark))
    model.fit(orders, before=holdout_start)
    predictions = model.predict(orders.filter(F.col("order_date") >= holdout_start))
    return predictions.select("order_id", "unit_price", "expected_price")
