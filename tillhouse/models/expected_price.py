"""Expected order prices, for imputing missing prices and flagging suspicious ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import compute_exact_medians
from tillhouse.sources.table import Table

RECENT_DAYS = 45
MIN_RECENT_ORDERS = 5


class PriceModel:
    """Predicts prices from persisted medians, using the most specific level available.

    The fallback order is the product's recent median, its all-time median, the median of products
    with the same first word, and the global median. Medians are robust to outliers such as prices
    that are off by a factor of 100, and the recent median tracks list price drift.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {"basis": "string", "name": "string", "median": "double"}
        self.medians = Table(spark, f"{folder}/median_prices", schema)

    def fit(self, orders: DataFrame, before: date) -> None:
        """Compute and persist median prices from orders dated earlier than ``before``."""
        is_recent = F.col("order_date") >= before - timedelta(RECENT_DAYS)
        price_counts = (
            orders.filter(F.col("order_date") < before)
            .groupBy("product", is_recent.alias("is_recent"), "unit_price")
            .agg(F.count("*").alias("orders"))
        )
        level_keys = {**_price_level_keys(), "all": F.lit("")}
        key_map = F.map_from_arrays(
            F.lit(list(level_keys)), F.array(*level_keys.values())
        )
        is_all_time = F.col("basis") != "recent"
        exploded = price_counts.select("*", F.explode(key_map).alias("basis", "name"))
        eligible = exploded.filter(is_all_time | F.col("is_recent"))
        medians = compute_exact_medians(
            eligible, ["basis", "name"], "unit_price", F.col("orders")
        )
        has_enough_orders = is_all_time | (F.col("row_count") >= MIN_RECENT_ORDERS)
        self.medians.overwrite(medians.filter(has_enough_orders))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``expected_price``, which is null only if the training set was empty."""
        medians, joined = self.medians.read(), orders
        for basis, join_key in _price_level_keys().items():
            level_medians = medians.filter(F.col("basis") == basis)
            lookup = Lookup(
                level_medians.select("name", F.col("median").alias(f"by_{basis}")),
                "name",
            )
            joined = lookup.join(joined.withColumn("name", join_key), "left")
        global_median = (
            medians.filter(F.col("basis") == "all").agg(F.max("median")).scalar()
        )
        expected = F.coalesce(
            *(f"by_{basis}" for basis in _price_level_keys()), global_median
        )
        return joined.select(*orders.columns, expected.alias("expected_price"))


def _price_level_keys() -> dict[str, Column]:
    product = normalise_name("product")
    return {
        "recent": product,
        "product": product,
        "first_word": F.substring_index(product, " ", 1),
    }
