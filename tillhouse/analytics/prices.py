"""Per-product price analysis: outliers, plausible ranges and price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import compute_exact_medians
from tillhouse.session import checkpoint

# Prices are stored as doubles, so floating-point error can push a boundary value past a threshold.
_ROUNDING_TOLERANCE = 1e-13


def find_outliers(
    orders: DataFrame, factor: float = 5, min_orders: int = 5
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below the product's median."""
    order_prices = checkpoint(
        orders.select("order_id", "product", "unit_price", "revenue")
    )
    medians = compute_exact_medians(order_prices, ["product"], "unit_price")
    eligible_medians = checkpoint(
        medians.filter(F.col("row_count") >= min_orders).drop("row_count")
    )
    price = F.col("unit_price")
    median = F.col("median")
    max_ratio = factor * (1 + _ROUNDING_TOLERANCE)
    direction = F.when(price > max_ratio * median, "HIGH").when(
        median > max_ratio * price, "LOW"
    )
    return (
        Lookup(eligible_medians, "product")
        .join(order_prices)
        .withColumns({"median_price": median, "direction": direction})
        .filter(F.isnotnull("direction"))
        .select(
            "order_id", "product", "unit_price", "median_price", "revenue", "direction"
        )
    )


def compute_sigma_clipped_ranges(orders: DataFrame) -> DataFrame:
    """Compute each product's price range using iterative three-sigma clipping."""
    column_mapping = {
        "total": "total_orders",
        "kept": "kept_orders",
        "passes": "rounds",
        "mean": "mean_price",
        "low": "low_limit",
        "high": "high_limit",
    }
    return sigma_clip(orders, "product", "unit_price").withColumnsRenamed(
        column_mapping
    )


def elasticity(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product, with R-squared."""
    log_quantity = F.ln("quantity")
    log_price = F.ln("unit_price")
    regression_stats = orders.groupBy("product").agg(
        F.count("*").alias("total_orders"),
        (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        (F.min("quantity") < F.max("quantity")).alias("demand_varies"),
        F.regr_slope(log_quantity, log_price).alias("slope"),
        F.regr_intercept(log_quantity, log_price).alias("intercept"),
        F.try_divide(F.var_pop(log_price), F.var_pop(log_quantity)).alias(
            "variance_ratio"
        ),
    )
    slope = F.when(F.col("demand_varies"), F.col("slope"))
    return regression_stats.filter(
        (F.col("total_orders") >= min_orders) & F.col("price_varies")
    ).select(
        "product",
        "total_orders",
        F.round(F.coalesce(slope, F.lit(0.0)), 6).alias("elasticity"),
        F.round("intercept", 6).alias("intercept"),
        F.round(slope * slope * F.col("variance_ratio"), 6).alias("r_squared"),
    )
