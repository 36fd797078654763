"""Entry points that run the sales analyses on a directory of export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import breakdowns, prices, regions, sketches, trends
from tillhouse.plans.silver import read_orders
from tillhouse.session import create_scratch_folder
from tillhouse.sources.exports import read_export


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gold measures by month, region and product, with all subtotals.

    A null dimension marks a subtotal over all its values. Store counts are non-additive, so each
    subtotal has its own exact distinct count.
    """
    return breakdowns.revenue_cube(read_orders(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per region and month, with their previous month's rank.

    The previous rank covers all products, so it shows how far a new top-five product has moved up.
    """
    return breakdowns.rank_top_products(read_orders(spark, data_dir))


def store_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's products as class A, B or C.

    Class A brings the first 80% of the store's revenue, B the next 15% and C the rest, which tells
    what must never run out of stock.
    """
    return breakdowns.assign_abc_classes(read_orders(spark, data_dir))


def store_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across each region's stores.

    Reports the top-store and top-decile shares, and the Herfindahl and Gini indexes.
    """
    return breakdowns.compute_store_concentration(read_orders(spark, data_dir))


def conformed_region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold region KPIs with misspelt and unknown regions mapped to canonical ones.

    No orders are dropped, so totals reconcile with gold. Unresolved regions become ``Unassigned``.
    """
    return regions.conformed_region_kpi(read_orders(spark, data_dir))


def region_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per region.

    Growth is null when the comparison month has no revenue. Also includes year-to-date revenue.
    """
    return trends.compute_region_growth(read_orders(spark, data_dir))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily revenue with trailing 7-day and 28-day metrics.

    Windows span whole weeks of calendar days to smooth out weekly seasonality. Days without sales
    contribute nothing.
    """
    return trends.compute_rolling_revenue(read_orders(spark, data_dir))


def product_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month drift in each store's product mix.

    ``drift`` ranges from 0 (identical order shares) to 1 (no products in common).
    """
    return trends.compute_product_mix_drift(
        read_orders(spark, data_dir, through="product")
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's monthly revenue change into volume, price, new and dropped products.

    The four effects sum to the change and separate volume-driven from price-driven growth.
    """
    return trends.price_volume_bridge(read_orders(spark, data_dir))


def price_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders whose price is an outlier for the product.

    A price over five times above or below the median is most likely a misplaced decimal point.
    """
    return prices.find_outliers(read_orders(spark, data_dir))


def price_limits_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's plausible price range using sigma clipping.

    Outliers are removed iteratively because one extreme value can mask smaller outliers.
    """
    return prices.compute_sigma_clipped_ranges(read_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's quantity per order.

    An ``elasticity`` of -0.5 means a 1% higher price is associated with 0.5% fewer units per order.
    """
    return prices.elasticity(read_orders(spark, data_dir))


def approx_store_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct product count, per month and overall.

    Uses one small sketch per store and month; an exact count would shuffle every product name.
    """
    return sketches.unique_products(read_orders(spark, data_dir, through="product"))


def approx_distinct_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per load date, per month and overall from persisted sketches.

    Comparing the estimate with the exact row count gives the duplicate rate without rescanning
    the feed.
    """
    daily_sketches = sketches.DailyOrderSketches(spark, create_scratch_folder(spark))
    daily_sketches.record(read_export(spark, data_dir, "order_feed"))
    return daily_sketches.rollup()


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per region.

    A few bulk orders skew the mean, so quantiles describe the typical order better.
    """
    return sketches.estimate_order_value_quantiles(read_orders(spark, data_dir))


def approx_frequent_store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent store-product pairs in the raw feed, with estimated counts.

    A sudden spike in one pair may indicate a till sending duplicates.
    """
    return sketches.find_frequent_pairs(read_export(spark, data_dir, "order_feed"))
