"""Gold layer: region, product and store metrics for reports and dashboards."""

from __future__ import annotations

from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.plans.silver import Silver, product_summary
from tillhouse.plans.totals import (
    PRODUCT_GRAIN,
    STORE_GRAIN,
    Rollups,
    sort_by_revenue,
    merge_totals,
    build_rollups,
    sales_metrics,
)
from tillhouse.session import checkpoint, small_splits, run_concurrently
from tillhouse.sources.table import Table

TOP_PRODUCT_COUNT = 5

_SALES_METRICS_SCHEMA = {
    "total_revenue": "double",
    "total_orders": "bigint",
    "total_units_sold": "bigint",
    "avg_order_value": "double",
}
REGION_KPI_SCHEMA = {
    "region": "string",
    **_SALES_METRICS_SCHEMA,
    "max_order_value": "double",
    "min_order_value": "double",
}
TOP_PRODUCTS_SCHEMA = {
    "product": "string",
    "total_revenue": "double",
    "total_units_sold": "bigint",
    "total_orders": "bigint",
    "avg_unit_price": "double",
    "rank": "bigint",
}
STORE_PERFORMANCE_SCHEMA = {
    "store_id": "bigint",
    "region": "string",
    **_SALES_METRICS_SCHEMA,
    "unique_products": "bigint",
}

_MAX_FOLDER_PREFIX_LENGTH = 40
# Store ids that differ only in these low-order bits share a block of at most 4,096 ids.
_STORE_BLOCK_BITS = 12


def region_kpi(totals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute revenue, orders, units sold and average, max and min order value per region."""
    return merge_totals(totals, "region", **extra_aggs).select(
        "region", *sales_metrics(), "max_order_value", "min_order_value", *extra_aggs
    )


def top_products(totals: DataFrame, limit: int = TOP_PRODUCT_COUNT) -> DataFrame:
    """Return the top products ranked by revenue, breaking ties by name."""
    products = product_summary(totals).withColumnRenamed(
        "total_quantity", "total_units_sold"
    )
    top_n = sort_by_revenue(products, "product").limit(limit)
    sorted_products = F.sort_array(
        F.collect_list(F.struct(-F.col("total_revenue"), *products.columns))
    )
    ranked_products = top_n.agg(sorted_products.alias("leaders")).select(
        F.posexplode("leaders")
    )
    return ranked_products.selectExpr("col.*", "bigint(pos + 1) AS rank")


def store_performance(
    totals: DataFrame, assortment: DataFrame | None = None
) -> DataFrame:
    """Compute sales metrics and the distinct product count per store and region.

    Given the ``assortment`` of :class:`Rollups`, totals by store and region are enough. Otherwise
    ``totals`` must have one row per store, region and product, which needs a much larger shuffle.
    """
    if assortment is None:
        return _compute_store_metrics(totals, F.count("*"))
    with_product_counts = totals.unionByName(
        _count_distinct_products(assortment), allowMissingColumns=True
    )
    return _compute_store_metrics(with_product_counts, F.sum("count"))


def _count_distinct_products(assortment: DataFrame) -> DataFrame:
    """Return the exact ``count`` of distinct products per store and region.

    Partial aggregation by store and product gets less effective as the number of stores grows, so
    each task shuffles a product name once per block of stores, with their ids, not once per store.
    """
    block = F.shiftright("store_id", _STORE_BLOCK_BITS)
    stores_by_product = assortment.groupBy("product", "region", block).agg(
        F.collect_set("store_id").alias("stores")
    )
    # Null store ids form their own block with an empty set, which explode_outer preserves.
    store_products = stores_by_product.select(
        F.explode_outer("stores").alias("store_id"), "region"
    )
    return store_products.groupBy(*STORE_GRAIN).count()


def _compute_store_metrics(totals: DataFrame, unique_products: Column) -> DataFrame:
    stores = merge_totals(totals, *STORE_GRAIN, unique_products=unique_products)
    return stores.select(*STORE_GRAIN, *sales_metrics(), "unique_products")


class StoreTable:
    """The store performance table, partitioned by ``region``.

    Not every string is a valid folder name, so the partition value is the region's path-safe
    prefix, plus a hash if that isn't the full name. The original is stored as ``region_name``.
    """

    # Select expressions that map the stored columns to the table's logical schema.
    COLUMNS = tuple(
        "region_name AS region" if name == "region" else name
        for name in STORE_PERFORMANCE_SCHEMA
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = Table(
            spark,
            path,
            {**STORE_PERFORMANCE_SCHEMA, "region_name": "string"},
            ["region"],
        )

    def overwrite(self, rows: DataFrame) -> Self:
        region = F.col("region")
        safe_prefix = F.regexp_extract(
            region, rf"\A[A-Za-z0-9 -]{{1,{_MAX_FOLDER_PREFIX_LENGTH}}}", 0
        )
        digest = F.when((safe_prefix != region) | (region == ""), F.sha2(region, 224))
        partition_value = F.concat_ws("~", safe_prefix, digest)
        self.files.overwrite(
            rows.withColumns({"region_name": region, "region": partition_value})
        )
        return self

    def read(self) -> DataFrame:
        return self.files.read().selectExpr(*self.COLUMNS)


class Gold:
    """The gold layer and its three tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.region_kpi = Table(spark, f"{folder}/region_kpi", REGION_KPI_SCHEMA)
        self.top_products = Table(spark, f"{folder}/top5_products", TOP_PRODUCTS_SCHEMA)
        self.store_performance = StoreTable(spark, f"{folder}/store_performance")

    def publish(self, orders: DataFrame) -> None:
        """Overwrite all tables. Each rollup reads ``orders``, so materialize it if expensive."""
        self.publish_totals(build_rollups(orders))

    def publish_totals(self, totals: Rollups) -> None:
        """Overwrite all three tables from the rollups of all orders."""
        stores = store_performance(totals.by_store, totals.assortment)
        with small_splits(self.spark):
            products = checkpoint(merge_totals(totals.by_product, *PRODUCT_GRAIN))
            run_concurrently(
                self.spark,
                lambda: self.region_kpi.overwrite(region_kpi(products)),
                lambda: self.top_products.overwrite(top_products(products)),
                lambda: self.store_performance.overwrite(stores),
            )

    def control_totals(self) -> DataFrame:
        """Read each table back and return its row count, total revenue and total orders."""
        tables = {
            "region_kpi": self.region_kpi,
            "top5_products": self.top_products,
            "store_performance": self.store_performance,
        }
        totals = (
            table.read().agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                money.total_revenue(amount="total_revenue").alias("total_revenue"),
                F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
            )
            for name, table in tables.items()
        )
        return reduce(DataFrame.union, totals)


def publish_gold(
    spark: SparkSession, silver_folder: str, gold_folder: str
) -> DataFrame:
    """Publish gold from the silver sales table and return the output's control totals."""
    gold = Gold(spark, gold_folder)
    gold.publish(Silver(spark, silver_folder).sales.read())
    return gold.control_totals()
