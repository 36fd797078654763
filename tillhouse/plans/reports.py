"""The six SQL reports on the gold layer, and the external tables that expose it to SQL users.

Ratios are truncated to three decimal places with ``div`` and then rounded, which is exact. They
fall back to floating-point division only when revenue is too large for cent precision in a double.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.running import ranked
from tillhouse.plans.gold import Gold, StoreTable
from tillhouse.schemas import to_ddl
from tillhouse.sources.table import Table

_REGION_SHARE_SQL = """
WITH exact AS (SELECT *, try_cast(total_revenue AS DECIMAL(17, 2)) AS revenue FROM {gold})
SELECT region, total_revenue, total_orders, total_units_sold,
       round(coalesce(
           (revenue * 100000 div (SELECT nullif(sum(revenue), 0) FROM exact
                                  HAVING count(revenue) = count(*))) / 1000,
           100 * try_divide(total_revenue, (SELECT sum(total_revenue) FROM exact))), 2)
           AS revenue_share_pct
FROM exact
ORDER BY total_revenue DESC, region
"""

_TOP_PRODUCTS_SQL = """
SELECT rank, product, total_revenue, total_units_sold, avg_unit_price FROM {gold} ORDER BY rank
"""

_TOP_STORES_SQL = """
SELECT store_id, region, total_revenue, total_orders, avg_order_value
FROM {gold}
ORDER BY total_revenue DESC, store_id NULLS LAST, region
LIMIT 10
"""

_GRAND_TOTAL_SQL = """
WITH exact AS (SELECT *, try_cast(total_revenue AS DECIMAL(17, 2)) AS revenue FROM {gold}),
sums AS (
    SELECT count(*) AS regions, count(revenue) = count(*) AS has_cents,
           sum(total_orders) AS orders, sum(total_units_sold) AS units,
           sum(revenue) AS revenue, sum(total_revenue) AS rough_revenue,
           sum(try_cast(avg_order_value AS DECIMAL(17, 2))) AS means,
           sum(avg_order_value) AS rough_means
    FROM exact)
SELECT if(has_cents, double(revenue), rough_revenue) AS grand_total_revenue,
       orders AS grand_total_orders,
       units AS grand_total_units,
       if(has_cents, double(means), rough_means) / nullif(regions, 0) AS overall_avg_order_value,
       round(if(has_cents, (revenue * 1000 div orders) / 1000, rough_revenue / orders), 2)
           AS weighted_avg_order_value
FROM sums
"""

_TOP_STORE_PER_REGION_SQL = """
SELECT region, store_id AS top_store_id, total_revenue AS top_store_revenue,
       total_orders AS top_store_orders
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region ORDER BY total_revenue DESC, store_id NULLS LAST) AS place
    FROM {gold})
WHERE place = 1
ORDER BY top_store_revenue DESC, region
"""

_TOP_REGIONS_SQL = (
    "SELECT * FROM parquet.`{folder}` ORDER BY total_revenue DESC, region LIMIT 5"
)


def region_share(regions: DataFrame) -> DataFrame:
    """Return each region's percentage of total revenue, highest first."""
    return regions.sparkSession.sql(_REGION_SHARE_SQL, gold=regions)


def top_products(products: DataFrame) -> DataFrame:
    """Return the published product ranking."""
    return products.sparkSession.sql(_TOP_PRODUCTS_SQL, gold=products)


def top_stores(stores: DataFrame) -> DataFrame:
    """Return the top ten store-region pairs by revenue."""
    return stores.sparkSession.sql(_TOP_STORES_SQL, gold=stores)


def grand_total(regions: DataFrame) -> DataFrame:
    """Return totals across all regions, for reconciliation against silver.

    ``overall_avg_order_value`` weights every region equally, regardless of its order count;
    ``weighted_avg_order_value`` is the mean over orders.
    """
    return regions.sparkSession.sql(_GRAND_TOTAL_SQL, gold=regions)


def top_store_per_region(stores: DataFrame) -> DataFrame:
    """Return the store with the highest revenue in each region."""
    return stores.sparkSession.sql(_TOP_STORE_PER_REGION_SQL, gold=stores)


def query_top_regions(spark: SparkSession, region_folder: str) -> DataFrame:
    """Query the top five regions by revenue directly from Parquet, without a catalog table."""
    return spark.sql(_TOP_REGIONS_SQL.format(folder=region_folder.replace("`", "``")))


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(table: Table, name: str) -> DataFrame:
    """Drop and recreate the external table ``name`` without modifying its data files.

    Raises ``ValueError`` if ``name`` is a managed table, since dropping it would delete its data.
    """
    spark = table.spark
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} already exists and is not an external table")
    location = quote_sql_literal(table.folder.qualified)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE EXTERNAL TABLE {name} ({to_ddl(table.schema)}) "
        f"USING parquet {partition_clause} LOCATION {location}"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_store_table(store_table: StoreTable, name: str) -> DataFrame:
    """Register the files as ``NAME_files``, and ``name`` as a view with the original regions."""
    spark = store_table.files.spark
    register_external_table(store_table.files, f"{name}_files")
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(store_table.COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {name}_files")
    return spark.table(name)


def run_reports(gold: Gold, database: str) -> dict[str, DataFrame]:
    """Register the gold tables in an existing ``database`` and return all six reports by name."""
    regions = register_external_table(gold.region_kpi, f"{database}.region_kpi")
    products = register_external_table(gold.top_products, f"{database}.top5_products")
    stores = register_store_table(
        gold.store_performance, f"{database}.store_performance"
    )
    return {
        "region_share": region_share(regions),
        "top_products": top_products(products),
        "top_stores": top_stores(stores),
        "grand_total": grand_total(regions),
        "top_store_per_region": top_store_per_region(stores),
        "direct_file_regions": query_top_regions(gold.spark, gold.region_kpi.path),
    }


def digest(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame, ranking rows by revenue within each report."""
    column_mapping = {
        "total_revenue": "revenue",
        "grand_total_revenue": "revenue",
        "top_store_revenue": "revenue",
        "top_store_id": "store_id",
    }
    columns = ["region", "store_id", "product", "revenue"]
    labelled_dfs = (
        df.withColumnsRenamed(column_mapping).withColumn("report", F.lit(name))
        for name, df in reports.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    order_by = [
        F.desc("revenue"),
        *map(F.asc_nulls_last, ("store_id", "region", "product")),
    ]
    ranked_df = ranked(combined_df.select("report", *columns), ["report"], order_by)
    return ranked_df.select(
        "report", F.col("rank").cast("int").alias("position"), *columns
    )
