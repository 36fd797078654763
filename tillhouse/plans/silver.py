"""Silver layer: deduplicated orders with normalised region and revenue, plus two summary tables.

Deduplication keeps the earliest valid row per order. Ties on ingestion time are broken by column
values in schema order, so the result is independent of input ordering and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.text import normalise_region
from tillhouse.functions.validity import is_valid
from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.operators.lookup import KeySet
from tillhouse.operators.selection import min_row_per_key
from tillhouse.plans.bronze import Bronze, with_status_and_partitions
from tillhouse.plans.totals import (
    MonthlyTotals,
    Rollups,
    mean_unit_price,
    merge_totals,
    sales_metrics,
)
from tillhouse.schemas import MONTH_PARTITIONS, SILVER_SCHEMA, VALUE_FIELDS
from tillhouse.session import checkpoint, small_splits, materialize, run_concurrently
from tillhouse.sources.exports import read_export
from tillhouse.sources.landing import Landing, Scope
from tillhouse.sources.table import Table

DEDUP_ORDER = ("ingestion_timestamp", *VALUE_FIELDS, "ingestion_source")
# The only field that can be null in a valid row.
NULLABLE_FIELDS = ("store_id",)

_TOTALS_SCHEMA = {
    "total_revenue": "double",
    "total_quantity": "bigint",
    "total_orders": "bigint",
}
PRODUCT_SUMMARY_SCHEMA = {
    "product": "string",
    **_TOTALS_SCHEMA,
    "avg_unit_price": "double",
}
REGION_SUMMARY_SCHEMA = {
    "region": "string",
    **_TOTALS_SCHEMA,
    "avg_order_value": "double",
}


def deduplicate_orders(bronze_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the earliest bronze row per order, with optional aggregates over all its rows."""
    return with_status_and_partitions(
        min_row_per_key(
            bronze_df, ["order_id"], DEDUP_ORDER, NULLABLE_FIELDS, **extra_aggs
        )
    )


def enrich_orders(df: DataFrame) -> DataFrame:
    """Normalise the region of valid rows and add a revenue column."""
    return df.withColumns({"region": normalise_region(), "revenue": money.revenue()})


def from_bronze(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate and enrich bronze rows to produce silver rows.

    Only potential duplicates are shuffled; all other rows stay in their input partition.
    ``bronze_df`` is scanned three times, with one scan reading only the order ids.
    """
    duplicate_filter = KeyBloomFilter.of_repeats("order_id", bronze_df)
    with small_splits(bronze_df.sparkSession):
        deduplicated = from_bronze_full_shuffle(duplicate_filter.candidates(bronze_df))
        by_month = materialize(deduplicated.hint("rebalance", *MONTH_PARTITIONS))
    return (
        enrich_orders(with_status_and_partitions(duplicate_filter.others(bronze_df)))
        .selectExpr(*SILVER_SCHEMA)
        .union(by_month)
    )


def from_bronze_full_shuffle(bronze_df: DataFrame) -> DataFrame:
    """Build silver rows in one pass with a full shuffle, which suits a join on ``order_id``."""
    return enrich_orders(deduplicate_orders(bronze_df)).selectExpr(*SILVER_SCHEMA)


def orders(feed: DataFrame, through: str = "unit_price") -> DataFrame:
    """Return a feed's orders for analysis: silver values and ``ingested_at``, no audit columns.

    Each field only breaks ties left by earlier fields, so fields after ``through`` can be pruned
    before the shuffle without changing the remaining values.
    """
    fields = VALUE_FIELDS[: VALUE_FIELDS.index(through) + 1]
    valid_rows = feed.filter(is_valid())
    deduplicated = min_row_per_key(
        valid_rows, ["order_id"], ("ingested_at", *fields), NULLABLE_FIELDS
    )
    if "unit_price" in fields:
        return enrich_orders(deduplicated)
    return (
        deduplicated.withColumn("region", normalise_region())
        if "region" in fields
        else deduplicated
    )


def read_orders(
    spark: SparkSession, data_dir: str, through: str = "unit_price"
) -> DataFrame:
    """Read the typed feed in ``data_dir`` and return its valid, deduplicated orders."""
    return orders(read_export(spark, data_dir, "order_feed"), through)


def product_summary(totals: DataFrame) -> DataFrame:
    """Aggregate revenue, units, orders and unweighted mean unit price by raw product name."""
    metrics = merge_totals(totals, "product").select(
        "product", *sales_metrics("total_quantity"), mean_unit_price()
    )
    return metrics.select(*PRODUCT_SUMMARY_SCHEMA)


def region_summary(totals: DataFrame) -> DataFrame:
    """Aggregate revenue, units, orders and mean order value by region."""
    metrics = merge_totals(totals, "region").select(
        "region", *sales_metrics("total_quantity")
    )
    return metrics.select(*REGION_SUMMARY_SCHEMA)


class Silver:
    """Silver tables: ``sales`` partitioned by order month, monthly ``totals`` and two summaries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.sales = Table(spark, f"{folder}/sales", SILVER_SCHEMA, MONTH_PARTITIONS)
        self.totals = MonthlyTotals(self.sales, f"{folder}/monthly_totals")
        self.product_summary = Table(
            spark, f"{folder}/summaries/product", PRODUCT_SUMMARY_SCHEMA
        )
        self.region_summary = Table(
            spark, f"{folder}/summaries/region", REGION_SUMMARY_SCHEMA
        )

    def rebuild(self, bronze: Bronze) -> Rollups:
        """Rebuild the sales table and summaries from stored bronze data and return the rollups."""
        self.sales.overwrite(from_bronze(bronze.sales.read()), rebalance=False)
        return self.summarise()

    def refresh(self, bronze: Bronze, scope: Scope) -> None:
        """Incrementally update silver after the bronze rows in ``scope`` are loaded or replaced.

        Only changed orders are written. The update depends only on stored rows, so it is safe to
        rerun after an interruption.
        """
        if not self.sales.partition_values():
            self.rebuild(bronze)
            return
        apply_changes(
            self.sales, _compute_changes(bronze.sales.read(), self.sales.read(), scope)
        )
        self.summarise()

    def summarise(self) -> Rollups:
        """Overwrite both summaries from the monthly totals, rescanning only changed months.

        Returns the rollups of all orders so that the gold layer can reuse them.
        """
        rollups = self.totals.current()
        totals = checkpoint(merge_totals(rollups.by_product, "region", "product"))
        run_concurrently(
            self.spark,
            lambda: self.product_summary.overwrite(product_summary(totals)),
            lambda: self.region_summary.overwrite(region_summary(totals)),
        )
        return rollups._replace(by_product=totals)


def _compute_changes(
    bronze_df: DataFrame, silver_df: DataFrame, scope: Scope
) -> DataFrame:
    """Return the old/new row pairs needed to sync ``silver_df`` with the bronze rows in ``scope``.

    Silver stores the earliest row per order, so ingestion timestamps almost always determine
    whether an incoming row replaces it. An order is only recomputed from all its rows on a tie or
    when its stored row was removed from bronze, since a placeholder id can have very many rows.
    """
    in_scope = scope.covers("ingestion_source")
    incoming_rows = bronze_df.filter(in_scope)
    existing_matches = KeySet(incoming_rows, "order_id").pick(
        silver_df.filter(~in_scope)
    )
    pairs = join_versions(
        from_bronze_full_shuffle(incoming_rows),
        existing_matches.unionByName(silver_df.filter(in_scope)),
        "full",
    )

    new_ts = F.col("new.ingestion_timestamp")
    old_ts = F.col("old.ingestion_timestamp")
    outcome = (
        F.when(F.equal_null("new", "old"), "stands")
        .when((old_ts < new_ts) & ~scope.covers("old.ingestion_source"), "stands")
        .when((new_ts < old_ts) | F.isnull("old"), "displaced")
        .otherwise("open")
    )
    candidate_changes = checkpoint(
        pairs.withColumn("outcome", outcome).filter("outcome != 'stands'")
    )
    changes = candidate_changes.filter("outcome = 'displaced'").drop("outcome")

    unresolved_orders = select_side(candidate_changes.filter("outcome = 'open'"), "old")
    unresolved_ids = KeySet(unresolved_orders, "order_id")
    if unresolved_ids.is_empty:
        return changes
    resolved_pairs = join_versions(
        from_bronze_full_shuffle(unresolved_ids.pick(bronze_df)),
        unresolved_orders,
        "right",
    )
    return changes.union(checkpoint(resolved_pairs.filter(~F.equal_null("new", "old"))))


def join_versions(new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
    """Join two versions of a table on ``order_id`` into ``new`` and ``old`` struct columns."""
    left = new_df.select("order_id", F.struct(*old_df.columns).alias("new"))
    return left.join(
        old_df.select("order_id", F.struct("*").alias("old")), "order_id", how
    )


def select_side(changes: DataFrame, side: str) -> DataFrame:
    """Flatten the ``new`` or ``old`` struct of a change set, skipping rows where it is null."""
    return changes.filter(F.col(side).isNotNull()).select(f"{side}.*")


def apply_changes(table: Table, changes: DataFrame) -> None:
    """Delete a change set's ``old`` rows from ``table`` and insert its ``new`` rows."""
    table.replace_rows(
        select_side(changes, "old"), select_side(changes, "new"), "order_id"
    )


def rebuild_from_raw(
    spark: SparkSession,
    raw_folder: str,
    bronze_folder: str,
    silver_folder: str,
    listing: DataFrame | None = None,
) -> Silver:
    """Rebuild bronze, quarantine, silver and its summaries from all raw CSV files."""
    bronze = Bronze(spark, bronze_folder)
    silver = Silver(spark, silver_folder)
    bronze.ingest(Landing(spark, raw_folder, listing))
    silver.rebuild(bronze)
    return silver
