"""End-to-end batch jobs that run on a folder of export tables.

Each function writes to its own scratch folder and returns the job's stored output.
"""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import order_month_partitions
from tillhouse.functions.validity import is_valid
from tillhouse.plans import (
    bronze,
    compaction,
    gold,
    load_requests,
    merges,
    reports,
    silver,
)
from tillhouse.plans.bronze import Bronze
from tillhouse.plans.daily_load import Lakehouse
from tillhouse.plans.gold import Gold
from tillhouse.plans.mart import SalesMart
from tillhouse.plans.raw_copy import RawCopy
from tillhouse.plans.reconciliation import reconcile
from tillhouse.plans.silver import Silver, read_orders
from tillhouse.plans.snapshots import RegionSnapshots
from tillhouse.plans.totals import (
    GRAIN,
    sort_by_revenue,
    build_rollups,
    aggregate_totals,
)
from tillhouse.plans.withdrawal import find_faulty_deliveries, withdraw
from tillhouse.schemas import MONTH_PARTITIONS
from tillhouse.session import (
    checkpoint,
    create_scratch_folder,
    small_splits,
    materialize,
)
from tillhouse.sources.archive import Archive, restore_landing
from tillhouse.sources.exports import read_export
from tillhouse.sources.landing import Scope
from tillhouse.sources.replay import monthly_batches
from tillhouse.sources.table import SchemaMismatchError, Table

log = logging.getLogger(__name__)

RELOADED_MONTH = Scope("2025", "02")
FIRST_LOAD_AT = datetime(2025, 2, 15, tzinfo=UTC)
CORRECTIONS_FROM = datetime(2025, 1, 1, tzinfo=UTC)
SECOND_MART_LOAD_FROM = datetime(2025, 1, 1, tzinfo=UTC)


def raw_month_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw CSV files of every month folder to typed Parquet, without validation.

    Every data line is kept, with nulls for unparseable fields, so downstream stages and reruns
    never have to parse CSV again. ``year`` and ``month`` come from the file's folder.
    """
    raw_copy = RawCopy(spark, create_scratch_folder(spark))
    raw_copy.copy(restore_landing(spark, data_dir))
    return raw_copy.read().drop("ingested_at")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files, quarantine invalid rows, and return the bronze table.

    Each row is tagged with its source file and that file's landing time, so it can be traced back
    and replaced when the file is reloaded. Duplicates are kept.
    """
    bronze_layer = Bronze(spark, create_scratch_folder(spark))
    bronze_layer.ingest(restore_landing(spark, data_dir))
    return bronze_layer.sales.read()


def bronze_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and the silver summaries from the raw CSV files; return silver.

    This is the full rebuild, for an initial load or after a rule change. Validation runs before
    deduplication, so an invalid first record never hides a later valid one.
    """
    landing = restore_landing(spark, data_dir)
    root = create_scratch_folder(spark)
    silver_layer = silver.rebuild_from_raw(
        spark, landing.root.path, f"{root}/bronze", f"{root}/silver", landing.listing
    )
    return silver_layer.sales.read()


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for each month folder in turn; return the gold region table.

    A folder also contains late-arriving orders from earlier months, so each load appends to the
    affected month partitions instead of overwriting them.
    """
    landing = restore_landing(spark, data_dir)
    lakehouse = Lakehouse(spark, create_scratch_folder(spark))
    for folder in landing.months():
        lakehouse.load(landing, folder.year, folder.month)
    return lakehouse.gold.region_kpi.read()


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month folder, stopping the last after bronze and resuming it; count by month.

    The resumed run relies only on persisted state. The row counts and revenue match those of an
    uninterrupted load.
    """
    landing = restore_landing(spark, data_dir)
    root = create_scratch_folder(spark)
    folders = landing.months()
    for folder in folders:
        if folder == folders[-1]:
            Lakehouse(spark, root).load(
                landing, folder.year, folder.month, through="bronze"
            )
        Lakehouse(spark, root).load(landing, folder.year, folder.month)

    lakehouse = Lakehouse(spark, root)
    bronze_df = lakehouse.bronze.sales.read().select(*MONTH_PARTITIONS)
    silver_df = lakehouse.silver.sales.read().select(*MONTH_PARTITIONS, "revenue")
    return (
        bronze_df.unionByName(silver_df, allowMissingColumns=True)
        .groupBy(*MONTH_PARTITIONS)
        .agg(
            F.count_if(F.isnull("revenue")).alias("bronze_rows"),
            F.count("revenue").alias("silver_rows"),
            money.total_revenue().alias("silver_revenue"),
        )
    )


def month_reload(
    spark: SparkSession,
    data_dir: str,
    month: Scope = RELOADED_MONTH,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Load bronze while a month folder is incomplete, then reload it twice; count by source folder.

    A reload replaces all rows from its folder, regardless of their order month, so every line is
    counted exactly once.
    """
    archive = Archive.read(spark, data_dir)
    root = create_scratch_folder(spark)
    is_late_file = month.covers("file_path") & (
        F.col("landed_at") >= F.lit(first_load_at)
    )
    bronze_layer = Bronze(spark, f"{root}/bronze")
    bronze_layer.ingest(archive.restore(f"{root}/raw", ~is_late_file))
    landing = archive.restore(f"{root}/raw", is_late_file)
    if landing.holds(month):
        bronze_layer.ingest(landing, month)
        bronze_layer.ingest(landing, month)

    source_folder = F.regexp_extract("ingestion_source", "(?s)(.*)/", 1).alias(
        "source_folder"
    )
    return _aggregate_row_totals(
        bronze_layer.sales.read().groupBy(source_folder, *MONTH_PARTITIONS)
    )


def load_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged load requests; return the outcome of each.

    A request fails, without affecting others, if its file is misnamed or had not yet landed.
    """
    root = create_scratch_folder(spark)
    return load_requests.replay_requests(
        read_export(spark, data_dir, "load_runs"),
        restore_landing(spark, data_dir),
        Bronze(spark, f"{root}/bronze"),
        root,
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed feed; return the quarantined rows with the columns that failed.

    Rejected rows are stored unchanged, so that they can be sent back to their source.
    """
    bronze_layer = Bronze(spark, create_scratch_folder(spark))
    bronze_layer.screen(read_export(spark, data_dir, "order_feed"))
    return bronze_layer.quarantine.read().drop("ingest_month")


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed feed's valid rows to bronze; return the row count per month partition.

    Placeholder dates show up here as outlier months.
    """
    valid_df = bronze.accepted(read_export(spark, data_dir, "order_feed"))
    bronze_df = (
        Bronze(spark, create_scratch_folder(spark)).sales.overwrite(valid_df).read()
    )
    return bronze_df.groupBy(*MONTH_PARTITIONS).agg(F.count("*").alias("row_count"))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze by monthly appends and compact it; compare file counts per partition.

    Late-arriving orders add a small file to many partitions on every load, which slows down scans.
    """
    sales_table = Bronze(spark, create_scratch_folder(spark)).sales
    for _, batch_df in monthly_batches(read_export(spark, data_dir, "order_feed")):
        sales_table.append(bronze.accepted(batch_df))

    def count_files(column_name: str) -> DataFrame:
        stats_df = compaction.file_statistics(sales_table)
        return checkpoint(
            stats_df.select(*MONTH_PARTITIONS, F.col("files").alias(column_name))
        )

    before_df = count_files("files_before")
    compaction.compact(sales_table)
    with small_splits(spark):
        totals_df = checkpoint(
            _aggregate_row_totals(sales_table.read().groupBy(*MONTH_PARTITIONS))
        )
    return totals_df.join(before_df, [*MONTH_PARTITIONS]).join(
        count_files("files_after"), [*MONTH_PARTITIONS]
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed feed to the silver table, with one cleaned row per order.

    Each order keeps its earliest valid row, with a normalized region and computed revenue. All gold
    metrics and analyses use this definition of an order.
    """
    return _write_silver(spark, data_dir, create_scratch_folder(spark)).read()


def silver_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue, units, orders and mean price per product.

    Product names are not normalized, so misspellings appear as separate low-volume products.
    """
    summary_df = silver.product_summary(
        aggregate_totals(read_orders(spark, data_dir), "product")
    )
    table = Silver(spark, create_scratch_folder(spark)).product_summary.overwrite(
        summary_df
    )
    return sort_by_revenue(table.read(), "product")


def silver_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue, units, orders and mean order value per region.

    Blank and unknown regions are included, so the total matches silver.
    """
    summary_df = silver.region_summary(
        aggregate_totals(read_orders(spark, data_dir), "region")
    )
    table = Silver(spark, create_scratch_folder(spark)).region_summary.overwrite(
        summary_df
    )
    return sort_by_revenue(table.read(), "region")


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into silver in monthly batches; return the merge log.

    Every row of a batch is counted as rejected, already present, duplicated within the batch,
    or inserted. The resulting table matches a full rebuild.
    """
    job = merges.SilverMerge(spark, create_scratch_folder(spark))
    for month, batch_df in monthly_batches(read_export(spark, data_dir, "order_feed")):
        job.merge(month, batch_df, is_stored=True)
    return job.log.read()


def order_corrections_upsert(
    spark: SparkSession, data_dir: str, corrections_from: datetime = CORRECTIONS_FROM
) -> DataFrame:
    """Run an initial load, then upsert each later month; return every order's latest version.

    This suits sources that resend an order to correct it, where silver would keep the first
    version. Invalid corrections are ignored.
    """
    feed_df = read_export(spark, data_dir, "order_feed")
    is_initial_load = F.col("ingested_at") < F.lit(corrections_from)
    table = merges.CorrectedOrders(spark, create_scratch_folder(spark))
    table.load(feed_df.filter(is_initial_load))
    for _, batch_df in monthly_batches(feed_df.filter(~is_initial_load)):
        table.upsert(batch_df)
    return table.read()


def schema_replacing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a table of feed rows to the silver schema; describe the stored columns.

    Overwriting only the latest partition fails, as it would mix schemas; a full overwrite succeeds.
    """
    feed_df = read_export(spark, data_dir, "order_feed")
    sales_table = Silver(spark, create_scratch_folder(spark)).sales
    legacy_df = feed_df.filter(is_valid()).withColumns(order_month_partitions())
    Table(spark, sales_table.path, dict(legacy_df.dtypes), MONTH_PARTITIONS).overwrite(
        legacy_df
    )

    orders_df = materialize(silver.from_bronze(bronze.accepted(feed_df)))
    latest_partition = sorted(sales_table.partitions_of(orders_df))[-1:]
    try:
        sales_table.overwrite_partitions(
            orders_df.filter(sales_table.within(latest_partition))
        )
    except SchemaMismatchError as exc:
        log.info("Replacing the whole table: %s", exc)
    return sales_table.overwrite(orders_df).describe()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from the typed feed and reconcile row counts and revenue.

    Returns one row per layer, computed from its stored table. Raises an error if the totals do not
    reconcile.
    """
    feed_df = read_export(spark, data_dir, "order_feed")
    lakehouse = Lakehouse(spark, create_scratch_folder(spark))
    lakehouse.rebuild(feed_df)
    return reconcile(feed_df, lakehouse)


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then roll back deliveries with over 10% invalid rows; return the changes.

    The valid rows of such a file can't be trusted either. Each silver order sourced from one is
    replaced by its row from another delivery, or deleted, and gold is republished.
    """
    feed_df = read_export(spark, data_dir, "order_feed")
    root = create_scratch_folder(spark)
    lakehouse = Lakehouse(spark, root)
    lakehouse.rebuild(feed_df)
    layer_paths = (f"{root}/{layer}" for layer in ("bronze", "silver", "gold"))
    return withdraw(spark, *layer_paths, find_faulty_deliveries(feed_df))


def sales_mart_load(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = SECOND_MART_LOAD_FROM,
) -> DataFrame:
    """Load the orders into the sales mart in two batches; return facts joined to their dimensions.

    Store and product surrogate keys are stable across loads, so earlier facts never need rewriting.
    """
    orders_df = checkpoint(read_orders(spark, data_dir))
    mart = SalesMart(spark, create_scratch_folder(spark))
    reference_dfs = [
        read_export(spark, data_dir, name) for name in ("store_list", "product_list")
    ]
    is_initial_load = F.col("ingested_at") < F.lit(second_load_from)
    for batch_filter in (is_initial_load, ~is_initial_load):
        mart.load(orders_df.filter(batch_filter), *reference_dfs)
    return mart.read().select(
        *("order_id", "order_date", "region"),
        *("store_key", "store_id", "home_region", "store_listed"),
        *("product_key", "product", "family", "product_listed"),
        *("quantity", "revenue"),
    )


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables from the stored silver table; return their control totals.

    The totals are read back from the written tables, so they show what a report would see.
    """
    root = create_scratch_folder(spark)
    _write_silver(spark, data_dir, f"{root}/silver")
    return gold.publish_gold(spark, f"{root}/silver", f"{root}/gold")


def gold_region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return sales KPIs per region.

    These are revenue, orders and units, and the mean, maximum and minimum order value.
    """
    return sort_by_revenue(_publish_region_kpi(spark, data_dir), "region")


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top five products by revenue.

    Ranks start at 1, with ties broken by name so that the order is deterministic.
    """
    return sort_by_revenue(_publish_top_products(spark, data_dir), "product")


def gold_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return sales metrics per store and region.

    A store that sells in several regions has a row in each, and orders without a store form one row
    per region, so total revenue matches the region table.
    """
    return sort_by_revenue(
        _publish_store_performance(spark, data_dir), "store_id", "region"
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the region KPIs from each month's new orders; return every snapshot.

    Refresh cost depends only on the batch, and earlier snapshots provide point-in-time history.
    """
    snapshots = RegionSnapshots(spark, create_scratch_folder(spark))
    orders_df = read_orders(spark, data_dir).drop(
        "order_id", "order_date", "store_id", "product"
    )
    for month, new_orders_df in monthly_batches(orders_df):
        snapshots.refresh(month, new_orders_df)
    return snapshots.read()


def report_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of revenue from the stored region table."""
    return reports.region_share(_publish_region_kpi(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ranking from the stored product table."""
    return reports.top_products(_publish_top_products(spark, data_dir))


def report_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten store-region pairs by revenue from the store performance table."""
    return reports.top_stores(_publish_store_performance(spark, data_dir))


def report_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grand totals from the stored region table.

    Use them to reconcile against silver or the ledger. All totals are null if there are no orders.
    """
    return reports.grand_total(_publish_region_kpi(spark, data_dir))


def report_top_store_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top store by revenue from the store performance table."""
    return reports.top_store_per_region(_publish_store_performance(spark, data_dir))


def report_direct_file_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region table twice, then query the top five regions directly by path.

    This is how users without a catalog query gold. Overwritten files must never be counted.
    """
    kpi_df = checkpoint(
        gold.region_kpi(aggregate_totals(read_orders(spark, data_dir), "region"))
    )
    table = (
        Gold(spark, create_scratch_folder(spark))
        .region_kpi.overwrite(kpi_df)
        .overwrite(kpi_df)
    )
    return reports.query_top_regions(spark, table.path)


def external_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, register it in a temporary database, and return the rows of all six reports.

    Rows are ranked by revenue within each report. The database is dropped afterwards.
    """
    root = create_scratch_folder(spark)
    database = f"gold_{uuid.uuid4().hex}"
    gold_layer = Gold(spark, f"{root}/gold")
    gold_layer.publish(checkpoint(read_orders(spark, data_dir)))
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {reports.quote_sql_literal(f'{root}/database')}"
    )
    try:
        return checkpoint(reports.digest(reports.run_reports(gold_layer, database)))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _write_silver(spark: SparkSession, data_dir: str, folder: str) -> Table:
    orders_df = silver.from_bronze(
        bronze.accepted(read_export(spark, data_dir, "order_feed"))
    )
    return Silver(spark, folder).sales.overwrite(orders_df)


def _publish_region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    kpi_df = gold.region_kpi(aggregate_totals(read_orders(spark, data_dir), "region"))
    return Gold(spark, create_scratch_folder(spark)).region_kpi.overwrite(kpi_df).read()


def _publish_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking_df = gold.top_products(
        aggregate_totals(read_orders(spark, data_dir), "product")
    )
    return (
        Gold(spark, create_scratch_folder(spark))
        .top_products.overwrite(ranking_df)
        .read()
    )


def _publish_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df = read_orders(spark, data_dir).select(
        *GRAIN, "quantity", "unit_price", "revenue"
    )
    rollups = build_rollups(materialize(orders_df))
    performance_df = gold.store_performance(rollups.by_store, rollups.assortment)
    with small_splits(spark):
        return (
            Gold(spark, create_scratch_folder(spark))
            .store_performance.overwrite(performance_df)
            .read()
        )


def _aggregate_row_totals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("quantity").alias("total_quantity"),
    )
