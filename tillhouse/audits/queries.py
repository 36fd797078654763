"""Entry points that run the audits on a directory of export tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import deliveries, files, history, orders, spellings, stores
from tillhouse.plans.silver import read_orders
from tillhouse.sources.archive import Archive
from tillhouse.sources.exports import read_export

AUDITED_PERIOD = (date(2024, 1, 1), date(2025, 4, 30))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw files that duplicate an earlier file's content under a different path.

    Silver deduplicates the orders, but they still inflate bronze counts and quality scores. The
    comparison ignores headers and blank lines.
    """
    return files.find_duplicate_files(Archive.read(spark, data_dir))


def unloaded_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw file as never loaded, loaded once or reloaded.

    A file that lands after its scheduled run is silently missed, and only this audit reports it.
    """
    requests = read_export(spark, data_dir, "load_runs")
    return files.compute_load_coverage(Archive.read(spark, data_dir), requests)


def delivery_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file and row counts per load date, flagging missing or anomalous volumes.

    This catches partial loads, such as one at half the usual size, that pass all row-level checks.
    """
    return deliveries.compute_daily_volumes(read_export(spark, data_dir, "order_feed"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected orders later arrived as valid rows and which are still missing.

    Unrecovered orders are revenue missing from silver and should be requested from the stores.
    """
    return orders.quarantine_recovery(read_export(spark, data_dir, "order_feed"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order ids with their conflicting columns and revenue range.

    Exact duplicates are harmless. When they conflict, silver's keep-first rule determines revenue.
    """
    return orders.duplicate_conflicts(read_export(spark, data_dir, "order_feed"))


def validity_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders on which load validation and the quality rules disagree.

    They explain why silver's row count differs from the quality summary's valid record count.
    """
    return orders.validity_rule_gap(read_export(spark, data_dir, "order_feed"))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order ids that are missing from the feed.

    Order ids are sequential, so a large gap suggests a missing file.
    """
    return orders.find_id_gaps(read_export(spark, data_dir, "order_feed"))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval.

    An unchanged resend does not create a new version. The result supports point-in-time queries
    on any order.
    """
    return history.build_version_history(read_export(spark, data_dir, "order_feed"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag, in days, of each store's orders.

    This shows how long to wait before treating a day's metrics as complete.
    """
    return stores.compute_arrival_lag(read_orders(spark, data_dir, through="store_id"))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving orders changed regional metrics after each month-end close.

    A large restatement means that the figures reported at the close should be reissued.
    """
    return stores.month_close_restatement(read_orders(spark, data_dir))


def store_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue booked outside each store's usual region.

    These orders split a store across multiple rows of the gold store table.
    """
    return stores.find_region_mismatches(read_orders(spark, data_dir))


def store_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against the store list, returning one status per store.

    Finds unlisted stores with sales, listed stores with no sales, and sales before a store opened
    or after it closed, so that the list or the till can be corrected.
    """
    store_list = read_export(spark, data_dir, "store_list")
    return stores.reconcile_store_list(read_orders(spark, data_dir), store_list)


def store_silent_spells(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = AUDITED_PERIOD
) -> DataFrame:
    """Find inactive periods of a week or more in which a store reported no orders.

    Either the store was closed or its export is broken. ``ongoing`` marks inactivity that lasts
    to the end of ``period``.
    """
    return stores.find_inactive_periods(
        read_orders(spark, data_dir, through="store_id"), *period
    )


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a store's order count far exceeded its baseline for that weekday.

    A spike may be a backlog booked on a single day, or orders resent with new ids.
    """
    return stores.find_order_spikes(read_orders(spark, data_dir, through="store_id"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 orders per store for manual review.

    ``weight`` is the number of orders each sampled order represents, for extrapolating findings.
    """
    return stores.audit_sample(read_orders(spark, data_dir))


def unknown_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest accepted name for each unknown product spelling.

    Names with an edit distance above two are not suggested. Multiple ``candidates`` mean that the
    match is ambiguous and needs manual review.
    """
    feed = read_export(spark, data_dir, "order_feed")
    return spellings.suggest_corrections(
        feed, read_export(spark, data_dir, "product_list")
    )


def product_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product spellings that are transitively connected by single edits.

    No list of accepted names is required, so spellings of unlisted products are clustered too.
    """
    return spellings.cluster_spellings(read_export(spark, data_dir, "order_feed"))
