"""Queries that run the streaming jobs by replaying a folder of export tables as a stream.

The input is split into several deliveries. Each is processed by a new job instance that resumes
from persisted state, so every query also exercises restart recovery.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.bronze import Bronze
from tillhouse.session import create_scratch_folder
from tillhouse.sources.archive import Archive
from tillhouse.sources.exports import EXPORT_SCHEMAS, read_export
from tillhouse.sources.replay import split_by_ingest_date
from tillhouse.sources.table import Table
from tillhouse.streaming.ingest import FileIngest
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.monitor import QualityMonitor
from tillhouse.streaming.orders import SilverStream
from tillhouse.streaming.rejects import RejectionMonitor
from tillhouse.streaming.totals import DailyRevenueStream, StorePerformanceStream

NUM_DELIVERIES = 3
FIRST_RUN_AT = datetime(2025, 3, 1, tzinfo=UTC)

Job = TypeVar("Job", bound=StreamJob)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Stream the raw CSV files into bronze in two runs and return row counts per file.

    The checkpoint tracks processed files, so late files are picked up and none is loaded twice.
    """
    archive = Archive.read(spark, data_dir)
    root = create_scratch_folder(spark)
    bronze = Bronze(spark, f"{root}/bronze")
    in_first_run = F.col("landed_at") < F.lit(first_run_at)
    for file_filter in (in_first_run, ~in_first_run):
        FileIngest(
            archive.restore(f"{root}/raw", file_filter), bronze, f"{root}/job"
        ).run()

    valid = bronze.sales.read().select(
        F.col("ingestion_source").alias("source_file"), "quantity"
    )
    rejected = bronze.quarantine.read().select("source_file")
    return (
        valid.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count("quantity").alias("valid_rows"),
            F.count_if(F.isnull("quantity")).alias("rejected_rows"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("valid_quantity"),
        )
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table incrementally from the order stream.

    Duplicates are removed however late they arrive, so the result matches a batch rebuild.
    """
    return _replay_export(spark, data_dir, "order_feed", SilverStream).read_orders()


def stream_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold store performance table incrementally from the order stream.

    The table is refreshed after every batch from running totals that count each order once.
    """
    return _replay_export(
        spark, data_dir, "order_feed", StorePerformanceStream
    ).store_performance.read()


def stream_daily_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by region, counting orders more than seven days late separately.

    A day's on-time totals are thus final after a week. They also exclude future-dated orders.
    """
    return _replay_export(
        spark, data_dir, "order_feed", DailyRevenueStream
    ).read_totals()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records per ingest date and flag days where they exceed 10%.

    Only row-level checks are applied, so a broken export is detected immediately.
    """
    job_factory = partial(
        QualityMonitor, products=read_export(spark, data_dir, "product_list")
    )
    return _replay_export(
        spark, data_dir, "order_text", job_factory
    ).daily_quality.read()


def stream_unrepaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected orders that had no valid resend within seven days.

    More recent rejections stay pending, across restarts, until they are repaired or overdue.
    """
    return _replay_export(spark, data_dir, "order_feed", RejectionMonitor).read_alerts()


def _replay_export(
    spark: SparkSession,
    data_dir: str,
    export: str,
    job_factory: Callable[[SparkSession, str], Job],
) -> Job:
    root = create_scratch_folder(spark)
    source_table = Table(spark, f"{root}/inbox", EXPORT_SCHEMAS[export])
    for delivery in split_by_ingest_date(
        read_export(spark, data_dir, export), NUM_DELIVERIES
    ):
        source_table.append(delivery)
        job_factory(spark, f"{root}/job").catch_up(source_table.stream())
    return job_factory(spark, f"{root}/job")
