"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    SimulatedCrash,
    assert_matches_reference_sql,
    csv_line,
    list_parquet_files,
    make_feed_df,
    feed_row,
    write_landing_file,
    collect_sorted_rows,
)
from tests.task_log import logged_tasks
from tillhouse.plans.bronze import Bronze, RowCounts
from tillhouse.plans.gold import publish_gold
from tillhouse.sources.exports import EXPORT_SCHEMAS, read_export
from tillhouse.sources.landing import Landing
from tillhouse.sources.table import Table
from tillhouse.streaming import orders
from tillhouse.streaming.ingest import FileIngest
from tillhouse.streaming.monitor import QualityMonitor
from tillhouse.streaming.orders import SilverStream
from tillhouse.streaming.rejects import RejectionMonitor
from tillhouse.streaming.totals import DailyRevenueStream, StorePerformanceStream

# Maps each reference SQL name to (input export, job class, result reader).
STREAMS = {
    "stream_silver_dedup": ("order_feed", SilverStream, SilverStream.read_orders),
    "stream_unrepaired_rejects": (
        "order_feed",
        RejectionMonitor,
        RejectionMonitor.read_alerts,
    ),
    "stream_store_performance": (
        "order_feed",
        StorePerformanceStream,
        lambda job: job.store_performance.read(),
    ),
    "stream_daily_region_revenue": (
        "order_feed",
        DailyRevenueStream,
        DailyRevenueStream.read_totals,
    ),
    "stream_quality_monitor": (
        "order_text",
        QualityMonitor,
        lambda job: job.daily_quality.read(),
    ),
}


def stop_before_commit(job, source_df):
    """Crash the job after it writes a full micro-batch but before Spark commits that batch."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="on purpose"):
        job.catch_up(source_df)


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir, tmp_path_factory):
    """Run every stream on out-of-order micro-batches, processing each batch twice."""

    def run_stream(folder, export_name, job_factory, read_result):
        if job_factory is QualityMonitor:
            job_factory = partial(
                job_factory, products=read_export(spark, awkward_dir, "product_list")
            )
        export_df = read_export(spark, awkward_dir, export_name)
        source_table = Table(spark, folder / "inbox", EXPORT_SCHEMAS[export_name])
        for bucket in range(3):
            source_table.append(
                export_df.filter(F.pmod(F.hash("*"), F.lit(3)) == bucket)
            )
            stop_before_commit(
                job_factory(spark, f"{folder}/job"), source_table.stream()
            )
            job_factory(spark, f"{folder}/job").catch_up(source_table.stream())
        return read_result(job_factory(spark, f"{folder}/job"))

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(run_stream, tmp_path_factory.mktemp(name), *spec)
            for name, spec in STREAMS.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    rough_runs, awkward_dir, name
):
    assert_matches_reference_sql(rough_runs[name].result(), name, awkward_dir)


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze = Bronze(spark, str(tmp_path / "bronze"))

    def make_job():
        return FileIngest(Landing(spark, raw_dir), bronze, str(tmp_path / "job"))

    write_landing_file(raw_dir, 1, "a.csv", csv_line(1), csv_line(2, quantity=0))
    make_job().run()
    write_landing_file(
        raw_dir,
        1,
        "long_overdue.csv",
        csv_line(1),
        csv_line(2, quantity=0),
        arrived="2020-01-01",
    )
    for name in ("_b.csv", ".c.csv", "a:b.csv", "a.csv.tmp", "old/a.csv"):
        write_landing_file(raw_dir, 1, name, csv_line(3))
    stop_before_commit(make_job(), Landing(spark, raw_dir).stream(make_job().folder))
    make_job().run()
    assert bronze.report() == RowCounts(read=7, valid=5, rejected=2)

    files_before = list_parquet_files(tmp_path / "bronze")
    make_job().run()
    assert list_parquet_files(tmp_path / "bronze") == files_before


def test_running_job_ingests_new_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    write_landing_file(raw_dir, 1, "a.csv", csv_line(1))
    job = FileIngest(Landing(spark, raw_dir), bronze, str(tmp_path / "job"))
    query = job.start(job.landing.stream(job.folder), processingTime="1 second")
    try:
        query.processAllAvailable()
        upload_path = raw_dir / write_landing_file(raw_dir, 2, "b.csv.tmp", csv_line(2))
        upload_path.rename(upload_path.with_name("b.csv"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(bronze.sales.read(), "order_id") == [(1,), (2,)]


def test_gold_builds_from_silver_streamed_directly_from_csv(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = str(tmp_path / "lake")
    for month in (1, 2):
        lines = csv_line(7, quantity=month), csv_line(month)
        write_landing_file(raw_dir, month, "a.csv", *lines, arrived=f"2025-0{month}-20")
        SilverStream(spark, lake_dir).catch_up(Landing(spark, raw_dir).stream(lake_dir))
    totals_df = publish_gold(spark, f"{lake_dir}/silver", f"{lake_dir}/gold")
    assert set(collect_sorted_rows(totals_df, "total_revenue", "total_orders")) == {
        (30.0, 3)
    }


def test_store_metrics_handle_edge_case_empty_and_replayed_batches(
    spark, tmp_path, no_broadcasts
):
    null_store_row = feed_row(
        0, arrived="2025-01-10", store_id=None, region="", product=""
    )
    batches = [
        [],
        [feed_row(None), feed_row(0, product=None)],
        [feed_row(n, store_id=n) for n in range(200)] * 2,
        [null_store_row, null_store_row, feed_row(1, arrived="2025-02-01", quantity=9)],
    ]
    job = StorePerformanceStream(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3):
        job.process(job.transform(make_feed_df(spark, *batches[batch_id])), batch_id)
    assert collect_sorted_rows(job.store_performance.read()) == [
        *((store_id, "North", 10.0, 1, 1, 10.0, 1) for store_id in range(1, 200)),
        (None, "", 10.0, 1, 1, 10.0, 1),
    ]


def test_earlier_duplicate_removes_order_from_side_table(spark, tmp_path):
    job = DailyRevenueStream(spark, str(tmp_path))
    late_row = feed_row(1, arrived="2025-01-18")
    future_dated_row = feed_row(2, "2099-12-31")
    job.process(make_feed_df(spark, late_row, future_dated_row), 0)
    assert collect_sorted_rows(job.set_aside.read(), "order_id") == [(1,), (2,)]
    on_time_row = feed_row(1, arrived="2025-01-17 23:59")
    for _ in range(2):
        job.process(make_feed_df(spark, on_time_row, feed_row(3, "1970-01-01")), 1)
    assert collect_sorted_rows(job.set_aside.read(), "order_id") == [(2,), (3,)]


def test_batch_preserves_unaffected_partitions_and_compacts_ledger(
    spark, tmp_path, monkeypatch
):
    def list_december_files():
        return {file for file in list_parquet_files(tmp_path) if "=2024-12/" in file}

    monkeypatch.setattr(orders, "BATCHES_BEFORE_COMPACTION", 2)
    job = DailyRevenueStream(spark, str(tmp_path))
    job.process(
        make_feed_df(
            spark, feed_row(1, "2024-12-31", "2025-01-01"), feed_row(2, quantity=5)
        ),
        0,
    )
    files_before = list_december_files()
    job.process(make_feed_df(spark, feed_row(2, quantity=3)), 1)
    for _ in range(2):
        job.process(
            make_feed_df(spark, feed_row(1), feed_row(2, quantity=4), feed_row(3)), 2
        )
    assert collect_sorted_rows(job.read_totals(), "total_orders", "total_revenue") == [
        (1, 10.0),
        (2, 40.0),
    ]
    assert len(files_before) == 2 and list_december_files() == files_before
    assert len(list(tmp_path.glob("ledger/batch=*"))) == 2


def test_rejection_alert_fires_only_after_deadline(spark, tmp_path):
    batches = [
        [
            feed_row(order_id, arrived="2025-01-01", quantity=0)
            for order_id in (1, 1, 2)
        ],
        [feed_row(2, arrived="2025-01-08")],
        [feed_row(None, arrived="2025-01-08 00:00:00.000001")],
    ]
    alerts = []
    for batch_id, rows in enumerate(batches):
        monitor = RejectionMonitor(spark, str(tmp_path))
        monitor.process(make_feed_df(spark, *rows), batch_id)
        alerts.append(
            collect_sorted_rows(monitor.read_alerts(), "order_id", "rejected_rows")
        )
    assert alerts == [[], [], [(1, 2)]]


def test_many_small_files_do_not_create_one_task_per_file(spark, tmp_path):
    file_count = 40 + 10 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        write_landing_file(tmp_path / "raw", 1, f"{i}.csv", csv_line(i))
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    with logged_tasks(spark) as tasks:
        FileIngest(Landing(spark, f"{tmp_path}/raw"), bronze, f"{tmp_path}/job").run()
    assert collect_sorted_rows(bronze.sales.read(), "order_id") == [
        (n,) for n in range(file_count)
    ]
    assert max(Counter(task.stage for task in tasks).values()) < file_count / 2
