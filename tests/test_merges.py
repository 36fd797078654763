"""Tests for merging batches into existing order tables and aggregate snapshots."""

import pytest

from tests.helpers import (
    list_parquet_files,
    make_feed_df,
    feed_row,
    utc_timestamp,
    collect_sorted_rows,
    stopped_at,
)
from tests.task_log import logged_tasks
from tillhouse.plans import silver
from tillhouse.plans.merges import CorrectedOrders, SilverMerge
from tillhouse.plans.snapshots import RegionSnapshots
from tillhouse.session import materialize
from tillhouse.sources.folder import Folder


def test_merge_is_insert_only_and_idempotent(spark, tmp_path):
    job = SilverMerge(spark, str(tmp_path))
    job.merge("first", make_feed_df(spark, feed_row(1)))
    batch_df = make_feed_df(
        spark, feed_row(1, "2025-02-01"), feed_row(2), feed_row(2), feed_row(None)
    )
    job.merge("second", batch_df)
    job.merge("second", batch_df)
    job.merge("second again", batch_df)

    assert collect_sorted_rows(job.sales.read(), "order_id", "month") == [
        (1, "01"),
        (2, "01"),
    ]
    count_columns = (
        "rows_in",
        "rejected",
        "already_present",
        "repeats_in_batch",
        "inserted",
        "silver_rows",
    )
    assert collect_sorted_rows(job.log.read(), "batch_month", *count_columns) == [
        ("first", 1, 0, 0, 0, 1, 1),
        ("second", 4, 1, 1, 1, 1, 2),
        ("second again", 4, 1, 3, 0, 0, 2),
    ]


def test_row_count_is_recomputed_after_interrupted_merge(spark, tmp_path):
    job = SilverMerge(spark, str(tmp_path))
    job.merge("first", make_feed_df(spark, feed_row(1)))
    with stopped_at(Folder, "write_note"):
        job.merge("second", make_feed_df(spark, feed_row(2)))
    job.merge("second", make_feed_df(spark, feed_row(2), feed_row(3)))
    assert collect_sorted_rows(job.log.read(), "batch_month", "silver_rows") == [
        ("first", 1),
        ("second", 3),
    ]


@pytest.mark.parametrize("is_stored", [False, True])
def test_merge_handles_null_ids_duplicates_and_empty_batches(
    spark, tmp_path, is_stored
):
    batches = {
        "a": [feed_row(None), feed_row(None), feed_row(2, product=None)],
        "b": [feed_row(0), feed_row(0), feed_row(1, store_id=None, region="")],
        "c": [],
        "d": [
            *[feed_row(0, quantity=2)] * 3,
            feed_row(1),
            feed_row(2, store_id=None),
            feed_row(2),
        ],
    }
    job = SilverMerge(spark, str(tmp_path))
    for batch_id, rows in batches.items():
        job.merge(
            batch_id, materialize(make_feed_df(spark, *rows)), is_stored=is_stored
        )

    orders = collect_sorted_rows(
        job.sales.read(), "order_id", "store_id", "region", "quantity"
    )
    assert orders == [(0, 1, "North", 1), (1, None, "", 1), (2, 1, "North", 1)]
    assert collect_sorted_rows(job.log.read()) == [
        ("a", 3, 3, 0, 0, 0, 0),
        ("b", 3, 0, 0, 1, 2, 2),
        ("c", 0, 0, 0, 0, 0, 2),
        ("d", 6, 0, 4, 1, 1, 3),
    ]


def test_merge_scans_existing_ids_once(spark, tmp_path):
    job = SilverMerge(spark, str(tmp_path))
    existing_ids = range(100, 1000)
    job.merge("first", make_feed_df(spark, *map(feed_row, existing_ids)))
    with logged_tasks(spark) as tasks:
        job.merge(
            "second", make_feed_df(spark, feed_row(100), feed_row(999), feed_row(1000))
        )
    assert collect_sorted_rows(job.log.read())[-1] == ("second", 3, 0, 2, 0, 1, 901)
    assert sum(task.rows_read for task in tasks) < 2 * len(existing_ids)


def test_upsert_moves_order_without_rewriting_unaffected_partitions(spark, tmp_path):
    table = CorrectedOrders(spark, str(tmp_path))
    table.load(make_feed_df(spark, feed_row(1), feed_row(2, "2024-12-01")))
    december_files = list_parquet_files(tmp_path / "orders/year=2024")
    corrected_row = feed_row(1, "2025-02-01", arrived="2025-02-02", store_id=None)
    batch_df = make_feed_df(
        spark, corrected_row, feed_row(2, arrived="2025-02-02", quantity=0)
    )

    table.upsert(batch_df)
    initial_ts = utc_timestamp("2025-01-11 02:00")
    updated_ts = utc_timestamp("2025-02-02")
    columns = "order_id", "month", "store_id", "first_ingested_at", "updated_at"
    expected = [
        (1, "02", None, initial_ts, updated_ts),
        (2, "12", 1, initial_ts, initial_ts),
    ]
    assert collect_sorted_rows(table.read(), *columns) == expected
    assert list_parquet_files(tmp_path / "orders/year=2024") == december_files

    files_before_rerun = list_parquet_files(tmp_path)
    table.upsert(batch_df)
    assert list_parquet_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("direction", [1, -1])
def test_upserts_are_order_independent(spark, tmp_path, direction):
    versions = [
        feed_row(1, arrived="2025-01-11"),
        feed_row(1, arrived="2025-01-12", region="East"),
        feed_row(1, arrived="2025-01-12", region=" west"),
    ]
    table = CorrectedOrders(spark, str(tmp_path))
    for version in versions[::direction]:
        table.upsert(make_feed_df(spark, version))
    actual = collect_sorted_rows(
        table.read(), "region", "first_ingested_at", "updated_at"
    )
    assert actual == [
        ("West", utc_timestamp("2025-01-11"), utc_timestamp("2025-01-12"))
    ]


def test_snapshot_refresh_is_idempotent_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    snapshots = RegionSnapshots(spark, str(tmp_path))
    north_df = silver.orders(make_feed_df(spark, feed_row(1)))
    south_df = silver.orders(
        make_feed_df(spark, feed_row(2, region="South", quantity=2))
    )
    for month, new_orders_df in [
        ("2025-01", north_df),
        ("2025-03", south_df),
        ("2025-01", north_df),
    ]:
        snapshots.refresh(month, new_orders_df)
    with pytest.raises(ValueError, match="older than"):
        snapshots.refresh("2025-02", north_df)
    assert collect_sorted_rows(
        snapshots.read(), "batch_month", "region", "total_revenue"
    ) == [
        ("2025-01", "North", 10.0),
        ("2025-03", "North", 10.0),
        ("2025-03", "South", 20.0),
    ]
