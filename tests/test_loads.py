"""Tests for CSV batch loads: overwrite scope, idempotency and recovery after interruption.

All input files are synthetic, including the malformed line in one of them.
"""

import json
import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    csv_line,
    list_parquet_files,
    make_feed_df,
    feed_row,
    utc_timestamp,
    write_landing_file,
    collect_sorted_rows,
    stopped_at,
)
from tests.task_log import logged_tasks
from tillhouse.plans import load_requests
from tillhouse.plans.bronze import Bronze, RowCounts
from tillhouse.plans.daily_load import Lakehouse
from tillhouse.plans.gold import Gold
from tillhouse.plans.reconciliation import ReconciliationError, reconcile
from tillhouse.plans.silver import Silver, from_bronze
from tillhouse.plans.withdrawal import find_faulty_deliveries, withdraw
from tillhouse.session import create_local_df
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.sources.landing import Landing, Scope


@pytest.fixture
def raw(tmp_path):
    """Two monthly partitions. February has a late order, a resend and order 2's earliest version."""
    root = tmp_path / "raw"
    january_lines = csv_line(1), csv_line(2, quantity=2), csv_line(3, quantity=0)
    write_landing_file(
        root,
        1,
        "a.csv",
        *january_lines,
        csv_line(7, "2024-12-30"),
        arrived="2025-02-02",
    )
    write_landing_file(
        root, 2, "a.csv", csv_line(2, "2025-02-01", quantity=3), arrived="2025-02-01"
    )
    write_landing_file(
        root,
        2,
        "b.csv",
        csv_line(1, quantity=9),
        csv_line(4),
        "broken",
        arrived="2025-02-03",
    )
    return root


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


def assert_fully_loaded(lake):
    assert lake.raw_copy.read().count() == 8
    assert lake.bronze.report() == RowCounts(read=8, valid=6, rejected=2)
    orders = collect_sorted_rows(
        lake.silver.sales.read(), "order_id", "quantity", "month"
    )
    assert orders == [(1, 1, "01"), (2, 3, "02"), (4, 1, "01"), (7, 1, "12")]
    assert collect_sorted_rows(lake.silver.product_summary.read()) == [
        ("Laptop", 60.0, 6, 4, 10.0)
    ]
    assert collect_sorted_rows(lake.silver.region_summary.read()) == [
        ("North", 60.0, 6, 4, 15.0)
    ]
    assert collect_sorted_rows(lake.gold.region_kpi.read()) == [
        ("North", 60.0, 4, 6, 15.0, 30.0, 10.0)
    ]


def test_loads_are_order_independent_and_idempotent(spark, raw, lake):
    for month in (2, 1, 2):
        lake.load(Landing(spark, raw), 2025, month)
    assert_fully_loaded(lake)


def test_load_recovers_from_interruption_at_each_stage(spark, raw, tmp_path):
    root = tmp_path / "lake"

    def load_month(month):
        return Lakehouse(spark, str(root)).load(Landing(spark, raw), 2025, month)

    load_month(1)
    stages = (
        (Bronze, "load"),
        (Silver, "refresh"),
        (Silver, "summarise"),
        (Gold, "publish_totals"),
    )
    for stage in stages:
        with stopped_at(*stage):
            load_month(2)
        assert (
            Gold(spark, f"{root}/gold").region_kpi.read().first().total_revenue == 40.0
        )
        assert not list(root.glob("loads/2025-02/**/completed.json"))
    assert load_month(2).has_note("completed")
    assert_fully_loaded(Lakehouse(spark, str(root)))


def test_interrupted_load_restarts_only_when_new_files_arrive(spark, raw, lake):
    def run_load(through):
        return lake.load(Landing(spark, raw), 2025, 1, through=through).path

    first_run_path = run_load(through="copy")
    assert run_load(through="bronze") == first_run_path
    write_landing_file(raw, 1, "overnight.csv", csv_line(8))
    assert run_load(through="silver") != first_run_path
    assert collect_sorted_rows(lake.silver.sales.read(), "order_id") == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_corrected_file_replaces_its_previously_loaded_rows(spark, raw, lake, tmp_path):
    lake.load(Landing(spark, raw), 2025, 2)
    write_landing_file(raw, 2, "b.csv", csv_line(5, "2025-02-02"), arrived="2025-02-04")
    lake.load(
        Landing(spark, raw),
        file_name="b.csv",
        run_time=utc_timestamp("2025-02-05 02:00"),
    )

    assert collect_sorted_rows(lake.silver.sales.read(), "order_id") == [(2,), (5,)]
    assert lake.bronze.quarantine.read().isEmpty()
    (completion_marker,) = tmp_path.glob("lake/loads/2025-02/b.csv/*/completed.json")
    expected = {"run_time": "2025-02-05T02:00:00+00:00", "year": "2025", "month": "02"}
    assert json.loads(completion_marker.read_text()).items() >= expected.items()


def test_incremental_refresh_matches_full_rebuild_after_multiple_reloads(spark, lake):
    rng = random.Random(10)
    scope_a, scope_b, scope_c = (
        Scope("2025", "01", name) for name in ("a.csv", "b.csv", "c.csv")
    )

    def make_random_row(scope):
        return feed_row(
            rng.randrange(300),
            rng.choice(["2024-12-31", "2025-01-01"]),
            rng.choice(["2025-01-02", "2025-01-03", "2025-01-04"]),
            region=rng.choice([" west", "East"]),
            source_file=scope.path,
        )

    for reloaded_scopes in ([scope_a, scope_b], [scope_c, scope_a], [scope_b, scope_c]):
        for scope in reloaded_scopes:
            lake.bronze.load(
                make_feed_df(spark, *(make_random_row(scope) for _ in range(300))),
                scope,
            )
        for scope in reversed(reloaded_scopes):
            lake.silver.refresh(lake.bronze, scope)
        assert collect_sorted_rows(lake.silver.sales.read()) == collect_sorted_rows(
            from_bronze(lake.bronze.sales.read())
        )


def test_raw_copy_uses_snappy_and_rerun_overwrites_only_its_scope(
    spark, raw, lake, tmp_path
):
    for scope in (
        Scope("2025", "01"),
        Scope("2025", "02"),
        Scope("2025", "02", "b.csv"),
    ):
        lake.raw_copy.copy(Landing(spark, raw), scope)
    assert collect_sorted_rows(lake.raw_copy.read().groupBy("month").count()) == [
        ("01", 4),
        ("02", 4),
    ]
    file_metadata = map(
        pq.read_metadata, tmp_path.glob("lake/copy/sales/year=2025/month=*/*.parquet")
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"SNAPPY"}


def test_reload_preserves_out_of_scope_rows_and_partitions(spark, raw, lake):
    assert lake.bronze.ingest(Landing(spark, raw)) == RowCounts(
        read=8, valid=6, rejected=2
    )
    december_files = list_parquet_files(f"{lake.bronze.sales.path}/year=2024")
    write_landing_file(raw, 2, "c.csv", csv_line(5))
    write_landing_file(raw, 1, "not_read.csv", csv_line(6))

    assert lake.bronze.ingest(Landing(spark, raw), Scope("2025", "02")) == RowCounts(
        5, 4, 1
    )
    order_ids = [
        row[0] for row in collect_sorted_rows(lake.bronze.sales.read(), "order_id")
    ]
    assert order_ids == [1, 1, 2, 2, 4, 5, 7]
    assert list_parquet_files(f"{lake.bronze.sales.path}/year=2024") == december_files


def test_replayed_requests_load_available_files_without_duplicates(
    spark, raw, lake, tmp_path
):
    path = "sales/year=2025/month=02/b.csv"
    listing_df = create_local_df(
        spark, [(1, path, utc_timestamp("2025-02-03"))], EXPORT_SCHEMAS["raw_files"]
    )
    runs = [
        (1, utc_timestamp("2025-02-02"), None, None, "b.csv"),
        (2, utc_timestamp("2025-02-03"), None, None, "b.csv"),
        (3, utc_timestamp("2025-03-01"), "2025", "02", "b.csv"),
        (4, utc_timestamp("2025-03-01"), "2025", "2", "b.csv"),
    ]
    requests_df = create_local_df(spark, runs, EXPORT_SCHEMAS["load_runs"])
    landing = Landing(spark, raw, listing_df)
    for _ in range(2):
        outcomes_df = load_requests.replay_requests(
            requests_df, landing, lake.bronze, str(tmp_path / "outcomes")
        )
    assert collect_sorted_rows(outcomes_df.drop("raw_path")) == [
        (1, "FILE_NOT_FOUND", None, None),
        (2, "LOADED", 3, 2),
        (3, "LOADED", 3, 2),
        (4, "FILE_NOT_FOUND", None, None),
    ]
    assert (
        lake.bronze.sales.read().count(),
        lake.bronze.quarantine.read().count(),
    ) == (2, 1)


def test_reconciliation_reports_mismatched_layers(spark, lake):
    feed_df = make_feed_df(
        spark, feed_row(1), feed_row(1, quantity=2), feed_row(2), feed_row(None)
    )
    lake.bronze.load(feed_df)
    lake.silver.rebuild(lake.bronze)
    lake.gold.publish(lake.silver.sales.read().filter("order_id = 1"))
    with pytest.raises(
        ReconciliationError, match="^region_kpi cents: 1000 against 2000; store"
    ):
        reconcile(feed_df, lake)


def test_summaries_and_gold_do_not_read_unchanged_partitions(
    spark, raw, lake, tmp_path
):
    lake.load(Landing(spark, raw), 2025, 1)
    with stopped_at(Silver, "summarise"):
        lake.load(Landing(spark, raw), 2025, 2)
    # Corrupt the December file so that any attempt to read it fails.
    (december_file,) = tmp_path.glob("lake/silver/sales/year=2024/*/*.parquet")
    original_bytes = december_file.read_bytes()
    december_file.write_bytes(bytes(len(original_bytes)))
    lake.silver.summarise()
    lake.gold.publish_totals(lake.silver.totals.current())
    december_file.write_bytes(original_bytes)
    assert_fully_loaded(lake)


def test_withdrawal_completes_on_retry_and_preserves_other_partitions(
    spark, lake, tmp_path
):
    bad_file_rows = [
        feed_row(n, arrived="2025-01-10", source_file="bad.csv") for n in (1, 2, None)
    ]
    good_file_rows = [
        feed_row(1, "2025-02-01", quantity=2),
        *[feed_row(3, "2024-12-01")] * 8,
        feed_row(None),
    ]
    feed_df = make_feed_df(spark, *bad_file_rows, *good_file_rows)
    assert collect_sorted_rows(find_faulty_deliveries(feed_df)) == [("bad.csv",)]
    lake.rebuild(feed_df)
    layer_paths = [f"{tmp_path}/lake/{name}" for name in ("bronze", "silver", "gold")]
    december_files = [
        list_parquet_files(f"{path}/sales/year=2024") for path in layer_paths[:2]
    ]

    with stopped_at(Silver, "summarise"):
        withdraw(spark, *layer_paths, find_faulty_deliveries(feed_df))
    changes_df = withdraw(spark, *layer_paths, find_faulty_deliveries(feed_df))
    expected = [(1, "REPLACED", 20.0), (2, "REMOVED", None)]
    assert (
        collect_sorted_rows(changes_df, "order_id", "outcome", "new_revenue")
        == expected
    )
    assert lake.bronze.report() == RowCounts(read=10, valid=9, rejected=1)
    assert collect_sorted_rows(lake.silver.sales.read(), "order_id", "month") == [
        (1, "02"),
        (3, "12"),
    ]
    assert collect_sorted_rows(lake.gold.region_kpi.read()) == [
        ("North", 30.0, 2, 3, 15.0, 20.0, 10.0)
    ]
    assert [
        list_parquet_files(f"{path}/sales/year=2024") for path in layer_paths[:2]
    ] == december_files


def test_withdrawal_handles_duplicates_nulls_and_emptied_partitions(
    spark, lake, tmp_path
):
    bad_file_rows = [
        *[feed_row(1, "2024-11-01", store_id=None, region="", source_file="")] * 2,
        feed_row(2, "2024-12-01", arrived="2025-02-01", source_file=""),
        feed_row(None, product=None, source_file=""),
        feed_row(3, None, source_file="only_rejects.csv"),
    ]
    feed_df = make_feed_df(spark, *bad_file_rows, feed_row(2, store_id=None))
    lake.rebuild(feed_df)
    layer_paths = [f"{tmp_path}/lake/{name}" for name in ("bronze", "silver", "gold")]
    changes_df = withdraw(spark, *layer_paths, find_faulty_deliveries(feed_df))
    assert collect_sorted_rows(changes_df, "order_id", "outcome", "old_source") == [
        (1, "REMOVED", "")
    ]
    assert lake.bronze.report() == RowCounts(read=1, valid=1, rejected=0)
    assert collect_sorted_rows(lake.silver.sales.read(), "order_id", "month") == [
        (2, "01")
    ]
    assert collect_sorted_rows(lake.gold.region_kpi.read()) == [
        ("North", 10.0, 1, 1, 10.0, 10.0, 10.0)
    ]
    assert collect_sorted_rows(lake.gold.top_products.read()) == [
        ("Laptop", 10.0, 1, 1, 10.0, 1)
    ]
    assert collect_sorted_rows(lake.gold.store_performance.read()) == [
        (None, "North", 10.0, 1, 1, 10.0, 1)
    ]


def test_replace_files_scans_bronze_once(spark, lake):
    unrelated_rows = [feed_row(n, "2024-12-01") for n in range(100)]
    lake.bronze.rebuild(
        make_feed_df(spark, *unrelated_rows, feed_row(1, source_file="bad.csv"))
    )
    with logged_tasks(spark) as tasks:
        lake.bronze.replace_files(
            make_feed_df(spark, feed_row(None, source_file="bad.csv"))
        )
    assert lake.bronze.report() == RowCounts(read=101, valid=100, rejected=1)
    assert sum(task.rows_read for task in tasks) < 2 * len(unrelated_rows)
