"""Tests for shuffle volume and memory usage on a synthetic order feed."""

import random

import pytest

from tests.helpers import assert_matches_reference_sql, feed_row, write_exports
from tests.task_log import logged_tasks
from tillhouse.catalog import all_queries
from tillhouse.operators import lookup
from tillhouse.session import checkpoint, small_splits

QUERIES = all_queries()
ROW_COUNT = 30_000


def varied_feed():
    """Generate three months of orders, with every 50th row a resend and one small faulty file."""
    rng = random.Random(5)
    for i in range(ROW_COUNT):
        month = ("2024-12", "2025-01", "2025-02")[3 * i // ROW_COUNT]
        order_date = f"{month}-{rng.randint(10, 28)}"
        yield feed_row(
            10**6 + (i if i % 50 else rng.randint(0, i)),
            order_date,
            f"{order_date} 23:00",
            store_id=rng.randrange(200),
            product=f"Product {rng.randrange(200)}",
            quantity=rng.randint(1, 9) if i % 200 else 0,
            unit_price=rng.randint(100, 99_999) / 100,
            source_file=f"{order_date}.csv" if i % 40 else "faulty.csv",
        )


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("feed"), order_feed=list(varied_feed())
    )


@pytest.fixture
def tasks_of(spark, feed_dir, monkeypatch):
    """Return a function that runs a query, verifies its result and returns its task metrics.

    The broadcast limit is lowered so that file names can be broadcast but order IDs cannot.
    """
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 2000)

    def run_query(name):
        with logged_tasks(spark) as tasks:
            result_df = checkpoint(QUERIES[name](spark, feed_dir))
        assert_matches_reference_sql(result_df, name, feed_dir)
        return tasks

    return run_query


def shuffle_bytes_per_row(tasks):
    return sum(task.shuffled for task in tasks) / ROW_COUNT


def unsorted_write_fraction(tasks):
    """Return the fraction of output bytes written by tasks with no sort buffer or hash table."""
    unsorted_bytes = sum(task.written for task in tasks if task.memory < 2**21)
    return unsorted_bytes / sum(task.written for task in tasks)


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key)
    first_ctx = small_splits(spark)
    second_ctx = small_splits(spark)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(key) != original_value
    assert spark.conf.get(key) == original_value


def test_withdrawal_does_not_shuffle_unaffected_orders(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("delivery_withdrawal")) < 150


def test_corrections_upsert_compares_only_resent_orders(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("order_corrections_upsert")) < 70


def test_reconciliation_finds_duplicates_without_shuffling_bronze(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("layer_reconciliation")) < 85


def test_merge_shuffles_new_orders_only_to_partition_by_month(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("silver_incremental_merge")) < 80


def test_silver_stream_shuffles_new_orders_only_to_partition_by_month(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("stream_silver_dedup")) < 80


def test_store_metrics_do_not_shuffle_store_product_aggregates(tasks_of):
    assert shuffle_bytes_per_row(tasks_of("gold_store_performance")) < 44


def test_monthly_appends_and_compaction_do_not_sort(spark, feed_dir):
    with logged_tasks(spark) as tasks:
        monthly_stats = QUERIES["bronze_compaction"](spark, feed_dir).collect()
    assert [row.files_after for row in monthly_stats] == [1, 1, 1]
    assert unsorted_write_fraction(tasks) == 1


def test_schema_change_sorts_only_duplicates_and_avoids_uncompressed_checkpoint(
    tasks_of, monkeypatch
):
    monkeypatch.delattr("tillhouse.plans.queries.checkpoint")
    assert unsorted_write_fraction(tasks_of("schema_replacing_overwrite")) > 0.9
