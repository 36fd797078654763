"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from tests.helpers import (
    assert_matches_reference_sql,
    make_feed_df,
    feed_row,
    utc_timestamp,
    get_physical_plan,
)
from tillhouse.catalog import all_queries
from tillhouse.operators.lookup import KeySet
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.merges import SilverMerge
from tillhouse.plans.totals import build_rollups, aggregate_totals
from tillhouse.quality import file_job
from tillhouse.session import checkpoint
from tillhouse.sources import text_source
from tillhouse.sources.archive import restore_landing
from tillhouse.streaming.totals import StorePerformanceStream

QUERIES = all_queries()


def get_plan_operators(df):
    """Return the operator names in the physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def with_row_counter(df, accumulator):
    """Return the same rows, counting them in an accumulator each time they are evaluated."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    silver_df = silver.from_bronze(bronze.accepted(make_feed_df(spark, feed_row(1))))
    return silver.Silver(spark, str(tmp_path_factory.mktemp("silver"))).sales.overwrite(
        silver_df
    )


def test_silver_pushes_down_filters_and_deduplicates_before_shuffle(spark, sample_dir):
    orders_df = silver.read_orders(spark, sample_dir)
    plan = get_physical_plan(orders_df)
    operators = get_plan_operators(orders_df)
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)
    assert "source_file" not in plan
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_gold_prunes_unused_columns(sales):
    plan = get_physical_plan(gold.region_kpi(aggregate_totals(sales.read(), "region")))
    assert "ReadSchema: struct<region:string,quantity:int,revenue:double>" in plan


def test_top_products_uses_one_shuffle_and_no_global_sort(sales):
    operators = get_plan_operators(
        gold.top_products(aggregate_totals(sales.read(), "product"))
    )
    assert operators.count("Exchange") == 1
    assert "TakeOrderedAndProject" in operators


def test_batch_lookup_prunes_partitions_and_pushes_down_key_filter(spark, sales):
    batch_keys = KeySet(make_feed_df(spark, feed_row(510), feed_row(530)), "order_id")
    plan = get_physical_plan(
        batch_keys.pick(sales.read().filter(sales.within([("2025", "01")])))
    )
    assert re.search(r"PartitionFilters: .*2025/01", plan)
    assert re.search(r"PushedFilters: .*order_id,510.*order_id,530", plan)


def test_quality_counts_use_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["dq_issues"](spark, sample_dir)).count(
            "order_text.parquet"
        )
        == 1
    )


def test_bronze_and_quality_job_read_each_line_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    landing = restore_landing(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)
    later_lines = text_source.later_lines
    monkeypatch.setattr(
        text_source,
        "later_lines",
        lambda *args: with_row_counter(later_lines(*args), rows_read),
    )
    line_count = later_lines(landing.files(), landing.root.qualified).count()
    bronze.Bronze(spark, f"{tmp_path}/bronze").ingest(landing)
    assert rows_read.value == line_count
    file_job.check_files(
        spark, landing.root.path, f"{tmp_path}/quality", utc_timestamp("2025-06-01")
    )
    assert rows_read.value == 2 * line_count


def test_merge_reads_batch_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    batch_df = with_row_counter(
        make_feed_df(spark, feed_row(1), feed_row(None)), rows_read
    )
    SilverMerge(spark, str(tmp_path)).merge("2025-01", batch_df)
    assert rows_read.value == 2


def test_store_stream_reads_first_batch_once_and_later_batches_twice(spark, tmp_path):
    job = StorePerformanceStream(spark, str(tmp_path))
    read_counts = []
    for batch_id in range(2):
        rows_read = spark.sparkContext.accumulator(0)
        job.process(
            with_row_counter(make_feed_df(spark, feed_row(batch_id)), rows_read),
            batch_id,
        )
        read_counts.append(rows_read.value)
    assert read_counts == [1, 2]


def test_cube_pre_aggregates_orders_before_expand(spark, sample_dir):
    operators = get_plan_operators(QUERIES["revenue_cube"](spark, sample_dir))
    assert operators[: operators.index("Expand")].count("Exchange") == 2


def test_record_flags_require_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_plan_operators(
        QUERIES["dq_record_flags"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["audit_sample", "dq_issue_samples"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest",
        "dq_gated_load",
        "dq_issues",
        "duplicate_conflicts",
        "price_outlier_orders",
    ],
)
def test_results_match_reference_without_broadcast_joins(
    spark, sample_dir, no_broadcasts, name
):
    assert_matches_reference_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


def test_distinct_product_counts_are_exact_across_store_id_blocks(spark):
    store_ids = [None, -(2**63), -1, 0, 4095, 4096, 2**63 - 1]
    sales = [
        (store_id, f"TV {n}")
        for i, store_id in enumerate(store_ids)
        for n in range(i + 1)
    ] * 2
    feed = (
        feed_row(n, store_id=store_id, product=product)
        for n, (store_id, product) in enumerate(sales)
    )
    rollups = build_rollups(silver.orders(make_feed_df(spark, *feed)), "order_id")
    metrics = gold.store_performance(rollups.by_store, rollups.assortment).collect()
    assert {
        row.store_id: (row.unique_products, row.total_orders) for row in metrics
    } == {store_id: (count, 2 * count) for count, store_id in enumerate(store_ids, 1)}
