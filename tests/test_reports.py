"""Tests for the gold layer's SQL interface: external tables and report sort order."""

import pytest

from tests.helpers import (
    list_parquet_files,
    make_feed_df,
    feed_row,
    collect_sorted_rows,
)
from tillhouse.plans import reports, silver
from tillhouse.plans.daily_load import Lakehouse
from tillhouse.plans.gold import TOP_PRODUCTS_SCHEMA, Gold
from tillhouse.plans.reconciliation import reconcile

# Synthetic region values, most of which are unsafe as partition directory names.
REGIONS = ["  ", "007", "A/b=c", "East", "Long" + "g" * 300, "We\0st"]


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    """Gold layer overwriting an earlier version. Store n sells n units of product n in region n."""
    gold_layer = Gold(spark, str(tmp_path_factory.mktemp("gold")))
    gold_layer.publish(silver.orders(make_feed_df(spark, feed_row(1, quantity=500))))
    rows = [
        feed_row(n, region=region, store_id=n, product=f"P{n}", quantity=n)
        for n, region in enumerate(REGIONS, start=1)
    ]
    gold_layer.publish(silver.orders(make_feed_df(spark, *rows)))
    return gold_layer


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE sales")
    yield "sales"
    spark.sql("DROP DATABASE sales CASCADE")


def test_unsafe_region_partition_values_round_trip(gold):
    assert collect_sorted_rows(gold.store_performance.read(), "region") == [
        (r.strip(),) for r in REGIONS
    ]
    partition_values = gold.store_performance.files.partition_values()
    assert len(partition_values) == len(REGIONS) and "East" in partition_values


def test_reports_are_sorted_by_revenue_descending(gold, database):
    report_dfs = reports.run_reports(gold, database)
    revenues = [60.0, 50.0, 40.0, 30.0, 20.0, 10.0]
    for name, column, expected in [
        ("region_share", "total_revenue", revenues),
        ("top_products", "total_revenue", revenues[:5]),
        ("top_stores", "total_revenue", revenues),
        ("grand_total", "grand_total_revenue", [210.0]),
        ("top_store_per_region", "top_store_revenue", revenues),
        ("direct_file_regions", "total_revenue", revenues[:5]),
    ]:
        assert [row[column] for row in report_dfs[name].collect()] == expected


def test_external_tables_use_declared_schema_and_keep_files_when_dropped(
    spark, gold, database
):
    files = list_parquet_files(gold.top_products.path)
    for _ in range(2):
        reports.run_reports(gold, database)
    assert dict(spark.table("sales.top5_products").dtypes) == TOP_PRODUCTS_SCHEMA
    stores_df = spark.sql("SELECT store_id, region FROM sales.store_performance")
    assert collect_sorted_rows(stores_df) == [
        (n, region.strip()) for n, region in enumerate(REGIONS, start=1)
    ]
    spark.sql("DROP TABLE sales.top5_products")
    assert list_parquet_files(gold.top_products.path) == files


def test_managed_table_with_same_name_is_not_dropped(spark, gold, database):
    spark.range(3).write.saveAsTable("sales.region_kpi")
    with pytest.raises(ValueError, match="not an external table"):
        reports.run_reports(gold, database)
    assert spark.table("sales.region_kpi").count() == 3


def test_extreme_prices_do_not_fail_gold_or_reduce_precision_in_other_regions(
    spark, tmp_path, database
):
    prices = {"East": 0.1, "North": 1e24, "South": 1e300, "West": 123456789012.005}
    sales = [*prices.items(), ("East", 0.2), ("North", 1e27)]
    rows = (
        feed_row(n, region=r, product=r, unit_price=p) for n, (r, p) in enumerate(sales)
    )
    feed_df = make_feed_df(spark, *rows)
    lake = Lakehouse(spark, str(tmp_path))
    lake.rebuild(feed_df)
    totals = [0.3, 1e24 + 1e27, 1e300, 123456789012.01]
    expected = list(
        zip(prices, totals, [0.15, totals[1] / 2, *totals[2:]], strict=True)
    )
    regions_df = lake.gold.region_kpi.read()
    products_df = lake.gold.top_products.read()
    assert (
        collect_sorted_rows(regions_df, "region", "total_revenue", "avg_order_value")
        == expected
    )
    assert (
        collect_sorted_rows(products_df, "product", "total_revenue", "avg_unit_price")
        == expected
    )
    assert ("silver", 6, 1e300) in collect_sorted_rows(reconcile(feed_df, lake))
    report_dfs = reports.run_reports(lake.gold, database)
    assert report_dfs["grand_total"].first()[:2] == (1e300, 6)
    assert [row.revenue_share_pct for row in report_dfs["region_share"].collect()] == [
        100,
        0,
        0,
        0,
    ]
