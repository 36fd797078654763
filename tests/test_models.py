"""Tests that validate the models against their defining equations or holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    collect_column_arrays,
    make_feed_df,
    feed_row,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse.models import forecast, like_for_like, queries, segments
from tillhouse.models.expected_price import PriceModel
from tillhouse.plans import silver
from tillhouse.session import create_local_df
from tillhouse.sources.exports import EXPORT_SCHEMAS

APRIL = date(2025, 4, 1)


def test_revenue_index_reproduces_store_and_month_totals(spark, data_dir, orders):
    revenue = orders.groupby(
        ["store_id", orders.year + "-" + orders.month]
    ).revenue.sum()
    revenue_matrix = revenue[revenue > 0].unstack(fill_value=0)
    has_sales = revenue_matrix > 0
    result_pdf = (
        queries.like_for_like_index(spark, data_dir).toPandas().set_index("order_month")
    )
    result_pdf = result_pdf.sort_index()

    store_effects = revenue_matrix.sum(axis=1) / (has_sales @ result_pdf.revenue_index)
    assert result_pdf.store_count.to_dict() == has_sales.sum().to_dict()
    assert np.allclose(result_pdf.total_revenue, revenue_matrix.sum(), rtol=1e-12)
    assert np.allclose(
        (store_effects @ has_sales) * result_pdf.revenue_index,
        revenue_matrix.sum(),
        rtol=1e-9,
    )
    for component in brute_force.components(
        [*revenue_matrix.index, *revenue_matrix], revenue[revenue > 0].index
    ):
        assert result_pdf.revenue_index[
            result_pdf.index.isin(component)
        ].mean() == pytest.approx(1)


def test_revenue_index_is_accurate_when_only_a_low_revenue_store_links_months(spark):
    monthly_sales = [
        (1, 1, 1e6),
        (1, 2, 2e6),
        (2, 2, 2.0),
        (2, 3, 3.0),
        (3, 3, 3e6),
        (3, 4, 2e6),
    ]
    rows = (
        feed_row(order_id, f"2025-0{month}-01", store_id=store_id, unit_price=price)
        for order_id, (store_id, month, price) in enumerate(monthly_sales)
    )
    actual = collect_sorted_rows(
        like_for_like.revenue_index(silver.orders(make_feed_df(spark, *rows)))
    )
    assert [row[-1] for row in actual] == pytest.approx([0.5, 1, 1.5, 1], rel=1e-6)


def test_clustering_reduces_variance_and_assigns_stores_to_nearest_centroid(
    spark, data_dir, orders
):
    families = (
        pd.read_parquet(f"{data_dir}/product_list.parquet").set_index("product").family
    )
    family_counts = pd.crosstab(
        orders.store_id, orders["product"].map(families).fillna("other")
    )
    store_ids, order_counts, labels = collect_column_arrays(
        queries.store_segments(spark, data_dir)
    )
    assert (
        dict(zip(store_ids, order_counts, strict=True))
        == family_counts.sum(axis=1).to_dict()
    )
    assert set(labels) == {0, 1, 2, 3}

    profiles = family_counts.to_numpy() / order_counts[:, None]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(store_ids)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_four_distinct_profiles_get_separate_clusters_despite_imbalance(spark):
    product_names = ["A"] * 300 + ["B", "C", "D"]
    rows = (
        feed_row(store_id, store_id=store_id, product=name)
        for store_id, name in enumerate(product_names)
    )
    products_df = create_local_df(
        spark, [("A", "a"), ("B", "b"), ("C", "c")], EXPORT_SCHEMAS["product_list"]
    )
    segments_df = segments.cluster_stores(
        silver.orders(make_feed_df(spark, *rows)), products_df
    )
    assert collect_sorted_rows(segments_df.groupBy("segment").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (300,),
    ]


def test_forecast_beats_daily_mean_baseline_on_holdout_month(spark, larger_dir):
    orders_pdf = run_reference_sql("silver_orders", larger_dir).to_pandas()
    train_pdf = orders_pdf[
        (orders_pdf.order_date >= date(2024, 1, 1)) & (orders_pdf.order_date < APRIL)
    ]
    daily_counts = orders_pdf.groupby(["store_id", "order_date"]).size().to_dict()
    forecast_rows = collect_sorted_rows(queries.store_order_forecast(spark, larger_dir))
    assert [row[:4] for row in forecast_rows] == [
        (store_id, day, daily_counts.get((store_id, day), 0), count / 456)
        for store_id, count in train_pdf.groupby("store_id").size().items()
        for day in (APRIL + timedelta(offset) for offset in range(30))
    ]
    actual, baseline, predicted = np.array([row[2:] for row in forecast_rows]).T
    assert np.all(predicted >= 0)
    assert ((predicted - actual) ** 2).sum() <= 0.9 * ((baseline - actual) ** 2).sum()


def test_forecast_predicts_constant_demand_without_holdout_leakage(spark):
    order_dates = [APRIL - timedelta(offset) for offset in range(1, 29)] * 3 + [
        APRIL
    ] * 50
    rows = (
        feed_row(order_id, day.isoformat()) for order_id, day in enumerate(order_dates)
    )
    orders_df = silver.orders(make_feed_df(spark, *rows))
    backtest_df = forecast.backtest(
        orders_df, date(2024, 1, 1), APRIL - timedelta(1), horizon_days=2
    )
    expected = [(0, pytest.approx(3)), (50, pytest.approx(3))]
    assert (
        collect_sorted_rows(backtest_df, "actual_orders", "predicted_orders")
        == expected
    )


def test_price_model_halves_error_of_global_median_baseline(spark, larger_dir):
    orders_pdf = run_reference_sql("silver_orders", larger_dir).to_pandas()
    is_holdout = orders_pdf.order_date >= APRIL
    order_ids, actual, predicted = collect_column_arrays(
        queries.expected_price_model(spark, larger_dir)
    )
    assert order_ids.tolist() == sorted(orders_pdf.order_id[is_holdout])
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    global_median = orders_pdf.unit_price[~is_holdout].median()
    assert (
        np.median(abs(predicted - actual) / actual)
        <= np.median(abs(global_median - actual) / actual) / 2
    )


def test_price_model_falls_back_from_specific_to_general_estimates(spark, tmp_path):
    sales = [
        *[("TV Mini", "2024-01-01", 100.0)] * 6,
        *[("TV Mini", "2025-03-20", 80.0)] * 5,
        *[("Cable", "2024-01-01", 5.0)] * 4,
        *[("Sofa", "2025-04-01", 999.0)] * 20,
    ]
    rows = (
        feed_row(order_id, day, product=name, unit_price=price)
        for order_id, (name, day, price) in enumerate(sales)
    )
    model = PriceModel(spark, str(tmp_path))
    model.fit(silver.orders(make_feed_df(spark, *rows)), before=APRIL)
    expected = [(" tv mini", 80.0), ("Cable", 5.0), ("Sofa", 80.0), ("TV Maxi", 100.0)]
    input_df = make_feed_df(spark, *(feed_row(1, product=name) for name, _ in expected))
    assert (
        collect_sorted_rows(model.predict(input_df), "product", "expected_price")
        == expected
    )
