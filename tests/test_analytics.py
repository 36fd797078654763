"""Check approximations against exact values, and searches against brute force or injected causes."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    collect_column_arrays,
    make_feed_df,
    feed_row,
    collect_sorted_rows,
)
from tillhouse.analytics import queries, sketches
from tillhouse.plans import silver


def read_feed_pandas(data_dir):
    return pd.read_parquet(
        f"{data_dir}/order_feed.parquet", dtype_backend="numpy_nullable"
    )


def assert_within_error_bounds(estimates, exact_values, usual, worst):
    """Assert that at least 95% of errors are within ``usual`` and all are within ``worst``.

    Each bound is a (relative, absolute) tolerance pair; whichever allows more error applies.
    """
    errors = abs(estimates - exact_values)
    assert np.mean(errors <= np.maximum(usual[0] * exact_values, usual[1])) >= 0.95
    assert np.all(errors <= np.maximum(worst[0] * exact_values, worst[1]))


def assert_heavy_hitters(rows, exact_counts, one_in):
    total = exact_counts.total()
    estimates = {(row.store_id, row.product): row.estimated_rows for row in rows}
    assert {row.total_rows for row in rows} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count * one_in >= total
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[pair])
            <= total / one_in / 2
            <= exact_counts[pair]
        )


def test_approx_unique_products_within_error_bounds(spark, data_dir, orders):
    months = orders.year + "-" + orders.month
    periods = pd.concat([orders.assign(period=months), orders.assign(period="ALL")])
    grouped_products = periods.groupby(["store_id", "period"], dropna=False)["product"]
    exact = grouped_products.agg(["size", "nunique"])
    _, period_names, row_counts, estimates = collect_column_arrays(
        queries.approx_store_unique_products(spark, data_dir)
    )
    assert list(period_names) == exact.index.get_level_values("period").tolist()
    assert list(row_counts) == exact["size"].tolist()
    assert_within_error_bounds(
        estimates, exact["nunique"], usual=(0.05, 2), worst=(0.15, 5)
    )


def test_approx_distinct_orders_within_error_bounds_for_every_period(spark, data_dir):
    feed = read_feed_pandas(data_dir).dropna(subset="order_id")
    labels = (feed.ingested_at.dt.strftime(fmt) for fmt in ("%Y-%m-%d", "%Y-%m", "ALL"))
    periods = pd.concat(feed.assign(period=label) for label in labels)
    exact = periods.groupby("period").order_id.agg(["size", "nunique"])
    period_names, row_counts, estimates = collect_column_arrays(
        queries.approx_distinct_orders_rollup(spark, data_dir)
    )
    assert dict(zip(period_names, row_counts, strict=True)) == exact["size"].to_dict()
    assert_within_error_bounds(
        estimates, exact["nunique"], usual=(0.02, 2), worst=(0.05, 4)
    )


def test_reprocessing_a_day_overwrites_its_sketch(spark, tmp_path):
    daily_sketches = sketches.DailyOrderSketches(spark, str(tmp_path))
    second_day_rows = feed_row(1, arrived="2025-01-12"), feed_row(
        2, arrived="2025-01-12"
    )
    daily_sketches.record(make_feed_df(spark, feed_row(1), second_day_rows[0]))
    daily_sketches.record(make_feed_df(spark, *second_day_rows))
    expected = [
        ("2025-01", 3, 2),
        ("2025-01-11", 1, 1),
        ("2025-01-12", 2, 2),
        ("ALL", 3, 2),
    ]
    assert collect_sorted_rows(daily_sketches.rollup()) == expected


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, orders
):
    revenues = {
        region: np.sort(rows.revenue) for region, rows in orders.groupby("region")
    }
    actual = collect_sorted_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        itertools.product(revenues, sketches.PERCENTILES)
    )
    for region, percentile, count, value in actual:
        (indices,) = np.nonzero(revenues[region] == value)
        assert count == len(revenues[region])
        assert min(abs(indices + 1 - count * percentile / 100)) <= count / 1000 + 1


def test_finds_all_frequent_pairs(spark, data_dir):
    pairs = read_feed_pandas(data_dir)[["store_id", "product"]].dropna()
    actual = queries.approx_frequent_store_products(spark, data_dir).collect()
    assert_heavy_hitters(
        actual, Counter(pairs.itertuples(index=False, name=None)), one_in=5000
    )


def test_finds_frequent_pairs_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(9)
    names = [f"a|{int(rng.paretovariate(0.2))}" for _ in range(20_000)]
    feed_df = make_feed_df(
        spark, *(feed_row(1, product=name) for name in names)
    ).repartition(3)
    actual = sketches.find_frequent_pairs(feed_df, one_in=25).collect()
    assert_heavy_hitters(actual, Counter((1, name) for name in names), one_in=25)


def test_price_limits_match_exact_sigma_clipping(spark, data_dir, orders):
    actual = collect_sorted_rows(queries.price_limits_converged(spark, data_dir))
    assert [(row[0], row[1:]) for row in actual] == [
        (product, pytest.approx(brute_force.sigma_clip(rows.unit_price), rel=1e-12))
        for product, rows in orders.groupby("product")
    ]
