"""Tests for audits with no SQL equivalent and for code paths used only by very large groups."""

import itertools
from collections import Counter

import pandas as pd

from tests import brute_force
from tests.helpers import (
    assert_matches_reference_sql,
    make_feed_df,
    feed_row,
    collect_sorted_rows,
)
from tillhouse.audits import history, queries, stores
from tillhouse.audits.orders import find_id_gaps
from tillhouse.plans.silver import read_orders
from tillhouse.sources.exports import read_export


def read_product_names(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")["product"].dropna().tolist()


def folded(name):
    return name.strip(" ").lower()


def test_product_suggestions_match_brute_force(spark, data_dir):
    known_products = read_product_names(data_dir, "product_list")
    expected = []
    for product, row_count in Counter(
        read_product_names(data_dir, "order_feed")
    ).items():
        if product in known_products:
            continue
        candidates = sorted(
            (brute_force.edit_distance(folded(product), folded(name)), name)
            for name in known_products
            if brute_force.within(folded(product), folded(name), 2)
        )
        distance, suggestion = candidates[0] if candidates else (None, None)
        expected.append(
            (
                product,
                row_count,
                suggestion,
                distance,
                sum(d == distance for d, _ in candidates),
            )
        )
    assert collect_sorted_rows(
        queries.unknown_product_suggestions(spark, data_dir)
    ) == sorted(expected)


def test_spelling_clusters_match_brute_force(spark, data_dir):
    counts = Counter(
        filter(None, map(folded, read_product_names(data_dir, "order_feed")))
    )
    edges = (
        pair
        for pair in itertools.combinations(counts, 2)
        if brute_force.within(*pair, 1)
    )
    assert collect_sorted_rows(
        queries.product_spelling_clusters(spark, data_dir)
    ) == sorted(
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
        )
        for cluster in brute_force.components(counts, edges)
        for spelling in cluster
    )


def test_audit_sample_is_uniform_subset_per_store_with_correct_weights(
    spark, data_dir, orders
):
    by_store = orders.groupby("store_id", dropna=False).order_id
    stratum_size = by_store.transform("size")
    population = orders.assign(
        n=stratum_size, position=(by_store.rank() - 0.5) / stratum_size
    )
    actual = queries.audit_sample(spark, data_dir).toPandas()

    sample = actual.merge(
        population, on=list(actual.columns.drop("weight")), validate="1:1"
    )
    assert len(sample) == len(actual)
    assert (
        sample.groupby("store_id", dropna=False)
        .size()
        .equals(by_store.size().clip(upper=25))
    )
    assert (sample.weight == sample.n / sample.n.clip(upper=25)).all()
    assert abs(sample.position.mean() - 0.5) <= 1.5 / len(sample) ** 0.5


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    orders_df = read_orders(spark, awkward_dir)
    sample = collect_sorted_rows(stores.audit_sample(orders_df))
    assert (
        collect_sorted_rows(stores.audit_sample(orders_df.repartition(5, "product")))
        == sample
    )
    assert collect_sorted_rows(stores.audit_sample(orders_df, seed=43)) != sample


def test_long_version_history_matches_reference_sql(spark, data_dir):
    feed_df = read_export(spark, data_dir, "order_feed")
    versions_df = history.build_version_history(feed_df, long_history_rows=1)
    assert_matches_reference_sql(versions_df, "order_version_history", data_dir)


def test_finds_id_gaps_across_range_boundaries(spark):
    ids = [
        -(2**41) - 1,
        -1,
        0,
        2**18 - 1,
        2**18,
        2**18 + 2,
        2**41 - 1,
        2**41 + 1,
        2**62,
    ]
    gaps_df = find_id_gaps(make_feed_df(spark, *map(feed_row, [*ids, *ids, None])))
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in itertools.pairwise(ids) if b - a > 1
    ]
    assert collect_sorted_rows(gaps_df) == expected
