"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import get_physical_plan, collect_sorted_rows
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.components import connected_components
from tillhouse.operators.edit_distance import fuzzy_join_names, find_single_edit_edges
from tillhouse.operators.lookup import KeySet, Lookup
from tillhouse.operators.projection import with_costly_columns
from tillhouse.operators.running import compute_exact_medians, with_running_sums
from tillhouse.operators.selection import min_row_per_key
from tillhouse.session import create_local_df

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def skewed_pairs(values):
    rng = random.Random(3)
    return [(rng.choice([0] * 20 + [*range(1, 20)]), value) for value in values]


def short_texts():
    """Return all strings up to length five over a small alphabet with one non-BMP character."""
    return [
        "".join(chars) for n in range(6) for chars in itertools.product("a🎧", repeat=n)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_isolates_hot_keys_and_matches_plain_join(
    spark, no_broadcasts, how
):
    df = create_local_df(
        spark, [*skewed_pairs(range(600)), *[(None, 0)] * 150], KEY_VALUE_SCHEMA
    )
    lookup_df = spark.range(0, 20, 2).selectExpr("id AS key", "id * 10 AS label")
    joined_df = Lookup(lookup_df, "key").join(df, how)
    assert "Union" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "anti"])
def test_streaming_join_with_large_lookup_is_salted(
    spark, no_broadcasts, tmp_path, how
):
    df = spark.range(0, 800, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, id % 2) AS key", "id AS value"
    )
    df.write.parquet(f"{tmp_path}/rows")
    lookup_df = spark.range(0, 20, 2).selectExpr("id AS key", "id * 10 AS label")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/rows")
    writer = (
        Lookup(lookup_df, "key")
        .join(stream_df, how)
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(
        f"{tmp_path}/joined", checkpointLocation=f"{tmp_path}/progress"
    )
    query.awaitTermination()
    joined_df = spark.read.parquet(f"{tmp_path}/joined")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert "SPARK_PARTITION_ID" in get_physical_plan(
        Lookup(lookup_df, "key").join(stream_df, how)
    )


def test_large_lookup_is_not_broadcast_despite_small_size_on_disk(spark, tmp_path):
    spark.range(1000).selectExpr("id", "space(70000) AS text").write.parquet(
        f"{tmp_path}/wide"
    )
    joined_df = Lookup(spark.read.parquet(f"{tmp_path}/wide"), "id").join(
        spark.range(10), "left"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_lookup_size_is_based_on_data_size_not_row_count(spark):
    assert Lookup(spark.range(1000), "id").is_small
    assert not Lookup(
        spark.range(1000).selectExpr("id", "space(70000) AS text"), "id"
    ).is_small


@pytest.mark.parametrize("is_large", [False, True])
def test_key_set_selects_exact_matches_and_zero_key_does_not_widen_prefilter(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    df = spark.range(9000).selectExpr("id AS key")
    key_set = KeySet(
        create_local_df(
            spark, [(0, 0), (0, 1), (8100, 2), (8109, 3)], KEY_VALUE_SCHEMA
        ),
        "key",
    )
    assert df.filter(key_set.may_hold()).count() == 11
    assert collect_sorted_rows(key_set.pick(df)) == [(0,), (8100,), (8109,)]


@pytest.mark.parametrize("block_size", [None, 16])
def test_running_sums_accumulate_across_blocks(spark, block_size):
    pairs = skewed_pairs(range(500))
    block_col = F.floor(F.col("value") / block_size) if block_size else None
    df = create_local_df(spark, pairs, KEY_VALUE_SCHEMA)
    result_df = with_running_sums(
        df, ["key"], ["value"], {"reached": F.col("value")}, block_col
    )
    assert collect_sorted_rows(
        result_df, "key", "value", "reached", "reached_total"
    ) == sorted(
        (key, value, running_sum, sum(values))
        for key, values in group_by_key(pairs).items()
        for value, running_sum in zip(values, itertools.accumulate(values), strict=True)
    )


def test_exact_medians_include_duplicate_values(spark):
    pairs = skewed_pairs(random.Random(4).choices(range(30), k=400))
    result_df = compute_exact_medians(
        create_local_df(spark, pairs, KEY_VALUE_SCHEMA), ["key"], "value"
    )
    groups = sorted(group_by_key(pairs).items())
    assert collect_sorted_rows(result_df) == [
        (key, statistics.median(values), len(values)) for key, values in groups
    ]


def test_min_row_per_key_sorts_nulls_last(spark):
    df = create_local_df(
        spark, [(1, None), (1, 9), (1, 4), (2, None), (None, 3)], KEY_VALUE_SCHEMA
    )
    result_df = min_row_per_key(df, ["key"], ["value"], ["value"], copies=F.count("*"))
    assert collect_sorted_rows(result_df) == [(1, 4, 3), (2, None, 1), (None, 3, 1)]


def test_costly_column_is_not_inlined_into_filter(spark):
    df = with_costly_columns(spark.range(3), digest=F.sha1(F.col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("digest > '0' AND digest < 'c'")).count("sha1(")
        == 1
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, edits):
    texts_df = create_local_df(
        spark, [(text,) for text in short_texts()], {"text": "string"}
    )
    matches_df = fuzzy_join_names(
        texts_df, texts_df.withColumnRenamed("text", "name"), edits
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (a, b, brute_force.edit_distance(a, b))
        for a, b in itertools.product(short_texts(), repeat=2)
        if brute_force.within(a, b, edits)
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    texts = random.Random(5).sample(short_texts(), 14)
    nodes_df = create_local_df(
        spark, list(enumerate(texts)), {"node": "bigint", "text": "string"}
    )
    edges = [
        (texts[a], texts[b]) for a, b in find_single_edit_edges(nodes_df).collect()
    ]
    reference_edges = [
        pair
        for pair in itertools.combinations(texts, 2)
        if brute_force.within(*pair, 1)
    ]
    assert all(brute_force.within(a, b, 1) for a, b in edges)
    assert brute_force.components(texts, edges) == brute_force.components(
        texts, reference_edges
    )


def test_long_strings_match_at_edit_distance_one_but_not_two(spark):
    half = "ab" * 25_000
    texts = [half + half, half + "x" + half, half + half[:-1], "y" + half + half + "y"]
    nodes_df = create_local_df(
        spark, list(enumerate(texts)), {"node": "bigint", "text": "string"}
    )
    assert collect_sorted_rows(find_single_edit_edges(nodes_df)) == [(1, 0), (2, 0)]


@pytest.mark.parametrize("edges_at_once", [100, 1000])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr("tillhouse.operators.components.EDGES_AT_ONCE", edges_at_once)
    star_edges = [(400, leaf) for leaf in range(401, 700)]
    edges = [*itertools.pairwise(range(400)), *star_edges, (700, 700)]
    random.Random(6).shuffle(edges)
    edges_df = create_local_df(
        spark, edges, {"source": "bigint", "target": "bigint"}
    ).repartition(8)
    result_df = connected_components(
        spark.range(705).selectExpr("id AS node"), edges_df
    )
    components = group_by_key(
        collect_sorted_rows(result_df, "component", "node")
    ).values()
    assert set(map(frozenset, components)) == brute_force.components(range(705), edges)


def test_sigma_clip_keeps_values_exactly_at_threshold(spark):
    rng = random.Random(7)
    groups = {
        1: [round(rng.gauss(50, 2), 2) for _ in range(200)] + [70.0, 500.0, 5000.0],
        2: [9.99],
        3: [0.1] * 30,
        4: [10.0] * 17 + [9.0, 11.0],
        5: [10.0] * 18 + [9.0, 11.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, rows, {"key": "bigint", "price": "double"})
    actual = collect_sorted_rows(sigma_clip(df, "key", "price"))
    assert actual == [
        pytest.approx((k, *brute_force.sigma_clip(v))) for k, v in groups.items()
    ]
