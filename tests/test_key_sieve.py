"""Test that Bloom filter false positives never change a result."""

import pytest

from tests.helpers import collect_sorted_rows
from tillhouse.operators import key_sieve
from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.operators.lookup import BloomFilteredLookup


def test_candidates_include_all_duplicate_keys_with_few_false_positives(spark):
    unique_df = spark.range(-5000, 5000).selectExpr("nullif(id, 0) AS key")
    duplicates_df = unique_df.filter("key IS NULL OR key % 20 = 0")
    bloom_filter = KeyBloomFilter.of_repeats("key", unique_df, duplicates_df)
    candidates_df = bloom_filter.candidates(unique_df)
    non_candidates_df = bloom_filter.others(unique_df)
    assert collect_sorted_rows(
        candidates_df.union(non_candidates_df)
    ) == collect_sorted_rows(unique_df)
    assert set(collect_sorted_rows(candidates_df)) >= set(
        collect_sorted_rows(duplicates_df)
    )
    assert candidates_df.count() < 1000


@pytest.mark.parametrize("words", [1, key_sieve.MAX_WORDS])
def test_bloom_filtered_join_is_exact_regardless_of_saturation(
    spark, no_broadcasts, monkeypatch, words
):
    monkeypatch.setattr(key_sieve, "MAX_WORDS", words)
    lookup = BloomFilteredLookup(spark.range(0, 3000, 3).toDF("key"), "key")
    df = spark.range(3000).selectExpr("int(nullif(id, 0)) AS key")
    assert collect_sorted_rows(lookup.matching(df)) == [(n,) for n in range(3, 3000, 3)]
    assert collect_sorted_rows(lookup.without(df)) == [
        *((n,) for n in range(3000) if n % 3),
        (None,),
    ]
