import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import sort_rows, listed, edge_case_rows
from tillhouse.llm import sharding
from tillhouse.session import create_local_df


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * sharding.LCG_MULTIPLIER + 1) % 2**64
        next_bucket = int((bucket + 1) * (2.0**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == sort_rows(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(7)
    bucket_counts = (1, 2, 40, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    df = create_local_df(spark, [(key,) for key in keys], {"key": "bigint"})
    actual = listed(
        df, "key", *(sharding.jump_hash(df.key, n).alias(f"{n}") for n in bucket_counts)
    )
    assert actual == sort_rows(
        (k, *(reference_jump_hash(k, n) for n in bucket_counts)) for k in keys
    )


def test_resharding_moves_minimal_rows_and_only_to_new_shards(spark):
    moved = listed(
        sharding.find_resharding_moves(spark.range(20_000), 40, 50, key="id"),
        "grown_shard",
    )
    assert len(moved) == pytest.approx(4000, rel=0.05)
    assert {shard for (shard,) in moved} == set(range(40, 50))


def test_slots_are_contiguous_and_deterministic_with_skewed_key(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS source"
    )
    assignments = [
        listed(
            sharding.assign_shards(docs_df.repartition(n), 4, "source"),
            "shard",
            "slot",
            "doc_id",
        )
        for n in (1, 5)
    ]
    assert assignments[0] == assignments[1]
    assert_contiguous_slots(sort_rows(row[:2] for row in assignments[0]))


def test_edge_case_rows_get_unique_slots(spark):
    assigned_df = sharding.assign_shards(
        corpora.make_df_with_conflicting_columns(spark, edge_case_rows()), 3
    )
    assert_contiguous_slots(listed(assigned_df, "shard", "slot"))
    actual = listed(assigned_df, "doc_id", "text", "row", "`a.b`")
    assert actual == sort_rows((*row, "row", "a.b") for row in edge_case_rows())


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    sharding.write_shards(
        spark.range(300).select(F.col("id").alias("doc_id")), f"{tmp_path}/t", 3
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("t/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 300
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
