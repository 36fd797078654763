"""Audits of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import with_running_sums
from tillhouse.plans.load_requests import requested_path
from tillhouse.session import checkpoint
from tillhouse.sources.archive import Archive

_BLOCK_BITS = 16


def find_duplicate_files(archive: Archive) -> DataFrame:
    """Match each file with data to the earliest landed file with the same data lines in order.

    Files are compared by line count and a 128-bit fingerprint. Each line is hashed with its position
    among the data lines, so the hashes can be combined in any order and no task needs a whole file.
    """
    hash_seeds = {"low": 1, "high": 2}
    line_hashes = archive.data_lines().select(
        "file_id",
        "line_no",
        *(
            F.xxhash64(F.lit(seed), "line_text").alias(hash_col)
            for hash_col, seed in hash_seeds.items()
        ),
    )
    block_id = F.shiftright("line_no", _BLOCK_BITS)
    numbered_lines = with_running_sums(
        line_hashes, ["file_id"], ["line_no"], {"place": F.lit(1)}, block_id
    )
    fingerprints = numbered_lines.groupBy("file_id").agg(
        F.count("*").alias("data_lines"),
        *(
            F.bit_xor(F.xxhash64(hash_col, "place")).alias(hash_col)
            for hash_col in hash_seeds
        ),
    )
    files = checkpoint(
        fingerprints.join(archive.files.select("file_id", "landed_at"), "file_id")
    )

    join_keys = ["data_lines", *hash_seeds]
    original_file_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias(
        "original_file_id"
    )
    matched_files = Lookup(
        files.groupBy(*join_keys).agg(original_file_id), *join_keys
    ).join(files)
    is_resent = (F.col("file_id") != F.col("original_file_id")).alias("is_resent")
    return matched_files.select("file_id", "data_lines", "original_file_id", is_resent)


def compute_load_coverage(archive: Archive, requests: DataFrame) -> DataFrame:
    """Count each file's loads and the load requests made before it landed."""
    requested_files = requests.select(requested_path().alias("file_path"), "started_at")
    has_landed = F.col("landed_at") <= F.col("started_at")
    load_stats = (
        Lookup(archive.files, "file_path")
        .join(requested_files)
        .groupBy("file_id")
        .agg(
            F.count_if(has_landed).alias("load_count"),
            F.count_if(~has_landed).alias("early_requests"),
            F.min(F.when(has_landed, F.col("started_at"))).alias("first_loaded_at"),
        )
    )
    line_counts = (
        archive.data_lines().groupBy("file_id").agg(F.count("*").alias("data_lines"))
    )
    status = (
        F.when(F.col("load_count") == 0, "NEVER_LOADED")
        .when(F.col("load_count") == 1, "LOADED_ONCE")
        .otherwise("RELOADED")
    )
    return (
        archive.files.select("file_id")
        .join(line_counts, "file_id", "left")
        .join(load_stats, "file_id", "left")
        .fillna(0, ["data_lines", "load_count", "early_requests"])
        .withColumn("status", status)
    )
