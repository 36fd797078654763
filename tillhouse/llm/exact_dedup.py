"""Exact deduplication, salted to avoid skew from heavily duplicated texts.

Duplicates are aggregated in three steps: within each task, then per salt, then globally. A group
of n duplicates is spread over at most ceil(sqrt(n)) salts. Every step groups by the full content
as well as its digest, so a hash collision can never merge two different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import document_key, filter_kept_documents, text_or_empty
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def find_duplicate_groups(
    docs: DataFrame,
    normalise: TextFunction = without_white_space,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Group documents by normalised text and select one survivor per group.

    The survivor has the most characters in its original text, with ties broken by smallest id.
    Null text is treated as empty. Identical rows count as duplicates of each other, and at most
    one of them is kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and the document's ``key``.
    """
    members = materialize(_salted_members(docs, normalise, digest))
    group_keys = ["digest", "content", "salts"]
    # Duplicates in one partition share a salt, so partial aggregation shuffles only one of them.
    salt_survivors = members.groupBy(*group_keys, "salt").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    survivors = salt_survivors.groupBy(*group_keys).agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
    replicated = survivors.withColumn(
        "salt", F.explode(F.expr("sequence(0L, salts - 1)"))
    )
    return members.join(replicated.hint("merge"), [*group_keys, "salt"]).select(
        F.col("rank.key.doc_id").alias("doc_id"),
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        "digest",
        F.col("rank.key").alias("key"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_white_space
) -> DataFrame:
    """Return the survivor of each group from ``find_duplicate_groups``, with all its columns."""
    return filter_kept_documents(docs, find_duplicate_groups(docs, normalise))


def _salted_members(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    hashed_docs = docs.select(
        (-F.length(text_or_empty())).alias("shortness"),
        document_key().alias("key"),
        normalise(text_or_empty()).alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    salt_counts = materialize(
        hashed_docs.groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest", F.ceil(F.sqrt("count")).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    row_id = F.monotonically_increasing_id().alias("occurrence")
    return (
        Lookup(salt_counts, "digest")
        .join(hashed_docs, "left")
        .select(
            F.struct("shortness", "key", row_id).alias("rank"),
            "digest",
            # A text with a unique digest has no duplicates, so its content isn't needed for comparison.
            F.when(F.isnotnull("salts"), F.col("content"))
            .otherwise("")
            .alias("content"),
            num_salts.alias("salts"),
            F.pmod(F.spark_partition_id(), num_salts).alias("salt"),
        )
    )
