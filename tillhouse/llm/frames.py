"""DataFrame helpers for joining an operator's narrow results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack_row_with_fields(df: DataFrame, **fields: Column) -> DataFrame:
    """Add ``fields`` to the ``row`` struct and expand it into top-level columns."""
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to materialized ``results``, which must be unique on column ``key``.

    Avoids shuffling ``df`` when the measured size of ``results`` is small enough to broadcast.
    """
    key_col = unused_column_name(df, "_key")
    keyed = df.withColumn(key_col, key).drop(*results.drop("key").columns)
    return (
        Lookup(results.withColumnRenamed("key", key_col), key_col)
        .join(keyed, how)
        .drop(key_col)
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags`` (``key``, ``kept``; one per row) and deduplicate by key."""
    key_counts = keep_flags.groupBy("key").agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")
    )
    duplicate_or_dropped = materialize(key_counts.filter("rows > 1 OR NOT kept"))
    unique_docs = join_results(
        docs, document_key(), duplicate_or_dropped.select("key"), "anti"
    )
    duplicate_keys = duplicate_or_dropped.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        join_results(docs, document_key(), duplicate_keys, "semi")
        .select(document_key().alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))
