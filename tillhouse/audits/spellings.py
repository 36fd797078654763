"""Audits of misspelt product names. Both jobs work on distinct spellings, without truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.edit_distance import fuzzy_join_names, find_single_edit_edges
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.selection import min_row_per_key
from tillhouse.session import checkpoint


def suggest_corrections(
    feed: DataFrame, products: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unlisted spelling's closest listed product and the number of tied candidates."""
    by_spelling = feed.filter(F.isnotnull("product")).groupBy("product")
    spelling_counts = by_spelling.agg(F.count("*").alias("row_count"))
    unlisted = checkpoint(spelling_counts.join(products, "product", "anti"))
    candidates = fuzzy_join_names(
        unlisted.select("product", normalise_name("product").alias("text")),
        products.select(
            F.col("product").alias("listed"), normalise_name("product").alias("name")
        ),
        max_distance,
    )
    by_distance = candidates.groupBy("product", "distance").agg(
        F.min("listed").alias("suggestion"),
        F.count("*").cast("int").alias("candidates"),
    )
    nearest = min_row_per_key(
        by_distance, ["product"], ["distance", "suggestion", "candidates"]
    )
    suggestions = unlisted.join(nearest, "product", "left").fillna({"candidates": 0})
    return suggestions.select(
        "product", "row_count", "suggestion", "distance", "candidates"
    )


def cluster_spellings(feed: DataFrame) -> DataFrame:
    """Cluster spellings connected by single edits, labelling each cluster by its most frequent."""
    spelling_counts = (
        feed.groupBy("product")
        .count()
        .groupBy(normalise_name("product").alias("text"))
        .agg(F.sum("count").alias("row_count"))
        .filter(F.col("text") != "")
    )
    spellings = checkpoint(
        spelling_counts.withColumn("node", F.monotonically_increasing_id())
    )

    members = connected_components(spellings, find_single_edit_edges(spellings))
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("row_count"), "text"))["text"].alias("cluster_name"),
        F.count("*").alias("cluster_size"),
    )
    labelled = (
        Lookup(clusters, "component")
        .join(members)
        .withColumnRenamed("text", "spelling")
    )
    return labelled.select("spelling", "row_count", "cluster_name", "cluster_size")
