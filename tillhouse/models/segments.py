"""Store segmentation by product family mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.session import checkpoint


def build_family_profiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's share of orders per product family, with the null family last."""
    families = sorted(
        row.family for row in products.select("family").dropna().distinct().collect()
    )
    counts = (
        Lookup(products, "product")
        .join(orders.filter(F.isnotnull("store_id")), "left")
        .groupBy("store_id", "family")
        .agg(F.count("*").alias("orders"))
    )
    shares = (
        F.sum(F.when(F.col("family").eqNullSafe(family), F.col("orders")).otherwise(0))
        / F.sum("orders")
        for family in [*families, None]
    )
    return counts.groupBy("store_id").agg(
        F.sum("orders").alias("total_orders"), F.array(*shares).alias("profile")
    )


def cluster_stores(
    orders: DataFrame, products: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Segment stores by k-means on their profiles, weighting them equally regardless of size."""
    profiles = build_family_profiles(orders, products).sortWithinPartitions("store_id")
    stores = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    if stores.isEmpty():
        return stores.select("store_id", "total_orders", F.lit(0).alias("segment"))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=5,
        maxIter=200,
        tol=1e-9,
        predictionCol="segment",
    )
    return (
        k_means.fit(stores)
        .transform(stores)
        .select("store_id", "total_orders", "segment")
    )
