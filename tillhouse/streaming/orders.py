"""Streaming deduplication that keeps each order's first valid row, however late duplicates arrive.

State is kept in a Parquet table rather than Spark's state store because no watermark could ever
evict it. Each batch is compared only with existing rows that have the same order ids. Batches
can arrive out of order, in which case a row that sorts before the existing one replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.validity import is_valid
from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.operators.lookup import KeySet
from tillhouse.operators.selection import min_row_per_key, sort_key
from tillhouse.plans import bronze, silver
from tillhouse.schemas import (
    MONTH_PARTITIONS,
    ORDER_SCHEMA,
    SILVER_SCHEMA,
    VALUE_FIELDS,
)
from tillhouse.session import checkpoint
from tillhouse.sources.table import Table
from tillhouse.streaming.job import StreamJob

BATCHES_BEFORE_COMPACTION = 500


class SilverStream(StreamJob):
    """Upserts the first valid row of each order into ``silver/sales`` under the job's folder.

    The table also stores the raw region, which is used as a tiebreaker.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {**SILVER_SCHEMA, "delivered_region": "string"}
        self.sales = Table(spark, f"{folder}/silver/sales", schema, MONTH_PARTITIONS)

    def read_orders(self) -> DataFrame:
        return self.sales.read().drop("delivered_region")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate and upsert a batch. A retry applies only the changes not yet written.

        New orders with a single row skip the comparison and are inserted directly.
        """
        incoming = bronze.accepted(batch)
        existing = self.sales.read().withColumn("region", F.col("delivered_region"))
        pruned_existing = existing.filter(KeySet(incoming, "order_id").may_hold())
        duplicate_filter = KeyBloomFilter.of_repeats(
            "order_id", incoming, pruned_existing
        )
        possible_duplicates = duplicate_filter.candidates(incoming)
        matched = KeySet(possible_duplicates, "order_id").pick(pruned_existing)
        changes = checkpoint(
            _compute_changes(possible_duplicates, matched, silver.DEDUP_ORDER)
        )
        old, new = (
            bronze.with_status_and_partitions(_select_side(changes, side))
            for side in ("old", "new")
        )
        new = new.select(*incoming.columns).union(duplicate_filter.others(incoming))
        new = silver.enrich_orders(new.withColumn("delivered_region", F.col("region")))
        self.sales.replace_rows(old, new, "order_id")


class OrderChangelog:
    """A per-batch changelog of orders, with ``sign`` 1 for inserts and -1 for retractions.

    Any total over the orders is a signed sum over the entries. Each batch adds a partition, and
    the changelog is compacted once it has ``BATCHES_BEFORE_COMPACTION`` partitions.
    """

    _PRECEDENCE = ("ingested_at", *VALUE_FIELDS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {
            **ORDER_SCHEMA,
            "ingested_at": "timestamp",
            "sign": "int",
            "batch": "string",
        }
        self._entries = Table(spark, folder, schema, ["batch"])

    def post(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changelog entries and return them with revenue and normalized region."""
        is_current_batch = F.col("batch") == str(batch_id)
        if len(self._entries.partition_values()) >= BATCHES_BEFORE_COMPACTION:
            self.compact(batch_id)
        incoming = batch.filter(is_valid())
        existing = self._entries.read().filter(~is_current_batch)
        # Persist the ids: the lookup reads them twice, and each micro-batch scan decodes full rows.
        order_ids = incoming.select("order_id").persist(StorageLevel.DISK_ONLY)
        try:
            if self._entries.folder.exists():
                existing = KeySet(order_ids, "order_id").pick(existing)
            changes = _compute_changes(incoming, existing, self._PRECEDENCE)
            entries = (
                changes.selectExpr(
                    "order_id", "stack(2, 1, new, -1, old) AS (sign, version)"
                )
                .filter("version IS NOT NULL")
                .select("order_id", "version.*", "sign")
            )
            self._entries.overwrite_partition((str(batch_id),), entries)
        finally:
            order_ids.unpersist()
        return silver.enrich_orders(self._entries.read().filter(is_current_batch))

    def compact(self, current_batch_id: int) -> None:
        """Compact completed batches into one partition of deduplicated orders, clustered by id.

        Entries from the current batch are dropped because that batch is about to be rewritten.
        """
        completed = self._entries.read().filter(F.col("batch") != str(current_batch_id))
        deduped = min_row_per_key(
            completed, ["order_id"], self._PRECEDENCE, silver.NULLABLE_FIELDS
        )
        entries = deduped.withColumns({"sign": F.lit(1), "batch": F.lit("compacted")})
        clustered = entries.repartitionByRange("order_id").sortWithinPartitions(
            "batch", "order_id"
        )
        self._entries.overwrite(clustered, rebalance=False)


def _compute_changes(
    incoming: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return orders where an incoming row sorts first, as ``new``, with any replaced ``old`` row."""
    version = sort_key(order_by, silver.NULLABLE_FIELDS).alias("version")
    return (
        incoming.select("order_id", version, F.lit(False).alias("is_stored"))
        .union(existing.select("order_id", version, F.lit(True)))
        .groupBy("order_id")
        .agg(
            F.expr("min(version) AS new"),
            F.expr("min(if(is_stored, version, NULL)) AS old"),
        )
        .filter("new IS DISTINCT FROM old")
    )


def _select_side(changes: DataFrame, side: str) -> DataFrame:
    return changes.filter(F.isnotnull(side)).select("order_id", f"{side}.*")
