"""Two strategies for merging a batch into stored orders: insert-only merge and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_month_partitions
from tillhouse.functions.validity import is_valid
from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.operators.lookup import KeySet
from tillhouse.operators.selection import min_row_per_key
from tillhouse.plans import bronze, silver
from tillhouse.schemas import MONTH_PARTITIONS, ORDER_SCHEMA, ORDER_FIELDS, VALUE_FIELDS
from tillhouse.session import create_local_df, small_splits, materialize
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import Table

CORRECTED_ORDERS_SCHEMA = {
    **ORDER_SCHEMA,
    "revenue": "double",
    "year": "string",
    "month": "string",
    "first_ingested_at": "timestamp",
    "updated_at": "timestamp",
}
_MERGE_COUNTS = (
    "rows_in",
    "rejected",
    "already_present",
    "repeats_in_batch",
    "inserted",
    "silver_rows",
)


class SilverMerge:
    """Insert-only merge of new orders into a silver folder, with metrics recorded in ``log``.

    Stored orders are immutable, so nothing is rewritten. Merges are idempotent: a rerun, even
    after a partial failure, inserts only missing orders. The log has one row per batch label.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.sales = silver.Silver(spark, folder).sales
        schema = {"batch_month": "string", **dict.fromkeys(_MERGE_COUNTS, "bigint")}
        self.log = Table(spark, f"{folder}/merge_log", schema, ["batch_month"])
        self._sizes = Folder(spark, f"{folder}/merge_sizes")

    def merge(
        self, batch_month: str, batch_df: DataFrame, *, is_stored: bool = False
    ) -> None:
        """Insert a batch's new orders, then log the merge metrics and the table's row count.

        The batch is read once and materialized, unless ``is_stored`` indicates that it already has
        its own files. The table is scanned once, for ids in the batch's key ranges only. If a batch
        label is merged again with new orders, its counts are added to the existing log entry.
        """
        existing_count = self._size()
        # Null out the id of rejected rows so that they are counted separately.
        df = bronze.rename_ingestion_columns(batch_df).withColumn(
            "order_id", F.when(is_valid(), F.col("order_id"))
        )
        with small_splits(self.spark):
            df = df if is_stored else materialize(df)
            batch_keys = KeySet(df, "order_id")
            existing_df = self.sales.read().filter(batch_keys.may_hold())
            new_df, matched_count, duplicate_count = _find_new_orders(
                df.filter("order_id IS NOT NULL"), existing_df
            )
        inserted_count = batch_keys.rows - matched_count - duplicate_count
        if inserted_count:
            self.sales.append(silver.enrich_orders(new_df))
            self._sizes.write_note(self._state(), rows=existing_count + inserted_count)

        counts = {
            "rows_in": batch_keys.rows + batch_keys.null_rows,
            "rejected": batch_keys.null_rows,
            "already_present": matched_count,
            "repeats_in_batch": duplicate_count,
            "inserted": inserted_count,
        }
        if batch_month in self.log.partition_values():
            if not inserted_count:
                return
            previous_entry = (
                self.log.read().filter(F.col("batch_month") == batch_month).first()
            )
            counts = {
                name: count + previous_entry[name] for name, count in counts.items()
            }
        values = (batch_month, *counts.values(), existing_count + inserted_count)
        entry_df = create_local_df(self.spark, [values], self.log.schema)
        self.log.overwrite_partition((batch_month,), entry_df)

    def _size(self) -> int:
        """Return the row count cached by the last merge, recounting only if the files changed."""
        fingerprint = self._state()
        if self._sizes.has_note(fingerprint):
            return self._sizes.read_note(fingerprint)["rows"]
        return self.sales.read().count()

    def _state(self) -> str:
        folder = self.sales.folder
        return (
            "{files}-files-{bytes}-bytes".format(**folder.size())
            if folder.exists()
            else "none"
        )


class CorrectedOrders:
    """A table that treats resent orders as corrections and keeps the latest valid version.

    The files also store the raw region, which breaks ties between versions with the same
    ingestion timestamp, even across batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {**CORRECTED_ORDERS_SCHEMA, "delivered_region": "string"}
        self.table = Table(spark, f"{folder}/orders", schema, MONTH_PARTITIONS)

    def read(self) -> DataFrame:
        return self.table.read().select(*CORRECTED_ORDERS_SCHEMA)

    def load(self, feed_df: DataFrame) -> None:
        """Overwrite the table from a feed. Only orders with multiple versions are shuffled."""
        versions_df = _extract_valid_versions(feed_df)
        duplicate_filter = KeyBloomFilter.of_repeats("order_id", versions_df)
        with small_splits(feed_df.sparkSession):
            latest_df = _get_latest_versions(duplicate_filter.candidates(versions_df))
            rebalanced_df = materialize(latest_df.hint("rebalance", *MONTH_PARTITIONS))
        orders_df = _to_stored_schema(duplicate_filter.others(versions_df)).unionByName(
            rebalanced_df
        )
        self.table.overwrite(orders_df, rebalance=False)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch. This is idempotent, and batches can be applied in any order.

        Only month partitions that gain or lose a row are written, and an order with a corrected
        date is removed from its old partition. New orders with a single version skip comparison.
        """
        incoming_df = _extract_valid_versions(batch_df)
        existing_df = self.table.read().filter(
            KeySet(incoming_df, "order_id").may_hold()
        )
        duplicate_filter = KeyBloomFilter.of_repeats(
            "order_id", incoming_df, existing_df
        )
        candidates_df = duplicate_filter.candidates(incoming_df)
        old_df = materialize(KeySet(candidates_df, "order_id").pick(existing_df))
        current_df = old_df.withColumn("region", F.col("delivered_region")).select(
            *incoming_df.columns
        )
        joined_df = silver.join_versions(
            _get_latest_versions(candidates_df.union(current_df)), old_df, "left"
        )
        with small_splits(batch_df.sparkSession):
            changes_df = materialize(joined_df.filter(~F.equal_null("new", "old")))
        new_df = silver.select_side(changes_df, "new").unionByName(
            _to_stored_schema(duplicate_filter.others(incoming_df))
        )
        self.table.replace_rows(
            silver.select_side(changes_df, "old"), new_df, "order_id"
        )


def _find_new_orders(
    batch_df: DataFrame, existing_df: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the first row of each order not in ``existing_df``, the number of rows matching
    existing orders, and the number of duplicate rows among new orders.

    Full rows are shuffled only for existing or duplicated orders.
    """
    duplicate_filter = KeyBloomFilter.of_repeats("order_id", batch_df, existing_df)
    deduped_df = silver.deduplicate_orders(
        duplicate_filter.candidates(batch_df), copies=F.count("*")
    )
    joined_df = deduped_df.join(duplicate_filter.keys.hint("merge"), "order_id", "left")
    # An id already exists if its total count exceeds its count in the batch.
    is_known = F.zeroifnull("count") > F.col("copies")
    flagged_df = materialize(
        joined_df.select(*deduped_df.columns, is_known.alias("is_known"))
    )
    matched_count, duplicate_count = flagged_df.selectExpr(
        "zeroifnull(sum(copies) FILTER (WHERE is_known))",
        "zeroifnull(sum(copies - 1) FILTER (WHERE NOT is_known))",
    ).first()
    new_df = flagged_df.filter("NOT is_known").drop("copies", "is_known")
    unique_df = bronze.with_status_and_partitions(duplicate_filter.others(batch_df))
    return (
        new_df.union(unique_df.select(*new_df.columns)),
        matched_count,
        duplicate_count,
    )


def _extract_valid_versions(feed_df: DataFrame) -> DataFrame:
    ingested_at = F.col("ingested_at")
    return feed_df.filter(is_valid()).select(
        *ORDER_FIELDS,
        ingested_at.alias("first_ingested_at"),
        ingested_at.alias("updated_at"),
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_df = min_row_per_key(
        versions_df.withColumn("age", -F.unix_micros("updated_at")),
        ["order_id"],
        ("age", *VALUE_FIELDS),
        silver.NULLABLE_FIELDS,
        first_ingested_at=F.min("first_ingested_at"),
        updated_at=F.max("updated_at"),
    )
    return _to_stored_schema(latest_df.drop("age"))


def _to_stored_schema(latest_df: DataFrame) -> DataFrame:
    orders_df = latest_df.withColumns(
        {"delivered_region": F.col("region"), **order_month_partitions()}
    )
    return silver.enrich_orders(orders_df)
