"""Incremental aggregations over the deduplicated order stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import format_year_month, utc_date
from tillhouse.functions.validity import is_valid
from tillhouse.operators.lookup import KeySet
from tillhouse.plans.gold import Gold, store_performance
from tillhouse.plans.totals import GRAIN, MEASURES_SCHEMA, merge_totals
from tillhouse.schemas import ORDER_SCHEMA, Schema
from tillhouse.session import run_concurrently
from tillhouse.sources.table import Partition, Table
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.orders import OrderChangelog

ALLOWED_LATENESS_DAYS = 7
STORE_BUCKETS = 16

_DAILY_TOTALS_SCHEMA = {
    "order_date": "date",
    "region": "string",
    "total_orders": "bigint",
    "total_revenue": "double",
    "aside_orders": "bigint",
    "aside_revenue": "double",
}
_EXCLUDED_ORDERS_SCHEMA = {
    **ORDER_SCHEMA,
    "revenue": "double",
    "ingested_at": "timestamp",
    "ingest_month": "string",
}


class RunningTotals:
    """Order, unit and revenue totals per key, updated incrementally from changelog entries.

    The table is partitioned by ``part``, and a batch rewrites only the affected partitions.
    They are committed together with the batch id, so a replayed batch is detected and skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key_schema: Schema, part: Column
    ) -> None:
        measures = {
            name: MEASURES_SCHEMA[name]
            for name in ("orders", "units", "cents", "excess")
        }
        self._keys = list(key_schema)
        self._part = part.cast("string").alias("part")
        schema = {**key_schema, **measures, "batch_id": "bigint", "part": "string"}
        self._table = Table(spark, folder, schema, ["part"])

    def advance(
        self, entries: DataFrame, batch_id: int
    ) -> tuple[list[Partition], DataFrame]:
        """Apply a batch's changelog entries and return the affected partitions and their totals."""
        sign = F.col("sign")
        deltas = entries.select(
            *self._keys,
            self._part,
            sign.alias("orders"),
            (sign * F.col("quantity")).alias("units"),
            (sign * money.to_exact_cents("revenue")).alias("cents"),
            (sign * money.excess("revenue")).alias("excess"),
        )
        partitions = list(self._table.partitions_of(deltas))
        existing = self._table.read().filter(self._table.within(partitions))
        if partitions and existing.filter(F.col("batch_id") == batch_id).isEmpty():
            totals = merge_totals(
                existing.drop("batch_id").unionByName(deltas), "part", *self._keys
            )
            updated = totals.filter("orders > 0").withColumn(
                "batch_id", F.lit(batch_id)
            )
            self._table.rewrite(partitions, updated.hint("rebalance", "part"))
        return partitions, self._table.read().filter(self._table.within(partitions))


class StorePerformanceStream(StreamJob):
    """Maintains the gold store performance table from totals per store, region and product."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store_performance = Gold(spark, f"{folder}/gold").store_performance
        self._ledger = OrderChangelog(spark, f"{folder}/ledger")
        self._bucket = F.pmod(F.xxhash64("store_id"), F.lit(STORE_BUCKETS))
        key_schema = {name: ORDER_SCHEMA[name] for name in GRAIN}
        self._totals = RunningTotals(
            spark, f"{folder}/product_totals", key_schema, self._bucket
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Select valid rows and the required columns.

        Predicate pushdown and column pruning apply here, but not inside ``foreachBatch``.
        """
        return source.filter(is_valid()).select(*ORDER_SCHEMA, "ingested_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buckets, totals = self._totals.advance(
            self._ledger.post(batch, batch_id), batch_id
        )
        if not buckets:
            return
        metrics = store_performance(totals)
        if len(buckets) < STORE_BUCKETS:
            is_affected = self._bucket.isin([int(bucket) for (bucket,) in buckets])
            metrics = (
                self.store_performance.read().filter(~is_affected).unionByName(metrics)
            )
        self.store_performance.overwrite(metrics)


class DailyRevenueStream(StreamJob):
    """Aggregates daily revenue by region, tracking late and future-dated orders separately.

    Lateness is computed from each order's order date and ingest date. A watermark would make it
    depend on other rows, and one order dated 2099 would cause all subsequent rows to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_days: int = ALLOWED_LATENESS_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        self.allowed_days = allowed_days
        schema = {**_DAILY_TOTALS_SCHEMA, "order_month": "string"}
        self.daily_totals = Table(
            spark, f"{folder}/daily_totals", schema, ["order_month"]
        )
        self.set_aside = Table(
            spark, f"{folder}/set_aside", _EXCLUDED_ORDERS_SCHEMA, ["ingest_month"]
        )
        self._ledger = OrderChangelog(spark, f"{folder}/ledger")
        key_schema = {"order_date": "date", "region": "string", "on_time": "boolean"}
        month = format_year_month("order_date")
        self._totals = RunningTotals(
            spark, f"{folder}/running_totals", key_schema, month
        )

    def read_totals(self) -> DataFrame:
        return self.daily_totals.read().select(*_DAILY_TOTALS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        on_time = F.date_diff(utc_date("ingested_at"), "order_date").between(
            0, self.allowed_days
        )
        entries = self._ledger.post(batch, batch_id).withColumn("on_time", on_time)
        run_concurrently(
            self.spark,
            lambda: self._update_set_aside(entries.filter("NOT on_time"), batch_id),
            lambda: self._update_totals(entries, batch_id),
        )

    def _update_set_aside(self, entries: DataFrame, batch_id: int) -> None:
        entries = entries.withColumn(
            "ingest_month", format_year_month(utc_date("ingested_at"))
        )
        if self.begin(batch_id):
            stale = entries.filter("sign < 0")
        else:
            stale = KeySet(entries, "order_id").pick(self.set_aside.read())
        self.set_aside.replace_rows(stale, entries.filter("sign > 0"), "order_id")

    def _update_totals(self, entries: DataFrame, batch_id: int) -> None:
        def sum_measure(name: str, on_time: bool) -> Column:
            return F.sum(F.when(F.col("on_time") == on_time, F.col(name)).otherwise(0))

        def sum_revenue(on_time: bool) -> Column:
            return money.from_cents(sum_measure("cents", on_time)) + sum_measure(
                "excess", on_time
            )

        months, totals = self._totals.advance(entries, batch_id)
        daily_totals = totals.groupBy(
            F.col("part").alias("order_month"), "order_date", "region"
        ).agg(
            sum_measure("orders", True).alias("total_orders"),
            sum_revenue(True).alias("total_revenue"),
            sum_measure("orders", False).alias("aside_orders"),
            sum_revenue(False).alias("aside_revenue"),
        )
        if months:
            self.daily_totals.rewrite(months, daily_totals)
