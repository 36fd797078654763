"""Alerting on rejected orders that have no valid resend within the repair period."""

from __future__ import annotations

from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_year_month, utc_date
from tillhouse.functions.validity import is_valid
from tillhouse.operators.lookup import Lookup
from tillhouse.session import checkpoint
from tillhouse.sources.table import Table
from tillhouse.streaming.job import StreamJob

REPAIR_PERIOD = timedelta(hours=168)

_ARRIVALS_SCHEMA = {
    "order_id": "bigint",
    "micros": "bigint",
    "is_valid": "boolean",
    "batch": "string",
}
_ALERTS_SCHEMA = {
    "order_id": "bigint",
    "rejected_at": "timestamp",
    "deadline": "timestamp",
    "rejected_rows": "bigint",
    "rejected_month": "string",
}


class RejectionMonitor(StreamJob):
    """Emits one alert per unrepaired rejection once the high-water mark passes its deadline.

    The high-water mark is the latest ingestion time seen. Each batch's ids and timestamps are
    logged to a narrow table, so pending rejections survive a restart. Only the time range that
    the batch can affect is recomputed. In-order batches just append alerts; an out-of-order
    repair retracts the corresponding alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = REPAIR_PERIOD
    ) -> None:
        super().__init__(spark, folder)
        self._period = period // timedelta(microseconds=1)
        self._arrivals = Table(spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA, ["batch"])
        self._alerts = Table(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["rejected_month"]
        )

    def read_alerts(self) -> DataFrame:
        return self._alerts.read().drop("rejected_month")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        micros, batch_key = F.col("micros"), str(batch_id)
        arrival_columns = {
            "micros": F.unix_micros("ingested_at"),
            "is_valid": is_valid(),
        }
        self._arrivals.overwrite_partition(
            (batch_key,), batch.withColumns(arrival_columns)
        )
        arrivals = self._arrivals.read()
        bounds = (
            arrivals.filter(F.col("batch") == batch_key)
            .agg(F.min(micros), F.max(micros))
            .first()
        )

        high_water_mark = self._clock_after(batch_id - 1)
        timestamps = [ts for ts in (*bounds, high_water_mark) if ts is not None]
        if timestamps:
            since, high_water_mark = min(timestamps) - self._period, max(timestamps)
            is_recent = F.col("batch").cast("bigint") >= self._first_batch_reaching(
                since, batch_id
            )
            alerts = self._overdue(
                arrivals.filter(is_recent & (micros >= since)), high_water_mark
            )
            since_sql = f"timestamp_micros({since})"
            partition_filter = F.col("rejected_month") >= format_year_month(
                utc_date(since_sql)
            )
            self._alerts.replace_where(
                partition_filter & F.expr(f"rejected_at >= {since_sql}"), alerts
            )
        self.progress.write_note(f"clock-{batch_id}", micros=high_water_mark)

    def _clock_after(self, batch_id: int) -> int | None:
        """Return the high-water mark after a batch in microseconds, or None if no rows were seen."""
        return (
            self.progress.read_note(f"clock-{batch_id}")["micros"]
            if batch_id >= 0
            else None
        )

    def _first_batch_reaching(self, since: int, current_batch_id: int) -> int:
        """Return the id of the earliest batch that may contain a row at or after ``since``.

        Binary search is safe because the high-water mark never decreases.
        """

        def reaches_cutoff(batch_id: int) -> bool:
            high_water_mark = self._clock_after(batch_id)
            return high_water_mark is not None and high_water_mark >= since

        return bisect_left(range(current_batch_id), True, key=reaches_cutoff)

    def _overdue(self, arrivals: DataFrame, high_water_mark: int) -> DataFrame:
        """Return unrepaired rejections in ``arrivals`` with a deadline before ``high_water_mark``.

        Timestamps are bucketed by repair period. A rejection is repaired if the order's last valid
        row in the same bucket, or its first in the next, falls within the period. This avoids a
        many-to-many join for ids with many rejections and many valid rows.
        """
        micros = F.col("micros")
        bucket = micros - F.pmod(micros, F.lit(self._period))
        rejections = (
            arrivals.filter(
                ~F.col("is_valid") & (micros < high_water_mark - self._period)
            )
            .dropna(subset="order_id")
            .groupBy("order_id", "micros")
            .agg(F.count("*").alias("rejected_rows"))
        )
        rejected_ids = Lookup(rejections.select("order_id").distinct(), "order_id")
        valid = rejected_ids.join(arrivals.filter("is_valid"), "semi")
        repair_candidates = (
            valid.withColumn("slot", F.explode(F.array(bucket, bucket - self._period)))
            .groupBy("order_id", "slot")
            .agg(
                F.max(F.when(F.col("slot") == bucket, micros)).alias("last_in_slot"),
                F.min(F.when(F.col("slot") != bucket, micros)).alias("first_in_next"),
            )
        )
        deadline = micros + self._period
        is_repaired = (F.col("last_in_slot") >= micros) | (
            F.col("first_in_next") <= deadline
        )
        return (
            Lookup(checkpoint(repair_candidates), "order_id", "slot")
            .join(rejections.withColumn("slot", bucket), "left")
            .filter(~F.coalesce(is_repaired, F.lit(False)))
            .withColumn("rejected_at", F.timestamp_micros(micros))
            .withColumn("deadline", F.timestamp_micros(deadline))
            .withColumn("rejected_month", format_year_month(utc_date("rejected_at")))
        )
