"""Data quality monitoring that flags days with too many invalid records in the raw stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.quality import rules
from tillhouse.sources.table import Table
from tillhouse.streaming.job import StreamJob

ALERT_PERCENT = 10

_FLAGS = (
    rules.INVALID_QUANTITY.flag,
    rules.INVALID_UNIT_PRICE.flag,
    rules.INVALID_DATE.flag,
    rules.INVALID_REGION.flag,
    rules.UNKNOWN_PRODUCT.flag,
)
_DAILY_QUALITY_SCHEMA = {
    "ingest_date": "date",
    **dict.fromkeys(("total_records", *_FLAGS, "faulty_records"), "bigint"),
    "alert": "boolean",
}


class QualityMonitor(StreamJob):
    """Maintains ``daily_quality``. State is one row per day, so it needs no eviction."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        alert_percent: float = ALERT_PERCENT,
    ) -> None:
        super().__init__(spark, folder)
        self.products = products
        self.alert_percent = alert_percent
        self.daily_quality = Table(
            spark, f"{folder}/daily_quality", _DAILY_QUALITY_SCHEMA
        )

    def transform(self, source: DataFrame) -> DataFrame:
        flagged = rules.flag_fields(source, self.products)
        invalid_count = F.count_if(F.greatest(*_FLAGS))
        return flagged.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
            F.count("*").alias("total_records"),
            *(F.count_if(flag).alias(flag) for flag in _FLAGS),
            invalid_count.alias("faulty_records"),
            (100 * invalid_count > self.alert_percent * F.count("*")).alias("alert"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.daily_quality.overwrite(batch)
