"""Region metric snapshots, updated incrementally from each batch's new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.totals import merge_totals, sales_metrics, aggregate_totals
from tillhouse.sources.table import Table

_REGION_TOTALS_SCHEMA = {
    "region": "string",
    "cents": "decimal(38,0)",
    "excess": "double",
    "orders": "bigint",
    "units": "bigint",
    "max_order_value": "double",
    "min_order_value": "double",
}


class RegionSnapshots:
    """One snapshot of cumulative region totals per batch, with labels that sort chronologically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = {**_REGION_TOTALS_SCHEMA, "batch_month": "string"}
        self.table = Table(spark, folder, schema, ["batch_month"])

    def refresh(self, batch_month: str, new_orders: DataFrame) -> None:
        """Write a snapshot of the previous totals plus ``new_orders``, unless already applied."""
        applied_batches = self.table.partition_values()
        if batch_month in applied_batches:
            return
        if applied_batches and batch_month < applied_batches[-1]:
            raise ValueError(
                f"Batch {batch_month} is older than snapshot {applied_batches[-1]}"
            )

        previous_totals = self.table.read().filter(
            F.col("batch_month").isin(applied_batches[-1:])
        )
        batch_totals = aggregate_totals(new_orders, "region")
        combined = previous_totals.select(*_REGION_TOTALS_SCHEMA).union(
            batch_totals.select(*_REGION_TOTALS_SCHEMA)
        )
        self.table.overwrite_partition((batch_month,), merge_totals(combined, "region"))

    def read(self) -> DataFrame:
        """Return the gold region metrics as of each batch."""
        return self.table.read().select(
            "batch_month",
            "region",
            *sales_metrics(),
            "max_order_value",
            "min_order_value",
        )
