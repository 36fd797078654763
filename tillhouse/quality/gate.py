"""Quality gate that releases a source file only if its quality score meets a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.quality.rules import flag_values
from tillhouse.quality.summary import quality_score, aggregate_quality_counts
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.sources.table import Table

RELEASE_THRESHOLD = 90.0

_DECISIONS_SCHEMA = {
    "source_file": "string",
    "total_records": "bigint",
    "valid_records": "bigint",
    "quality_score": "double",
    "decision": "string",
}


class QualityGate:
    """Routes records to ``released`` or ``held`` (quarantine) and stores per-file ``decisions``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.decisions = Table(spark, f"{folder}/decisions", _DECISIONS_SCHEMA)
        self.released = Table(spark, f"{folder}/released", EXPORT_SCHEMAS["order_text"])
        self.held = Table(spark, f"{folder}/held", EXPORT_SCHEMAS["order_text"])

    def run(self, records: DataFrame, threshold: float = RELEASE_THRESHOLD) -> None:
        """Score each ``source_file``, store the decision, then release or hold all its records."""
        file_counts = aggregate_quality_counts(flag_values(records), ["source_file"])
        decision = F.when(quality_score() >= threshold, "RELEASED").otherwise("HELD")
        self.decisions.overwrite(
            file_counts.withColumns(
                {"quality_score": quality_score(), "decision": decision}
            )
        )
        released_files = self.decisions.read().filter(F.col("decision") == "RELEASED")
        lookup = Lookup(released_files.select("source_file"), "source_file")
        released = lookup.join(records, "semi")
        held = lookup.join(records, "anti")
        run_concurrently(
            self.spark,
            lambda: self.released.overwrite(released),
            lambda: self.held.overwrite(held),
        )

    def report(self) -> DataFrame:
        """Return the stored decisions with released and held row counts per file."""
        report = self.decisions.read()
        for name, table in (("released_rows", self.released), ("held_rows", self.held)):
            counts = table.read().groupBy("source_file").agg(F.count("*").alias(name))
            report = report.join(counts, "source_file", "left").fillna({name: 0})
        return report
