"""A typed Parquet copy of the raw exports, so that downstream stages never reparse CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.validity import is_valid
from tillhouse.schemas import FEED_SCHEMA, MONTH_PARTITIONS
from tillhouse.sources.landing import FULL_SCOPE, Landing, Scope, overwrite_scope
from tillhouse.sources.table import Table
from tillhouse.sources.text_source import base_file_path

INTAKE_SCHEMA = {
    "found_path": "string",
    "status": "string",
    "rows_copied": "bigint",
    "rows_valid": "bigint",
}


class RawCopy:
    """All raw rows, valid or not, partitioned by source folder as ``sales/year=YYYY/month=MM``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition_schema = dict.fromkeys(MONTH_PARTITIONS, "string")
        self.table = Table(
            spark, f"{folder}/sales", FEED_SCHEMA | partition_schema, MONTH_PARTITIONS
        )
        self.intake = Table(
            spark,
            f"{folder}/intake",
            INTAKE_SCHEMA | partition_schema,
            MONTH_PARTITIONS,
        )

    def copy(self, landing: Landing, scope: Scope = FULL_SCOPE) -> None:
        """Copy all files, a month folder or one file. A rerun overwrites only its own scope."""
        overwrite_scope(self.table, landing.read(scope), "source_file", scope)

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the copied rows within ``scope``."""
        return self.table.read().filter(scope.selects("source_file"))


def ingest_month_folder(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    year: str,
    month: str,
    file_name: str | None = None,
) -> DataFrame:
    """Copy a month folder's top-level exports, then write and return a per-file status report.

    A file is ``COPIED`` if it is directly in the folder and its name ends in ``.csv``. Backups
    in subfolders and incomplete uploads are ``SKIPPED``, so their orders aren't counted twice.
    Row counts come from the stored copy; ``rows_valid`` counts the rows that bronze would accept.
    """
    landing = Landing(spark, raw_folder)
    raw_copy = RawCopy(spark, output_folder)
    scope = Scope(year, month, file_name)
    raw_copy.copy(landing, scope)
    counts_df = (
        raw_copy.read(scope)
        .groupBy(F.col("source_file").alias("found_path"))
        .agg(
            F.count("*").alias("rows_copied"),
            F.count_if(is_valid()).alias("rows_valid"),
        )
    )
    files_df = landing.entries(scope).select(
        base_file_path(F.col("found_path")).alias("found_path"),
        F.when(F.col("is_export"), "COPIED").otherwise("SKIPPED").alias("status"),
    )
    report_df = files_df.distinct().join(counts_df, "found_path", "left").fillna(0)
    overwrite_scope(raw_copy.intake, report_df, "found_path", scope)
    return (
        raw_copy.intake.read()
        .filter(scope.selects("found_path"))
        .select(*INTAKE_SCHEMA)
    )
