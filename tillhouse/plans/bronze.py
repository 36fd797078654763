"""Bronze layer: valid rows as delivered, with ingestion metadata. Invalid rows are quarantined."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    format_year_month,
    order_month_partitions,
    utc_date,
)
from tillhouse.functions.validity import failed_columns, is_valid
from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import BRONZE_SCHEMA, FEED_SCHEMA, MONTH_PARTITIONS
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.landing import FULL_SCOPE, Landing, Scope
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = {
    **FEED_SCHEMA,
    "failed_columns": "array<string>",
    "ingest_month": "string",
}

_INGESTION_COLUMN_RENAMES = {
    "ingested_at": "ingestion_timestamp",
    "source_file": "ingestion_source",
}


class RowCounts(NamedTuple):
    """Counts of the rows read, and of those that passed and failed validation."""

    read: int
    valid: int
    rejected: int


def rename_ingestion_columns(feed: DataFrame) -> DataFrame:
    """Rename the feed's ingestion metadata columns to match the bronze schema."""
    return feed.withColumnsRenamed(_INGESTION_COLUMN_RENAMES)


def accepted(feed: DataFrame) -> DataFrame:
    """Return the feed's valid rows in the bronze schema, including duplicates."""
    return with_status_and_partitions(
        rename_ingestion_columns(feed.filter(is_valid()))
    ).selectExpr(*BRONZE_SCHEMA)


def with_status_and_partitions(rows: DataFrame) -> DataFrame:
    """Add ``record_status`` and the ``year`` and ``month`` partition columns to valid rows."""
    return rows.withColumns(
        {**order_month_partitions(), "record_status": F.lit("VALID")}
    )


def rejected(feed: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with their failed columns and ingestion month."""
    return feed.filter(~is_valid()).select(
        *FEED_SCHEMA,
        failed_columns().alias("failed_columns"),
        format_year_month(utc_date("ingested_at")).alias("ingest_month"),
    )


class Bronze:
    """The bronze layer: ``sales`` partitioned by order month, ``quarantine`` by ingestion month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.sales = Table(spark, f"{folder}/sales", BRONZE_SCHEMA, MONTH_PARTITIONS)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["ingest_month"]
        )

    def rebuild(self, feed: DataFrame, rebalance: bool = True) -> None:
        """Overwrite both tables in one pass, marking rejected rows with null partition values.

        Without ``rebalance`` the valid rows aren't shuffled, so each task writes one file per
        month in its input.
        """

        def write_quarantine(rows: DataFrame) -> None:
            feed_rows = rows.withColumnsRenamed(
                {new: old for old, new in _INGESTION_COLUMN_RENAMES.items()}
            )
            self.quarantine.overwrite(rejected(feed_rows))

        partition_cols = {
            name: F.when(is_valid(), F.col(name)) for name in MONTH_PARTITIONS
        }
        self.sales.overwrite(
            with_status_and_partitions(rename_ingestion_columns(feed)).withColumns(
                partition_cols
            ),
            write_quarantine,
            rebalance,
        )

    def load(self, feed: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Validate and write ``feed``, replacing the rows previously loaded from ``scope``.

        Rows are replaced by source file, not by month: a folder can hold late-arriving orders from
        earlier months, and a month can receive orders from several folders.
        """
        if scope == FULL_SCOPE:
            self.rebuild(feed)
            return
        run_concurrently(
            self.spark,
            lambda: self.sales.replace_where(
                scope.covers("ingestion_source"), accepted(feed)
            ),
            lambda: self.quarantine.replace_where(
                scope.covers("source_file"), rejected(feed)
            ),
        )

    def append(self, feed: DataFrame) -> None:
        """Validate and append rows from files that have not been loaded before."""
        run_concurrently(
            self.spark,
            lambda: self.sales.append(accepted(feed)),
            lambda: self.quarantine.append(rejected(feed)),
        )

    def replace_files(self, feed: DataFrame, sources: DataFrame | None = None) -> None:
        """Validate and write ``feed``, replacing the rows previously loaded from its files, or
        from the files in the ``source_file`` column of ``sources`` if given."""
        source_files = (feed if sources is None else sources).select("source_file")
        file_lookup = Lookup(checkpoint(source_files.distinct()), "source_file")
        sales = self.sales.read().withColumn("source_file", F.col("ingestion_source"))
        old_sales = file_lookup.join(sales, "semi")
        old_rejects = file_lookup.join(self.quarantine.read(), "semi")

        def replace_by_source(
            table: Table, old_rows: DataFrame, new_rows: DataFrame, source_col: str
        ) -> None:
            # Scan the table once to find the partitions that hold rows from each file.
            file_partitions = checkpoint(
                old_rows.select(source_col, *table.partition_by).distinct()
            )
            table.replace_rows(file_partitions, new_rows, source_col)

        run_concurrently(
            self.spark,
            lambda: replace_by_source(
                self.sales, old_sales, accepted(feed), "ingestion_source"
            ),
            lambda: replace_by_source(
                self.quarantine, old_rejects, rejected(feed), "source_file"
            ),
        )

    def ingest(self, landing: Landing, scope: Scope = FULL_SCOPE) -> RowCounts:
        """Load or reload the CSV files in ``scope``, parsing them once for both tables."""
        feed = landing.read(scope)
        self.load(feed if scope == FULL_SCOPE else checkpoint(feed), scope)
        return self.report(scope)

    def screen(self, feed: DataFrame) -> RowCounts:
        """Overwrite the quarantine with the feed's rejected rows, without loading valid rows."""
        self.quarantine.overwrite(rejected(feed))
        read_count, rejected_count = run_concurrently(
            self.spark, feed.count, self.quarantine.read().count
        )
        return _log_counts(
            FULL_SCOPE,
            RowCounts(read_count, read_count - rejected_count, rejected_count),
        )

    def report(self, scope: Scope = FULL_SCOPE) -> RowCounts:
        """Count and log each table's rows for ``scope``. Every input row is in one of the tables.

        Collecting metrics during the write would be cheaper, but double-counts on stage retries.
        """
        sales = self.sales.read().filter(scope.covers("ingestion_source"))
        quarantined = self.quarantine.read().filter(scope.covers("source_file"))
        valid_count, rejected_count = run_concurrently(
            self.spark, sales.count, quarantined.count
        )
        return _log_counts(
            scope, RowCounts(valid_count + rejected_count, valid_count, rejected_count)
        )


def _log_counts(scope: Scope, counts: RowCounts) -> RowCounts:
    log.info(
        "%s: %d rows read, %d valid, %d rejected", scope.path or "All sources", *counts
    )
    return counts
