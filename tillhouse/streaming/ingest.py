"""Incremental, exactly-once ingestion of CSV files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.plans.bronze import Bronze
from tillhouse.session import checkpoint
from tillhouse.sources.landing import Landing
from tillhouse.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Appends each new file's valid rows to bronze and quarantines its invalid rows."""

    def __init__(self, landing: Landing, bronze: Bronze, folder: str) -> None:
        super().__init__(landing.spark, folder)
        self.landing = landing
        self.bronze = bronze

    def run(self) -> None:
        """Ingest all unprocessed files, then stop."""
        self.catch_up(self.landing.stream(self.folder))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch = (
            self.bronze.append if self.begin(batch_id) else self.bronze.replace_files
        )
        write_batch(checkpoint(batch))
