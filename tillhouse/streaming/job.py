"""Base class for streaming jobs: checkpointing, triggers and an idempotent batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import setting
from tillhouse.sources.folder import Folder

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and internal state in ``folder``.

    After a restart, Spark replays an uncommitted batch with the same id. :meth:`process` must
    therefore be idempotent, whether the previous attempt completed or failed partway through.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.progress = Folder(spark, f"{folder}/progress")

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    def begin(self, batch_id: int) -> bool:
        """Mark a batch as started and return whether this is its first attempt.

        Only a retry can find the batch's rows already written, so a first attempt can just append.
        """
        marker = f"begun-{batch_id}"
        is_first_attempt = not self.progress.has_note(marker)
        self.progress.write_note(marker)
        return is_first_attempt

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start from the checkpoint with any trigger, such as ``processingTime="1 minute"``."""
        writer = self.transform(source).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop.

        File listing is limited to one task per core. By default Spark starts one task per file,
        and each sends the driver a result several times the size of the file's metadata.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        with setting(source.sparkSession, _LISTING_PARALLELISM_SETTING, num_cores):
            self.start(source, availableNow=True).awaitTermination()
