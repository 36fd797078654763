"""Search indexes that are built on executors and saved to shared storage for other tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from tillhouse.session import create_scratch_folder
from tillhouse.sources.folder import Folder
from tillhouse.sources.text_source import open_filesystem

T = TypeVar("T")


@dataclass
class PrebuiltArtifact(Generic[T]):
    """A reference to a serialized artifact, loaded lazily on first access to ``value``."""

    folder: str
    name: str

    @cached_property
    def value(self) -> T:
        with open_filesystem(self.folder).open_input_stream(
            self.name, compression="zstd"
        ) as stream:
            return cloudpickle.loads(stream.read())


def build_by_group(
    df: DataFrame,
    group_key: Column,
    build_fn: Callable[[int, Iterator[pa.RecordBatch]], T],
) -> dict[int, PrebuiltArtifact[T]]:
    """Build one artifact per group in parallel, calling ``build_fn`` with its id and batches."""
    spark = df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark)).qualified

    def build_and_save(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Use a unique file per attempt so that a task retry can't corrupt completed output.
        group_id = key[0].as_py()
        file_name = uuid.uuid4().hex
        with open_filesystem(folder).open_output_stream(
            file_name, compression="zstd"
        ) as stream:
            stream.write(cloudpickle.dumps(build_fn(group_id, batches)))
        yield pa.record_batch({"number": [group_id], "name": [file_name]})

    # Set the partition count explicitly, or Spark would coalesce these small groups into one task.
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    partitioned_df = df.withColumn("number", group_key).repartition(
        num_partitions, "number"
    )
    artifacts_df = partitioned_df.groupBy("number").applyInArrow(
        build_and_save, "number bigint, name string"
    )
    return {
        group_id: PrebuiltArtifact(folder, file_name)
        for group_id, file_name in artifacts_df.collect()
    }
