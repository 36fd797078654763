"""Helpers for Spark session setup, shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import Schema, to_ddl
from tillhouse.sources.folder import WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"

# Order rows are roughly 20x larger in a sort buffer or hash table than in Parquet.
SPLIT_BYTES = 16 * 1024 * 1024
OPEN_FILES_PER_TASK = 32

# Maps (session, config key) to (reference count, original value).
_active_overrides: dict[tuple[Any, str], tuple[int, str]] = {}
_active_overrides_lock = threading.Lock()

# These settings don't affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Successive batches run the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark config value.

    Overlapping contexts, in any thread, share the first override until the last one exits.
    """
    key = spark._jsparkSession, name
    with _active_overrides_lock:
        ref_count, original_value = _active_overrides.get(key) or (
            0,
            spark.conf.get(name),
        )
        if not ref_count:
            spark.conf.set(name, value)
        _active_overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_overrides_lock:
            ref_count, original_value = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at ``SPLIT_BYTES`` so that tasks can aggregate without spilling."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    split_bytes = min(
        SPLIT_BYTES, java_utils.byteStringAsBytes(spark.conf.get(_SPLIT_SIZE_SETTING))
    )
    with (
        setting(spark, _SPLIT_SIZE_SETTING, split_bytes),
        setting(
            spark, "spark.sql.files.openCostInBytes", split_bytes // OPEN_FILES_PER_TASK
        ),
    ):
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers to avoid the sort before a partitioned write.

    Once a task reaches ``OPEN_FILES_PER_TASK`` partitions, Spark sorts the remaining rows.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = WorkFolder(spark, get_shared_folder(spark))
    folder.discard_at_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to compressed Parquet in a scratch folder and read it back.

    Unlike ``checkpoint``, this lets downstream steps read only the data they need. Upstream shuffle
    files are cleaned up immediately rather than at the next garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker that a list would require."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    arrow_table = pa.table(columns, to_arrow_schema(StructType.fromDDL(to_ddl(schema))))
    return spark.createDataFrame(arrow_table, to_ddl(schema))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
