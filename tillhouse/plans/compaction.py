"""Compaction of the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.table import Partition, Table, partition_label

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_statistics(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Count each partition's ``files``, ``bytes`` and ``small_files`` (under half the target size).

    Reads only the file listing, not the file contents.
    """
    return (
        table.files()
        .groupBy(*table.partition_by)
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.count_if(F.col("length") < target_bytes / 2).alias("small_files"),
        )
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[Partition]:
    """Rewrite fragmented partitions into files of about ``target_bytes``; return those partitions.

    The data is unchanged, and an interruption at any point neither loses nor duplicates rows.
    """
    table.recover()
    target_files = F.ceil(F.col("bytes") / target_bytes)
    is_fragmented = (F.col("files") > target_files) & (
        (F.col("small_files") > 1) | (target_files == 1)
    )
    fragmented = file_statistics(table, target_bytes).filter(is_fragmented)
    plan = {
        row[:-1]: row[-1]
        for row in fragmented.select(*table.partition_by, target_files).collect()
    }
    if plan:
        rows = table.read().filter(table.within(plan))
        table.rewrite(
            list(plan), rows, partial(_repartition_for_compaction, table, plan)
        )
    return list(plan)


def _repartition_for_compaction(
    table: Table, plan: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Distribute each partition's rows evenly across one task per planned output file.

    Rows are hashed by file name and row index rather than by value, so duplicates don't cause skew.
    """
    task_offsets = itertools.accumulate(plan.values(), initial=0)
    task_range = F.map_from_arrays(
        F.lit([partition_label(partition) for partition in plan]),
        F.array(
            *(
                F.lit([offset, count])
                for offset, count in zip(task_offsets, plan.values())
            )
        ),
    )[table.partition_labels()]
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    task_id = task_range[0] + F.pmod(position_hash, task_range[1]).cast("int")
    return rows.repartitionById(sum(plan.values()), task_id)
