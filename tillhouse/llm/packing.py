"""Packing pieces of documents into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan (see ``patterns``) assigns
a slot to the n-th piece of each length, so pieces only need to be ranked within their length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import unpack_row_with_fields
from tillhouse.llm.patterns import Pattern, plan_packing
from tillhouse.operators.lookup import Lookup
from tillhouse.session import create_local_df, materialize

_SLOT_SCHEMA = dict.fromkeys(
    ("length", "first_rank", "pieces", "copies", "first_sequence", "first_offset"),
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Duplicate rows each get their own slot.
    The placement of pieces with equal length depends on how the input is partitioned.
    """
    # Number pieces within each partition to avoid shuffling the most common length to one task.
    numbered = materialize(
        pieces.select(F.struct("*").alias("row"), F.col("length").cast("bigint"))
        .sortWithinPartitions("length")
        .withColumns(
            {"block": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("pieces")
    partition_stats = materialize(
        numbered.groupBy("length", "block")
        .agg(F.count("*").alias("pieces"), F.min("number").alias("first_number"))
        .select(
            "length",
            "block",
            "pieces",
            (preceding_count - F.col("first_number")).alias("shift"),
        )
    )
    plan = plan_packing(_length_histogram(partition_stats, capacity))
    slots = Lookup(
        create_local_df(pieces.sparkSession, _build_slot_ranges(plan), _SLOT_SCHEMA),
        "length",
    )
    assigned = (
        slots.join(
            Lookup(partition_stats.drop("pieces"), "length", "block").join(numbered)
        )
        .withColumn("nth", F.expr("number + shift - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
    )
    return unpack_row_with_fields(
        assigned,
        sequence_id=F.expr("first_sequence + nth DIV copies"),
        offset=F.expr("first_offset + nth % copies * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into one row per ``sequence_id``, with the concatenated token ``ids``
    and the per-piece ``doc_ids`` and ``lengths`` needed to build attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _length_histogram(partition_stats: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        partition_stats.groupBy(length_bin).agg(F.sum("pieces")).collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_ranges(plan: list[tuple[Pattern, int]]) -> list[tuple[int, ...]]:
    """Return the range of piece ranks assigned to each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return slots
