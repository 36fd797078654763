"""Training on every row of a table of sparse vectors (``key``, ``columns``, ``values``)."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.positive_unlabelled import SparseExamples, UnlabelledExamples
from tillhouse.llm.texts import find_run_bounds
from tillhouse.session import materialize

# A task's worth of rows and entries, at 16 bytes each. In blocks they take half of that or less,
# so a task sums twice as many. It holds one block at a time.
TASK_ENTRIES = 4_000_000
BLOCK_ENTRIES = 25_000


class ExampleBlock(NamedTuple):
    """Examples whose entries lie row after row, so that the rows' ``sizes`` tell them apart."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each example's weighted sum."""
        sums = np.zeros(len(self.sizes))
        filled = self.sizes > 0
        starts = (np.cumsum(self.sizes) - self.sizes)[filled]
        sums[filled] = np.add.reduceat(self.values * weights.take(self.columns), starts)
        return sums

    def column_sums(self, factors: np.ndarray, width: int) -> np.ndarray:
        """The sum of the examples, each multiplied by its factor."""
        return np.bincount(
            self.columns, self.values * np.repeat(factors, self.sizes), width
        )

    score_sums = SparseExamples.score_sums


@dataclass(frozen=True)
class DistributedExamples:
    """``count`` examples that lie on the executors, in ``blocks``."""

    count: int
    blocks: RDD

    def score_sums(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """The blocks' ``score_sums``, added up in one job."""
        return self.blocks.map(
            lambda block: block.score_sums(weights, bias)
        ).treeReduce(np.add)


def collect_examples(vectors: DataFrame) -> SparseExamples:
    """The rows of a table that is known to be small."""
    sizes, columns, values = _block(vectors.toArrow())
    return SparseExamples(
        len(sizes), np.repeat(np.arange(len(sizes)), sizes), columns, values
    )


@contextmanager
def all_examples(vectors: DataFrame) -> Iterator[UnlabelledExamples]:
    """The rows of a table of any size. One task's worth is fetched, to save a job each step.

    Every step starts every task anew, which costs about as much as summing a full one. So there
    are only as many tasks as the rows fill, however many cores are idle.
    """
    vectors = materialize(vectors)
    count, entries = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("columns")))
    ).collect()[0]
    if count + entries <= TASK_ENTRIES:
        yield collect_examples(vectors)
        return
    tasks = math.ceil((count + entries) / (2 * TASK_ENTRIES))
    dealt = vectors.repartition(tasks, "key").sortWithinPartitions("key")
    packed = dealt.mapInArrow(_pack_blocks, "block binary")
    blocks = packed.rdd.map(lambda row: ExampleBlock(*pickle.loads(row.block)))
    try:
        yield DistributedExamples(count, blocks.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = 1 + pc.list_value_length(batch["columns"]).to_numpy()
        for start, end in zip(
            *find_run_bounds(np.cumsum(sizes) // BLOCK_ENTRIES), strict=True
        ):
            sizes, columns, values = _block(pa.table(batch[start:end]))
            narrow = columns.astype(np.min_scalar_type(columns.max(initial=0)))
            yield pa.record_batch({"block": [pickle.dumps((sizes, narrow, values))]})


def _block(table: pa.Table) -> ExampleBlock:
    table = table.sort_by("key")
    sizes = pc.list_value_length(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return ExampleBlock(sizes, columns, values)
