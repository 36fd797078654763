"""Connected components of an undirected graph."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of edges per batch when a task computes components locally.
EDGES_AT_ONCE = 250_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: a representative ``node`` id for each connected component.

    Uses randomised contraction: each pass puts the nodes in a new pseudo-random order and merges
    each into the first node known to be connected to it, until no edges remain. With only direct
    neighbours, this takes O(log n) passes even on long chains (Bögeholz et al., "In-database
    connected component analysis", ICDE 2020). Each task also computes components locally within
    its partition, which eliminates most of those passes.
    """
    labelled = nodes.withColumn("component", F.col("node").cast("bigint"))
    edges = materialize(
        edges.selectExpr("bigint(source) AS source", "bigint(target) AS target")
    )
    for seed in itertools.count():
        num_partitions = math.ceil(edges.count() / EDGES_AT_ONCE)
        if not num_partitions:
            return labelled
        leaders = Lookup(
            materialize(_select_leaders(edges.coalesce(num_partitions), seed)), "member"
        )
        labelled = _relabel_with_leaders(
            materialize(labelled) if seed else labelled, "component", leaders
        )
        edges = materialize(
            _relabel_with_leaders(
                _relabel_with_leaders(edges, "source", leaders), "target", leaders
            )
            .filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "*",
        f"xxhash64({seed}, source) AS source_draw",
        f"xxhash64({seed}, target) AS target_draw",
    )
    candidates = hashed_edges.mapInArrow(
        _propose_leaders, "member bigint, leader bigint, draw bigint"
    )
    return candidates.groupBy("member").agg(F.min_by("leader", "draw").alias("leader"))


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in an edge batch to the node with the lowest hash in its local component."""
    for batch in _coalesce_batches(batches):
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([batch["source_draw"], batch["target_draw"]]),
            return_index=True,
            return_inverse=True,
        )
        node_ids = np.concatenate([batch["source"], batch["target"]])[first_indices]
        labels = label_local_components(len(node_ids), *np.split(endpoints, 2))
        yield pa.record_batch(
            {"member": node_ids, "leader": node_ids[labels], "draw": hashes[labels]}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def label_local_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 of an in-memory graph with their component's lowest id."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _relabel_with_leaders(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    joined = leaders.join(df.withColumn("member", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop(
        "member", "leader"
    )
