"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

If the 64 bits are split into d + k blocks, two fingerprints within Hamming distance d agree on at
least k of them. Fingerprints are bucketed once for each choice of k blocks, and distances are
verified within each bucket. Fingerprints are deduplicated first, and each task emits only enough
edges to preserve connectivity, so a large group never produces all of its pairs.

Skewed buckets are salted into tiles. Searching within each tile already connects most of a large
near-duplicate group, and comparing those members again would be redundant. A second pass therefore
compares only the bucket's remaining fingerprints against all of its tiles, in separate tasks,
without losing connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import document_key, filter_kept_documents, text_bytes
from tillhouse.llm.texts import make_text_udf
from tillhouse.operators.components import connected_components, label_local_components
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Target fingerprints per tile. A task compares at most two tiles with each other.
TILE_ROWS = 512

_COMPARISONS_PER_SHUFFLED_ROW = 128
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 text as the bitwise majority of its shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace, with A to Z lowercased. Repeated shingles
    count every time, and ties resolve to 0. A text shorter than ``shingle_words`` is a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [_simhash(doc_text.lower().split(), shingle_words) for doc_text in texts]

    return make_text_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: Column | None = None,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id), ``kept`` (whether this is that document) and the document's ``key``. Texts
    with no words, including nulls, have fingerprint 0 and are matched like any other.
    If given, the binary ``text`` expression is fingerprinted instead of the document's text.
    """
    fingerprint_col = fingerprint(
        text_bytes() if text is None else text, shingle_words
    ).alias("node")
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("key").alias("first"), F.count("*").alias("members")
        )
    )
    duplicate_nodes_df = materialize(
        Lookup(
            _find_components(find_near_duplicate_edges(nodes_df, max_distance)), "node"
        )
        .join(nodes_df, "left")
        .filter("component IS NOT NULL OR members > 1")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    canonical_keys_df = duplicate_nodes_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labels_df = (
        Lookup(canonical_keys_df, "component")
        .join(duplicate_nodes_df.drop("first"))
        .drop("component")
    )
    canonical_key = F.coalesce("first", "key")
    return (
        Lookup(materialize(labels_df), "node")
        .join(fingerprints_df, "left")
        .select(
            F.col("key.doc_id").alias("doc_id"),
            F.col("node").alias("fingerprint"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == F.col("key")).alias("kept"),
            "key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row for the lowest-id document in each near-duplicate group, with all columns."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``source``, ``target``) between the distinct fingerprints in column ``node``
    that yield the same connected components as all pairs within ``max_distance``."""
    masks = ", ".join(f"{mask}L" for mask in block_masks(max_distance, nodes.count()))
    bucketed_df = nodes.selectExpr(
        "node", f"explode(array({masks})) AS mask"
    ).selectExpr("node", "xxhash64(mask, node & mask) AS bucket")
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        _tile_count(F.count("*")).alias("tiles")
    )
    skewed_buckets = Lookup(materialize(tile_counts_df.filter("tiles > 1")), "bucket")
    salted_df = skewed_buckets.join(bucketed_df, "left").selectExpr(
        "xxhash64(bucket, pmod(xxhash64(bucket, node), nvl(tiles, 1))) AS cell", "node"
    )
    edges_df = _links_in_cells(salted_df, max_distance)
    if skewed_buckets.is_empty:
        return edges_df
    components_df = materialize(_find_components(edges_df))
    members_df = Lookup(components_df, "node").join(
        skewed_buckets.join(bucketed_df, "semi"), "left"
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "node"))
    )
    star_edges_df = components_df.filter("node != component").selectExpr(
        "node AS source", "component AS target"
    )
    return star_edges_df.union(
        _links_in_cells(_candidate_tile_pairs(members_df), max_distance)
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any pair within ``max_distance`` matches under one.

    More blocks mean more masks but smaller buckets. The block count minimizes the estimated cost
    for ``num_fingerprints``: 5 masks for a million, 15 for a hundred million, 70 for 10**11.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")

    def estimate_cost(num_blocks: int) -> float:
        expected_collisions = num_fingerprints / 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + expected_collisions
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_components(edges: DataFrame) -> DataFrame:
    nodes_df = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return connected_components(nodes_df, edges)


def _tile_count(rows: Column) -> Column:
    return F.ceil(rows / TILE_ROWS)


def _candidate_tile_pairs(members: DataFrame) -> DataFrame:
    """Assign nodes to cells (tile pairs) covering every pair in a ``bucket`` but core-core pairs.

    The core is the bucket's largest ``component``. Its tiles are numbered after the non-core ones.
    """
    layouts_df = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("core"),
            _tile_count(F.max("count")).alias("core_tiles"),
            _tile_count(F.sum("count") - F.max("count")).alias("loose_tiles"),
        )
        .filter("loose_tiles > 0")
    )
    tile_pairs_df = (
        Lookup(layouts_df, "bucket")
        .join(members)
        .selectExpr(
            "node",
            "bucket",
            """IF(component = core,
            loose_tiles + pmod(xxhash64(node), core_tiles),
            pmod(xxhash64(node), loose_tiles)) AS tile""",
            "explode(sequence(0L, loose_tiles + IF(component = core, 0, core_tiles) - 1)) AS other",
        )
    )
    cell = F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
    return tile_pairs_df.select(cell.alias("cell"), "node")


def _links_in_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    partitioned_df = cells.repartition("cell").sortWithinPartitions("cell")
    return materialize(
        partitioned_df.mapInArrow(verify, "source bigint, target bigint").distinct()
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify pairs within each cell and link each fingerprint to its local component's minimum."""
    for cells, fingerprints in _rebatch_by_cell(batches):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(cells))
        for offset in count(1):
            rows = rows[rows + offset < len(cells)]
            rows = rows[cells[rows] == cells[rows + offset]]
            if not len(rows):
                break
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matched_rows = rows[distances <= max_distance]
            left_roots = roots[node_indices[matched_rows]]
            right_roots = roots[node_indices[matched_rows + offset]]
            if (left_roots != right_roots).any():
                roots = label_local_components(len(nodes), left_roots, right_roots)[
                    roots
                ]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[roots][is_non_root]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (cell, fingerprint) rows so that no cell is split across batches."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_cell_start]
        pending = rows[:, last_cell_start:]
    yield pending
