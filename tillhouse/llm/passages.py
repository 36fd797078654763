"""Finding repeated passages in a corpus without shuffling one row per word.

A window is a word n-gram of fixed size. Its anchor is the minimum hash of the shorter n-grams
inside it, so equal windows have equal anchors, and about seven neighbouring windows share one
(winnowing; Schleimer et al., 2003). Anchors are counted across all documents. Individual windows
are counted only in regions with a repeated anchor, which cover every repeated window.

Windows are counted by 64-bit hash. Words are split on ASCII whitespace and are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import merged_spans
from tillhouse.llm.frames import document_key, text_bytes
from tillhouse.llm.texts import find_run_bounds, mix64, iter_chunk_slices, make_text_udf
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

# A longer passage is reported in overlapping parts of at most this many windows.
PASSAGE_WINDOWS = 256

_COUNT_BATCH_BYTES = 4 << 20


def find_candidate_regions(docs: DataFrame, window: int) -> DataFrame:
    """Return the document regions that may contain a repeated window.

    Each row has a ``region`` id, the document ``key``, the ``offset`` of the region's first word
    in the document, and its words joined by single spaces as ``text``.
    """
    # Rows with the same id share their candidate spans, which can only make regions larger.
    owner = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias(
        "owner"
    )
    texts = docs.select(owner, document_key().alias("key"), text_bytes().alias("text"))
    anchor_spans = texts.drop("key").mapInArrow(
        partial(_iter_anchor_spans, window=window),
        "anchor bigint, owner bigint, start int, end int, recurs boolean",
    )
    is_repeated = F.col("recurs") | (
        F.count("*").over(Window.partitionBy("anchor")) > 1
    )
    candidate_spans = materialize(
        anchor_spans.withColumn("recurs", is_repeated)
        .filter("recurs")
        .groupBy("owner")
        .agg(merged_spans(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    regions = extract_span_texts(Lookup(candidate_spans, "owner").join(texts))
    region_id = F.monotonically_increasing_id().alias("region")
    return materialize(
        regions.select(region_id, "key", F.col("start").alias("offset"), "text")
    )


def find_repeated_passages(regions: DataFrame, window: int) -> DataFrame:
    """Find passages whose occurrences cover every occurrence of a repeated window.

    Windows are chained into a passage if they only ever occur consecutively. Returns the hash of
    the first window as ``passage``, the counts of ``words`` and ``occurrences``, the ``text``, and
    a ``home`` key shared by passages from the same part of a document.
    """
    partial_counts = regions.select("region", "text").mapInArrow(
        partial(_count_windows, window=window),
        "window bigint, region bigint, start int, occurrences int, before bigint",
    )
    # Rows are already pre-aggregated, so another map-side aggregation would only widen them.
    repeated_windows = (
        partial_counts.repartition("window")
        .groupBy("window")
        .agg(
            F.min("region").alias("region"),
            F.min_by("start", "region").alias("start"),
            F.sum("occurrences").alias("occurrences"),
            F.expr("min(before) = max(before) AND min(before) != 0").alias(
                "same_before"
            ),
        )
        .filter("occurrences > 1")
        .withColumn("part", F.floor(F.col("start") / PASSAGE_WINDOWS))
    )
    window_spec = Window.partitionBy("region", "part").orderBy("start")
    continues_chain = (
        F.col("same_before")
        & (F.lag("start").over(window_spec) == F.col("start") - 1)
        & (F.lag("occurrences").over(window_spec) == F.col("occurrences"))
    )
    chains = (
        repeated_windows.withColumn(
            "head", F.when(continues_chain, None).otherwise(F.col("start"))
        )
        .withColumn("head", F.max("head").over(window_spec))
        .groupBy("region", "part", "head", "occurrences")
        .agg(
            F.min_by("window", "start").alias("passage"),
            (F.max("start") + window).alias("end"),
        )
    )
    span = F.struct(
        F.col("head").alias("start"), "end", "passage", "occurrences", "part"
    )
    passage_spans = materialize(
        chains.groupBy("region").agg(F.collect_list(span).alias("spans"))
    )
    return materialize(
        extract_span_texts(Lookup(passage_spans, "region").join(regions)).select(
            "passage",
            (F.col("end") - F.col("start")).alias("words"),
            "occurrences",
            "text",
            F.xxhash64("region", "part").alias("home"),
        )
    )


def hash_region_windows(regions: DataFrame, window: int) -> DataFrame:
    """Return the hash of every ``window``, with its ``region`` and ``start`` in that region."""

    def iter_window_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _windows(batches, window):
            yield pa.record_batch(
                {name: chunk[name] for name in ("window", "region", "start")}
            )

    return regions.select("region", "text").mapInArrow(
        iter_window_positions, "window bigint, region bigint, start int"
    )


def extract_span_texts(df: DataFrame) -> DataFrame:
    """Explode ``spans`` into one row per span, with its fields and only its words as ``text``."""

    def process_batch(
        texts: list[bytes], starts: list[list[int]], ends: list[list[int]]
    ) -> list[list]:
        return [
            [b" ".join(words[start:end]) for start, end in zip(*bounds, strict=True)]
            for words, *bounds in zip(
                map(bytes.split, texts), starts, ends, strict=True
            )
        ]

    span_texts = make_text_udf(process_batch, "array<binary>")(
        "text", "spans.start", "spans.end"
    )
    return (
        df.withColumn("text", span_texts)
        .withColumn("excerpt", F.explode(F.arrays_zip("spans", "text")))
        .select(*df.drop("spans", "text").columns, "excerpt.spans.*", "excerpt.text")
    )


class _WordBatch:
    """Concatenated word hashes for a batch of texts, and the windows within each text."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        words = [text.split() for text in texts]
        word_counts = np.array([len(text_words) for text_words in words])
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(words))
        self.hashes = np.fromiter(hashes, np.uint64, word_counts.sum())
        window_counts = np.maximum(word_counts - window + 1, 0)
        self.text_of = np.repeat(np.arange(len(texts)), window_counts)
        self.start = (
            np.arange(window_counts.sum())
            - (np.cumsum(window_counts) - window_counts)[self.text_of]
        )
        self.first_word = (
            self.start + (np.cumsum(word_counts) - word_counts)[self.text_of]
        )

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes).view(np.int64)


def _iter_anchor_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans of consecutive windows that share an anchor.

    An anchor repeated within a batch is flagged locally. Its first row keeps the original key so
    that other batches can match it, and the remaining rows are salted to avoid hot keys.
    """
    for batch in batches:
        spans = pa.concat_batches(
            [_anchor_runs(batch[s], window) for s in iter_chunk_slices(batch["text"])]
        )
        anchors = spans["anchor"].to_numpy()
        _, first_indices, group_ids, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        salted_anchors = anchors + np.arange(len(anchors)) - first_indices[group_ids]
        salted_spans = spans.set_column(0, "anchor", pa.array(salted_anchors))
        yield salted_spans.append_column("recurs", pa.array(counts[group_ids] > 1))


def _anchor_runs(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = _WordBatch(docs["text"].to_pylist(), window)
    anchor_size = max(1, 2 * window // 5)
    ngram_hashes = words.run_hashes(anchor_size)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window - anchor_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    anchors = min_hashes[words.first_word]
    # A run also ends when the window slides past its anchor, so no run contains duplicate windows.
    is_last = ngram_hashes[words.first_word] == anchors
    run_starts, run_ends = find_run_bounds(
        anchors + words.text_of + np.cumsum(is_last) - is_last
    )
    return pa.record_batch(
        {
            "anchor": anchors[run_starts],
            "owner": docs["owner"].take(words.text_of[run_starts]),
            "start": words.start[run_starts].astype(np.int32),
            "end": (words.start[run_ends - 1] + window).astype(np.int32),
        }
    )


def _windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield all windows, with the preceding word's hash as ``before`` (0 at a region's start)."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _COUNT_BATCH_BYTES):
            words = _WordBatch(batch["text"][chunk_slice].to_pylist(), window)
            yield {
                "window": words.run_hashes(window)[words.first_word],
                "region": batch["region"][chunk_slice].to_numpy()[words.text_of],
                "start": words.start.astype(np.int32),
                "before": words.hashes.view(np.int64)[words.first_word - 1]
                * (words.start > 0),
            }


def _count_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window's count and first position per chunk; ``before`` is 0 if it varies."""
    for chunk in _windows(batches, window):
        order = np.lexsort([chunk["region"], chunk["window"]])
        run_starts, run_ends = find_run_bounds(chunk["window"][order])
        prev_hashes = chunk["before"][order]
        same_prev_word = np.minimum.reduceat(
            prev_hashes, run_starts
        ) == np.maximum.reduceat(prev_hashes, run_starts)
        positions = {
            name: chunk[name][order[run_starts]]
            for name in ("window", "region", "start")
        }
        counts = {
            "occurrences": (run_ends - run_starts).astype(np.int32),
            "before": prev_hashes[run_starts] * same_prev_word,
        }
        yield pa.record_batch(positions | counts)
