"""Substring deduplication with sharded Aho-Corasick automata.

Repeated passages are confirmed by counting (see ``passages``) and compiled into many small
automata. Scanning every document with every automaton would be quadratic in corpus size, so each
automaton scans only the document segments in which one of its passages can start.
Only exact matches are removed.
"""

from __future__ import annotations

import hashlib
import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import merged_spans
from tillhouse.llm.excision import remove_spans, make_translation_table
from tillhouse.llm.frames import join_results, document_key
from tillhouse.llm.passages import (
    extract_span_texts,
    find_repeated_passages,
    find_candidate_regions,
    hash_region_windows,
)
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

WINDOW_WORDS = 20
# Target bytes of passage text per automaton.
SHARD_BYTES = 256 << 10
# A shard whose passages cover more corpus words than this is salted across several tasks (lanes).
LANE_WORDS = 1 << 20

_WORD_TABLE = make_translation_table(b" \t\n\v\f\r")
_LONG_WORD = re.compile(rb" [^ ]{64,}")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every word in an n-gram of ``window`` words that also occurs earlier.

    Occurrences are ordered by document id, then position. Duplicates are detected on the original
    input, before any removal. Adds the removed word ``spans`` and the counts ``n_words`` and
    ``n_removed``. Null texts and texts shorter than ``window`` are unchanged. Duplicate rows are
    treated as the same document, so they don't cause removals in each other.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    regions_df = find_candidate_regions(docs, window)
    matches_df = materialize(
        occurrences(regions_df, find_repeated_passages(regions_df, window), window)
    )
    position = F.struct("key", "start")
    earliest_df = materialize(
        matches_df.groupBy("passage").agg(F.min(position).alias("earliest"))
    )
    duplicates_df = (
        Lookup(earliest_df, "passage")
        .join(matches_df)
        .filter(position != F.col("earliest"))
    )
    spans = merged_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    return remove_spans(
        join_results(
            docs, document_key(), materialize(duplicates_df.groupBy("key").agg(spans))
        ),
        _WORD_TABLE,
    )


def occurrences(regions: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Find all occurrences of each ``passage``, with document ``key``, ``start`` and ``end``."""
    sharded_df = _shard_passages(passages)
    first_windows = Lookup(
        sharded_df.selectExpr("passage AS window", "words", "shard", "lanes"), "window"
    )
    salt = F.pmod(F.xxhash64("region"), "lanes").alias("lane")
    candidate_span = F.struct("start", (F.col("start") + F.col("words")).alias("end"))
    routes_df = materialize(
        first_windows.join(hash_region_windows(regions, window))
        .repartition("region")
        .groupBy("region", "shard", salt)
        .agg(merged_spans(F.collect_list(candidate_span)).alias("spans"))
        .select("region", "shard", "lane", F.inline("spans"))
        .groupBy("region")
        .agg(F.collect_list(F.struct("start", "end", "shard", "lane")).alias("spans"))
    )
    segments_df = extract_span_texts(
        Lookup(routes_df, "region").join(regions)
    ).selectExpr("shard", "lane", "key", "offset + start AS offset", "text")
    patterns_df = sharded_df.selectExpr(
        "shard", "explode(sequence(0L, lanes - 1)) AS lane", "passage", "words", "text"
    )
    key_type = regions.schema["key"].dataType.simpleString()
    cogrouped = patterns_df.groupBy("shard", "lane").cogroup(
        segments_df.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        _matches, f"passage bigint, key {key_type}, start int, end int"
    )


def _shard_passages(passages: DataFrame) -> DataFrame:
    total_bytes = passages.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    shard = F.pmod("home", F.lit(max(1, math.ceil(total_bytes / SHARD_BYTES))))
    shard_words = F.sum(F.col("occurrences") * F.col("words")).over(
        Window.partitionBy("shard")
    )
    num_salts = F.ceil(shard_words / LANE_WORDS)
    return materialize(
        passages.withColumn("shard", shard).withColumn("lanes", num_salts)
    )


def _matches(passages: pa.Table, streams: pa.Table) -> pa.Table:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_index, text in enumerate(passages["text"].to_pylist()):
        automaton.add_word(_to_automaton_input(text), passage_index)
    automaton.make_automaton()

    matches = []
    for row_index, text in enumerate(streams["text"].to_pylist()):
        symbols = _to_automaton_input(text)
        char_offset = 0
        word_offset = 0
        for match_end, passage_index in automaton.iter(symbols):
            word_offset += symbols.count(" ", char_offset, match_end)
            char_offset = match_end
            matches += (passage_index, row_index, word_offset)
    passage_index, row_index, word_offset = np.array(matches, np.int32).reshape(-1, 3).T
    end = streams["offset"].to_numpy()[row_index] + word_offset
    return pa.table(
        {
            "passage": passages["passage"].take(passage_index),
            "key": streams["key"].take(row_index),
            "start": end - passages["words"].to_numpy()[passage_index],
            "end": end,
        }
    )


def _to_automaton_input(text: bytes) -> str:
    """Pad the text with spaces so that only whole words match. Long words are replaced by their
    SHA-256 digest to bound the automaton's depth."""
    normalized = _LONG_WORD.sub(
        lambda m: b" " + hashlib.sha256(m[0]).hexdigest().encode(), b" " + text
    )
    return normalized.decode("latin-1") + " "
