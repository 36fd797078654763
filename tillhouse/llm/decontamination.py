"""Benchmark decontamination: remove text that overlaps test items from training documents.

Each document is scanned map-side with a suffix automaton of the items, so only matches are
shuffled. A benchmark too large for one automaton is sharded across several. The shards share a
pass over the corpus, in which a Bloom filter excludes documents that none of them could match.
Automata and Bloom filters are built on executors and saved to the shared folder for the scan tasks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import merged_spans
from tillhouse.llm.excision import SPANS_TYPE, remove_spans, make_translation_table
from tillhouse.llm.frames import join_results, document_key, text_bytes
from tillhouse.llm.prebuilt import PrebuiltArtifact, build_by_group
from tillhouse.llm.sieve import WindowBloomFilter
from tillhouse.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tillhouse.llm.texts import iter_chunk_slices, make_text_udf
from tillhouse.session import materialize

MIN_WORDS = 10
MIN_COVERAGE = 1.0
# Bytes of item text per automaton. The automaton uses about 100 times as much memory in each task.
AUTOMATON_BYTES = 2 << 20
# Number of automata sharing one Bloom filter, which is as large as their item text: at most 32 MiB.
AUTOMATA_PER_PASS = 16

_WORD_TABLE = make_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)
_MATCH_SCHEMA = f"struct<spans:{SPANS_TYPE},item_ids:array<string>,longest_match:int>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find the documents that overlap a benchmark item (``item_id``, ``text``).

    A word sequence shared with an item is a match if it has at least ``min_words`` words or
    covers at least the fraction ``min_coverage`` of the item. Items without words match nothing.
    Items with a null id are matched but omitted from ``item_ids``; duplicate ids are listed once.

    Returns one row per contaminated document: its ``key``, the matched word ``spans``, the
    ``item_ids`` as sorted strings, and the length in words of its ``longest_match``.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A quotation has at least one word, and a coverage above 0 and up to 1"
        )
    shard_matches = _match_with_automata(docs, benchmark, min_words, min_coverage)
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("key")
        .agg(
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.max("longest_match").alias("longest_match"),
        )
    )
    return materialize(matches.withColumn("spans", merged_spans(F.col("spans"))))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return every document with the spans from ``find_contamination`` removed from ``text``.

    Adds ``spans``, ``item_ids`` and ``longest_match``, which are empty or 0 for a clean document,
    and the counts ``n_words`` and ``n_removed``. Duplicate rows have the same spans removed.
    """
    matches = find_contamination(docs, benchmark, min_words, min_coverage)
    defaults = {
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
        "longest_match": F.zeroifnull("longest_match"),
    }
    return remove_spans(
        join_results(docs, document_key(), matches).withColumns(defaults), _WORD_TABLE
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the documents that match a benchmark item and return the rest unchanged.

    This is safer than removing spans: the text around a matched question often leaks its answer.
    """
    matches = find_contamination(docs, benchmark, min_words, min_coverage)
    return join_results(docs, document_key(), matches.select("key"), "anti")


def _match_with_automata(
    docs: DataFrame, benchmark: DataFrame, min_words: int, min_coverage: float
) -> Iterator[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    shards = range(max(1, math.ceil(total_bytes / AUTOMATON_BYTES)))
    passes = [
        shards[start : start + AUTOMATA_PER_PASS]
        for start in shards[::AUTOMATA_PER_PASS]
    ]
    bloom_bytes = {
        i: len(group) * AUTOMATON_BYTES
        for i, group in enumerate(passes)
        if len(group) > 1
    }

    def make_item(item_id: str | None, text: bytes) -> BenchmarkItem:
        words = bytes(text).translate(_WORD_TABLE).split()
        return BenchmarkItem(
            item_id, words, min(min_words, math.ceil(min_coverage * len(words)))
        )

    def iter_items(batch: pa.RecordBatch) -> Iterator[BenchmarkItem]:
        return map(make_item, batch["item_id"].to_pylist(), batch["text"].to_pylist())

    def build_automaton(_: int, batches: Iterable[pa.RecordBatch]) -> SuffixAutomaton:
        return SuffixAutomaton(
            [item for batch in batches for item in iter_items(batch)]
        )

    def build_bloom_filter(
        pass_id: int, batches: Iterable[pa.RecordBatch]
    ) -> WindowBloomFilter:
        bloom_filter = WindowBloomFilter(bloom_bytes[pass_id])
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                bloom_filter.add(list(iter_items(batch[chunk_slice])))
        return bloom_filter

    shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(len(shards)))
    automata = build_by_group(items, shard_key, build_automaton)
    bloom_filters = {}
    if bloom_bytes:
        pass_key = F.floor(shard_key / AUTOMATA_PER_PASS)
        bloom_filters = build_by_group(
            items.filter(pass_key.isin(*bloom_bytes)), pass_key, build_bloom_filter
        )
    if not automata:
        null_match = F.lit(None).cast(_MATCH_SCHEMA).alias("found")
        yield docs.limit(0).select(document_key().alias("key"), null_match).select(
            "key", "found.*"
        )
    for pass_id, pass_shards in enumerate(passes):
        candidates = (
            materialize(_filter_candidates(docs, bloom_filters[pass_id]))
            if pass_id in bloom_filters
            else docs
        )
        yield from (
            materialize(_hits(candidates, automata[shard]))
            for shard in pass_shards
            if shard in automata
        )


def _filter_candidates(
    docs: DataFrame, bloom_filter: PrebuiltArtifact[WindowBloomFilter]
) -> DataFrame:
    def flag_candidates(texts: list[bytes]) -> list[bool]:
        return bloom_filter.value.suspects(
            [text.translate(_WORD_TABLE).split() for text in texts]
        ).tolist()

    return docs.select("doc_id", "text").filter(
        make_text_udf(flag_candidates, "boolean")(text_bytes())
    )


def _hits(docs: DataFrame, automaton: PrebuiltArtifact[SuffixAutomaton]) -> DataFrame:
    def find_matches(texts: list[bytes]) -> list[tuple]:
        overlaps = (
            automaton.value.overlap(text.translate(_WORD_TABLE).split())
            for text in texts
        )
        return [
            (spans, sorted(item_ids - {None}), longest)
            for spans, item_ids, longest in overlaps
        ]

    match_udf = make_text_udf(find_matches, _MATCH_SCHEMA)
    scanned = docs.select(
        document_key().alias("key"), match_udf(text_bytes()).alias("found")
    )
    return scanned.filter("found.longest_match > 0").select("key", "found.*")
