import os
import random

import numpy as np

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    listed,
    edge_case_rows,
    random_text,
)
from tillhouse.llm import decontamination
from tillhouse.llm.sieve import WindowBloomFilter
from tillhouse.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tillhouse.session import create_local_df

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
TWELVE_WORD_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    *[(9, TWELVE_WORD_TEXT)] * 2,
    (10, "Ten, ELEVEN?"),
    (11, "?!"),
    (12, None),
    (None, "café noir"),
]


def test_suffix_automaton_matches_brute_force_window_search():
    rng = random.Random(5)
    for _ in range(400):
        vocab = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        texts = [
            rng.choices(vocab, k=rng.randrange(12)) for _ in range(rng.randrange(5))
        ]
        items = [
            BenchmarkItem(n, text, min(len(text), rng.randint(1, 6)))
            for n, text in enumerate(texts)
        ]
        words = rng.choices([*vocab * 4, b"z"], k=rng.randrange(30))
        expected_matches = [
            (item.name, range(pos, pos + item.window))
            for item in items
            for start in range(len(item.words) - item.window + 1)
            for pos in range(len(words))
            if item.words
            and words[pos:][: item.window] == item.words[start:][: item.window]
        ]
        overlap = SuffixAutomaton(items).overlap(words)
        assert overlap.items == {name for name, _ in expected_matches}
        covered = [pos for start, end in overlap.spans for pos in range(start, end)]
        assert covered == sorted(
            {pos for _, positions in expected_matches for pos in positions}
        )


def test_bloom_filter_flags_all_matches_with_false_positives_only_when_saturated():
    rng = random.Random(6)
    vocab = [b"a", b"b", b"c", b"d"]
    for _ in range(200):
        texts = [
            rng.choices(vocab, k=rng.randrange(14)) for _ in range(rng.randrange(12))
        ]
        items = [
            BenchmarkItem(0, text, min(len(text), rng.randint(2, 6)))
            for text in texts[:3]
        ]
        is_contaminated = (
            np.array([SuffixAutomaton(items).overlap(t).longest for t in texts]) > 0
        )
        large_filter = WindowBloomFilter(1000)
        saturated_filter = WindowBloomFilter(8)
        large_filter.add(items)
        saturated_filter.add(items)
        assert (large_filter.suspects(texts) == is_contaminated).all()
        assert saturated_filter.suspects(texts)[is_contaminated].all()


def test_automata_scan_only_candidates_from_their_pass(spark, monkeypatch):
    scanned_counts = []
    original_scan = decontamination._hits

    def scan_spy(docs, automaton):
        scanned_counts.append(docs.count())
        return original_scan(docs, automaton)

    monkeypatch.setattr(decontamination, "_hits", scan_spy)
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 1000)
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_PASS", 2)
    items = [(n, random_text(1000 + n, 30)) for n in range(20)]
    contaminated = [(100 + n, f"{random_text(n, 40)} {text}") for n, text in items]
    clean = [(200 + n, random_text(200 + n, 60)) for n in range(100)] + edge_case_rows()
    docs_df = documents(spark, contaminated + clean)
    filtered_df = decontamination.drop_contaminated(
        docs_df, create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert listed(filtered_df) == sort_rows(clean)
    assert len(scanned_counts) == 4 and sum(scanned_counts) == 2 * len(contaminated)


def test_span_removal_is_identical_with_single_and_multiple_automata(
    spark, monkeypatch
):
    rows = [
        (1, "So: ONE two-three four five six seven eight nine ten eleven. Done"),
        (2, "one two three four five six seven eight nine"),
        (3, "Café noir, CAFÉ noir"),
        (4, None),
    ]
    expected = [
        (1, "So: Done", 13, 11, ["10", "9"], 11),
        (2, rows[1][1], 9, 0, [], 0),
        (3, "CAFÉ noir", 4, 2, [], 2),
        (4, None, 0, 0, [], 0),
    ]
    columns = ("doc_id", "text", "n_words", "n_removed", "item_ids", "longest_match")
    docs_df = corpora.make_df_with_conflicting_columns(spark, rows)
    benchmark_df = create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert (
        listed(
            decontamination.remove_contaminated_spans(docs_df, benchmark_df), *columns
        )
        == expected
    )
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 30)
    assert (
        listed(
            decontamination.remove_contaminated_spans(docs_df, benchmark_df), *columns
        )
        == expected
    )


def test_lower_min_coverage_detects_partial_match_of_short_item(spark):
    docs_df = documents(spark, [(1, "a b c x"), (2, "a b x c d")])
    benchmark_df = create_local_df(spark, [(1, "a b c d e f")], BENCHMARK_SCHEMA)
    filtered_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, min_coverage=0.5
    )
    assert listed(filtered_df, "doc_id") == [(2,)]


def test_drop_contaminated_preserves_clean_rows(spark):
    matching_items = [
        (1, random_text(6, 40)),
        (2, " ".join(random_text(9, 120_000).split()[-10:])),
    ]
    docs_df = corpora.make_df_with_conflicting_columns(spark, edge_case_rows())
    filtered_df = decontamination.drop_contaminated(
        docs_df,
        create_local_df(spark, BENCHMARK_ITEMS + matching_items, BENCHMARK_SCHEMA),
    )
    clean = [
        row for row in edge_case_rows() if row[0] != 9 and row[1] != random_text(6, 40)
    ]
    assert listed(filtered_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean
    )


def test_automata_and_bloom_filters_are_built_only_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    for cls in (SuffixAutomaton, WindowBloomFilter):

        def executor_only_init(self, arg, original_init=cls.__init__):
            if os.getpid() == driver_pid:
                raise AssertionError("Built outside a task")
            original_init(self, arg)

        monkeypatch.setattr(cls, "__init__", executor_only_init)
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 30)
    docs_df = documents(
        spark, [(1, TWELVE_WORD_TEXT), (2, "a café noir"), (3, "clean")]
    )
    for items, expected_ids in ((BENCHMARK_ITEMS, [(3,)]), ([], [(1,), (2,), (3,)])):
        benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
        assert (
            listed(decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id")
            == expected_ids
        )
