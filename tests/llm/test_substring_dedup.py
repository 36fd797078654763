import random

from tests.llm import corpora
from tests.llm.corpora import (
    by_id,
    documents,
    apply_random_edits,
    sort_rows,
    listed,
    edge_case_rows,
    random_text,
    split_words,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_duplicate_substrings


def brute_force_substring_dedup(rows, window):
    seen_ngrams, result_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: by_id(row[0])):
        words, removed_indices = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen_ngrams:
                removed_indices.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result_by_row[row] = (row[0], len(words), len(removed_indices), remaining_words)
    return sort_rows(result_by_row[row] for row in rows)


def outcome(result_df):
    rows = listed(result_df, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*row[:3], split_words(row[3])) for row in rows)


def test_removes_duplicate_substrings_and_handles_edge_cases(spark):
    passage = random_text("passage", 20)
    long_text = random_text("long", 900)
    oversized_words = " ".join("y" * 30_000 + str(n) for n in range(21))
    rows = [
        (21, f"first {passage}"),
        (22, f"Before,\n\n{passage.replace(' ', chr(9))}  after\n"),
        (23, " ".join(passage.split()[:19]) + " short"),
        (24, f"x{passage}"),
        (25, passage.upper()),
        (26, "again " * 50),
        (27, f"{random_text(27, 7)} " * 9),
        (28, long_text),
        (29, apply_random_edits(long_text, 1, 6)),
        (30, oversized_words),
        (31, oversized_words + "z"),
        *edge_case_rows(),
    ]
    result_df = remove_duplicate_substrings(
        corpora.make_df_with_conflicting_columns(spark, rows)
    )
    assert outcome(result_df) == brute_force_substring_dedup(rows, 20)
    subset_df = result_df.filter("doc_id IN (1, 22, 26)")
    assert listed(subset_df, "doc_id", "text", "spans", "key") == [
        (1, None, [], "key"),
        (22, "Before,\n\nafter\n", [{"start": 1, "end": 21}], "key"),
        (26, "again ", [{"start": 1, "end": 50}], "key"),
    ]


def test_overlapping_duplicates_match_brute_force_across_shards_and_lanes(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "LANE_WORDS", 3000)
    rng = random.Random(4)
    frequent_passage = random_text("hot", 30, 9)
    rows = [
        (
            n,
            f"{random_text(n, rng.randrange(60), 2 + n % 5)} {frequent_passage * (n % 3 == 0)} {random_text(-n, 5, 9)}",
        )
        for n in rng.sample(range(1000), 400)
    ]
    assert outcome(
        remove_duplicate_substrings(documents(spark, rows, 5), window=6)
    ) == brute_force_substring_dedup(rows, 6)
