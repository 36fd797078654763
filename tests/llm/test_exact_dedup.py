from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    by_id,
    documents,
    sort_rows,
    listed,
    edge_case_rows,
    split_words,
)
from tillhouse.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), by_id(row[0]))):
        groups["".join(split_words(row[1]))].append(row)
    return list(groups.values())


def expected_dedup_rows(rows):
    return sort_rows(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in brute_force_duplicate_groups(rows)
        for rank, (doc_id, _) in enumerate(group)
    )


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (11, "a b"),
        (13, "a  b"),
        (12, "ab\r\n"),
        (14, "a\u00a0b"),
        (15, "A b"),
        *edge_case_rows(),
    ]
    actual = listed(find_duplicate_groups(documents(spark, rows)), *COLUMNS)
    assert {(11, 12, 3, False), (12, 12, 3, True), (14, 14, 1, True)} <= set(actual)
    assert actual == expected_dedup_rows(rows)


def test_hash_collisions_and_hot_keys_do_not_merge_distinct_texts(spark, no_broadcasts):
    rows = [(n, "the same" if n % 3 == 0 else f"text {n % 700}") for n in range(1500)]
    groups_df = find_duplicate_groups(
        documents(spark, rows, 7), digest=lambda content: F.length(content) % 2
    )
    assert listed(groups_df, *COLUMNS) == expected_dedup_rows(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_drop_exact_duplicates_keeps_one_row_per_group_with_all_columns(spark, rows):
    deduped_df = drop_exact_duplicates(
        corpora.make_df_with_conflicting_columns(spark, rows)
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert listed(deduped_df) == sort_rows(
        (*group[0], *CONFLICTING_COLUMNS)
        for group in brute_force_duplicate_groups(rows)
    )
