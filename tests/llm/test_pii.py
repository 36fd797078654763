"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re

from tests.helpers import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, listed, edge_case_rows
from tillhouse.llm.pii import find_pii, mask_pii


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(digits):
    luhn_sum = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: is_valid_card_number(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(docs_df, *fields):
    rows = listed(find_pii(docs_df), "doc_id", "spans")
    return [
        (doc_id, [tuple(span[f] for f in fields) for span in spans])
        for doc_id, spans in rows
    ]


def test_spans_match_reference_regexes_on_fuzzed_text(spark):
    fragments = [
        *"@.+-_ ()7\né😀",
        "a.b",
        "a@b.c",
        "00",
        "256",
        "1.2.3.4",
        "+1 (555) 010-0199",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "30569309025904",
        " sample ",
        " order ",
        " sum ",
        " build ",
    ]
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1500)
    ]
    actual = [
        (doc_id, [span for span in spans if span[0] in REFERENCE_RECOGNIZERS])
        for doc_id, spans in collect_spans(
            documents(spark, rows), "kind", "start", "end"
        )
    ]
    assert {span[0] for _, spans in actual for span in spans} == set(
        REFERENCE_RECOGNIZERS
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force_pii_spans(text)) for doc_id, text in rows
    )


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "4111-1111-1111-1111": [("card", 0.75)],
        "My VISA: 4111-1111-1111-1111": [("card", 1.0)],
        "tracking 4111-1111-1111-1111": [("card", 0.5)],
        "card 4111-1111-1111-1112": [],
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "account GB83WEST12345698765432": [],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "Call (555) 010-0199.": [("local_phone", 0.6)],
        "recall 555 010 0199": [],
    }
    actual = collect_spans(documents(spark, list(enumerate(expected))), "kind", "score")
    assert actual == list(enumerate(expected.values()))


def test_handles_long_repetitive_text_and_many_matches(spark):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "(" * 200_000,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(repetitive_texts, 20),
        (30, "é a@b.c" * 20_000),
    ]
    actual = collect_spans(
        corpora.make_df_with_conflicting_columns(spark, rows), "start", "end"
    )
    expected = {22: [(0, 200_003)], 30: [(7 * n + 2, 7 * n + 7) for n in range(20_000)]}
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected.get(doc_id, [])) for doc_id, _ in rows
    )


def test_masking_merges_overlapping_spans_and_uses_no_python_udfs(spark):
    rows = [(1, "😀 me@10.0.0.1, 10.0.0.2"), (2, "nothing"), (3, ""), (4, None)]
    masked_df = mask_pii(documents(spark, rows), "#")
    assert listed(masked_df) == [(1, "😀 #, #"), *rows[1:]]
    assert not re.search("Python|Arrow", get_physical_plan(masked_df))


def test_context_window_extends_past_other_numbers_in_both_directions(spark):
    expected = {
        "SSN 123-45-6789, 234-56-7890": "SSN #, #",
        "Phone (home): 555-123-4567": "Phone (home): #",
        "😀 fax 555-010-0198, 555-010-0199": "😀 fax #, #",
        "123-45-6789 is my SSN": "# is my SSN",
        "Order 17, call 555-010-0199 about the invoice": "Order 17, call # about the invoice",
        f"ssn{'😀' * 37}123-45-6789": f"ssn{'😀' * 37}#",
        f"123-45-6789{'😀' * 37}ssn": f"#{'😀' * 37}ssn",
    }
    unchanged = [
        f"ssn{' ' * 38}123-45-6789{' ' * 38}ssn",
        "tracking 555-010-0199, or call",
    ]
    unchanged += [f"recall{' ' * 36}555-010-0199{' ' * 37}telling"]
    masked_df = mask_pii(
        documents(spark, list(enumerate([*expected, *unchanged]))), "#"
    )
    assert listed(masked_df) == sort_rows(enumerate([*expected.values(), *unchanged]))
