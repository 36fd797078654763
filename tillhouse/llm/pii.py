"""PII detection and masking using only SQL expressions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator confirms them, and context words
raise or lower each span's score. The patterns are possessive and only match from the start of a
run of their characters, so long runs cause neither quadratic backtracking nor stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, merged_spans, running_totals
from tillhouse.llm.frames import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25


def digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Build a validator that checks the number of digits in a span."""
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def is_card_number(value: Column) -> Column:
    """Check whether a span has 14 to 19 digits that pass the Luhn check."""

    def to_luhn_term(digit: Column, idx: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(digit_count_validator(14, 19)(value), checksum % 10 == 0).otherwise(
        False
    )


def is_iban(value: Column) -> Column:
    """Check whether a span has a valid IBAN length and passes the mod-97 check."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(value: Column) -> Column:
    """Check whether every octet is at most 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_social_security_number(value: Column) -> Column:
    """Check that no part of the SSN is in a range that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one PII type. ``score`` is a valid span's base score, before context."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    words_for: str
    words_against: str


# The first five types reach MIN_SCORE in any context. The last two need a positive context word.
RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        words_for="mail email contact write correo courriel kontakt",
        words_against="example sample placeholder",
    ),
    PiiRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        0.75,
        words_for="ip address host client server login",
        words_against="version release section build",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.75,
        words_for="card visa mastercard amex credit debit karte carte tarjeta",
        words_against="order tracking serial invoice",
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        digit_count_validator(10, 15),
        0.75,
        words_for="phone tel call mobile fax telefon téléphone teléfono",
        words_against="sum total balance",
    ),
    PiiRecognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)(?![A-Za-z0-9])",
        is_iban,
        0.85,
        words_for="iban account bank konto compte cuenta",
        words_against="example sample placeholder",
    ),
    PiiRecognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        is_social_security_number,
        0.35,
        words_for="ssn social taxpayer",
        words_against="order tracking serial invoice",
    ),
    PiiRecognizer(
        "local_phone",
        r"[+(0-9][ ().0-9-]{8,}[0-9]|[+(0-9][ ().0-9-]*+",
        lambda value: ~value.startswith("+") & digit_count_validator(10, 11)(value),
        0.35,
        words_for="phone tel call mobile fax telefon téléphone teléfono",
        words_against="order tracking serial invoice ip",
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``score``) in start, then recognizer, order.

    Offsets are zero-based character positions with exclusive ends. Matches of one type are leftmost
    and non-overlapping; a match that fails validation is dropped entirely. Types may overlap.
    """
    candidates = F.concat(
        *(
            _find_validated_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    scored = let(candidates, lambda spans: _score_spans(text, spans, recognizers))
    sorted_spans = F.sort_array(
        F.filter(scored, lambda span: span["score"] >= min_score)
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` to each row independently (see ``detect_pii_spans``). Null text has none."""
    return docs.withColumn(
        "spans", detect_pii_spans(text_or_empty(), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    mask: str = "[private]",
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each merged PII span in ``text`` with ``mask``. Null text stays null."""

    def apply_mask(spans: Column) -> Column:
        def extract_unmasked_segments(chars: Column) -> Column:
            starts = F.array_prepend(spans["end"], 0)
            ends = F.array_append(spans["start"], F.size(chars))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_join(
                    F.slice(chars, start + 1, end - start), ""
                ),
            )

        segments = let(F.split("text", ""), extract_unmasked_segments)
        return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(
            F.col("text")
        )

    spans = let(detect_pii_spans(text_or_empty(), recognizers, min_score), merged_spans)
    return docs.withColumn("text", let(spans, apply_mask))


def _find_validated_spans(text: Column, recognizer: PiiRecognizer, rank: int) -> Column:
    """Return a span for each regex match that passes the recognizer's validator."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        # Spark doesn't expose match offsets, so derive them from cumulative gap and match lengths.
        segment_lengths = F.transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        spans = F.transform(
            running_totals(segment_lengths),
            lambda end, idx: F.struct(
                (end - F.length(matches[idx])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.name).alias("kind"),
            ),
        )
        return F.filter(spans, lambda _, idx: recognizer.is_valid(matches[idx]))

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, recognizer.pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_spans(
    text: Column, spans: Column, recognizers: Sequence[PiiRecognizer]
) -> Column:
    """Add a ``score`` to each span based on the text before and after it."""

    def add_score(span: Column, chars: Column) -> Column:
        def extract_context(start: Column) -> Column:
            # Read one extra character to detect whether the context boundary splits a word.
            indices = F.sequence(start, start + CONTEXT_CHARACTERS)
            return F.array_join(
                F.transform(indices, lambda idx: F.get(chars, idx)), "", " "
            )

        def compute_score(contexts: Column) -> Column:
            scores = (
                _context_score(recognizer, contexts[0], contexts[1])
                for recognizer in recognizers
            )
            return F.coalesce(
                *(
                    F.when(span["rank"] == rank, score)
                    for rank, score in enumerate(scores)
                )
            )

        contexts = F.array(
            extract_context(span["start"] - CONTEXT_CHARACTERS - 1),
            extract_context(span["end"]),
        )
        return span.withField("score", let(contexts, compute_score))

    # Split once, because substring would rescan the text from the start for every span.
    chars = F.when(F.size(spans) > 0, F.split(text, ""))
    return let(
        chars,
        lambda bound_chars: F.transform(
            spans, lambda span: add_score(span, bound_chars)
        ),
    )


def _context_score(recognizer: PiiRecognizer, before: Column, after: Column) -> Column:
    """Adjust the base score for context. Positive and negative context words cancel out, unless
    the last one before the span is positive."""

    def build_keyword_regex(words: str) -> str:
        return rf"(?<=.)\b(?:{'|'.join(words.split())})\b(?=.)" if words else "(?!)"

    def contains_any(words: str) -> Column:
        return (
            F.concat_ws(" ", before, after)
            .rlike(f"(?isU){build_keyword_regex(words)}")
            .cast("int")
        )

    follows_positive_word = before.rlike(
        f"(?isU){build_keyword_regex(recognizer.words_for)}(?!.*{build_keyword_regex(recognizer.words_against)})"
    )
    net_matches = contains_any(recognizer.words_for) - contains_any(
        recognizer.words_against
    )
    evidence = F.when(follows_positive_word, 1).otherwise(net_matches)
    return F.least(F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6), F.lit(1.0))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")
