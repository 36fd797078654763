"""Removing word spans from documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unused_column_name, text_bytes
from tillhouse.llm.texts import make_text_udf

SPANS_TYPE = "array<struct<start:int,end:int>>"

_SPACE = ord(" ")


def make_translation_table(separators: bytes, fold_case: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps all ``separators`` to spaces."""
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def remove_spans(docs: DataFrame, translation_table: bytes) -> DataFrame:
    """Remove the words in column ``spans`` from ``text``, and add ``n_words`` and ``n_removed``.

    Spans use zero-based word offsets, as tokenised by ``translation_table``, and must be sorted and
    non-overlapping. Each span is removed along with its trailing separators. All other bytes are
    preserved, and null text stays null.
    """

    def process_batch(
        texts: list[bytes], spans: list[list[dict[str, int]]]
    ) -> list[tuple]:
        return [
            _cut(text, doc_spans, translation_table)
            for text, doc_spans in zip(texts, spans, strict=True)
        ]

    temp_col = unused_column_name(docs, "_cut")
    remove_spans_udf = make_text_udf(
        process_batch, "struct<words:bigint,removed:bigint,rest:binary>"
    )
    output_columns = {
        "text": F.coalesce(F.col(temp_col)["rest"].cast("string"), "text"),
        "n_words": F.col(temp_col)["words"],
        "n_removed": F.col(temp_col)["removed"],
    }
    return (
        docs.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))
        .withColumn(temp_col, remove_spans_udf(text_bytes(), "spans"))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _cut(
    text: bytes, spans: Sequence[Mapping[str, int]], translation_table: bytes
) -> tuple[int, int, bytes | None]:
    in_word = (
        np.frombuffer(b" " + text.translate(translation_table), np.uint8) != _SPACE
    )
    is_word_start = in_word[1:] > in_word[:-1]
    if not spans:
        return np.count_nonzero(is_word_start), 0, None
    offsets = np.append(np.flatnonzero(is_word_start), len(text))
    retained_starts = [0, *(offsets[span["end"]] for span in spans)]
    retained_ends = [*(offsets[span["start"]] for span in spans), len(text)]
    retained_text = b"".join(
        text[start:end]
        for start, end in zip(retained_starts, retained_ends, strict=True)
    )
    return (
        len(offsets) - 1,
        sum(span["end"] - span["start"] for span in spans),
        retained_text,
    )
