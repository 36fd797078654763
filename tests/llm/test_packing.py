import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import sort_rows, listed, edge_case_rows, random_text
from tillhouse.llm import patterns
from tillhouse.llm.encoder import Encoder
from tillhouse.llm.packing import pack_pieces, assemble_sequences
from tillhouse.llm.tokens import TOKENIZER_FILE, tokenize_into_pieces
from tillhouse.session import create_local_df, materialize


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))
    fragments = [
        *"    \n\n\t\r\xa0\xa0\x85\x1c\u2003\u180e'.,é😀7я語\u3000",
        "'s",
        "'ll",
        "the",
        "Word",
    ]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += ["a  <|endoftext|> b", "ab" * 50_000, " " * 1_100_000 + "a"]
    for batch in (texts, [""], ["word"], []):
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder.encode(batch)] == [
            encoding.ids for encoding in expected
        ]


@pytest.mark.parametrize("scale", [0, 0.05, 3, 10**9])
@pytest.mark.parametrize("capacity", [1, 7, 200])
def test_packing_plan_covers_all_pieces_within_tolerance_of_best_fit(capacity, scale):
    rng = np.random.default_rng(9)
    for peak_fraction in (0.05, 0.3, 0.45, 0.8):
        length_weights = np.exp(
            -(((np.linspace(0, 1, capacity + 1) - peak_fraction) / 0.25) ** 2)
        )
        histogram = rng.poisson(scale * length_weights) * (np.arange(capacity + 1) > 0)
        plan, packed_counts = patterns.plan_packing(histogram), np.zeros_like(histogram)
        for pattern, repeats in plan:
            assert sum(pattern) <= capacity and repeats > 0
            np.add.at(packed_counts, list(pattern), repeats)
        assert (packed_counts == histogram).all()
        best_fit_count = sum(
            repeats for _, repeats in patterns.best_fit_decreasing(histogram)
        )
        assert sum(repeats for _, repeats in plan) <= 1.005 * best_fit_count + 1


def test_packing_plan_beats_best_fit_when_only_triples_fill_a_sequence():
    histogram = np.bincount([40, 30, 30] * 1200, minlength=101)
    assert patterns.plan_packing(histogram) == [((40, 30, 30), 1200)]
    assert (
        sum(repeats for _, repeats in patterns.best_fit_decreasing(histogram)) == 1400
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *edge_case_rows(),
        *((100 + n, random_text(n, n)) for n in range(90)),
        (200, " the" * 63),
    ]
    packed_df = materialize(
        pack_pieces(
            tokenize_into_pieces(
                corpora.make_df_with_conflicting_columns(spark, rows), 64, 2
            ),
            64,
        )
    )
    sequences = {
        seq_id: unpack_token_ids(ids)
        for seq_id, ids in listed(assemble_sequences(packed_df), "sequence_id", "ids")
    }
    placements = listed(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece, sequences[seq_id][offset : offset + length])
        for *piece, seq_id, offset, length in placements
    ]

    tokenizer, expected = Tokenizer.from_str(read_tokenizer_definition()), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, start, ids[start : boundaries[n + 1]])
            for n, start in enumerate(boundaries[:-1])
        ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(piece[-1]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= total_tokens / 64 + 5
    )


def test_identical_pieces_are_packed_without_gaps(spark):
    pieces_df = corpora.make_df_with_conflicting_columns(
        spark, [(1,)] * 500, {"number": "bigint"}
    )
    packed_df = pack_pieces(pieces_df.withColumn("length", pieces_df.number * 3), 10)
    offsets = defaultdict(list)
    for seq_id, offset, row in listed(packed_df, "sequence_id", "offset", "row"):
        offsets[seq_id, row].append(offset)
    assert Counter(map(tuple, offsets.values())) == {(0, 3, 6): 166, (0, 3): 1}


def test_pack_pieces_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(0,), (5,), (11,), (None,)], {"length": "int"}), 10
        )
