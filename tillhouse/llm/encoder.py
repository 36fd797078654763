"""Batch encoding of texts to token ids, with a fast path for plain byte-level BPE tokenizers."""

from __future__ import annotations

import json
import re
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's regex, and the bytes it remaps to code points from 256 upwards.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_INVISIBLE_BYTES = (*range(33), *range(127, 161), 173)
# UTF-8 whitespace starts with one of these. A space before any other byte always starts a token.
_WHITESPACE_LEAD_BYTES = bytes([*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_START = re.compile(b" [^%s]|\\Z" % re.escape(_WHITESPACE_LEAD_BYTES))

_LONG_RUN_LENGTH = 500
_LONG_RUN = re.compile(rf"\S{{{_LONG_RUN_LENGTH}}}|\s{{{_LONG_RUN_LENGTH}}}")


class Encoder:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    Falls back to that library for cases :class:`_ByteLevelBpe` can't handle: other models, texts
    containing an added token, and texts with very long runs of whitespace or non-whitespace, on
    which tiktoken takes quadratic time or overflows its stack.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        ranks = _merge_ranks(config)
        self._bpe = _ByteLevelBpe(ranks) if ranks else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        plain_texts = list(filter(self._is_plain, texts)) if self._bpe else []
        ids_by_text = (
            dict(zip(plain_texts, self._bpe.encode(plain_texts), strict=True))
            if plain_texts
            else {}
        )
        return [
            ids_by_text[text] if text in ids_by_text else self._encode_whole(text)
            for text in texts
        ]

    def _is_plain(self, text: str) -> bool:
        long_runs = (
            _LONG_RUN.match(text, pos) for pos in range(0, len(text), _LONG_RUN_LENGTH)
        )
        return not any(long_runs) and not any(token in text for token in self._added)

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class _ByteLevelBpe:
    """Deduplicates the words in a batch of texts and encodes them in a single tiktoken call."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "ranked",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        head_ids, tails = [], []
        for text in map(str.encode, texts):
            split_pos = _WORD_START.search(text).start()
            head_ids.append(self._ids(text[:split_pos]))
            tails.append(text[split_pos:])
        data = np.frombuffer(b"".join(tails), np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        offsets = np.append(
            spaces[~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))], len(data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ids_by_word = self._word_ids(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        tail_ends = ids_by_word.offsets.to_numpy()[
            np.searchsorted(offsets, np.cumsum(list(map(len, tails))))
        ]
        tail_ids = np.split(ids_by_word.values.to_numpy(), tail_ends[:-1])
        return [np.concatenate(pair) for pair in zip(head_ids, tail_ids, strict=True)]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        _, offsets_buffer, data_buffer = dict_array.dictionary.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(dict_array.dictionary) + 1
        )
        ids = self._ids(data_buffer.to_pybytes()[: byte_offsets[-1]])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets, ids).take(dict_array.indices)

    def _ids(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), disallowed_special=())


def _merge_ranks(config: dict[str, Any]) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return None
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if ids != sorted(set(ids)) or len(byte_tokens) != 256:
        return None
    byte_decoder = dict(enumerate(_INVISIBLE_BYTES, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }
