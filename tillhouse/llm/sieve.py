"""A Bloom filter of benchmark n-grams, used to cheaply rule out uncontaminated texts.

There are no false negatives. With one byte of filter per byte of benchmark text, the false
positive rate is below one in a million n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import xxhash

from tillhouse.llm.suffix_automaton import BenchmarkItem
from tillhouse.llm.texts import mix64

_NUM_PROBES = 8


class WindowBloomFilter:
    """An n-gram Bloom filter of ``size`` bytes. The false positive rate grows as it fills."""

    def __init__(self, size: int) -> None:
        self._bits = np.zeros(size, np.uint8)
        self._windows: set[int] = set()

    def add(self, items: Sequence[BenchmarkItem]) -> None:
        """Insert every n-gram of each item, where n is the item's ``window``."""
        for window_size in {item.window for item in items}:
            self._windows.add(window_size)
            texts = [item.words for item in items if item.window == window_size]
            for hashes, _ in _hash_ngrams(texts, {window_size}):
                for _ in range(_NUM_PROBES):
                    hashes = mix64(hashes)
                    np.bitwise_or.at(self._bits, *self._places(hashes))

    def suspects(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Return whether each text, given as a word sequence, may contain a benchmark n-gram."""
        is_candidate = np.zeros(len(texts), bool)
        for hashes, text_indices in _hash_ngrams(texts, self._windows):
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                byte_indices, bit_masks = self._places(hashes)
                is_set = (self._bits[byte_indices] & bit_masks) > 0
                hashes = hashes[is_set]
                text_indices = text_indices[is_set]
            is_candidate[text_indices] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bits), (1 << (hashes & 7)).astype(np.uint8)


def _hash_ngrams(
    texts: Sequence[Sequence[bytes]], sizes: set[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the n-gram hashes and the indices of their source texts."""
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64
    )
    hashes = word_hashes
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            start_text_indices = text_indices[: len(hashes)]
            end_text_indices = text_indices[size - 1 :]
            is_same_text = start_text_indices == end_text_indices
            yield hashes[is_same_text], end_text_indices[is_same_text]
        hashes = mix64(hashes[:-1]) + word_hashes[size:]
