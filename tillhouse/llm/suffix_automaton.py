"""A generalized suffix automaton over the words of benchmark items (Blumer et al., 1987).

It accepts every contiguous word sequence in any item, and has at most two states per item word.
Scanning a text with it gives the longest match ending at each word.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item. Any ``window`` consecutive words from it count as a match."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class Overlap(NamedTuple):
    """A text's matching word spans, the items they match, and the longest match length."""

    spans: list[tuple[int, int]]
    items: set[Hashable]
    longest: int


class SuffixAutomaton:
    """Finds a text's overlap with a set of benchmark items in a single pass over its words."""

    def __init__(self, items: Sequence[BenchmarkItem]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item.words:
                state = self._extend(state, word)
        self._owners: list[list[Hashable]] = []
        self._windows = self._windows_by_state(items)

    def overlap(self, words: Iterable[bytes]) -> Overlap:
        """Find all benchmark windows in ``words``, merging overlapping and adjacent spans."""
        spans: list[tuple[int, int]] = []
        matched_ids, longest = set(), 0
        windows = self._windows
        for end, state, length in self._matches(words):
            for size, window_id in windows[state]:
                if size <= length:
                    start = end - size
                    while spans and start <= spans[-1][1]:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
                    matched_ids.add(window_id)
                    longest = max(longest, length)
        return Overlap(
            spans,
            {name for window_id in matched_ids for name in self._owners[window_id]},
            longest,
        )

    def _matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end offset, state, length) for the longest match at each in-vocabulary word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[_ROOT]
        state, length = _ROOT, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, length = _ROOT, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            yield end, state, length

    def _windows_by_state(
        self, items: Sequence[BenchmarkItem]
    ) -> list[tuple[tuple[int, int], ...]]:
        """Map each state to the (size, id) of every window that is a suffix of its longest match."""
        window_ids: dict[tuple[int, int], int] = {}
        for item in items:
            state = _ROOT
            for end, word in enumerate(item.words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= item.window:
                    state = self._link[state]
                if end >= item.window:
                    window_id = window_ids.setdefault(
                        (state, item.window), len(window_ids)
                    )
                    if window_id == len(self._owners):
                        self._owners.append([])
                    self._owners[window_id].append(item.name)
        windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._moves)
        for (state, size), window_id in window_ids.items():
            windows[state] += ((size, window_id),)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] += windows[self._link[state]]
        return windows

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        state = self._add_state(self._longest[last] + 1, _ROOT, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, source: int, word: bytes) -> int:
        """Return the state whose longest match is ``source``'s plus ``word``, cloning if needed."""
        target = self._moves[source][word]
        if self._longest[target] == self._longest[source] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            self._longest[source] + 1, self._link[target], transitions
        )
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
