"""Vectorised tokenization and token hashing for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.texts import find_run_bounds, mix64

# Long texts are processed in chunks of about this size, split at a space where possible.
CHUNK_BYTES = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15


def build_byte_class_table(*byte_classes: bytes) -> bytes:
    """Build a table mapping bytes to 1-based class ids. Unlisted bytes map to 0 (delimiter)."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(byte_classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


class TokenBatch:
    """Tokens from a batch of text chunks. A token is a run of bytes of the same class.

    ``text_of`` holds each token's source text index; a text's tokens are contiguous and in order.
    """

    def __init__(
        self, chunks: list[tuple[int, bytes]], class_table: bytes, powers: np.ndarray
    ) -> None:
        data = b" ".join(chunk for _, chunk in chunks)
        class_ids = np.frombuffer(data.translate(class_table), np.uint8)
        starts, ends = find_run_bounds(class_ids)
        is_token = class_ids[starts] > 0
        self._starts = starts[is_token]
        self.sizes = (ends - starts)[is_token]
        chunk_ends = np.cumsum([len(chunk) + 1 for _, chunk in chunks])
        token_counts = np.diff(np.searchsorted(self._starts, chunk_ends), prepend=0)
        self.text_of = np.repeat([text_idx for text_idx, _ in chunks], token_counts)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * powers[0, : len(data)], out=self._sums[1:]
        )
        self._sums_before = self._sums[self._starts]
        self._unshift = powers[1, self._starts]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each token, or only its first ``prefix_bytes`` bytes if given."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        return mix64(
            (self._sums[self._starts + sizes] - self._sums_before) * self._unshift
        )


def tokenize_texts(texts: list[bytes], class_table: bytes) -> Iterator[TokenBatch]:
    """Tokenize ``texts``, yielding batches of bounded size."""
    max_batch_bytes = min(2 * CHUNK_BYTES, sum(len(text) + 1 for text in texts)) + 2
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
    powers = np.cumprod(np.broadcast_to(bases, (2, max_batch_bytes)), axis=1)
    buffer, buffered_bytes = [], 0
    for text_idx, text in enumerate(texts):
        for chunk in _split_into_chunks(text):
            buffer.append((text_idx, chunk))
            buffered_bytes += len(chunk) + 1
            if buffered_bytes >= CHUNK_BYTES:
                yield TokenBatch(buffer, class_table, powers)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield TokenBatch(buffer, class_table, powers)


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > CHUNK_BYTES:
        last_space = text.rfind(b" ", start + 1, start + CHUNK_BYTES)
        end = last_space if last_space > 0 else start + CHUNK_BYTES
        yield text[start:end]
        start = end
    yield text[start:]
