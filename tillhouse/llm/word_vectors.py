"""Word vectors from random indexing (Kanerva et al., 2000), with per-document pooling.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors across the corpus, computed in one pass with no optimisation. Words are
hashed into a fixed number of buckets, so model size is independent of corpus size. Case is
preserved, and runs of punctuation, digits and newlines are tokens too, as they signal text quality.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_bytes
from tillhouse.llm.texts import find_run_bounds, mix64, iter_chunk_slices
from tillhouse.llm.words import TokenBatch, build_byte_class_table, tokenize_texts

NUM_HASH_BUCKETS = 1 << 14
DIMENSIONS = 64
# Number of nonzero (1 or -1) entries per index vector.
INDEX_VECTOR_NONZEROS = 4
# Token distances at which pooling also measures word similarity.
LAGS = (1, 2, 3)
NUM_FEATURES = DIMENSIONS + len(LAGS) + 2

# Pseudocount added to each text's length to shrink the noisy means of short texts towards zero.
_BLANK_WORDS = 32
_BYTE_CLASSES = build_byte_class_table(
    string.ascii_letters.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    string.punctuation.encode(),
    b"\n",
)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train the word vector matrix on all tokens in ``docs``."""
    dim_columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                accumulate_contexts(contexts, batch["text"][chunk].to_pylist())
        buckets = np.flatnonzero(contexts.any(axis=1))
        yield pa.record_batch([buckets, *contexts[buckets].T], ["row", *dim_columns])

    schema = ", ".join(f"{name} bigint" for name in ("row", *dim_columns))
    partial_sums = docs.select(text_bytes().alias("text")).mapInArrow(
        sum_contexts, schema
    )
    buckets, *sums = (
        partial_sums.groupBy("row").agg(*map(F.sum, dim_columns)).toArrow().columns
    )
    contexts = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS))
    contexts[buckets.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return build_word_vectors(contexts)


def accumulate_contexts(contexts: np.ndarray, texts: list[bytes]) -> None:
    """Add both neighbours' index vectors to each token's row in place, rotating the left one."""
    positions, signs = _generate_index_entries()
    flat_contexts = contexts.reshape(-1)
    for tokens in tokenize_texts(texts, _BYTE_CLASSES):
        buckets = _hash_to_buckets(tokens)
        bigram_starts = np.flatnonzero(tokens.text_of[1:] == tokens.text_of[:-1])
        left = buckets[bigram_starts]
        right = buckets[bigram_starts + 1]
        for position, sign in zip(positions, signs, strict=True):
            np.add.at(flat_contexts, left * DIMENSIONS + position[right], sign[right])
            np.add.at(
                flat_contexts,
                right * DIMENSIONS + ((position + 1) % DIMENSIONS)[left],
                sign[left],
            )


def build_word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Build unit vectors that equally weight each word's index vector and its context vector,
    after projecting out the corpus-wide mean context direction."""
    index_vectors = np.zeros(contexts.shape)
    for position, sign in zip(*_generate_index_entries(), strict=True):
        index_vectors[np.arange(NUM_HASH_BUCKETS), position] += sign
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    residuals = contexts - np.outer(contexts @ mean_direction, mean_direction)
    return _l2_normalize(
        _l2_normalize(index_vectors) + _l2_normalize(residuals)
    ).astype(np.float32)


def pool_word_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per text: the mean word vector, the mean cosine similarity
    at each lag, the norm of the mean vector, and the log-scaled token count."""
    sums = np.zeros((len(texts), DIMENSIONS + len(LAGS)))
    counts = np.zeros(len(texts))
    for tokens in tokenize_texts(texts, _BYTE_CLASSES):
        buckets = _hash_to_buckets(tokens)
        for start, end in zip(*find_run_bounds(tokens.text_of), strict=True):
            embeddings, text_idx = vectors[buckets[start:end]], tokens.text_of[start]
            sums[text_idx, :DIMENSIONS] += embeddings.sum(axis=0)
            sums[text_idx, DIMENSIONS:] += [
                np.vdot(embeddings[lag:], embeddings[:-lag]) for lag in LAGS
            ]
            counts[text_idx] += end - start
    means = sums / (counts[:, None] + _BLANK_WORDS)
    norms = np.linalg.norm(means[:, :DIMENSIONS], axis=1)
    return np.column_stack([means, norms, np.log1p(counts) / 10])


def _hash_to_buckets(tokens: TokenBatch) -> np.ndarray:
    return (tokens.hashes() % np.uint64(NUM_HASH_BUCKETS)).view(np.int64)


def _generate_index_entries() -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(
        np.arange(INDEX_VECTOR_NONZEROS * NUM_HASH_BUCKETS, dtype=np.uint64)
    ).view(np.int64)
    hashes = hashes.reshape(INDEX_VECTOR_NONZEROS, NUM_HASH_BUCKETS)
    return hashes % DIMENSIONS, np.where(hashes < 0, -1, 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
