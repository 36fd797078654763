"""Helpers for processing text on executors in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Arrow batches can be large, so convert only this many bytes of text to Python objects at a time.
CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice an array of texts into chunks of about ``chunk_bytes``, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def make_text_udf(
    batch_fn: Callable[..., Sequence[Any]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one result per text.

    The first column holds the texts and must be non-null. Extra columns are passed as extra lists.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                batch_fn(*(column[chunk].to_pylist() for column in columns)), arrow_type
            )
            for chunk in iter_chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values."""
    if not len(values):
        return np.zeros(0, int), np.zeros(0, int)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
    return boundaries[:-1], boundaries[1:]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
