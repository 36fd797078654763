"""Shared classifier utilities: the held-out fold, bounded training samples and the optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Check whether the row is in the evaluation fold: a fifth of the ids, excluding nulls."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents outside the held-out fold with a 0 or 1 in
    ``label_col``. Labels are deduplicated, and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col(label_col).isin(0, 1) & ~is_held_out()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("label"))
    return mean_labels.filter("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by ``doc_id``, so they can be broadcast.

    A prefilter passes only about twice that many to the final sort, regardless of partition count.
    """
    uniform_hash = F.xxhash64(F.lit("sample"), "doc_id") / 2.0**64 + 0.5
    candidates = df.filter(uniform_hash * df.count() <= 2 * max_rows)
    return F.broadcast(materialize(candidates.orderBy(uniform_hash).limit(max_rows)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
    damping: float = 0.0,
) -> None:
    """Update ``parameters`` in place using Adam, with a learning rate that decays linearly to zero.

    Standard Adam updates all weights at about the same rate. ``damping`` shrinks the updates of
    weights whose gradients are small relative to the largest in their array.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            rms = np.sqrt(v)
            param -= step_size * m / (rms + damping * rms.max(initial=0) + 1e-8)
