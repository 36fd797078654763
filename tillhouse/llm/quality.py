"""Document quality scoring with pooled word vectors and a small calibrated MLP."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_bytes
from tillhouse.llm.learning import sample_by_doc_id
from tillhouse.llm.network import MlpClassifier
from tillhouse.llm.texts import make_text_udf
from tillhouse.llm.word_vectors import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)

MIN_SCORE = 0.3
MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier trained on them. About 4 MB regardless of corpus size."""

    vectors: np.ndarray
    network: MlpClassifier

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.network.probabilities(pool_word_vectors(texts, self.vectors))

    def score(self) -> Column:
        """Return the high-quality probability for the ``text`` column, treating null as empty."""
        return make_text_udf(self.probabilities, "double")(text_bytes())


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all documents and the classifier on up to ``max_examples`` of them.

    ``labels`` has one row per ``doc_id``, with ``label`` 1 for high quality and 0 for low.
    Examples are deduplicated by id. With no training examples, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)
    features_udf = make_text_udf(
        lambda texts: list(pool_word_vectors(texts, vectors)), "array<float>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(
            sample_by_doc_id(labels.select("doc_id", "label"), max_examples), "doc_id"
        )
        .select("doc_id", "label", features_udf(text_bytes()).alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    )
    return QualityModel(vectors, MlpClassifier(features, examples["label"].to_numpy()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, unchanged. Duplicate rows score the same."""
    return docs.filter(model.score() >= min_score)
