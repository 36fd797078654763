"""Toxicity scoring with a model trained on confirmed toxic texts and unlabelled texts.

Features are words and word prefixes, so inflected forms share features. The model selects those
that are overrepresented in toxic texts relative to the full unlabelled corpus, then fits their
weights with non-negative positive-unlabelled (PU) learning. There is no built-in word list, so the
model can be trained on any language with delimited words.

Exact and near-duplicate texts are deduplicated before training. Otherwise, neutral words in a
heavily duplicated toxic text would be learned as toxic.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.example_tables import all_examples, collect_examples
from tillhouse.llm.frames import (
    join_results,
    document_key,
    filter_kept_documents,
    text_bytes,
    text_or_empty,
)
from tillhouse.llm.learning import sample_by_doc_id, sigmoid
from tillhouse.llm.positive_unlabelled import SparseExamples, fit_linear
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.texts import iter_chunk_slices, make_text_udf
from tillhouse.llm.words import build_byte_class_table, tokenize_texts
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

MAX_SCORE = 0.5
MAX_EXAMPLES = 50_000
STEM_BYTES = (4, 5, 6, 7)

_MIN_EVIDENCE = 1.0
# Cap each text's term frequency during feature selection so that no single text dominates.
_MAX_MENTIONS = 2.0
_LETTERS = build_byte_class_table(
    string.ascii_letters.encode() + bytes(range(128, 256))
)
# A feature id uses the high bits of a hash, leaving the low bits for the text's index in the batch.
_TEXT_BITS = 18
_PREFILTER_SIZE = 1 << 22


class Lexicon:
    """A vocabulary of hashed features, indexed in ascending order."""

    def __init__(self, features: np.ndarray) -> None:
        self.features = np.sort(features)

    def measure(self, texts: list[bytes]) -> SparseExamples:
        """Return feature counts per text, length-normalised to discount chance matches."""
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self.features % _PREFILTER_SIZE] = True
        rows, features, term_freqs = _extract_features(texts, prefilter)
        columns = np.searchsorted(self.features, features)
        in_vocab = np.append(self.features, -1)[columns] == features
        return SparseExamples(
            len(texts), rows[in_vocab], columns[in_vocab], term_freqs[in_vocab]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier over the selected features in ``cues``."""

    cues: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return a score from 0 to 1 for each text; higher means more likely toxic."""
        return sigmoid(self.cues.measure(texts).times(self.weights) + self.bias)

    def score(self) -> Column:
        """Return the toxicity score of column ``text``. Empty or null texts get the minimum."""
        return make_text_udf(self.scores, "double")(text_bytes())


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on ``toxic`` and ``unlabelled`` documents; ``prior`` is the latter's toxic fraction.

    Near-duplicates are removed from each input, so ``prior`` is a fraction of duplicate groups.
    Frequencies are computed over all groups. Weights are fitted on all unlabelled groups and up
    to ``max_examples`` toxic ids. If either input is empty, every text scores ``prior``.
    """
    inputs = (docs.select("doc_id", "text") for docs in (toxic, unlabelled))
    return _fit(
        *(filter_kept_documents(docs, _near_duplicate_groups(docs)) for docs in inputs),
        prior,
        max_examples,
    )


def fit_toxicity_to_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train as in ``fit_toxicity``, using all ``docs`` as the unlabelled set.

    The toxic documents and class prior come from ``labels`` (one binary ``label`` per ``doc_id``).
    The prior counts each near-duplicate group once, using its lowest labelled ``doc_id``.
    """
    docs = docs.select("doc_id", "text")
    groups = _near_duplicate_groups(docs)
    labelled = Lookup(labels.select("doc_id", "label"), "doc_id").join(groups)
    group_labels = materialize(
        labelled.groupBy("component_id").agg(
            F.min_by("label", "doc_id").alias("label"),
            F.min(F.when(F.col("label") == 1, F.col("key"))).alias("key"),
        )
    )
    num_toxic, num_labelled = group_labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).collect()[0]
    toxic_keys = group_labels.filter("key IS NOT NULL").select("key")
    toxic_docs = materialize(
        join_results(docs, document_key(), toxic_keys, "semi").distinct()
    )
    return _fit(
        toxic_docs,
        filter_kept_documents(docs, groups),
        (num_toxic + 1) / (num_labelled + 3),
        max_examples,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return documents scoring below ``max_score``, unchanged and without deduplication."""
    return docs.filter(model.score() < max_score)


def _near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near-duplicates by distinct words, so repeated filler cannot match unrelated texts."""
    words = F.array_distinct(
        F.split(text_or_empty(), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")
    )
    return find_near_duplicate_groups(
        docs, shingle_words=1, text=F.array_join(words, " ").cast("binary")
    )


def _fit(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, max_examples: int
) -> ToxicityModel:
    lexicon = _select_features(toxic, unlabelled, prior)
    positives = collect_examples(
        _vectorise(_sample_documents(toxic, max_examples), lexicon)
    )
    with all_examples(_vectorise(unlabelled, lexicon)) as unlabelled_examples:
        return ToxicityModel(
            lexicon,
            *fit_linear(positives, unlabelled_examples, len(lexicon.features), prior),
        )


def _sample_documents(docs: DataFrame, max_ids: int) -> DataFrame:
    return docs.select("doc_id", "text").join(
        sample_by_doc_id(docs.select("doc_id"), max_ids), "doc_id", "semi"
    )


def _select_features(toxic: DataFrame, unlabelled: DataFrame, prior: float) -> Lexicon:
    """Select features that are overrepresented in toxic texts, by log-likelihood ratio.

    Counts use the same length normalisation as the model, which downweights rare words that two
    long toxic texts share by chance.
    """
    background_freqs, num_texts = _background_frequencies(toxic, unlabelled, prior)
    observed = F.col("observed")
    background = 1 + F.zeroifnull("mentions")
    expected = background * toxic.count() / max(1, num_texts)
    # A feature exclusive to toxic texts has a lift of 1 / prior. Anything higher is sampling noise.
    lift = F.least(observed / expected, F.lit(1 / prior))
    log_likelihood_ratio = F.when(
        lift > 1, observed * F.log(lift) - observed + expected
    )
    toxic_freqs = (
        _feature_frequencies(toxic)
        .filter("texts > 1")
        .selectExpr("feature", "mentions AS observed")
    )
    joined = toxic_freqs.join(background_freqs.hint("merge"), "feature", "left")
    selected = (
        joined.filter(log_likelihood_ratio >= _MIN_EVIDENCE).select("feature").toArrow()
    )
    return Lexicon(selected["feature"].to_numpy())


def _background_frequencies(
    toxic: DataFrame, unlabelled: DataFrame, prior: float
) -> tuple[DataFrame, float]:
    """Return ``mentions`` per ``feature`` in the unlabelled corpus, and its weighted text count.

    After deduplication, the fraction of confirmed toxic texts can exceed ``prior``. The remaining
    texts are then upweighted, so that toxic terms do not look like common background words.
    """
    toxic_keys = materialize(
        toxic.select(document_key().alias("key"), F.lit(True).alias("confirmed"))
    )
    flagged = join_results(unlabelled, document_key(), toxic_keys)
    num_toxic, num_texts = flagged.agg(F.count("confirmed"), F.count("*")).collect()[0]
    if not prior * num_texts < num_toxic < num_texts:
        return _feature_frequencies(unlabelled), num_texts
    reweighted = (
        F.col("mentions") * (num_toxic / prior - num_toxic) / (num_texts - num_toxic)
    )
    unconfirmed_freqs = _feature_frequencies(
        flagged.filter("confirmed IS NULL")
    ).withColumn("mentions", reweighted)
    combined = _feature_frequencies(flagged.filter("confirmed")).union(
        unconfirmed_freqs
    )
    return (
        combined.groupBy("feature").agg(F.sum("mentions").alias("mentions")),
        num_toxic / prior,
    )


def _feature_frequencies(docs: DataFrame) -> DataFrame:
    """Compute document frequency (``texts``) and term frequency (``mentions``) per ``feature``."""
    column_names = ["feature", "texts", "hundredths"]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            b["text"][chunk].to_pylist()
            for b in batches
            for chunk in iter_chunk_slices(b["text"])
        ):
            _, features, term_freqs = _extract_features(texts)
            distinct, columns = np.unique(features, return_inverse=True)
            yield pa.record_batch(
                [
                    distinct,
                    *_count_column_frequencies(columns, term_freqs, len(distinct)),
                ],
                column_names,
            )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_features, ", ".join(f"{name} bigint" for name in column_names)
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), (F.sum("hundredths") / 100).alias("mentions")
    )


def _count_column_frequencies(
    columns: np.ndarray, term_freqs: np.ndarray, num_columns: int
) -> np.ndarray:
    """Return each column's document frequency and summed, capped term frequency.

    Term frequencies are in integer hundredths, so sums do not depend on aggregation order.
    """
    hundredths = np.rint(100 * np.minimum(term_freqs, _MAX_MENTIONS))
    return np.array(
        [np.bincount(columns, weights, num_columns) for weights in (None, hundredths)],
        np.int64,
    )


def _vectorise(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def to_sparse_vectors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        matrix = lexicon.measure(texts)
        order = np.argsort(matrix.rows, kind="stable")
        indices_by_text = np.split(
            order, np.searchsorted(matrix.rows[order], range(1, len(texts)))
        )
        columns = matrix.columns.astype(np.int32)
        values = matrix.values.astype(np.float32)
        return [(columns[indices], values[indices]) for indices in indices_by_text]

    vectorise_udf = make_text_udf(
        to_sparse_vectors, "struct<columns:array<int>,values:array<float>>"
    )
    key = F.xxhash64(document_key()).alias("key")
    return docs.select(key, vectorise_udf(text_bytes()).alias("found")).select(
        "key", "found.*"
    )


def _extract_features(
    texts: list[bytes], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text indices, feature ids and length-normalised term frequencies.

    ``prefilter`` is an optional bitmap used to discard most irrelevant features early.
    """
    entries = [np.zeros((3, 0), np.int64)]
    word_counts = np.zeros(len(texts))
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    for tokens in tokenize_texts(lowercased, _LETTERS):
        word_counts += np.bincount(tokens.text_of, minlength=len(texts))
        stem_masks = {size: tokens.sizes >= size for size in STEM_BYTES}
        hashes = [
            ~tokens.hashes(),
            *(tokens.hashes(size)[mask] for size, mask in stem_masks.items()),
        ]
        features = (np.concatenate(hashes) >> np.uint64(_TEXT_BITS + 1)).view(np.int64)
        rows = np.concatenate(
            [tokens.text_of, *(tokens.text_of[mask] for mask in stem_masks.values())]
        )
        first_row = tokens.text_of[:1].sum()
        pairs = features << _TEXT_BITS | rows - first_row
        if prefilter is not None:
            pairs = pairs[prefilter[features & _PREFILTER_SIZE - 1]]
        pairs, counts = np.unique(pairs, return_counts=True)
        entries.append(
            np.stack(
                [first_row + pairs % (1 << _TEXT_BITS), pairs >> _TEXT_BITS, counts]
            )
        )
    rows, features, counts = np.hstack(entries)
    return rows, features, counts * ((1 + word_counts / 100) ** -0.75)[rows]
