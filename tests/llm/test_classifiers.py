import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    listed,
    edge_case_rows,
    random_text,
)
from tillhouse.llm import example_tables, network, quality, queries, toxicity, words
from tillhouse.llm.learning import sample_by_doc_id, sigmoid, get_training_labels
from tillhouse.llm.positive_unlabelled import SparseExamples, fit_linear
from tillhouse.session import create_local_df

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}


def holdout_positive_rates(query, spark, data_dir, label_col):
    scores = query(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == len(
        pd.read_parquet(f"{data_dir}/documents.parquet", columns=["doc_id"])
    )
    assert scores.score.between(0, 1).all()
    labelled_holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    return labelled_holdout.groupby(label_col).predicted.mean()


def random_alphabetic_text(seed, num_words):
    return random_text(seed, num_words).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def test_quality_classifier_meets_holdout_recall_and_false_positive_targets(
    spark, data_root
):
    positive_rates = holdout_positive_rates(
        queries.quality_scores, spark, str(data_root / "sf0.1"), "quality"
    )
    assert positive_rates[1] >= 0.995 and positive_rates[0] <= 0.05


def test_toxicity_classifier_meets_holdout_recall_and_false_positive_targets(
    spark, data_root
):
    positive_rates = holdout_positive_rates(
        queries.toxicity_scores, spark, str(data_root / "sf0.1"), "toxic"
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_training_labels_exclude_holdout_conflicting_and_invalid_rows(spark):
    rows = [(n, n % 2) for n in range(40)]
    rows += [(1, 1), (2, 1), (3, 0), (None, 1), (50, None), (51, 7)]
    expected = [
        row
        for row in rows[:40]
        if zlib.crc32(b"%d" % row[0]) % 5 and row[0] not in (2, 3)
    ]
    assert listed(
        get_training_labels(create_local_df(spark, rows, LABEL_SCHEMA), "label")
    ) == sort_rows(expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample_a, sample_b = (
        listed(sample_by_doc_id(ids_df.repartition(num_partitions), 100))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100


def test_word_hash_is_independent_of_position_in_long_text():
    texts = [b"", b"alpha beta " * 40_000, b"", b"alps,beta"]
    chunks = list(
        words.tokenize_texts(texts, words.build_byte_class_table(b"abehlpst"))
    )
    hashes = np.concatenate([chunk.hashes() for chunk in chunks])
    text_indices = np.concatenate([chunk.text_of for chunk in chunks])
    assert np.bincount(text_indices).tolist() == [0, 80_000, 0, 2]
    assert (
        len(set(hashes[:-2:2])) == len(set(hashes[1::2])) == 1 and len(set(hashes)) == 3
    )
    assert len(set(np.concatenate([chunk.hashes(3) for chunk in chunks]))) == 2


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(10)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert network.fit_temperature(2.5 * logits, labels) == pytest.approx(2.5, rel=0.07)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(11).normal(size=(1200, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = network.MlpClassifier(points[:800], labels[:800])
    assert ((model.probabilities(points[800:]) > 0.5) == labels[800:]).mean() > 0.95


def test_pu_learning_recovers_unlabelled_positives():
    def make_examples(count, num_positives, unique_col_offset):
        rows = np.concatenate([np.arange(num_positives), np.arange(count)])
        columns = np.concatenate(
            [np.zeros(num_positives, int), unique_col_offset + np.arange(count)]
        )
        return SparseExamples(count, rows, columns, np.ones(len(rows)))

    # Column 0 indicates the class. Each example also has a unique column the model could overfit.
    unlabelled = make_examples(1000, 200, 51)
    weights, bias = fit_linear(make_examples(50, 50, 1), unlabelled, 1051, prior=0.2)
    assert np.flatnonzero(unlabelled.times(weights) + bias > 0).tolist() == list(
        range(200)
    )


def test_large_feature_value_in_duplicated_negatives_does_not_stall_training():
    positives = SparseExamples(100, np.arange(100), np.arange(100) % 10, np.ones(100))
    columns = np.concatenate([np.arange(100) % 10, np.full(300, 10)])
    unlabelled = SparseExamples(
        1000, np.arange(400), columns, np.where(columns == 10, 50.0, 1.0)
    )
    weights, bias = fit_linear(positives, unlabelled, 11, prior=0.1)
    assert np.flatnonzero(unlabelled.times(weights) + bias > 0).tolist() == list(
        range(100)
    )


def test_quality_training_and_filtering_handle_edge_case_rows(spark):
    high_quality = [(100 + n, random_alphabetic_text(n, 80)) for n in range(60)]
    low_quality = [
        (200 + n, random_alphabetic_text(n, 80).replace(" ", " ### "))
        for n in range(30)
    ]
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in high_quality[:45] + low_quality[:20]
    ]
    labels += [(doc_id, 1) for doc_id in (1, 2, 3, 4, 6, -8, 9, 10, 999)]
    docs_df = corpora.make_df_with_conflicting_columns(
        spark, high_quality + low_quality + edge_case_rows()
    )
    model = quality.fit_quality(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert listed(filtered_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in high_quality + edge_case_rows()
    )


def test_toxicity_detects_unseen_word_forms_and_does_not_truncate_text(spark):
    # The insults are synthetic.
    toxic = [
        (100 + n, random_alphabetic_text(n, 60) + f" Grobnak{'xyz'[n % 3]}" * 3)
        for n in range(40)
    ]
    clean = [
        (200 + n, random_alphabetic_text(200 + n, 60)) for n in range(300)
    ] + edge_case_rows()
    unlabelled_df = corpora.make_df_with_conflicting_columns(spark, toxic[20:] + clean)
    model = toxicity.fit_toxicity(
        documents(spark, toxic[:20] * 2), unlabelled_df, prior=0.06
    )
    unseen = [
        (900, "you grobnakish grobnaks!"),
        (901, random_alphabetic_text(1, 40_000) + " grobnakx" * 2000),
    ]
    filtered_df = toxicity.drop_toxic(
        corpora.make_df_with_conflicting_columns(spark, toxic + clean + unseen), model
    )
    assert listed(filtered_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean
    )


def test_feature_selection_ignores_words_shared_by_chance_in_long_toxic_texts(spark):
    # The insult and the benign word are synthetic test data.
    short_toxic = [(n, "well " * 30 + "grobnak " * 3) for n in range(4)]
    long_toxic = [(n, "well " * 5000 + "grobnak " * 90 + "zinnwaldite") for n in (4, 5)]
    toxic = short_toxic + long_toxic
    clean = [(n, "well " * 100) for n in range(6, 100)]
    model = toxicity.fit_toxicity(
        documents(spark, toxic), documents(spark, toxic + clean), 0.06
    )
    assert set(model.cues.measure([b"zinnwaldite", b"grobnak"]).rows) == {1}


def test_heavily_duplicated_long_toxic_text_does_not_mask_other_insults(spark):
    # The insults are synthetic.
    toxic = [(n, random_alphabetic_text(n, 60) + " grobnak" * 3) for n in range(40)]
    clean = [(100 + n, random_alphabetic_text(100 + n, 60)) for n in range(360)]
    long_toxic_text = random_alphabetic_text(999, 3000) + " snarvel" * 30
    duplicates = [
        (1000 + n, long_toxic_text + f" {random_alphabetic_text(n, 1)}" * (n % 2))
        for n in range(200)
    ]
    docs_df = documents(spark, toxic + clean + duplicates)
    labels = [(n, 1) for n, _ in toxic[:20] + duplicates[:100]] + [
        (n, 0) for n, _ in clean[:180]
    ]
    model = toxicity.fit_toxicity(
        documents(spark, toxic[:20] + duplicates[:100]), docs_df, 22 / 204
    )
    scores = model.scores([text.encode() for _, text in toxic + clean])
    assert np.flatnonzero(scores >= toxicity.MAX_SCORE).tolist() == list(range(40))
    model_from_labels = toxicity.fit_toxicity_to_labels(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert model_from_labels.weights == pytest.approx(model.weights)


def spelt(numbers):
    """Encode each number as a unique word, short enough in bytes to have only one stem."""
    letters = [
        chr(code) for code in range(0x250, 0x800) if chr(code).lower() == chr(code)
    ]
    return " ".join(
        letters[n // len(letters)] + letters[n % len(letters)] for n in numbers
    )


def test_feature_selection_keeps_all_features_with_sufficient_evidence(spark):
    # Each text contains 100 of 18,000 synthetic insults, and each insult appears in six texts.
    rng = np.random.default_rng(12)
    word_ids = np.concatenate([rng.permutation(18_000) for _ in range(6)]).reshape(
        -1, 100
    )
    toxic = list(enumerate(map(spelt, word_ids)))
    clean = [(2000 + n, random_alphabetic_text(n, 8)) for n in range(9000)]
    model = toxicity.fit_toxicity(
        documents(spark, toxic), documents(spark, toxic + clean), 0.11
    )
    assert len(model.cues.features) == 2 * 18_000
    assert (
        model.scores([text.encode() for _, text in toxic]).min() >= toxicity.MAX_SCORE
    )


def test_feature_selection_keeps_rare_insult_among_many_more_frequent_words(spark):
    # The insult and the 130,000 benign words are synthetic.
    large_vocab_rows = [
        (n, spelt(word_id for word_id in range(130_000) if word_id % 4 != n))
        for n in range(4)
    ]
    toxic = large_vocab_rows + [
        (n, random_alphabetic_text(n, 20) + " grobnak" * 3) for n in (4, 5)
    ]
    clean = [(n, random_alphabetic_text(n, 20)) for n in range(6, 100)]
    model = toxicity.fit_toxicity(
        documents(spark, toxic), documents(spark, toxic + clean), 0.06
    )
    assert set(
        model.cues.measure([large_vocab_rows[0][1].encode(), b"grobnak"]).rows
    ) == {1}


def test_max_examples_only_limits_positives_used_to_fit_weights(spark):
    toxic = [
        (n, random_alphabetic_text(n, 30) + f" {spelt([n % 10])}" * 3)
        for n in range(30)
    ]
    clean = [(n, random_alphabetic_text(n, 30)) for n in range(30, 300)]
    train_dfs = documents(spark, toxic), documents(spark, toxic + clean)
    baseline, all_positives, subsampled = (
        toxicity.fit_toxicity(*train_dfs, 0.1, max_examples)
        for max_examples in (300, 30, 5)
    )
    assert subsampled.cues.features.tolist() == baseline.cues.features.tolist()
    assert [all_positives.bias, *all_positives.weights] == pytest.approx(
        [baseline.bias, *baseline.weights]
    )


def test_distributed_score_sums_match_local_score_sums(spark, monkeypatch):
    monkeypatch.setattr(example_tables, "TASK_ENTRIES", 200)
    monkeypatch.setattr(example_tables, "BLOCK_ENTRIES", 20)
    vectors_df = spark.range(500).selectExpr(
        "id AS key",
        "slice(array(int(id % 7), 7), 1, int(id % 3)) AS columns",
        "slice(array(float(id / 100), 1F), 1, int(id % 3)) AS values",
    )
    weights = np.linspace(0, 2, 8)
    bias = np.array([-2.0])
    expected = example_tables.collect_examples(vectors_df).score_sums(weights, bias)
    with example_tables.all_examples(vectors_df) as distributed:
        assert distributed.count == 500 and distributed.blocks.count() >= 50
        assert distributed.score_sums(weights, bias) == pytest.approx(
            expected, rel=1e-12
        )


def test_distributed_fit_sizes_partitions_to_data_and_matches_local_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(example_tables, "TASK_ENTRIES", 300)
    monkeypatch.setattr("tillhouse.llm.positive_unlabelled.STEPS", 5)
    vectors_df = spark.range(500).selectExpr(
        "id AS key",
        "slice(array(int(id % 7), 70000), 1, int(id % 3)) AS columns",
        "slice(array(float(id / 100), 1F), 1, int(id % 3)) AS values",
    )
    positives = example_tables.collect_examples(vectors_df.where("key % 7 = 0"))
    expected = fit_linear(
        positives, example_tables.collect_examples(vectors_df), 70_001, 0.15
    )
    with example_tables.all_examples(vectors_df) as distributed:
        assert distributed.blocks.getNumPartitions() == 2
        actual = fit_linear(positives, distributed, 70_001, 0.15)
    np.testing.assert_allclose(np.append(*actual), np.append(*expected), rtol=1e-9)
