"""Tests for the factorization machine and the quality classifier built on it."""

import math
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.brute_force import text_statistics, split_words
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows
from twinshelf.llm.documents import read_labels
from twinshelf.llm.factorization_machine import (
    SparseRows,
    apply_adagrad_step,
    predict_probabilities,
)
from twinshelf.llm.quality_classifier import (
    RESERVED_FEATURES,
    QualityClassifier,
    TrainingConfig,
    score_quality,
    train_classifier,
)
from twinshelf.llm.queries import quality_predictions

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=12, shards=2, epochs=3)
LABELS_SCHEMA = "doc_id long, label int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(0, 0.5, (4, 10))
    row = list(zip([1, 4, 5, 9], [0.5, -1.0, 2.0, 0.25]))
    logit = sum(parameters[0, feature] * value for feature, value in row)
    logit += sum(
        parameters[1:, a] @ parameters[1:, b] * x * y
        for (a, x), (b, y) in combinations(row, 2)
    )
    rows = SparseRows(*map(np.array, zip(*row)), np.array([0, 4]))
    assert predict_probabilities(parameters, rows) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_adagrad_step_matches_finite_difference_gradient():
    rng = np.random.default_rng(1)
    rows = SparseRows(
        np.array([0, 2, 3, 1, 2, 4, 0]), rng.normal(size=7), np.array([0, 3, 6, 7])
    )
    parameters = rng.normal(0, 0.5, (3, 5))
    labels = np.array([1, 0, 0.5])
    penalty = 0.1

    def loss(weights):
        predicted = predict_probabilities(weights, rows)
        return penalty * (weights**2).sum() / 2 - np.mean(
            labels * np.log(predicted) + (1 - labels) * np.log(1 - predicted)
        )

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    gradient = np.reshape(
        [
            (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
            for delta in perturbations
        ],
        (3, 5),
    )
    updated = parameters.copy()
    apply_adagrad_step(
        updated, np.ones_like(updated), rows, labels, rate=0.3, penalty=penalty
    )
    assert parameters - updated == pytest.approx(
        0.3 * gradient / np.sqrt(1 + gradient**2), abs=1e-7
    )


def compute_reference_features(text, hash_bits):
    """Return a mapping of feature index to value for a text, computed without vectorization."""
    words, chars, symbols, repeated_lines, repeated_words = text_statistics(text)
    buckets = Counter(
        xxhash.xxh3_64_intdigest(word.encode()) % 2**hash_bits
        for word in split_words(text, lower=True)
    )
    n_words = max(words, 1)
    n_chars = max(chars, 1)
    n_lines = text.count("\n") + 1
    char_classes = string.ascii_uppercase, string.digits, string.punctuation, "!?", ".,"
    ratios = [
        sum(character in char_class for character in text) / n_chars
        for char_class in char_classes
    ]
    ratios += [
        symbols / n_chars,
        repeated_lines / n_lines,
        repeated_words / n_words,
        (words - len(buckets)) / n_words,
    ]
    ratios += [min(n_lines / n_words, 1), 1 / n_words]
    dense_features = [
        1,
        *(3 * math.sqrt(ratio) for ratio in ratios),
        math.log10(n_words) - 2,
        math.log2(n_chars / n_words) - 2,
    ]
    l2_norm = math.hypot(*map(math.log1p, buckets.values()))
    return dict(enumerate(dense_features)) | {
        RESERVED_FEATURES + bucket: math.log1p(n) / l2_norm
        for bucket, n in buckets.items()
    }


def test_edge_case_scores_match_pairwise_reference(spark):
    parameters = np.random.default_rng(2).normal(0, 0.1, (4, RESERVED_FEATURES + 64))
    expected = []
    for _, text in make_edge_case_rows():
        features = compute_reference_features(text or "", hash_bits=6).items()
        logit = sum(parameters[0, feature] * value for feature, value in features)
        logit += sum(
            parameters[1:, a] @ parameters[1:, b] * x * y
            for (a, x), (b, y) in combinations(features, 2)
        )
        expected.append(1 / (1 + math.exp(-logit)))
    scores = score_quality(
        create_documents_df(spark, make_edge_case_rows(), partitions=1),
        QualityClassifier(parameters, 6, ()),
    ).collect()
    assert sorted(score for _, score in scores) == pytest.approx(
        sorted(expected), abs=1e-6
    )


def test_learns_xor_interaction_between_word_and_metadata(spark):
    rows = [
        (
            doc_id,
            f"{'ab'[doc_id % 2]} {generate_text(doc_id, 3)}",
            "xy"[doc_id // 2 % 2],
        )
        for doc_id in range(600)
    ]
    true_labels = {doc_id: (doc_id + doc_id // 2) % 2 for doc_id in range(600)}
    docs_df = create_documents_df(spark, rows)
    labels_df = spark.createDataFrame(list(true_labels.items())[:500], LABELS_SCHEMA)
    scores = score_quality(
        docs_df.filter("doc_id >= 500"),
        train_classifier(docs_df, labels_df, ["lang"], SMALL_TRAINING_CONFIG),
    ).collect()
    assert (
        np.mean([round(row.score) == true_labels[row.doc_id] for row in scores]) > 0.9
    )


def test_scores_are_partition_independent_for_edge_case_rows_and_labels(spark):
    labels_df = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1), (40, 1), (50, 1), (50, 0), (51, 7), (999, 1)],
        LABELS_SCHEMA,
    )
    runs = []
    for docs_df in (
        create_documents_df(spark, make_edge_case_rows(), 1),
        create_documents_df(spark, make_edge_case_rows()[::-1], 4),
    ):
        runs.append(
            score_quality(
                docs_df,
                train_classifier(
                    docs_df, labels_df, ["lang", "n_chars"], SMALL_TRAINING_CONFIG
                ),
            ).collect()
        )
    assert len(runs[0]) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in runs[0]
    )
    assert_same_rows(*runs)


def test_scores_are_near_half_without_training_labels(spark):
    classifier = train_classifier(
        create_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        settings=SMALL_TRAINING_CONFIG,
    )
    prediction = score_quality(
        create_documents_df(spark, [(1, generate_text(1, 50))]), classifier
    ).first()
    assert prediction.score == pytest.approx(0.5, abs=0.02)
    assert score_quality(create_documents_df(spark, []), classifier).collect() == []


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    held_out_df = (
        quality_predictions(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").agg({"predicted": "avg"}).collect()
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.25
