"""Test the quality classifier on held-out texts, and its dual solver against the primal problem."""

import random

import numpy as np
import pytest

from reelmart.llm.quality import Classifier, dual_coordinate_descent, get_labelled_texts
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_dirty_data,
)

EXAMPLE_SCHEMA = "text string, label int"


def generate_examples(rng, count):
    """Yield synthetic examples: plain text labelled 1, and all-caps or repetitive text labelled 0."""
    for _ in range(count):
        words = generate_words(rng, rng.randrange(20, 80))
        yield rng.choice(
            [
                (" ".join(words), 1),
                ("!! ".join(words).upper(), 0),
                (f"{words[0]} " * len(words), 0),
            ]
        )


def test_classifies_held_out_texts_after_training_on_bounded_sample(spark):
    rng = random.Random(1)
    train_df = spark.createDataFrame(
        [*generate_examples(rng, 300), (None, 0)], EXAMPLE_SCHEMA
    )
    classifier = Classifier.fit(train_df, max_examples=60, max_features=10_000)
    held_out = [
        *generate_examples(rng, 200),
        (" ".join(generate_words(rng, 200_000)), 1),
    ]
    predictions = classifier.classify(spark.createDataFrame(held_out, EXAMPLE_SCHEMA))
    assert predictions.where("predicted <> label").count() == 0

    dirty_df = with_dirty_data(documents(spark, EDGE_CASE_TEXTS))
    scores = collect_sorted(classifier.classify(dirty_df).select("text", "score"))
    assert len(scores) == dirty_df.count() and len(set(scores)) == len(EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )


@pytest.mark.parametrize(("labels", "predicted"), [([], 1), ([0, 0], 0), ([1, 1], 1)])
def test_training_without_both_classes(spark, labels, predicted):
    classifier = Classifier.fit(
        spark.createDataFrame(list(zip(["a b", "c"], labels)), EXAMPLE_SCHEMA)
    )
    predictions = classifier.classify(documents(spark, ["a b", "d", None]))
    assert_rows(predictions.select("predicted"), [(predicted,)] * 3)
    assert classifier.classify(documents(spark, [])).collect() == []


def test_ignores_conflicting_invalid_and_unmatched_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    assert_rows(
        get_labelled_texts(documents(spark, list("abcde")), labels, "quality"),
        [("a", 1), ("e", 0)],
    )


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    ratios = rng.normal(size=12)
    feature_mask = rng.random((80, 12)) < 0.3
    features = feature_mask * ratios
    features /= np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1)
    labels = np.sign(features.sum(axis=1) + rng.normal(0, 0.5, 80))
    signed_features = np.column_stack([features, np.ones(80)]) * labels[:, None]

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - signed_features @ weights, 0).sum()
        )

    primal_weights = np.zeros(13)
    for step in range(1, 20_000):
        primal_weights -= (
            primal_weights
            - signed_features[signed_features @ primal_weights < 1].sum(axis=0)
        ) / step
    solver_weights = dual_coordinate_descent(
        list(map(np.flatnonzero, feature_mask)), labels.tolist(), ratios, 1.0
    )
    assert objective(solver_weights) == pytest.approx(
        objective(primal_weights), rel=0.01
    )
