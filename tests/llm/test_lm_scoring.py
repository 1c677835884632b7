"""Test GRU gradients numerically, and model scores against unigram counts on held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelmart.llm.gru import END_SYMBOL, Network
from reelmart.llm.lm_scoring import LanguageModel
from tests.compare import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_attempt,
    lower,
    generate_words,
    with_dirty_data,
    split_words,
)

TINY_NETWORK = Network(hidden=3, embedding=2, classes=2, class_size=3, window=4)


@pytest.fixture
def weights():
    return np.random.default_rng(1).normal(
        size=len(TINY_NETWORK.initial_weights(np.ones(6), 0))
    )


def log_likelihoods(weights, *texts, network=TINY_NETWORK):
    stream = np.array([symbol for text in texts for symbol in text])
    return network.log_likelihoods(
        weights, stream, np.array([len(text) for text in texts])
    )


def test_gradient_matches_finite_differences(weights):
    texts = [3, 5, END_SYMBOL], [1, END_SYMBOL], [2, 4, 4, END_SYMBOL]
    inputs = np.array(
        [[END_SYMBOL, 3, 5, END_SYMBOL, 1], [END_SYMBOL, 2, 4, 4, END_SYMBOL]]
    ).T
    targets = np.array([[3, 5, END_SYMBOL, 1, END_SYMBOL], [2, 4, 4, END_SYMBOL, -1]]).T
    gradient, _ = TINY_NETWORK.gradient(weights, inputs, targets, np.zeros((3, 2)))
    differences = [
        (
            log_likelihoods(weights - step, *texts)
            - log_likelihoods(weights + step, *texts)
        ).sum()
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(np.array(differences) / 2e-6, abs=1e-6)


def test_next_symbol_probabilities_sum_to_one(weights):
    (prefix_log_prob,) = log_likelihoods(weights, [2, 5, 1, 3, 3])
    joint_log_probs = [
        log_likelihoods(weights, [2, 5, 1, 3, 3, symbol])[0] for symbol in range(6)
    ]
    assert np.exp(np.array(joint_log_probs) - prefix_log_prob).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(weights):
    rng = random.Random(1)
    texts = [
        [*rng.choices(range(1, 6), k=length), END_SYMBOL]
        for length in (0, 3, 50, 7, 21, 21)
    ]
    single_window_scores = [
        log_likelihoods(weights, text, network=replace(TINY_NETWORK, window=99))[0]
        for text in texts
    ]
    assert log_likelihoods(weights, *texts) == pytest.approx(single_window_scores)


def generate_sequential_text(rng):
    """Generate a text in which each word is determined by the previous word."""
    start = rng.randrange(20)
    return " ".join(
        f"N{number % 20}" for number in range(start, start + rng.randrange(20, 60))
    )


def test_model_uses_full_unigram_counts_and_beats_baseline_on_held_out_text(spark):
    rng = random.Random(1)
    train_texts = [generate_sequential_text(rng) for _ in range(400)] + EDGE_CASE_TEXTS
    train_texts += [" ".join(generate_words(rng, 30, 300)) for _ in range(30)]
    network = Network(classes=8, class_size=8)
    model = LanguageModel.fit(
        with_dirty_data(documents(spark, train_texts)), network, 5000, common_words=100
    )

    ordered = generate_sequential_text(rng)
    texts = [
        ordered,
        " ".join(reversed(ordered.split())),
        " ".join(generate_words(rng, 20_000, 600)),
    ]
    texts += EDGE_CASE_TEXTS
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        baseline = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), baseline)
        )
    scores = model.score(with_dirty_data(documents(spark, texts)))
    assert_rows(scores.drop("score"), expected)
    assert model.vocabulary.tokens == counts.total()
    assert model.vocabulary.masses.sum() == pytest.approx(total - 0.1 + 0.1 * 32)

    (*_, baseline, ordered_score), (*_, reversed_score), *rest = collect_sorted(scores)
    assert ordered_score > 0.3 * baseline > baseline > reversed_score
    assert all(-math.inf < row[-1] < 0 for row in rest)

    retried_model = LanguageModel.fit(
        fail_first_attempt(documents(spark, train_texts)),
        network,
        5000,
        common_words=100,
    )
    assert (retried_model.weights == model.weights).all()


def test_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert_rows(model.score(documents(spark, [])), [])
    uniform_score = pytest.approx(-3 * math.log10(model.network.symbols))
    assert model.score(documents(spark, ["a b"])).first() == (0, 3, 0, 0, uniform_score)
