"""Tests for the GRU language model and document scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from claimwright.llm.gru import END, Gru
from claimwright.llm.language_model import (
    ModelSettings,
    score_documents,
    tokenize,
    train_language_model,
)
from claimwright.llm.queries import language_model_scores
from claimwright.llm.training import Adam
from tests.llm.support import EDGE_CASE_DOCUMENTS, doc, prose, table


@pytest.fixture
def network():
    n_weights = len(Gru(5, 3).weights)
    return Gru(5, 3, np.random.default_rng(0).normal(0, 0.7, n_weights))


def reference_log_probabilities(network, symbols):
    """Compute log probabilities one symbol at a time, directly from the GRU equations."""

    def log_softmax(layer, state):
        logits = network.outputs[layer] @ state + network.biases[layer, :, 0]
        return logits - np.log(np.exp(logits).sum())

    log_probs, state = [], None
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        state = np.zeros(network.hidden) if previous == END else state
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member = divmod(symbol, network.classes)
        log_probs.append(
            log_softmax(-1, state)[class_id] + log_softmax(class_id, state)[member]
        )
    return log_probs


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("window", [1, 4, 1000])
def test_likelihood_is_independent_of_batching_and_window_size(network, window):
    rng = np.random.default_rng(1)
    symbols = np.concatenate(
        [[*rng.integers(1, 9, n), END] for n in rng.integers(0, 30, 40)]
    )
    expected = reference_log_probabilities(network, symbols)
    assert network.log_probabilities(symbols, window) == pytest.approx(expected)


def test_factored_softmax_sums_to_one(network):
    log_probs = [
        network.log_probabilities(np.array([4, 7, last, END]), 2)[2]
        for last in range(9)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    inputs = np.array([[3, END], [END, 5], [8, 5], [1, 2]])
    targets = np.array([[END, 5], [8, 5], [1, 2], [6, -1]])
    state = np.random.default_rng(2).uniform(-1, 1, (2, 5))

    def loss(weights):
        perturbed = Gru(5, 3, weights)
        return -perturbed.predict(perturbed.forward(inputs, state).states, targets)[
            0
        ].sum()

    steps = 1e-6 * np.eye(len(network.weights))
    base_weights = network.weights
    expected = [
        (loss(base_weights + step) - loss(base_weights - step)) / 2e-6 for step in steps
    ]
    gradient = network.gradient(inputs, targets, network.forward(inputs, state))
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_network_learns_dependencies_across_windows():
    first_symbols = np.random.default_rng(3).integers(1, 3, 3000)
    symbols = np.concatenate([[first, 5, 5, 5, first, END] for first in first_symbols])
    network = Gru.untrained(8, 3, np.ones(9))
    optimiser = Adam(network.weights)
    for _ in range(4):
        network.train(symbols, 12, optimiser, 0.03)
    assert np.exp(network.log_probabilities(symbols, 2)[4::6]).min() > 0.9


def test_scores_match_reference_counts_and_reference_gru(spark):
    train_rows = (
        [doc(i, prose(i)) for i in range(30)]
        + EDGE_CASE_DOCUMENTS[:6]
        + EDGE_CASE_DOCUMENTS[7:]
    )
    rows = [*train_rows[25:], EDGE_CASE_DOCUMENTS[6], doc(50, prose(50, lang="east"))]
    settings = ModelSettings(
        hidden=4, classes=4, pools=8, phase_ends=(0.5, 1), max_shared_words=30
    )
    model = train_language_model(table(spark, train_rows), settings)
    counts = Counter(
        token for row in train_rows for token in reference_tokenize(row[1])
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert 0 < len(model.frequent) <= 30
    assert model.symbols.mass.sum() == counts.total() + len(counts) + settings.pools

    expected = []
    for doc_id, text, *_ in rows:
        freqs = np.array([counts[token] for token in reference_tokenize(text)])
        symbols = model.symbols.of(tokenize([(text or "").encode()], settings.pools))
        gru_score = sum(reference_log_probabilities(model.network, symbols)) / math.log(
            10
        )
        score = gru_score + np.log10((freqs + 1) / model.symbols.mass[symbols]).sum()
        unigram_score = np.log10((freqs + 1) / (counts.total() + len(counts) + 1)).sum()
        expected.append(
            (doc_id or -1, len(freqs), np.count_nonzero(freqs), unigram_score, score)
        )
    actual = score_documents(table(spark, rows), model).fillna(-1).collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-5)


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = train_language_model(table(spark, []))
    assert score_documents(table(spark, []), model).collect() == []
    (row,) = score_documents(table(spark, [doc(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, folders):
    scores = language_model_scores(spark, folders["medium"]).toPandas()
    training = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1
