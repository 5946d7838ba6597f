"""Test the label models, linear learner and GRU on synthetic data with known ground truth."""

import numpy as np
import pyarrow as pa
import pytest

from cytocohort.errors import ModelFitError
from cytocohort.llm import gru, label_models
from cytocohort.llm.label_models import ABSTAIN, CorrelatedVoters, IndependentVoters
from cytocohort.llm.language import fit_temperature
from cytocohort.llm.linear import Ftrl, SparseRows, softmax

TINY_DESIGN = gru.NetworkConfig(
    n_classes=3, class_size=4, embedding=3, hidden=5, window=6, lanes=16
)


def fit_to_votes(model_cls: type, votes: np.ndarray):
    patterns, n_docs = np.unique(votes, axis=0, return_counts=True)
    majority_votes = (patterns == 1).sum(axis=1) > (patterns == 0).sum(axis=1)
    return label_models.fit_label_model(
        model_cls.estimate, patterns, n_docs, majority_votes
    )


def test_recovers_voter_accuracies_without_labels(monkeypatch):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    y_true = rng.random((40_000, 1)) < 0.7
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, ~y_true).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    assert fit_to_votes(IndependentVoters, votes).accuracies == pytest.approx(
        accuracies, abs=0.02
    )
    monkeypatch.setattr(label_models, "MAX_PASSES", 2)
    with pytest.raises(ModelFitError):
        fit_to_votes(IndependentVoters, votes)


def test_duplicate_voter_is_not_double_counted():
    rng = np.random.default_rng(1)
    y_true = rng.random((40_000, 1)) < 0.3
    votes = np.where(rng.random((40_000, 6)) < 0.85, y_true, ~y_true).astype(int)
    dup_votes = np.column_stack([votes, votes[:, -1]])
    base_model, dup_model = (
        fit_to_votes(CorrelatedVoters, matrix) for matrix in (votes, dup_votes)
    )
    assert dup_model.correlations[5, 6] > 0.99
    assert abs(dup_model.correlations[0, 1]) < 0.05
    assert dup_model.accuracies == pytest.approx(
        [0.255 / (0.255 + 0.105)] * 7, abs=0.03
    )
    assert (
        np.abs(dup_model.posterior(dup_votes) - base_model.posterior(votes)).max()
        < 0.02
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(2)
    classes = np.arange(900) % 3
    columns = np.column_stack([classes, rng.integers(3, 2000, 900)]).ravel()
    features = SparseRows.counting(900, np.arange(900).repeat(2), columns, bits=11)
    model = Ftrl(l1=2).fit(
        pa.chunked_array([features.to_arrow()]), np.eye(3)[classes], 2**11
    )
    assert list(model.logits(features).argmax(axis=1)) == list(classes)
    assert list(np.flatnonzero(model.slots >= 0)) == [0, 1, 2]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, (5000, 3))
    outcomes = rng.multinomial(1, softmax(logits))
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


@pytest.fixture
def network() -> gru.Network:
    n_weights = len(TINY_DESIGN.initial_weights(np.ones(TINY_DESIGN.n_tokens)))
    return gru.Network(TINY_DESIGN, np.random.default_rng(4).normal(0, 0.7, n_weights))


@pytest.mark.parametrize("slab_positions", [5, 100])
def test_backpropagation_matches_finite_differences(
    network, monkeypatch, slab_positions
):
    monkeypatch.setattr(gru, "_SLAB_POSITIONS", slab_positions)
    tokens = np.array([3, 7, 0, 11, 3, 0, 5, 5, 1, 9, 2, 0])
    sizes = np.array([3, 3, 6])
    inputs, targets = (
        stream.reshape(2, 6).T for stream in (np.roll(tokens, 1), tokens)
    )
    gradient, _ = network.gradient(inputs, targets, network.empty_state(2))

    def loss(delta: np.ndarray) -> float:
        return (
            -gru.Network(TINY_DESIGN, network.vector + delta)
            .log_likelihoods(tokens, sizes)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_output_probabilities_sum_to_one(network):
    sequences = np.column_stack(
        [np.arange(TINY_DESIGN.n_tokens), np.zeros(TINY_DESIGN.n_tokens, int)]
    )
    probabilities = [
        np.exp(network.log_likelihoods(sequence, np.array([1]))[0])
        for sequence in sequences
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_likelihood_is_independent_of_windowing_and_batching(network, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [
        np.append(rng.integers(1, TINY_DESIGN.n_tokens, n), gru.END)
        for n in (40, 0, 300, 7)
    ]
    unbatched = [
        network.log_likelihoods(text, np.array([len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(gru, "_WINDOW_TOKENS", 1)
    batched = network.log_likelihoods(
        np.concatenate(texts), np.array([len(t) for t in texts])
    )
    assert batched == pytest.approx(unbatched)


def test_training_learns_two_step_dependency():
    trainer = gru.Trainer(
        gru.Network(TINY_DESIGN, TINY_DESIGN.initial_weights(np.full(12, 1 / 12)))
    )
    first_tokens = np.random.default_rng(6).choice([2, 3], 12_000)
    trainer.learn(
        np.array([[token, 5, token + 6, gru.END] for token in first_tokens]).ravel()
    )
    eval_tokens = np.array([2, 5, 8, gru.END, 2, 5, 9, gru.END])
    valid_log_prob, invalid_log_prob = trainer.network.log_likelihoods(
        eval_tokens, np.full(2, 4)
    )
    assert np.exp(valid_log_prob) > 0.4
    assert np.exp(invalid_log_prob) < 0.02
