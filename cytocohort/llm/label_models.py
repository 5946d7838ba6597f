"""Weak-supervision label models that infer a latent binary class from noisy votes.

Both models are fitted by expectation-maximisation (EM). They take the distinct vote patterns and
the document count of each, so their input doesn't grow with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np

from cytocohort.errors import ModelFitError
from cytocohort.llm.linear import softmax

NO, YES, ABSTAIN = 0, 1, 2
UNLABELLED = -1

TOLERANCE = 1e-6
MAX_PASSES = 20_000

# Additive smoothing for every count, so that no vote has a probability of exactly 0 or 1.
SMOOTHING = 0.5


@dataclass(frozen=True)
class IndependentVoters:
    """Label model for conditionally independent voters that may abstain (Dawid and Skene, 1979).

    `confusion[voter, class, vote]` is the probability of that vote given the document's class.
    """

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def estimate(
        cls, votes: np.ndarray, class_counts: np.ndarray
    ) -> "IndependentVoters":
        """Estimate parameters from document counts per vote pattern and class (the M-step)."""
        # A pseudocount of one correct vote per class prevents label switching.
        counts = (
            np.einsum("pc,pjv->jcv", class_counts, np.eye(3)[votes])
            + SMOOTHING
            + np.eye(2, 3)
        )
        return cls(
            _normalize_counts(class_counts.sum(axis=0) + SMOOTHING),
            _normalize_counts(counts),
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each voter, excluding abstentions."""
        joint = self.confusion[:, :, :ABSTAIN] * self.prior[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        likelihoods = self.confusion[np.arange(votes.shape[1]), :, votes]
        return softmax(np.log(self.prior) + np.log(likelihoods).sum(axis=1))


@dataclass(frozen=True)
class CorrelatedVoters:
    """Label model for binary voters that each depend on the class and at most one other voter.

    The dependencies form a maximum mutual information forest (Chow and Liu, 1968), so correlated
    voters aren't double-counted. `firing[voter, class, parent's vote]` is the probability of a
    `YES` vote; roots ignore their parent. `accuracies` holds each voter's precision.
    """

    prior: np.ndarray
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def estimate(
        cls, votes: np.ndarray, class_counts: np.ndarray
    ) -> "CorrelatedVoters":
        """Estimate parameters from document counts per vote pattern and class (the M-step)."""
        voters = np.arange(votes.shape[1])
        prior = _normalize_counts(class_counts.sum(axis=0) + SMOOTHING)
        one_hot = np.eye(2)[votes].reshape(len(votes), 2 * len(voters))
        pair_counts = (
            np.stack([(one_hot.T * weights) @ one_hot for weights in class_counts.T])
            + SMOOTHING / 4
        )
        # Axes: joint[class, voter_i, voter_j, vote_i, vote_j]
        joint = pair_counts.reshape(2, len(voters), 2, len(voters), 2).transpose(
            0, 1, 3, 2, 4
        )
        joint = joint / joint.sum(axis=(3, 4), keepdims=True)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "c,cijab->ij", prior, joint * np.log(joint / marginal_product)
        )
        parents = _maximum_spanning_tree(mutual_info)

        yes_rates = joint[:, :, 0, YES].sum(axis=2)
        yes_probs = (
            _normalize_counts(joint[:, parents, voters])[..., YES]
            .transpose(1, 0, 2)
            .copy()
        )
        # Prune dependencies whose likelihood gain doesn't exceed the BIC penalty for two parameters.
        is_root = mutual_info[voters, parents] * class_counts.sum() <= np.log1p(
            class_counts.sum()
        )
        is_root[0] = True
        yes_probs[is_root] = yes_rates.T[is_root, :, None]
        std = np.sqrt(prior @ (yes_rates * (1 - yes_rates)))
        covariances = np.tensordot(prior, (joint - marginal_product)[..., YES, YES], 1)
        precisions = prior[YES] * yes_rates[YES] / (prior @ yes_rates)
        return cls(
            prior, parents, yes_probs, precisions, covariances / np.outer(std, std)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        yes_probs = self.firing[np.arange(votes.shape[1]), :, votes[:, self.parents]]
        likelihoods = np.where(votes[:, :, None] == YES, yes_probs, 1 - yes_probs)
        return softmax(np.log(self.prior) + np.log(likelihoods).sum(axis=1))


Model = TypeVar("Model", IndependentVoters, CorrelatedVoters)


def fit_label_model(
    estimate_fn: Callable[[np.ndarray, np.ndarray], Model],
    votes: np.ndarray,
    n_docs: np.ndarray,
    initial_labels: np.ndarray,
    labels: np.ndarray | int = UNLABELLED,
) -> Model:
    """Fit a label model to vote patterns with EM, starting from `initial_labels`.

    Patterns with a known class in `labels` stay fixed to that class throughout.
    """
    labels = np.broadcast_to(labels, len(votes))
    is_unlabelled = labels == UNLABELLED
    posteriors = np.eye(2)[np.where(is_unlabelled, initial_labels, labels)]
    for _ in range(MAX_PASSES):
        model = estimate_fn(votes, posteriors * n_docs[:, None])
        new_posteriors = np.where(
            is_unlabelled[:, None], model.posterior(votes), posteriors
        )
        if (
            np.abs(new_posteriors - posteriors)[:, YES] @ n_docs
            <= TOLERANCE * n_docs.sum()
        ):
            return model
        posteriors = new_posteriors
    raise ModelFitError(f"The label model didn't converge in {MAX_PASSES} passes")


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
