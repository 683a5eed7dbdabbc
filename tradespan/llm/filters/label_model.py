"""Generative label model that combines the votes of noisy labelling rules into the probability of a latent label.

Each rule has a class-conditional probability of flagging a document (Dawid and Skene, 1979). These probabilities are
fitted by expectation-maximisation (EM) on vote pattern counts, so Spark can aggregate a corpus of any size into one
small table. A rule may also depend on one parent rule. Dependencies form the spanning forest with maximum conditional
mutual information (Chow and Liu, 1968), which avoids double-counting correlated rules.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tradespan.llm.filters.linear import sigmoid

PASS, FLAG, ABSTAIN = 0, 1, 2

_NO_PARENT = -1
_STRUCTURE_UPDATES = 3

# Priors for labels 0 and 1: class pseudo-counts and the rate at which a rule flags each class.
_PRIOR_DOCUMENTS = np.array([9.0, 1.0])
_PRIOR_FLAG_RATES = np.array([0.01, 0.5])
_PRIOR_VOTES = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted flag probabilities, ``rates[label, rule, parent flagged]``, with each rule's parent in ``parents``."""

    class_shares: np.ndarray
    rates: np.ndarray
    parents: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes, ignoring abstentions."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_flags(votes, self.parents)
        ]
        log_likelihood = (
            np.log(np.where(votes == FLAG, rates, 1 - rates)) * (votes != ABSTAIN)
        ).sum(axis=2)
        log_joint_neg, log_joint_pos = (
            log_likelihood + np.log(self.class_shares)[:, None]
        )
        return sigmoid(log_joint_pos - log_joint_neg)


def pack_votes(votes: np.ndarray) -> np.ndarray:
    """Encode each row of up to 39 votes as a single base-3 integer."""
    return votes.astype(np.int64) @ 3 ** np.arange(votes.shape[1])


def fit_label_model(votes_df: DataFrame, n_rules: int, correlated: bool) -> LabelModel:
    """Fit the model on all rows of ``votes_df``, which has packed ``votes`` and a ``label`` (null if unknown).

    Only pattern counts are collected to the driver, and the number of rules bounds the number of patterns.
    """
    patterns = (
        votes_df.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    votes = patterns["votes"].to_numpy()[:, None] // 3 ** np.arange(n_rules) % 3
    return fit_patterns(
        votes,
        patterns["count"].to_numpy(),
        patterns["label"].to_numpy().astype(float),
        correlated,
    )


def fit_patterns(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, correlated: bool
) -> LabelModel:
    """Fit the model on vote patterns weighted by ``counts``. ``labels`` holds each row's label, or NaN if unknown."""
    # Initialise the posterior to increase with the flag count, which determines which latent class is label 1.
    probs = 1 - 0.5 ** (votes == FLAG).sum(axis=1)
    if not correlated:
        return _run_em(
            votes, counts, labels, probs, np.full(votes.shape[1], _NO_PARENT)
        )
    # Fit dependencies before EM; otherwise agreement between correlated rules would be mistaken for accuracy.
    for _ in range(_STRUCTURE_UPDATES):
        model = _run_em(
            votes,
            counts,
            labels,
            probs,
            _fit_dependency_forest(votes, _expected_counts(counts, labels, probs)),
        )
        probs = model.posterior(votes)
    return model


def _expected_counts(
    counts: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the expected document count for each label and vote pattern."""
    probs = np.where(np.isnan(labels), probs, labels)
    return np.stack([1 - probs, probs]) * counts


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    probs: np.ndarray,
    parents: np.ndarray,
) -> LabelModel:
    """Run EM until the posteriors converge or the iteration limit is reached."""
    parent_states = _parent_flags(votes, parents)[:, :, None] == (0, 1)
    flagged, voted = (
        parent_states & mask[:, :, None] for mask in (votes == FLAG, votes != ABSTAIN)
    )
    for _ in range(500):
        weights = _expected_counts(counts, labels, probs)
        n_flags = (
            np.tensordot(weights, flagged, 1)
            + _PRIOR_VOTES * _PRIOR_FLAG_RATES[:, None, None]
        )
        n_votes = np.tensordot(weights, voted, 1) + _PRIOR_VOTES
        class_counts = weights.sum(axis=1) + _PRIOR_DOCUMENTS
        accuracies = (n_votes[0] - n_flags[0] + n_flags[1]).sum(axis=1) / n_votes.sum(
            axis=(0, 2)
        )
        model = LabelModel(
            class_counts / class_counts.sum(), n_flags / n_votes, parents, accuracies
        )
        prev_probs, probs = probs, model.posterior(votes)
        if (np.abs(probs - prev_probs)[np.isnan(labels)] < 1e-6).all():
            break
    return model


def _fit_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Find each rule's parent with Prim's algorithm. An edge's gain must exceed the BIC penalty for two parameters."""
    states = ((votes == FLAG)[:, :, None] == (0, 1)).astype(float)
    joint = (
        np.einsum("lp,pia,pjb->ijlab", weights, states, states, optimize=True) + 1e-9
    )
    expected = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    gains = (joint * np.log(joint / expected)).sum(axis=(2, 3, 4)) - np.log(
        weights.sum() + 2
    )
    parents = np.full(len(gains), _NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        rule = np.where(unvisited, best_gains, -1).argmax()
        unvisited[rule] = False
        improved = unvisited & (gains[rule] > best_gains)
        parents[improved], best_gains[improved] = rule, gains[rule, improved]
    return parents


def _parent_flags(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return ((votes[:, parents] == FLAG) & (parents != _NO_PARENT)).astype(int)
