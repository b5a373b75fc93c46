"""Train a classifier from noisy votes, following Ratner et al., "Data Programming" (2016).

Both models are fitted on small count tables that Spark aggregates from the whole corpus. A vote
is 0 for negative, 1 for abstain and 2 for positive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Priors for the positive rate and for a labeler's vote probabilities on negative and positive
# candidates. Their weight is a pseudo-count of candidates.
_PRIOR_POSITIVE_RATE = 0.2
_PRIOR_VOTE_PROBS = np.array([[0.42, 0.45, 0.13], [0.02, 0.38, 0.60]])
_PRIOR_WEIGHT = 20.0
# When all candidates are alike, the classes are not identifiable from the votes. Capping each
# labeler's false positive rate then makes two agreeing labelers enough for a positive, but not one.
_MAX_FALSE_POSITIVE_RATIO = 1 / 3
_ITERATIONS = 200
_L2_PENALTY = 0.05


class LabelModel(NamedTuple):
    """The positive rate (`share`) and labeler confusion matrices (Dawid and Skene, 1979).

    `habits[labeler, label, vote]` is the probability of that vote given the true label.
    """

    share: float
    habits: np.ndarray

    @property
    def bias(self) -> float:
        """The prior log odds, capped at those of `_PRIOR_POSITIVE_RATE`."""
        positive_rate = min(self.share, _PRIOR_POSITIVE_RATE)
        return float(np.log(positive_rate / (1 - positive_rate)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio per labeler and vote. Only positive votes can raise the odds."""
        probs_given_negative = np.minimum(
            self.habits[:, 0], [1, 1, _MAX_FALSE_POSITIVE_RATIO]
        )
        log_ratios = np.log(self.habits[:, 1] / probs_given_negative)
        return np.clip(log_ratios, [-np.inf, -np.inf, 0], [0, 0, np.inf])

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of `votes`."""
        return _sigmoid(
            self.bias + self.evidence[np.arange(len(self.habits)), votes].sum(axis=1)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over vote patterns, assuming independent labeler errors."""
    one_hot = np.eye(3)[votes]
    model = LabelModel(
        _PRIOR_POSITIVE_RATE, np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1))
    )
    for _ in range(_ITERATIONS):
        posteriors = model.posteriors(votes)
        class_counts = counts * np.stack([1 - posteriors, posteriors])
        vote_counts = (
            np.einsum("tp,plv->ltv", class_counts, one_hot)
            + _PRIOR_WEIGHT * _PRIOR_VOTE_PROBS
        )
        positive_rate = (
            class_counts[1].sum() + _PRIOR_WEIGHT * _PRIOR_POSITIVE_RATE
        ) / (counts.sum() + _PRIOR_WEIGHT)
        model = LabelModel(
            positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
    return model


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights on soft `labels`, L2-regularised towards `prior_weights`.

    An example's log odds are the sum of the weights indexed by its row of `features`.
    """
    weights = prior_weights.copy()
    for _ in range(_ITERATIONS):
        for column in features.T:
            probs = _sigmoid(weights[features].sum(axis=1))
            gradient = np.bincount(column, counts * (labels - probs), len(weights))
            curvature = np.bincount(column, counts / 4, len(weights))
            weights += (
                (curvature > 0)
                * (gradient - _L2_PENALTY * (weights - prior_weights))
                / (curvature + _L2_PENALTY)
            )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
