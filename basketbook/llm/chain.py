"""A linear-chain conditional random field that tags each token as inside or outside a span.

With two tags, and texts that begin and end outside a span, the four transition scores reduce to
a bias and a single bonus for inside-to-inside transitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20
_LEARNING_RATE = 0.4
_MIN_STEPS = 150
_EPOCHS = 2


class TokenFeatures(NamedTuple):
    """Hashed `features` for a batch of texts, one row per template, and text offsets (`bounds`)."""

    features: np.ndarray
    bounds: np.ndarray


@dataclass
class LinearChainCRF:
    """A binary CRF whose log score sums the inside tokens' weights, bias and transition bonuses."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32)
    )
    bias: float = -7.0
    bonus: float = 0.0

    def marginals(self, tokens: TokenFeatures) -> tuple[np.ndarray, float]:
        """Return P(inside) per token and the expected number of inside-to-inside transitions."""
        scores = self.bias + sum(self.weights[row] for row in tokens.features)
        # Insert a zero-odds separator after each text to keep the texts independent.
        text_ends = tokens.bounds[1:]
        odds = np.insert(
            np.exp(np.clip(scores, -30, 30)).astype(np.float64), text_ends, 0.0
        )
        transition_factor = math.exp(self.bonus)
        forward = odds * _forward_messages(odds, transition_factor)
        backward_messages = _forward_messages(odds[::-1], transition_factor)[::-1]
        inside_odds = forward * backward_messages
        backward = odds * backward_messages
        pair_weights = transition_factor * forward[:-1] * backward[1:]
        expected_transitions = (
            pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
        ).sum()
        return (
            np.delete(
                inside_odds / (1 + inside_odds), text_ends + np.arange(len(text_ends))
            ),
            expected_transitions,
        )


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute the forward messages: the factor by which preceding tokens scale each token's odds.

    Each step is a 2x2 matrix. The chain is split into blocks whose products are computed together
    and then propagated between blocks, so the exact result takes about sqrt(n) array operations.
    """
    block_size = math.isqrt(len(odds)) + 1
    steps = (
        np.pad(odds, (0, block_size * block_size - len(odds)))
        .reshape(block_size, block_size)
        .T.copy()
    )
    numerator, denominator = np.eye(2)[:, :, None] * np.ones(block_size)
    for step in steps:
        weighted = step * numerator
        numerator = transition_factor * weighted + denominator
        denominator = weighted + denominator
        numerator = numerator / denominator[1]
        denominator = denominator / denominator[1]
    block_inputs = [1.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist()):
        block_inputs.append((a * block_inputs[-1] + b) / (c * block_inputs[-1] + d))
    messages = np.empty_like(steps)
    message = np.array(block_inputs[:-1])
    for i, step in enumerate(steps):
        messages[i] = message
        weighted = step * message
        message = (1 + transition_factor * weighted) / (1 + weighted)
    return messages.T.reshape(-1)[: len(odds)]


def fit_crf(batches: Sequence[tuple[TokenFeatures, np.ndarray]]) -> LinearChainCRF:
    """Fit a CRF to batches of tagged tokens by maximising the likelihood with AdaGrad."""
    model = LinearChainCRF()
    weight_grad_sq = np.ones(len(model.weights), np.float32)
    transition_grad_sq = np.ones(2)
    for tokens, tags in islice(cycle(batches), max(_MIN_STEPS, _EPOCHS * len(batches))):
        inside_probs, expected_transitions = model.marginals(tokens)
        errors = tags - inside_probs
        # Skip tokens with negligible error, as they would barely change the weights.
        active_tokens = np.flatnonzero(np.abs(errors) > 1e-4)
        feature_ids, inverse = np.unique(
            tokens.features[:, active_tokens].ravel(), return_inverse=True
        )
        weight_grads = np.bincount(
            inverse,
            np.tile(errors[active_tokens], len(tokens.features)),
            len(feature_ids),
        )
        weight_grad_sq[feature_ids] += weight_grads**2
        model.weights[feature_ids] += (
            _LEARNING_RATE * weight_grads / np.sqrt(weight_grad_sq[feature_ids])
        )
        padded_tags = np.insert(tags, tokens.bounds[1:], False)
        transition_grads = np.array(
            [
                errors.sum(),
                (padded_tags[:-1] & padded_tags[1:]).sum() - expected_transitions,
            ]
        )
        transition_grad_sq += transition_grads**2
        bias_step, bonus_step = (
            _LEARNING_RATE * transition_grads / np.sqrt(transition_grad_sq)
        ).tolist()
        model.bias, model.bonus = model.bias + bias_step, model.bonus + bonus_step
    return model
