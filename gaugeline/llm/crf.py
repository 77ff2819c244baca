"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a tag sequence is the sum of the emissions of its tagged tokens, plus a transition weight for each
adjacent pair of tagged tokens. With two tags, any transition matrix reduces to this form plus an emission offset.
"""

import math
from typing import NamedTuple

import numpy as np

from gaugeline.llm.fitting import minimize

_MAX_EMISSION = 30


def _forward(odds: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which all preceding tokens scale each token's odds of being tagged.

    Each step maps a message m to (1 + c e m) / (1 + e m), where e is the token's odds and c is its coupling to
    the next token. These maps compose as 2x2 matrices, which allows a blocked prefix scan: reduce all blocks in
    parallel, propagate messages between blocks, then scan within all blocks in parallel. The result is exact,
    and is as fast for one long sequence as for many short ones.
    """
    block_size = math.isqrt(len(odds) // 8) + 1
    block_odds, coupled_odds = (
        np.ascontiguousarray(
            np.pad(values, (0, -len(odds) % block_size)).reshape(-1, block_size).T
        )
        for values in (odds, odds * couplings)
    )
    numerator, denominator = np.zeros((2, 2, block_odds.shape[1]))
    numerator[0] = denominator[1] = 1
    for step in range(block_size):
        numerator, denominator = (
            coupled_odds[step] * numerator + denominator,
            block_odds[step] * numerator + denominator,
        )
        scale = 1 / (denominator[0] + denominator[1])
        numerator *= scale
        denominator *= scale
    block_inputs = [1.0]
    for a, b, c, d in np.vstack([numerator, denominator]).T.tolist():
        block_inputs.append((a * block_inputs[-1] + b) / (c * block_inputs[-1] + d))
    messages = np.empty_like(block_odds)
    messages[0] = block_inputs[:-1]
    for step in range(block_size - 1):
        messages[step + 1] = (1 + coupled_odds[step] * messages[step]) / (
            1 + block_odds[step] * messages[step]
        )
    return messages.T.ravel()[: len(odds)]


class LinearChain:
    """Forward-backward inference over sequences. ``continues`` is false at the last token of each sequence."""

    def __init__(self, emissions: np.ndarray, transition: float, continues: np.ndarray):
        self._odds = np.exp(emissions.clip(-_MAX_EMISSION, _MAX_EMISSION))
        self._continues = continues
        self._couplings = np.where(continues, math.exp(transition), 1.0)
        self._forward = self._odds * _forward(self._odds, self._couplings)
        self._backward = _forward(self._odds[::-1], np.roll(self._couplings, 1)[::-1])[
            ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of being tagged."""
        odds = self._forward * self._backward
        return odds / (1 + odds)

    def message(self, transition: float) -> float:
        """Return the log-space forward message to add to the emission of a token that extends the last sequence."""
        last_odds = self._forward[-1]
        return math.log1p(math.exp(transition) * last_odds) - math.log1p(last_odds)

    def expected_transitions(self) -> float:
        """Return the expected number of adjacent pairs in which both tokens are tagged."""
        left = self._forward[:-1]
        right = (self._odds * self._backward)[1:]
        both_tagged = left * right * self._couplings[:-1]
        return (both_tagged / (1 + left + right + both_tagged))[
            self._continues[:-1]
        ].sum()

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all tag sequences."""
        return np.log1p(self._forward).sum()


class CrfWeights(NamedTuple):
    """Per-feature weights, the bias (the emission of a token with no features), and the transition weight."""

    features: np.ndarray
    bias: float
    transition: float

    def emissions(self, features: np.ndarray, feature_rows: np.ndarray) -> np.ndarray:
        """Return each token's emission score.

        ``feature_rows`` has one column per token, holding row indices into ``features``. Each row of
        ``features`` lists feature ids, with -1 for no feature.
        """
        return self.bias + np.append(self.features, 0)[features].sum(axis=1)[
            feature_rows
        ].sum(axis=0)


def fit(
    features: np.ndarray,
    feature_rows: np.ndarray,
    continues: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    ridge: float = 0.05,
    prior_bias: float = -6.0,
) -> CrfWeights:
    """Maximise the conditional log-likelihood of ``tags``, with L2 regularisation towards the prior."""
    prior = np.array([*[0.0] * n_features, prior_bias, 0.0])

    def sufficient_stats(tag_probs: np.ndarray, n_transitions: float) -> np.ndarray:
        row_counts = np.bincount(
            feature_rows.ravel(), np.tile(tag_probs, len(feature_rows)), len(features)
        )
        counts = np.bincount(
            features.ravel() + 1,
            np.repeat(row_counts, features.shape[1]),
            n_features + 1,
        )
        return np.append(counts[1:], [tag_probs.sum(), n_transitions])

    observed = sufficient_stats(
        tags, np.count_nonzero(tags[:-1] & tags[1:] & continues[:-1])
    )

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        chain = LinearChain(
            CrfWeights(theta[:-2], *theta[-2:]).emissions(features, feature_rows),
            theta[-1],
            continues,
        )
        expected = sufficient_stats(chain.marginals(), chain.expected_transitions())
        delta = theta - prior
        value = chain.log_partition() - observed @ theta + ridge * (delta @ delta) / 2
        return value, expected - observed + ridge * delta

    optimum = minimize(loss, prior, 1 / (1 + observed))
    return CrfWeights(optimum[:-2], *optimum[-2:].tolist())
