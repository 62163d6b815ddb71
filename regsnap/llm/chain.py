"""Forward-backward inference for a linear-chain conditional random field with binary tags.

The unnormalised probability of a tag sequence is the product of the odds of its tagged tokens,
times a coupling factor for each adjacent tagged pair. With binary tags, this is as expressive as a
full transition matrix.
"""

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-10
_MAX_LOG_ODDS = 60


def _forward_pass(
    odds: np.ndarray, coupling: float, has_next: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of being tagged, given itself and the earlier tokens in its chain.

    Messages are passed along all edges in parallel, then recomputed wherever the incoming message
    changed. This converges to the sequential recursion, in a few iterations except in long spans.
    """
    forward_odds = odds.copy()
    has_next = np.append(has_next, False)
    senders = np.flatnonzero(has_next)
    while len(senders):
        prev_odds = forward_odds[senders]
        receivers = senders + 1
        updated = odds[receivers] * (1 + coupling * prev_odds) / (1 + prev_odds)
        changed = (
            np.abs(updated - forward_odds[receivers]) > _CONVERGENCE_TOLERANCE * updated
        )
        forward_odds[receivers] = updated
        senders = receivers[changed & has_next[receivers]]
    return forward_odds


class LinearChainDistribution:
    """Distribution over tag sequences for a batch of concatenated chains.

    Args:
        log_odds: Emission score for tagging each token.
        log_coupling: Transition score for tagging two adjacent tokens.
        has_next: For each token except the last, whether the next token is in the same chain.
    """

    def __init__(
        self, log_odds: np.ndarray, log_coupling: float, has_next: np.ndarray
    ) -> None:
        self._odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._coupling = np.exp(np.clip(log_coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._joined = has_next
        self._forward = _forward_pass(self._odds, self._coupling, has_next)
        self._backward = _forward_pass(
            self._odds[::-1], self._coupling, has_next[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        posterior_odds = self._forward * self._backward / self._odds
        return posterior_odds / (1 + posterior_odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and the next in its chain are both tagged."""
        forward = self._forward[:-1]
        backward = self._backward[1:]
        joint_weight = forward * self._coupling * backward
        return self._joined * joint_weight / (1 + forward + backward + joint_weight)

    def log_likelihood(self, tags: np.ndarray) -> float:
        """Return the log-probability of the given tags, summed over all chains."""
        num_pairs = np.count_nonzero(tags[:-1] & tags[1:] & self._joined)
        score = np.log(self._odds[tags]).sum() + num_pairs * np.log(self._coupling)
        return score - np.log1p(self._forward).sum()
