"""Batched forward-backward inference for a linear-chain model with binary tags.

A binary tag sequence ``y`` has the score ``sum(y[t] * emissions[t]) + transition * sum(y[t - 1] * y[t])``. With two
states, a message is a single number (the odds), and each step maps it to ``(a * x + b) / (c * x + 1)``. These maps
are closed under composition, so a parallel prefix scan replaces the loop over tokens, and the cost per token does
not grow with text length.
"""

import numpy as np

MAX_EVIDENCE = 30.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` for all ``t``, with initial state 0."""
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[odd] = _scan_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def compute_marginals(
    emissions: np.ndarray, offsets: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unary marginal ``P(y[t] = 1)`` and pairwise marginal ``P(y[t - 1] = 1, y[t] = 1)``.

    Sequence ``i`` covers the tokens from ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
    """
    odds = np.exp(np.clip(emissions, -MAX_EVIDENCE, MAX_EVIDENCE), dtype=float)
    transition_factor = np.exp(transition)
    edge_mask = np.ones(len(odds) + 1)
    edge_mask[offsets] = 0
    has_prev, has_next = edge_mask[:-1], edge_mask[1:]
    forward = _scan_recurrence(odds * transition_factor * has_prev, odds, has_prev)
    backward = _scan_recurrence(
        (odds * transition_factor * has_next)[::-1], odds[::-1], has_next[::-1]
    )[::-1]
    message_product = forward * backward
    marginals = message_product / (message_product + odds)
    prev_odds = np.roll(forward, 1) * transition_factor * has_prev
    return marginals, marginals * prev_odds / (prev_odds + 1)
