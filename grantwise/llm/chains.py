"""Scaled forward and backward recursions over many sequences of different lengths at once.

Rows of all sequences lie one after another.  They are rearranged by position,
so that one step handles that position of every sequence still running.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Layout:
    """``place``: where each row goes in position order; step t holds rows ``first[t]:first[t + 1]``."""

    place: np.ndarray
    first: np.ndarray
    order: np.ndarray  # the sequences, longest first

    @classmethod
    def of(cls, lengths: np.ndarray) -> Layout:
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        first = np.concatenate([[0], np.cumsum(running)]).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        position = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        return cls(first[position] + np.repeat(rank, lengths), first, order)

    def by_position(self, rows: np.ndarray) -> np.ndarray:
        out = np.empty_like(rows)
        out[self.place] = rows
        return out


def forward(emission: np.ndarray, layout: Layout, start: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state weights, scales, log-likelihood per sequence); ``emission`` is in position order.

    A sequence without rows has log-likelihood 0.
    """
    weights, scales = np.empty_like(emission), np.empty(len(emission), dtype=emission.dtype)
    total = np.zeros(len(layout.order))
    before = None
    for a, b in zip(layout.first[:-1], layout.first[1:], strict=True):
        now = emission[a:b] * (start if before is None else before[: b - a] @ step)
        scale = now.sum(axis=1)
        now /= scale[:, None]
        weights[a:b], scales[a:b] = now, scale
        total[: b - a] += np.log(scale)
        before = now
    likelihood = np.empty_like(total)
    likelihood[layout.order] = total
    return weights, scales, likelihood


def forward_backward(
    emission: np.ndarray, layout: Layout, start: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state marginals per row in position order, expected transitions, log-likelihood per sequence)."""
    weights, scales, likelihood = forward(emission, layout, start, step)
    marginals, moves = weights.copy(), np.zeros_like(step, dtype=np.float64)
    back = np.ones((0, len(start)), dtype=emission.dtype)
    for t in range(len(layout.first) - 2, 0, -1):
        a, b = layout.first[t], layout.first[t + 1]
        back = np.concatenate([back, np.ones((b - a - len(back), len(start)), dtype=emission.dtype)])
        arriving = emission[a:b] * back / scales[a:b, None]
        earlier = layout.first[t - 1]
        moves += weights[earlier : earlier + b - a].T @ arriving
        back = arriving @ step.T
        marginals[earlier : earlier + b - a] *= back
    return marginals, moves * step, likelihood
