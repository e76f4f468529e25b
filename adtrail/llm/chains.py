"""Messages along two-state chains, for many sequences at once."""

from __future__ import annotations

import numpy as np

_BLOCK = 128


def messages(evidence: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each position, the odds of state 1 given the positions of its sequence up to there.

    ``evidence`` holds each position's own odds, ``first`` marks the beginnings
    of sequences, ``moves[a, b]`` weighs a step from state a to b, and ``start``
    the states at a beginning.  The sequences are cut into equal blocks that are
    passed through side by side: first for either state before a block, then,
    with the states before each block known, for the odds themselves.
    """
    n = len(evidence)
    blocks = -(-n // _BLOCK)

    def dealt(values: np.ndarray, rest: float) -> np.ndarray:
        """One row for each place in a block, one column for each block."""
        full = np.full(blocks * _BLOCK, rest)
        full[:n] = values
        return full.reshape(blocks, _BLOCK).T.copy()

    own = dealt(evidence, 1.0)
    # A beginning is entered in the same way from either state, which cuts it off from what came before.
    m00, m01, m10, m11 = (dealt(np.where(first, start[b], moves[a, b]), 1.0) for a in (0, 1) for b in (0, 1))

    a, b, c, d = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for k in range(_BLOCK):
        a, b = a * m00[k] + b * m10[k], (a * m01[k] + b * m11[k]) * own[k]
        c, d = c * m00[k] + d * m10[k], (c * m01[k] + d * m11[k]) * own[k]
        if k % 8 == 7:
            scale = 1 / (a + b + c + d)
            a, b, c, d = a * scale, b * scale, c * scale, d * scale
    before, odds = np.ones(blocks), 1.0
    for k, (a0, a1, b0, b1) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        before[k] = odds
        odds = (a1 + odds * b1) / (a0 + odds * b0)

    out = np.empty((_BLOCK, blocks))
    for k in range(_BLOCK):
        before = out[k] = (m01[k] + before * m11[k]) / (m00[k] + before * m10[k]) * own[k]
    return out.T.reshape(-1)[:n]


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the probability of state 1 at each position, and the expected number of each move.

    ``scores`` are the log-odds that the features of a position give.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    evidence = np.exp(np.clip(scores, -30, 30))
    last = np.append(first[1:], True)
    forward = messages(evidence, first, moves, start)
    backward = messages(evidence[::-1], last[::-1], moves.T, np.ones(2))[::-1]
    odds = forward * (backward / evidence)
    # Both states before a move, weighed with both after it.
    f, b = forward[:-1][~first[1:]], backward[1:][~first[1:]]
    joint = np.stack([np.full(len(f), moves[0, 0]), moves[0, 1] * b, moves[1, 0] * f, moves[1, 1] * f * b])
    return odds / (1 + odds), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
