"""A linear-chain conditional random field over many short sequences at once, in numpy.

Tokens carry a fixed number of feature slots; a slot has one weight per label.  All passes step
through positions and treat every sequence that is long enough together, so their cost is that
of the tokens, not of Python loops over sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Sequences:
    """Runs of consecutive tokens, longest first."""

    start: np.ndarray
    length: np.ndarray

    @classmethod
    def split(cls, first: np.ndarray, max_length: int) -> Sequences:
        """``first`` marks tokens that begin a sequence; longer ones are cut at ``max_length``."""
        n = len(first)
        if n == 0:
            return cls(np.zeros(0, np.int64), np.zeros(0, np.int64))
        begun = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        start = np.flatnonzero((np.arange(n) - begun) % max_length == 0)
        length = np.diff(np.append(start, n))
        order = np.argsort(-length, kind="stable")
        return cls(start[order], length[order])

    def pick(self, chosen: np.ndarray) -> tuple[Sequences, np.ndarray]:
        """Some of the sequences on their own, and the positions of their tokens."""
        length = self.length[chosen]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.start[chosen] - (ends - length), length) + np.arange(total)
        return Sequences(ends - length, length), at

    def steps(self) -> Iterator[np.ndarray]:
        """Token positions of step 0, 1, ... of all sequences that reach it."""
        if len(self.length):
            reach = np.searchsorted(-self.length, -np.arange(self.length[0]), "left")
            for t, k in enumerate(reach):
                yield self.start[:k] + t


@dataclass
class ChainModel:
    """Weights per slot and label, and per pair of consecutive labels."""

    slots: np.ndarray
    moves: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Sum of the weights of each token's slots, tokens by labels."""
        out = self.slots[features[:, 0]].copy()
        for column in features.T[1:]:
            out += self.slots[column]
        return out

    def _messages(self, scores: np.ndarray, seqs: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled potentials, forward and backward messages."""
        own = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60.0))
        moves = np.exp(self.moves)
        forward, backward = np.empty_like(own), np.ones_like(own)
        steps = list(seqs.steps())
        for t, at in enumerate(steps):
            m = own[at] if t == 0 else own[at] * (forward[at - 1] @ moves)
            forward[at] = m / m.sum(axis=1, keepdims=True)
        for at in steps[:0:-1]:
            m = (own[at] * backward[at]) @ moves.T
            backward[at - 1] = m / m.sum(axis=1, keepdims=True)
        return own, forward, backward

    def marginals(self, features: np.ndarray, seqs: Sequences) -> np.ndarray:
        """Probability of each label for each token, by forward-backward."""
        _, forward, backward = self._messages(self.potentials(features), seqs)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def decode(self, features: np.ndarray, seqs: Sequences) -> np.ndarray:
        """The best label sequence, by Viterbi."""
        best = self.potentials(features)
        back = np.zeros(best.shape, np.int8)
        steps = list(seqs.steps())
        for at in steps[1:]:
            paths = best[at - 1][:, :, None] + self.moves
            back[at] = paths.argmax(axis=1)
            best[at] += paths.max(axis=1)
        labels = np.zeros(len(best), np.int64)
        labels[seqs.start + seqs.length - 1] = best[seqs.start + seqs.length - 1].argmax(axis=1)
        for at in steps[:0:-1]:
            labels[at - 1] = back[at, labels[at]]
        return labels


def fit(
    features: np.ndarray, labels: np.ndarray, seqs: Sequences, n_slots: int, n_labels: int,
    steps: int = 80, rate: float = 0.5, decay: float = 1e-4,
) -> ChainModel:
    """Maximise the likelihood of ``labels`` by AdaGrad over all sequences."""
    model = ChainModel(np.zeros((n_slots, n_labels)), np.zeros((n_labels, n_labels)))
    inner = np.ones(len(labels), bool)
    inner[seqs.start] = False
    later = np.flatnonzero(inner)
    known = np.eye(n_labels)[labels]
    seen_moves = np.zeros((n_labels, n_labels))
    np.add.at(seen_moves, (labels[later - 1], labels[later]), 1)
    slot_sum, move_sum = np.full_like(model.slots, 1e-8), np.full_like(model.moves, 1e-8)
    for _ in range(steps):
        own, forward, backward = model._messages(model.potentials(features), seqs)
        both = forward * backward
        error = known - both / both.sum(axis=1, keepdims=True)
        slots = -decay * len(labels) * model.slots / 100
        for column in features.T:
            for k in range(n_labels):
                slots[:, k] += np.bincount(column, error[:, k], n_slots)
        pairs = forward[later - 1][:, :, None] * np.exp(model.moves) * (own * backward)[later][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        moves = seen_moves - pairs.sum(axis=0)
        slot_sum += slots**2
        move_sum += moves**2
        model.slots += rate * slots / np.sqrt(slot_sum)
        model.moves += rate * moves / np.sqrt(move_sum)
    return model
