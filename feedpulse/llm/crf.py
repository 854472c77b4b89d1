"""A linear-chain conditional random field in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class ChainField:
    """Scores of features and of neighbouring labels, with batched Viterbi decoding."""

    def __init__(self, labels: Sequence[str]):
        self.labels = list(labels)
        self.features: dict[str, int] = {}
        self.emit = np.zeros((1, len(labels)))
        self.step = np.zeros((len(labels), len(labels)))

    def fit(self, chains: Sequence[Sequence[Sequence[str]]], tags: Sequence[Sequence[int]], rounds: int = 120, rate: float = 0.2, decay: float = 1e-4) -> None:
        """Maximise the tags' likelihood over chains of feature lists, by Adam over the whole table."""
        longest, n = max(map(len, chains)), len(self.labels)
        for chain in chains:
            for names in chain:
                for name in names:
                    self.features.setdefault(name, len(self.features) + 1)
        width = max(len(names) for chain in chains for names in chain)
        ids = np.zeros((longest, len(chains), width), np.int64)
        gold = np.zeros((longest, len(chains)), np.int64)
        there = np.zeros((longest, len(chains)), bool)
        for c, (chain, own) in enumerate(zip(chains, tags)):
            there[: len(chain), c], gold[: len(chain), c] = True, own
            for t, names in enumerate(chain):
                ids[t, c, : len(names)] = [self.features[name] for name in names]
        weights = np.zeros((len(self.features) + 1 + n, n))
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        pairs = there[1:] & there[:-1]
        seen = np.zeros((n, n))
        np.add.at(seen, (gold[:-1][pairs], gold[1:][pairs]), 1)
        for k in range(1, rounds + 1):
            emit, step = weights[:-n], weights[-n:]
            scores = emit[ids].sum(2)
            likely, moves = np.exp(scores - scores.max(2, keepdims=True)), np.exp(step)
            ahead, behind = np.empty_like(likely), np.ones_like(likely)
            scale = np.ones((longest, len(chains), 1))
            ahead[0] = likely[0] / likely[0].sum(1, keepdims=True)
            for t in range(1, longest):
                moved = likely[t] * (ahead[t - 1] @ moves)
                scale[t] = np.where(there[t][:, None], moved.sum(1, keepdims=True), 1)
                ahead[t] = np.where(there[t][:, None], moved / scale[t], ahead[t - 1])
            onward = np.zeros_like(likely)
            for t in range(longest - 2, -1, -1):
                onward[t + 1] = likely[t + 1] * behind[t + 1] / scale[t + 1]
                behind[t] = np.where(there[t + 1][:, None], onward[t + 1] @ moves.T, 1)
            excess = ahead * behind * there[:, :, None]
            excess[there, gold[there]] -= 1
            slope = np.zeros_like(weights)
            for label in range(n):
                slope[:-n, label] = np.bincount(
                    ids[there].ravel(), np.repeat(excess[there][:, label], width), minlength=len(self.features) + 1
                )
            slope[-n:] = moves * (ahead[:-1][pairs].T @ onward[1:][pairs]) - seen
            slope = slope / len(chains) + decay * weights
            slope[0] = 0
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            weights -= rate * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
        self.emit, self.step = weights[:-n], weights[-n:]

    def score(self, names: Sequence[str]) -> np.ndarray:
        """Label scores of one position; features never seen in training count nothing."""
        return self.emit[[self.features.get(name, 0) for name in names]].sum(0)

    def decode(self, chains: Sequence[np.ndarray], cells: int = 100_000) -> list[np.ndarray]:
        """The best labels of each chain of position scores; chains of like length go together."""
        order = sorted(range(len(chains)), key=lambda c: len(chains[c]))
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(chains)
        while order:
            longest = len(chains[order[-1]])
            batch = order[-max(1, cells // max(1, longest)) :]
            del order[-len(batch) :]
            scores = np.zeros((longest, len(batch), len(self.labels)))
            for b, c in enumerate(batch):
                scores[longest - len(chains[c]) :, b] = chains[c]
            starts = np.array([longest - len(chains[c]) for c in batch])
            best, came = scores[0] if longest else None, np.zeros(scores.shape, np.int8)
            for t in range(1, longest):
                ways = best[:, :, None] + self.step
                came[t] = ways.argmax(1)
                best = np.where((t > starts)[:, None], ways.max(1), 0) + scores[t]
            if longest:
                path = np.zeros((longest, len(batch)), np.int64)
                path[-1] = best.argmax(1)
                for t in range(longest - 1, 0, -1):
                    path[t - 1] = came[t, np.arange(len(batch)), path[t]]
                for b, c in enumerate(batch):
                    out[c] = path[starts[b] :, b]
        return out
