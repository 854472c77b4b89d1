"""A bidirectional LSTM that labels every element of a sequence, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _crossed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of two (time, batch, width) arrays, summed over time and batch."""
    return left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])


def _padded(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, sequences))
    rows = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    there = np.zeros((longest, len(sequences), 1), np.float32)
    for k, sequence in enumerate(sequences):
        rows[: len(sequence), k], there[: len(sequence), k] = sequence, 1
    return rows, there


class SequenceLabeller:
    """Two LSTM passes, one from each end, and a logistic output per element."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 0):
        rng, self.hidden = np.random.default_rng(seed), hidden
        start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "in_0": start(inputs, 4 * hidden), "in_1": start(inputs, 4 * hidden),
            "back_0": start(hidden, 4 * hidden), "back_1": start(hidden, 4 * hidden),
            "bias_0": np.zeros(4 * hidden, np.float32), "bias_1": np.zeros(4 * hidden, np.float32),
            "out": start(2 * hidden + inputs, 1), "shift": np.zeros(1, np.float32),
        }

    def _pass(self, rows: np.ndarray, there: np.ndarray, way: int, keep: bool) -> tuple[np.ndarray, list]:
        h, w = self.hidden, self.weights
        given = rows @ w[f"in_{way}"] + w[f"bias_{way}"]
        state = cell = np.zeros((rows.shape[1], h), np.float32)
        states, kept = np.zeros((*rows.shape[:2], h), np.float32), []
        for t in range(len(rows)) if way == 0 else range(len(rows) - 1, -1, -1):
            gates = given[t] + state @ w[f"back_{way}"]
            open_, forget, out, new = _sigmoid(gates[:, :h]), _sigmoid(gates[:, h : 2 * h] + 1), _sigmoid(gates[:, 2 * h : 3 * h]), np.tanh(gates[:, 3 * h :])
            now = (forget * cell + open_ * new) * there[t]
            if keep:
                kept.append((t, state, cell, open_, forget, out, new, now))
            cell, state = now, out * np.tanh(now) * there[t]
            states[t] = state
        return states, kept

    def _scores(self, rows: np.ndarray, there: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray, list]:
        """Each element's chance and what it rests on; with ``keep`` also all inner states, for training."""
        passes = [self._pass(rows, there, way, keep) for way in (0, 1)]
        seen = np.concatenate([passes[0][0], passes[1][0], rows], axis=2)
        return _sigmoid(seen @ self.weights["out"] + self.weights["shift"]), seen, [kept for _, kept in passes]

    def fit(self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], epochs: int = 12, batch: int = 40, rate: float = 0.01) -> None:
        """Fit by Adam with the cross-entropy of all elements."""
        rng, h = np.random.default_rng(1), self.hidden
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for at in range(0, len(order), batch):
                own, step = order[at : at + batch], step + 1
                rows, there = _padded([sequences[k] for k in own])
                gold, _ = _padded([np.asarray(labels[k], np.float32)[:, None] for k in own])
                chance, seen, passes = self._scores(rows, there, keep=True)
                error = (chance - gold) * there / there.sum()
                slope = {"out": _crossed(seen, error), "shift": error.sum((0, 1))}
                onto = error @ self.weights["out"].T
                for way, kept in enumerate(passes):
                    d_state = d_cell = np.zeros((len(own), h), np.float32)
                    d_gates = np.zeros((*rows.shape[:2], 4 * h), np.float32)
                    d_back = np.zeros_like(self.weights[f"back_{way}"])
                    for t, state, cell, open_, forget, out, new, now in reversed(kept):
                        d_state = (d_state + onto[t, :, way * h : (way + 1) * h]) * there[t]
                        bent = np.tanh(now)
                        d_cell = (d_cell + d_state * out * (1 - bent**2)) * there[t]
                        d_gates[t] = np.concatenate([
                            d_cell * new * open_ * (1 - open_), d_cell * cell * forget * (1 - forget),
                            d_state * bent * out * (1 - out), d_cell * open_ * (1 - new**2),
                        ], axis=1)
                        d_back += state.T @ d_gates[t]
                        d_state, d_cell = d_gates[t] @ self.weights[f"back_{way}"].T, d_cell * forget
                    slope |= {f"back_{way}": d_back, f"bias_{way}": d_gates.sum((0, 1)), f"in_{way}": _crossed(rows, d_gates)}
                for name, value in slope.items():
                    first[name] = 0.9 * first[name] + 0.1 * value
                    second[name] = 0.99 * second[name] + 0.01 * value**2
                    self.weights[name] = self.weights[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)

    def predict(self, sequences: Sequence[np.ndarray], cells: int = 20_000) -> list[np.ndarray]:
        """The chance of each element's label; sequences of like length go together."""
        order, out = sorted(range(len(sequences)), key=lambda k: len(sequences[k])), [np.zeros(0)] * len(sequences)
        while order and len(sequences[order[-1]]):
            own = order[-max(1, cells // len(sequences[order[-1]])) :]
            del order[-len(own) :]
            own = [k for k in own if len(sequences[k])]
            chance = self._scores(*_padded([sequences[k] for k in own]), keep=False)[0]
            for b, k in enumerate(own):
                out[k] = chance[: len(sequences[k]), b, 0]
        return out
