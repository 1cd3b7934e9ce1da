"""A small gated recurrent network with a class-factored softmax, in numpy.

The network reads symbols and predicts the next word's class, and for classes
of frequent words also the word within the class. It is trained by
backpropagation through windows of fixed length; the state carries on from
window to window. Weights trained apart on parts of a corpus can be averaged.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN = 24
WINDOW = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class GatedModel:
    """``symbols`` inputs; symbol s belongs to class ``class_of[s]`` and is number ``member_of[s]`` there."""

    def __init__(self, class_of: np.ndarray, member_of: np.ndarray, hidden: int = HIDDEN, seed: int = 1):
        random = np.random.default_rng(seed)
        self.class_of, self.member_of, self.hidden = class_of, member_of, hidden
        self.classes = int(class_of.max()) + 1
        self.sizes = np.bincount(class_of, minlength=self.classes)
        some = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {
            "input": some(len(class_of), 3 * hidden) * 3,
            "state": some(hidden, 3 * hidden),
            "bias": np.zeros(3 * hidden, np.float32),
            "class": np.zeros((hidden, self.classes), np.float32),
            "class_bias": np.zeros(self.classes, np.float32),
            "member": np.zeros((self.classes, hidden, int(self.sizes.max())), np.float32),
            "member_bias": np.where(np.arange(self.sizes.max()) < self.sizes[:, None], 0, -1e4).astype(np.float32),
        }

    def start(self, symbol_counts: np.ndarray) -> None:
        """Begin with the frequencies of classes and members instead of equal chances."""
        by_class = np.bincount(self.class_of, symbol_counts + 1.0, self.classes)
        self.weights["class_bias"][:] = np.log(by_class / by_class.sum())
        self.weights["member_bias"][self.class_of, self.member_of] = np.log((symbol_counts + 1.0) / by_class[self.class_of])

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Next state from the symbols' input rows and the last state."""
        n = self.hidden
        of_state = h @ self.weights["state"]
        gates = _sigmoid(x[:, : 2 * n] + of_state[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * of_state[:, 2 * n :])
        return h + update * (new - h), (h, update, reset, new, of_state[:, 2 * n :])

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target symbol after each state."""
        w, kind = self.weights, self.class_of[targets]
        odds = states @ w["class"] + w["class_bias"]
        odds -= odds.max(axis=1, keepdims=True)
        out = odds[np.arange(len(kind)), kind] - np.log(np.exp(odds).sum(axis=1))
        order = np.argsort(kind, kind="stable")
        ends = np.cumsum(np.bincount(kind, minlength=self.classes))
        for c in np.flatnonzero(self.sizes > 1):
            own = order[ends[c - 1] if c else 0 : ends[c]]
            if len(own):
                inner = states[own] @ w["member"][c][:, : self.sizes[c]] + w["member_bias"][c, : self.sizes[c]]
                inner -= inner.max(axis=1, keepdims=True)
                out[own] += inner[np.arange(len(own)), self.member_of[targets[own]]] - np.log(np.exp(inner).sum(axis=1))
        return out

    def vector(self) -> np.ndarray:
        """All weights as one row of numbers."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def take(self, vector: np.ndarray) -> None:
        """Replace all weights by those of a :meth:`vector`."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (name, old), new in zip(self.weights.items(), np.split(vector, ends[:-1])):
            self.weights[name] = new.reshape(old.shape).astype(np.float32)

    def train(self, pieces: Iterable[list[np.ndarray]], end: int, rate: float = 0.01) -> int:
        """Adam over groups of pieces that are read side by side; returns the number of symbols learnt.

        The first symbol of each piece is only read, all others are predicted.
        ``end`` closes each text and clears the state.
        """
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        done = learnt = 0
        for group in pieces:
            sizes = np.array([len(x) - 1 for x in group])
            symbols = np.full((len(group), sizes.max() + 1), end, np.int64)
            for row, piece in zip(symbols, group):
                row[: len(piece)] = piece
            learnt += int(sizes.sum())
            h = np.zeros((len(group), self.hidden), np.float32)
            for at in range(0, int(sizes.max()), WINDOW):
                window = symbols[:, at : at + WINDOW + 1]
                slopes, h = self._window(window[:, :-1], window[:, 1:], sizes - at, h, end)
                done += 1
                size = np.float32(rate * np.sqrt(1 - 0.99**done) / (1 - 0.9**done))
                for k, g in slopes.items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[k] -= size * first / (np.sqrt(second) + 1e-6)
        return learnt

    def _window(self, inputs: np.ndarray, targets: np.ndarray, sizes: np.ndarray, h: np.ndarray, end: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the mean loss over one window, and the state after it; row i has ``sizes[i]`` targets from here on."""
        w, n, kept, (rows, steps) = self.weights, self.hidden, [], inputs.shape
        read, clear = np.ascontiguousarray(inputs.T), (inputs.T == end)[:, :, None]
        x = w["input"][read] + w["bias"]
        states = np.empty((steps, rows, n), np.float32)
        for t in range(steps):
            h, parts = self.step(x[t], np.where(clear[t], np.float32(0), h))
            kept.append(parts)
            states[t] = h
        flat, goal = states.reshape(-1, n), targets.T.reshape(-1)
        real = (np.arange(steps)[:, None] < sizes).reshape(-1, 1)
        scale = (real / max(real.sum(), 1)).astype(np.float32)
        kind, member = self.class_of[goal], self.member_of[goal]
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        error = _softmax(flat @ w["class"] + w["class_bias"])
        error[np.arange(len(goal)), kind] -= 1
        error *= scale
        slopes["class"], slopes["class_bias"] = flat.T @ error, error.sum(axis=0)
        back = error @ w["class"].T
        order = np.argsort(kind.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(kind, minlength=self.classes))
        for c in np.flatnonzero(self.sizes > 1):
            own = order[ends[c - 1] if c else 0 : ends[c]]
            if len(own):
                near = flat[own]
                error = _softmax(near @ w["member"][c] + w["member_bias"][c])
                error[np.arange(len(own)), member[own]] -= 1
                error *= scale[own]
                slopes["member"][c], slopes["member_bias"][c] = near.T @ error, error.sum(axis=0)
                back[own] += error @ w["member"][c].T
        back = back.reshape(steps, rows, n)
        later, to_state = np.zeros_like(h), np.ascontiguousarray(w["state"].T)
        d_input, d_state = np.empty((steps, rows, 3 * n), np.float32), np.empty((steps, rows, 3 * n), np.float32)
        for t in reversed(range(steps)):
            before, update, reset, new, of_state = kept[t]
            total = back[t] + later
            passed = total * update
            d_new = passed * (1 - new * new)
            d_input[t, :, :n] = passed * (new - before) * (1 - update)
            d_input[t, :, n : 2 * n] = d_new * of_state * reset * (1 - reset)
            d_input[t, :, 2 * n :] = d_new
            d_state[t, :, : 2 * n] = d_input[t, :, : 2 * n]
            d_state[t, :, 2 * n :] = d_new * reset
            later = np.where(clear[t], np.float32(0), total - passed + d_state[t] @ to_state)
        before = np.concatenate([parts[0] for parts in kept])
        slopes["state"] = before.T @ d_state.reshape(-1, 3 * n)
        d_input, read = d_input.reshape(-1, 3 * n), read.reshape(-1)
        slopes["bias"] = d_input.sum(axis=0)
        order = np.argsort(read.astype(np.int32), kind="stable")
        found, firsts = np.unique(read[order], return_index=True)
        slopes["input"][found] = np.add.reduceat(d_input[order], firsts, axis=0)
        return slopes, h

    def score(self, symbols: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each whole text (each with its end symbol), from a clear state on.

        Texts run side by side, the longest first, window by window.
        """
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, out = offsets[:-1][order], sizes[order], np.zeros(len(order))
        rows = self.weights["input"] + self.weights["bias"]
        h, last = np.zeros((len(order), self.hidden), np.float32), np.full(len(order), end)
        for at in range(0, int(sizes.max(initial=0)), WINDOW):
            states, targets, owners = [], [], []
            for t in range(at, min(at + WINDOW, int(sizes[0]))):
                n = int(np.searchsorted(-sizes, -t, "left"))  # texts longer than t
                h = self.step(rows[last[:n]], h[:n])[0]
                last = symbols[begins[:n] + t]
                states.append(h)
                targets.append(last)
                owners.append(np.arange(n))
            found = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            out += np.bincount(np.concatenate(owners), found, len(out))
        back = np.empty_like(out)
        back[order] = out
        return back
