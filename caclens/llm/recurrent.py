"""A small gated recurrent language model in numpy, with a class-factored softmax."""

from __future__ import annotations

import heapq

import numpy as np

#: Symbols are classes x members; the state has this many units.
CLASSES, MEMBERS, UNITS = 40, 40, 20
#: Steps that training looks back, and the fewest and most texts that run side by side in it.
WINDOW, STREAMS = 24, (128, 512)


def lay_out(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Deal texts to parallel streams of about equal length, the longest first.

    There are no more streams than the longest text fills, so that one very
    long text does not multiply the memory.
    """
    streams = int(np.clip(lengths.sum() // max(1, lengths.max(initial=1)), 1, most))
    heap, dealt = [(0, i) for i in range(streams)], [[] for _ in range(streams)]
    for text in np.argsort(-lengths, kind="stable").tolist():
        size, i = heap[0]
        dealt[i].append(text)
        heapq.heapreplace(heap, (size + int(lengths[text]), i))
    return dealt


class GatedModel:
    """Predicts symbol 0 (the end of a text) to ``CLASSES * MEMBERS - 1`` from all symbols before it in the text."""

    def __init__(self, frequencies: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        share = (frequencies + 0.1).reshape(CLASSES, MEMBERS)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {
            "x": draw(CLASSES * MEMBERS, 3 * UNITS), "u": draw(UNITS, 3 * UNITS),
            "c": draw(UNITS, CLASSES), "cb": np.log(share.sum(axis=1) / share.sum()).astype(np.float32),
            "m": draw(CLASSES, UNITS, MEMBERS), "mb": np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights as one row of numbers."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, flat: np.ndarray) -> GatedModel:
        """Take the weights that ``flat`` gave."""
        ends = np.cumsum([v.size for v in self.p.values()])
        self.p = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(flat, ends[:-1]))}
        return self

    def _step(self, h: np.ndarray, symbols: np.ndarray):
        """One step of the gated unit for all streams; a text's first step starts from an empty state."""
        if (first := symbols == 0).any():
            h = h * ~first[:, None]
        x, g = self.p["x"].take(symbols, axis=0), h @ self.p["u"]
        gates = x[:, :2 * UNITS] + g[:, :2 * UNITS]
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        z, r = gates[:, :UNITS], gates[:, UNITS:]
        n = r * g[:, 2 * UNITS:]
        n += x[:, 2 * UNITS:]
        np.tanh(n, out=n)
        return n + z * (h - n), (h, z, r, n, g[:, 2 * UNITS:])

    @staticmethod
    def _choose(x: np.ndarray, chosen: np.ndarray, shares: bool):
        """Log-softmax of each row's chosen column and, if asked for, the softmax less the choice.

        States stay within -1 and 1, so the exponentials can't overflow.
        """
        at = np.arange(len(x))
        own = x[at, chosen]
        np.exp(x, out=x)
        total = x @ np.ones(x.shape[1], np.float32)
        if shares:
            x /= total[:, None]
            x[at, chosen] -= 1
        return own - np.log(total), x

    def _predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None, copies: np.ndarray | None = None):
        """Log-probability of each target (0 where it is negative) and, with ``grads``, the states' gradient.

        In gradients each target counts ``copies`` times.
        """
        rows = np.flatnonzero(targets >= 0)
        rows = rows[np.argsort(targets[rows], kind="stable")]
        h, group, member = states[rows], targets[rows] // MEMBERS, targets[rows] % MEMBERS
        found, d = self._choose(h @ self.p["c"] + self.p["cb"], group, grads is not None)
        back = None
        if grads is not None:
            times = copies[rows, None]
            d *= times
            grads["c"], grads["cb"] = h.T @ d, d.sum(axis=0)
            back = d @ self.p["c"].T
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(edges)).tolist():
            a, b = edges[k], edges[k + 1]
            own, d = self._choose(h[a:b] @ self.p["m"][k] + self.p["mb"][k], member[a:b], grads is not None)
            found[a:b] += own
            if grads is not None:
                d *= times[a:b]
                grads["m"][k], grads["mb"][k] = h[a:b].T @ d, d.sum(axis=0)
                back[a:b] += d @ self.p["m"][k].T
        out = np.zeros(len(targets), np.float32)
        out[rows] = found
        if grads is None:
            return out, None
        spread = np.zeros_like(states)
        spread[rows] = back
        return out, spread

    def _streams(self, texts: list[np.ndarray], most: int):
        """Texts (each ending in symbol 0) end to end in parallel streams: targets by step and stream, and the deal."""
        dealt = lay_out(np.array([len(t) for t in texts]), most)
        lines = [np.concatenate([texts[i] for i in own]) if own else np.zeros(0, np.int32) for own in dealt]
        targets = np.full((max(map(len, lines), default=0), len(lines)), -1, np.int32)
        for i, line in enumerate(lines):
            targets[:len(line), i] = line
        return targets, dealt

    def train(self, texts: list[np.ndarray], copies: np.ndarray | None = None, part: int = 0, parts: int = 1,
              rate: float = 0.015) -> GatedModel:
        """Truncated backpropagation through time: the state runs on, gradients go back ``WINDOW`` steps.

        A text counts as often as ``copies`` says.  The learning rate falls over
        all ``parts`` of the training, of which this is number ``part``.
        """
        targets, dealt = self._streams(texts, int(np.clip(sum(map(len, texts)) // (64 * WINDOW), *STREAMS)))
        times = np.zeros(targets.shape, np.float32)
        copies = np.ones(len(texts)) if copies is None else copies
        for i, own in enumerate(dealt):
            line = np.repeat(copies[own], np.array([len(texts[t]) for t in own], int))
            times[:len(line), i] = line
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        turn, steps = 0, -(-len(targets) // WINDOW)
        h, before = np.zeros((targets.shape[1], UNITS), np.float32), np.zeros(targets.shape[1], np.int32)
        for start in range(0, len(targets), WINDOW):
            now, weight = targets[start:start + WINDOW], times[start:start + WINDOW]
            inputs = np.maximum(np.vstack([before[None], now[:-1]]), 0)
            states, kept = [], []
            for symbols in inputs:
                h, memory = self._step(h, symbols)
                states.append(h)
                kept.append(memory)
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            _, back = self._predict(np.concatenate(states), now.ravel(), grads, weight.ravel())
            back = back.reshape(len(now), -1, UNITS)
            dh, dx = np.zeros_like(h), np.empty((*now.shape, 3 * UNITS), np.float32)
            for t in range(len(now) - 1, -1, -1):
                old, z, r, n, g = kept[t]
                dh = dh + back[t]
                dn = dh * (1 - z) * (1 - n * n)
                dz, dr = dh * (old - n) * z * (1 - z), dn * g * r * (1 - r)
                dx[t] = np.concatenate([dz, dr, dn], axis=1)
                dg = np.concatenate([dz, dr, dn * r], axis=1)
                grads["u"] += old.T @ dg
                dh = (dh * z + dg @ self.p["u"].T) * (inputs[t] != 0)[:, None]
            order = np.argsort(inputs, axis=None, kind="stable")
            symbols, starts = np.unique(inputs.ravel()[order], return_index=True)
            grads["x"][symbols] = np.add.reduceat(dx.reshape(-1, 3 * UNITS)[order], starts)
            turn += 1
            speed = rate * (1 - 0.9 * (part + turn / steps) / parts)
            scale = 1 / max(1, weight.sum())
            for k, g in grads.items():  # Adam
                g *= scale
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (speed / (1 - 0.9 ** turn)) * first[k] / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)
            before = now[-1]
        return self

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text; the state is carried from window to window."""
        targets, dealt = self._streams(texts, 512)
        logs = np.zeros(targets.shape, np.float32)
        h, before = np.zeros((targets.shape[1], UNITS), np.float32), np.zeros(targets.shape[1], np.int32)
        for start in range(0, len(targets), 64):
            part = targets[start:start + 64]
            states = np.empty((*part.shape, UNITS), np.float32)
            for t in range(len(part)):
                h, _ = self._step(h, np.maximum(before, 0))
                states[t], before = h, part[t]
            logs[start:start + len(part)] = self._predict(states.reshape(-1, UNITS), part.ravel())[0].reshape(part.shape)
        total = np.zeros(len(texts))
        for i, own in enumerate(dealt):
            if own:
                ends = np.cumsum([len(texts[t]) for t in own])
                total[own] = np.add.reduceat(logs[:ends[-1], i].astype(float), np.concatenate([[0], ends[:-1]]))
        return total
