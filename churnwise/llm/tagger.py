"""A character tagger: bidirectional LSTM with conditional-random-field transitions, in numpy."""

from __future__ import annotations

import numpy as np

#: Characters beyond ASCII share one code; 0 fills windows up.
CODES = 129


def character_codes(text: str) -> np.ndarray:
    """ASCII characters as 1 to 127 and all others as 128."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), CODES - 1).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Gives every character one of ``labels`` states; state 0 is outside of all spans."""

    def __init__(self, labels: int, hidden: int = 16, size: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda a, b: draw.standard_normal((a, b)) / np.sqrt(a)
        self.hidden = hidden
        self.weights = {"chars": normal(CODES, size) * 6, "out": normal(2 * hidden, labels), "bias": np.zeros(labels), "moves": np.eye(labels)}
        for way in ("right", "left"):
            self.weights |= {f"{way}_in": normal(size, 4 * hidden), f"{way}_own": normal(hidden, 4 * hidden), f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], hidden)}

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """LSTM states after each character, and what the backward pass needs of them."""
        n, steps, h = len(x), x.shape[1], self.hidden
        given = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state, cell, out, seen = np.zeros((n, h)), np.zeros((n, h)), np.empty((n, steps, h)), []
        for t in range(steps):
            z = given[:, t] + state @ self.weights[f"{way}_own"]
            gates, new = sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, last = state, cell
            cell = gates[:, h : 2 * h] * last + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h :] * squashed
            out[:, t] = state
            seen.append((gates, new, before, last, squashed))
        return out, seen

    def _read_back(self, x: np.ndarray, way: str, seen: list, d_out: np.ndarray, found: dict[str, np.ndarray]) -> np.ndarray:
        """Gradients of one direction; returns those of its input."""
        h = self.hidden
        d_given = np.empty((*x.shape[:2], 4 * h))
        d_state, d_cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        own = np.zeros_like(self.weights[f"{way}_own"])
        for t in range(x.shape[1] - 1, -1, -1):
            gates, new, before, last, squashed = seen[t]
            d_state = d_state + d_out[:, t]
            d_cell = d_cell + d_state * gates[:, 2 * h :] * (1 - squashed**2)
            d_gates = np.concatenate([d_cell * new, d_cell * last, d_state * squashed], axis=1) * gates * (1 - gates)
            d_z = np.concatenate([d_gates, d_cell * gates[:, :h] * (1 - new**2)], axis=1)
            d_given[:, t] = d_z
            own += before.T @ d_z
            d_state, d_cell = d_z @ self.weights[f"{way}_own"].T, d_cell * gates[:, h : 2 * h]
        found[f"{way}_own"] = own
        found[f"{way}_in"] = np.einsum("nti,ntj->ij", x, d_given, optimize=True)
        found[f"{way}_bias"] = d_given.sum(axis=(0, 1))
        return d_given @ self.weights[f"{way}_in"].T

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores of every state for every character of equally long windows."""
        x = self.weights["chars"][codes]
        both = np.concatenate([self._read(x, "right")[0], self._read(x[:, ::-1], "left")[0][:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, codes: np.ndarray, states: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log likelihood of whole state sequences."""
        x = self.weights["chars"][codes]
        right, seen_right = self._read(x, "right")
        left, seen_left = self._read(x[:, ::-1], "left")
        both = np.concatenate([right, left[:, ::-1]], axis=2)
        scores, moves = both @ self.weights["out"] + self.weights["bias"], self.weights["moves"]
        n, steps, k = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = scores[:, t] + log_sum(ahead[:, t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            behind[:, t] = log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        d = np.exp(ahead + behind - total) - np.eye(k)[states]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (states[:, :-1], states[:, 1:]), 1)
        d, found = d / n, {"moves": pairs / n}
        found |= {"out": np.einsum("nth,ntk->hk", both, d, optimize=True), "bias": d.sum(axis=(0, 1)), "chars": np.zeros_like(self.weights["chars"])}
        d_both = d @ self.weights["out"].T
        d_x = self._read_back(x, "right", seen_right, d_both[:, :, : self.hidden], found)
        d_x += self._read_back(x[:, ::-1], "left", seen_left, d_both[:, ::-1, self.hidden :], found)[:, ::-1]
        np.add.at(found["chars"], codes, d_x)
        return found

    def fit(self, codes: np.ndarray, states: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.03) -> SpanTagger:
        """Train with Adam, on gradients of bounded length."""
        draw, step = np.random.default_rng(2), 0
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(codes))
            for i in range(0, len(order), batch):
                step += 1
                found = self.gradients(codes[order[i : i + batch]], states[order[i : i + batch]])
                norm = np.sqrt(sum((g**2).sum() for g in found.values()))
                for k, g in found.items():
                    g = g * min(1.0, 5 / (norm + 1e-9))
                    m = moments[k]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    self.weights[k] -= rate * (1 - epoch / epochs) * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        return self

    def best_states(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The likeliest state sequence of each row of scores (Viterbi), of which ``sizes`` characters count."""
        n, steps, _ = scores.shape
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, steps):
            ways = best[:, :, None] + self.weights["moves"]
            came[:, t] = ways.argmax(axis=1)
            on = (t < sizes)[:, None]
            best = np.where(on, ways.max(axis=1) + scores[:, t], best)
        states = np.zeros((n, steps), np.int8)
        at = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            states[:, t] = np.where(t < sizes, at, 0)
            at = np.where(t < sizes, came[np.arange(n), t, at], at)
        return states
