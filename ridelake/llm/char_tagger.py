"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Texts come as windows of equal length, encoded by ``encode``.  The network
gives each character a score per tag; the CRF adds a score for each step from
one tag to the next, and the best path through both is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHARS = 100  # 0 outside the text, 1-95 printable ASCII, then newline, other space, letter, digit-like and rest


def encode(text: str) -> np.ndarray:
    """Class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    classes = np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes > 127, 98, 97))
    return np.where(codes == 10, 96, classes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class CharTagger:
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, hidden: int = 16, seed: int = 7) -> CharTagger:
        r = np.random.default_rng(seed)
        w = {}
        for side in "fb":
            w[f"x{side}"] = r.normal(0, 0.1, (CHARS, 4 * hidden))
            w[f"h{side}"] = r.normal(0, hidden**-0.5 / 2, (hidden, 4 * hidden))
            w[f"x{side}"][:, hidden : 2 * hidden] += 0.5  # forget little at first
        w["out"], w["bias"] = r.normal(0, 0.1, (2 * hidden, tags)), np.zeros(tags)
        w["step"] = np.zeros((tags, tags))
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, chars: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) of one direction, and what the gradient needs."""
        wx, wh = self.weights[f"x{side}"], self.weights[f"h{side}"]
        n, length = chars.shape
        size = wh.shape[0]
        h = c = np.zeros((n, size), np.float32)
        states, steps = np.empty((length, n, size), np.float32), []
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            z = wx[chars[:, t]] + h @ wh
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            before, c = c, f * c + i * new
            tanh_c = np.tanh(c)
            steps.append((t, h, before, i, f, o, new, tanh_c))
            h = o * tanh_c
            states[t] = h
        return states, steps

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Score of every tag at every character: (window, time, tag)."""
        states = np.concatenate([self._run(chars, side)[0] for side in "fb"], axis=2)
        return (states @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence for each row of ``scores``."""
        n, length, _ = scores.shape
        total, back = scores[:, 0], []
        for t in range(1, length):
            options = total[:, :, None] + self.weights["step"]
            back.append(options.argmax(axis=1))
            total = options.max(axis=1) + scores[:, t]
        path = np.empty((n, length), np.int64)
        path[:, -1] = total.argmax(axis=1)
        for t in range(length - 2, -1, -1):
            path[:, t] = back[t][np.arange(n), path[:, t + 1]]
        return path

    def _crf_gradient(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean negative log-likelihood by tag scores and by steps."""
        n, length, k = scores.shape
        step = self.weights["step"]

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = total(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        norm = total(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + behind - norm) - np.eye(k, dtype=np.float32)[tags]
        pairs = np.exp(
            ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - norm[..., None]
        ).sum(axis=(0, 1))
        np.add.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        return d_scores / n, pairs / n

    def _gradient(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        runs = {side: self._run(chars, side) for side in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        scores = (states @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)
        d_scores, d_step = self._crf_gradient(scores, tags)
        d_scores = d_scores.transpose(1, 0, 2)
        grad = {"step": d_step, "bias": d_scores.sum(axis=(0, 1)), "out": np.einsum("tnh,tnk->hk", states, d_scores)}
        d_states = d_scores @ self.weights["out"].T
        size = self.weights["hf"].shape[0]
        for k, side in enumerate("fb"):
            wh = self.weights[f"h{side}"]
            dx, dwh = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(wh)
            times, inputs = [], []
            dh = dc = np.zeros((len(chars), size), np.float32)
            for t, h, before, i, f, o, new, tanh_c in reversed(runs[side][1]):
                dh = dh + d_states[t, :, k * size : (k + 1) * size]
                dc = dc + dh * o * (1 - tanh_c**2)
                dz = np.concatenate(
                    [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - new**2)], axis=1
                )
                times.append(t)
                inputs.append(dz)
                dwh += h.T @ dz
                dh, dc = dz @ wh.T, dc * f
            np.add.at(dx, chars[:, times].T.ravel(), np.concatenate(inputs))
            grad[f"x{side}"], grad[f"h{side}"] = dx, dwh
        return grad

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01) -> CharTagger:
        """Train on windows and their tags with Adam; the same input gives the same weights."""
        order = np.random.default_rng(7)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        places = np.concatenate([order.permutation(len(chars)) for _ in range(1 + steps * batch // len(chars))])
        for step in range(steps):
            at = places[step * batch : (step + 1) * batch]
            pace = rate * (1 - step / steps) * (1 - 0.999 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            for k, g in self._gradient(chars[at], tags[at]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
        return self
