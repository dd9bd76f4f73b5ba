"""A small character tagger: bidirectional LSTM, tag scores and CRF transitions, in numpy.

Arrays are laid out (time, window, feature), so one step handles all windows at once.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 100
EMBED = 12
HIDDEN = 16


def character_codes(text: str) -> np.ndarray:
    """Printable ASCII as itself; line ends, other letters and other characters share a code each."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes < 32, 96, np.where(codes < 0x250, 97, 98))).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class CharTagger:
    def __init__(self, tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"embed": draw(ALPHABET, EMBED) * 3, "out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for side in ("fw", "bw"):
            self.p |= {f"{side}_x": draw(EMBED, 4 * HIDDEN), f"{side}_h": draw(HIDDEN, 4 * HIDDEN), f"{side}_b": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def lstm(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states over time; ``keep`` collects what the way back needs."""
        drive = x @ self.p[f"{side}_x"] + self.p[f"{side}_b"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = drive[t] + h @ self.p[f"{side}_h"]
            gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            before, h_before = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            out[t] = h = o * squashed
            if keep is not None:
                keep.append((i, f, o, new, before, squashed, h_before))
        return out

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of character codes (time, window)."""
        x = self.p["embed"][codes]
        both = np.concatenate([self.lstm(x, "fw"), self.lstm(x[::-1], "bw")[::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def lstm_back(self, x: np.ndarray, side: str, keep: list, grad_out: np.ndarray, grads: dict) -> np.ndarray:
        grad_z = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in reversed(range(len(x))):
            i, f, o, new, before, squashed, h_before = keep[t]
            dh = dh + grad_out[t]
            dc = dc + dh * o * (1 - squashed**2)
            grad_z[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            grads[f"{side}_h"] += h_before.T @ grad_z[t]
            dh, dc = grad_z[t] @ self.p[f"{side}_h"].T, dc * f
        grads[f"{side}_x"] = np.einsum("tne,tnz->ez", x, grad_z, optimize=True)
        grads[f"{side}_b"] = grad_z.sum(axis=(0, 1))
        return grad_z @ self.p[f"{side}_x"].T

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tag paths under the CRF, and its gradients."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        x, kept = self.p["embed"][codes], {"fw": [], "bw": []}
        both = np.concatenate([self.lstm(x, "fw", kept["fw"]), self.lstm(x[::-1], "bw", kept["bw"])[::-1]], axis=2)
        score = both @ self.p["out"] + self.p["bias"]
        move, steps, n = self.p["move"], len(codes), codes.shape[1]
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + log_sum(ahead[t - 1][:, :, None] + move[None], 1)
        for t in reversed(range(steps - 1)):
            behind[t] = log_sum(move[None] + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        rows = np.arange(n)
        gold = np.take_along_axis(score, tags[:, :, None], 2).sum(axis=(0, 2)) + move[tags[:-1], tags[1:]].sum(axis=0)
        d_score = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        grads["move"] = pairs.sum(axis=(0, 1)) / n
        np.subtract.at(grads["move"], (tags[:-1], tags[1:]), 1 / n)
        d_score[np.arange(steps)[:, None], rows[None, :], tags] -= 1
        d_score = (d_score / n).astype(np.float32)
        grads["out"], grads["bias"] = np.einsum("tnh,tnk->hk", both, d_score, optimize=True), d_score.sum(axis=(0, 1))
        d_both = d_score @ self.p["out"].T
        d_x = self.lstm_back(x, "fw", kept["fw"], d_both[:, :, :HIDDEN], grads)
        d_x = d_x + self.lstm_back(x[::-1], "bw", kept["bw"], d_both[::-1, :, HIDDEN:], grads)[::-1]
        np.add.at(grads["embed"], codes, d_x)
        return float((total - gold).mean()), grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, updates: int = 300, batch: int = 128, rate: float = 0.01, seed: int = 0) -> float:
        """Adam over random batches of windows; returns the last loss."""
        rng = np.random.default_rng(seed)
        first, second, loss = {k: np.zeros_like(v) for k, v in self.p.items()}, {k: np.zeros_like(v) for k, v in self.p.items()}, 0.0
        for step in range(1, updates + 1):
            pick = rng.integers(0, codes.shape[1], batch)
            loss, grads = self.gradients(codes[:, pick], tags[:, pick])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5 / max(norm, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.p[k] -= (rate * (1 - step / (updates + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return loss

    def best_paths(self, score: np.ndarray) -> np.ndarray:
        """Most likely tags (time, stretch) from the scores (time, stretch, tag) of stretches of text."""
        back, total = np.empty(score.shape, np.int8), score[0]
        for t in range(1, len(score)):
            ways = total[:, :, None] + self.p["move"]
            back[t] = ways.argmax(axis=1)
            total = ways.max(axis=1) + score[t]
        path = np.empty(score.shape[:2], np.int64)
        path[-1] = total.argmax(axis=1)
        for t in reversed(range(1, len(score))):
            path[t - 1] = np.take_along_axis(back[t], path[t][:, None], 1)[:, 0]
        return path
