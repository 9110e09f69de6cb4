"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = " @.+-()_%:;,/=\"'|"
CLASSES = 3 + len(SYMBOLS) + 26  # padding, digit, other sign, known signs, letters


def classes_of(text: str) -> np.ndarray:
    """Character classes: all digits alike, letters without case, accented letters as one with 'e'."""
    out = np.full(len(text), 2, np.int64)
    for i, c in enumerate(text):
        if c.isdigit():
            out[i] = 1
        elif c.isspace():
            out[i] = 3
        elif c in SYMBOLS:
            out[i] = 3 + SYMBOLS.index(c)
        elif c.isalpha():
            low = ord(c.lower()[0]) - 97
            out[i] = 3 + len(SYMBOLS) + (low if 0 <= low < 26 else 4)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights of the network; ``windows`` are arrays of character classes (windows by characters)."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, embedding: int = 12, hidden: int = 20, seed: int = 7) -> Tagger:
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        p = {"embed": rng.normal(0, 0.5, (CLASSES, embedding)), "out": weights(2 * hidden, tags), "bias": np.zeros(tags),
             "moves": np.zeros((tags, tags))}
        for way in "fb":
            p[f"x{way}"], p[f"h{way}"] = weights(embedding, 4 * hidden), weights(hidden, 4 * hidden)
            p[f"c{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # remember at first
        return cls(p)

    def _lstm(self, x: np.ndarray, way: str, keep: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states over time (time, windows, hidden) and, with ``keep``, what the backward pass needs."""
        wide = x @ self.p[f"x{way}"] + self.p[f"c{way}"]
        size = self.p[f"h{way}"].shape[0]
        h = c = np.zeros((x.shape[1], size))
        out, kept = np.empty((*x.shape[:2], size)), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = wide[t] + h @ self.p[f"h{way}"]
            gates = _sigmoid(z[:, :3 * size])
            i, f, o, g = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:], np.tanh(z[:, 3 * size:])
            before = (h, c)
            c = f * c + i * g
            tanh = np.tanh(c)
            h = o * tanh
            out[t] = h
            if keep:
                kept.append((t, i, f, o, g, tanh, before))
        return out, kept

    def _back(self, x: np.ndarray, way: str, kept: list, d_out: np.ndarray, grad: dict[str, np.ndarray]) -> np.ndarray:
        dh = dc = np.zeros(d_out.shape[1:])
        dz_all = np.empty((*x.shape[:2], 4 * d_out.shape[2]))
        weights = self.p[f"h{way}"]
        d_weights = np.zeros_like(weights)
        for t, i, f, o, g, tanh, (h, c) in reversed(kept):
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - tanh ** 2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)], 1)
            dz_all[t] = dz
            d_weights += h.T @ dz
            dh, dc = dz @ weights.T, dc * f
        flat = dz_all.reshape(-1, dz_all.shape[2])
        grad[f"h{way}"], grad[f"c{way}"] = d_weights, flat.sum(0)
        grad[f"x{way}"] = x.reshape(-1, x.shape[2]).T @ flat
        return dz_all @ self.p[f"x{way}"].T

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Scores of every tag at every character (time, windows, tags)."""
        x = self.p["embed"][windows.T]
        both = np.concatenate([self._lstm(x, "f", False)[0], self._lstm(x, "b", False)[0]], 2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window (Viterbi)."""
        scores = self.emissions(windows)
        best, back = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.p["moves"]
            back.append(ways.argmax(1))
            best = ways.max(1) + step
        tags = [best.argmax(1)]
        for came in reversed(back):
            tags.append(np.take_along_axis(came, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], 1)

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood per window of the true ``tags`` under the CRF, and its gradient."""
        x, truth = self.p["embed"][windows.T], tags.T
        (ahead, kept_f), (behind, kept_b) = self._lstm(x, "f"), self._lstm(x, "b")
        both = np.concatenate([ahead, behind], 2)
        scores, moves = both @ self.p["out"] + self.p["bias"], self.p["moves"]
        n = windows.shape[0]
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for step in scores[1:]:
            alpha.append(_logsum(alpha[-1][:, :, None] + moves, 1) + step)
        for step in scores[:0:-1]:
            beta.append(_logsum(moves + (step + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha), np.stack(beta[::-1])
        total = _logsum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        pair = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        d_moves = pair.sum((0, 1))
        time, window = np.indices(truth.shape)
        d_scores[time, window, truth] -= 1
        np.add.at(d_moves, (truth[:-1], truth[1:]), -1)
        right = scores[time, window, truth].sum() + moves[truth[:-1], truth[1:]].sum()
        d_both = d_scores @ self.p["out"].T
        grad = {"out": both.reshape(-1, both.shape[2]).T @ d_scores.reshape(-1, d_scores.shape[2]),
                "bias": d_scores.sum((0, 1)), "moves": d_moves}
        half = ahead.shape[2]
        dx = self._back(x, "f", kept_f, d_both[:, :, :half], grad) + self._back(x, "b", kept_b, d_both[:, :, half:], grad)
        grad["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(grad["embed"], windows.T, dx)
        return float(total.sum() - right) / n, {k: g / n for k, g in grad.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> float:
        """Adam over shuffled batches; returns the last epoch's mean loss."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step, loss = 0, 0.0
        for _ in range(epochs):
            losses = []
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                pick = order[at:at + batch]
                loss, grad = self.gradient(windows[pick], tags[pick])
                losses.append(loss)
                step += 1
                for k, g in grad.items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
            loss = float(np.mean(losses)) if losses else 0.0
        return loss
