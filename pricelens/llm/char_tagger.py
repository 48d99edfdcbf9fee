"""Character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

Everything works on batches of equally long windows of character classes. Training
follows the gradient of the CRF's log-likelihood through both LSTM directions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_SPECIAL = "@.+-_()/:,;=#%*'\"&$"
_CODES = np.zeros(128, dtype=np.int64)
for _k, _c in enumerate(_SPECIAL):
    _CODES[ord(_c)] = 4 + _k
_CODES[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CODES[[ord(c) for c in "0123456789"]] = 2
_CODES[[0x20, *range(0x09, 0x0E)]] = 3
CLASSES = 4 + len(_SPECIAL) + 1


def character_classes(text: str) -> np.ndarray:
    """One small number per code point: letter, digit, space, each telling sign, others."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(points < 128, _CODES[np.minimum(points, 127)], CLASSES - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class CharTagger:
    """``tags`` scores per character from two LSTMs of ``hidden`` cells, joined by tag transitions."""

    tags: int
    hidden: int = 16
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng, h = np.random.default_rng(self.seed), self.hidden
        for way in ("f", "b"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * h)).astype(np.float32)
            self.weights[f"{way}_in"][:, h: 2 * h] += 1  # forget gates start open
            self.weights[f"{way}_own"] = rng.normal(0, 0.5 / np.sqrt(h), (h, 4 * h)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * h, self.tags)).astype(np.float32)
        self.weights["bias"] = np.zeros(self.tags, np.float32)
        self.weights["next"] = np.zeros((self.tags, self.tags), np.float32)

    def _lstm(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        steps, count = codes.shape
        h = self.hidden
        state, cell = np.zeros((count, h), np.float32), np.zeros((count, h), np.float32)
        outputs, trace = np.zeros((steps, count, h), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = self.weights[f"{way}_in"][codes[t]] + state @ self.weights[f"{way}_own"]
            opened, new = _sigmoid(gates[:, : 3 * h]), np.tanh(gates[:, 3 * h:])
            take, keep, show = opened[:, :h], opened[:, h: 2 * h], opened[:, 2 * h:]
            before, past = cell, state
            cell = keep * before + take * new
            bent = np.tanh(cell)
            state = show * bent
            outputs[t] = state
            trace.append((t, past, before, take, keep, show, new, bent))
        return outputs, trace

    def _lstm_slopes(self, codes: np.ndarray, way: str, trace: list, slopes: np.ndarray, total: dict) -> None:
        own, h = self.weights[f"{way}_own"], self.hidden
        later, later_cell = np.zeros_like(slopes[0]), np.zeros_like(slopes[0])
        for t, past, before, take, keep, show, new, bent in reversed(trace):
            state = slopes[t] + later
            cell = later_cell + state * show * (1 - bent**2)
            gates = np.concatenate(
                [cell * new * take * (1 - take), cell * before * keep * (1 - keep), state * bent * show * (1 - show), cell * take * (1 - new**2)], axis=1
            )
            np.add.at(total[f"{way}_in"], codes[t], gates)
            total[f"{way}_own"] += past.T @ gates
            later, later_cell = gates @ own.T, cell * keep

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, trace_f = self._lstm(codes, "f")
        back, trace_b = self._lstm(codes, "b")
        both = np.concatenate([ahead, back], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, trace_f, trace_b

    def _slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood per character of ``tags`` (steps, windows)."""
        scores, both, trace_f, trace_b = self._scores(codes)
        steps, count, k = scores.shape
        links = self.weights["next"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        add = lambda x, axis: (top := x.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + add(ahead[t - 1][:, :, None] + links, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = add(links + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = add(ahead[-1], 1)
        slopes = np.exp(ahead + back - whole[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + links + (scores[1:] + back[1:])[:, :, None, :] - whole[None, :, None, None])
        total = {name: np.zeros_like(w) for name, w in self.weights.items()}
        total["next"] = pairs.sum(axis=(0, 1))
        np.add.at(total["next"], (tags[:-1], tags[1:]), -1)
        t, n = np.indices(tags.shape)
        slopes[t, n, tags] -= 1
        total["bias"] = slopes.sum(axis=(0, 1))
        total["out"] = both.reshape(-1, both.shape[2]).T @ slopes.reshape(-1, k)
        inner = slopes @ self.weights["out"].T
        self._lstm_slopes(codes, "f", trace_f, inner[:, :, : self.hidden], total)
        self._lstm_slopes(codes, "b", trace_b, inner[:, :, self.hidden:], total)
        return {name: slope / (steps * count) for name, slope in total.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02) -> None:
        """Fit to windows (one a row) by Adam steps over batches drawn with a fixed seed."""
        rng = np.random.default_rng(self.seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        power = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            for name, slope in self._slopes(codes[rows].T, tags[rows].T).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                power[name] = 0.99 * power[name] + 0.01 * slope**2
                pace = rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - pace).astype(np.float32)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (one a row)."""
        scores = self._scores(codes.T)[0]
        steps, count, _ = scores.shape
        best, origin = scores[0], np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.weights["next"]
            origin[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags = np.zeros((count, steps), dtype=np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            tags[:, t - 1] = origin[t, np.arange(count), tags[:, t]]
        return tags
