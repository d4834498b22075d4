"""A character-level sequence tagger in numpy: a bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np

#: Symbols told apart: each letter regardless of case, any digit, and common signs; 0 is padding, 1 anything else.
ALPHABET = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0@.-+()_ \n\"'=:,/#", 2)}
SYMBOLS = len(ALPHABET) + 2
_CODES = np.ones(128, dtype=np.int64)
for _c, _i in ALPHABET.items():
    _CODES[ord(_c)] = _CODES[ord(_c.upper())] = _i
_CODES[ord("0"):ord("9") + 1] = ALPHABET["0"]


def symbols(text: str) -> np.ndarray:
    """The symbol number of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(points < 128, _CODES[np.minimum(points, 127)], 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """Weights in ``self.w``: per direction ``x`` (symbol), ``h`` (state) and ``b``; then emission ``u``, transition ``t``."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.w = {}
        for d in "fb":
            self.w["x" + d] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            self.w["h" + d] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
            self.w["b" + d] = np.concatenate([np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)])
        self.w["u"] = rng.normal(0, 0.3, (2 * hidden + 1, tags))
        self.w["t"] = np.zeros((tags, tags))

    def _run(self, s, d, keep):
        """States of one direction, time first; gates are input, forget, output and candidate."""
        n, steps = s.shape
        k = self.hidden
        h = c = np.zeros((n, k))
        states, memory = np.empty((steps, n, k)), []
        for i in range(steps):
            z = self.w["x" + d][s[:, i]] + h @ self.w["h" + d] + self.w["b" + d]
            gate, new = _sigmoid(z[:, : 3 * k]), np.tanh(z[:, 3 * k:])
            before, c0 = h, c
            c = gate[:, k: 2 * k] * c + gate[:, :k] * new
            squashed = np.tanh(c)
            h = gate[:, 2 * k:] * squashed
            states[i] = h
            if keep:
                memory.append((before, c0, gate, new, squashed))
        return states, memory

    def _back(self, s, d, memory, grad, out):
        """Gradients of one direction, from those of its states."""
        k = self.hidden
        dh = dc = np.zeros_like(grad[0])
        dz, before = np.empty((*grad.shape[:2], 4 * k)), np.stack([m[0] for m in memory])
        for i in range(len(memory) - 1, -1, -1):
            _, c0, gate, new, squashed = memory[i]
            dh = dh + grad[i]
            enter, forget, leave = gate[:, :k], gate[:, k: 2 * k], gate[:, 2 * k:]
            dc = dc + dh * leave * (1 - squashed**2)
            dz[i] = np.concatenate([dc * new * enter * (1 - enter), dc * c0 * forget * (1 - forget),
                                    dh * squashed * leave * (1 - leave), dc * enter * (1 - new**2)], axis=1)
            dh, dc = dz[i] @ self.w["h" + d].T, dc * forget
        out["x" + d] = np.tensordot(np.eye(SYMBOLS)[s.T], dz, ([0, 1], [0, 1]))
        out["h" + d], out["b" + d] = np.tensordot(before, dz, ([0, 1], [0, 1])), dz.sum(axis=(0, 1))

    def _emissions(self, s, keep=False):
        forward, one = self._run(s, "f", keep)
        backward, two = self._run(s[:, ::-1], "b", keep)
        states = np.concatenate([forward, backward[::-1], np.ones((*forward.shape[:2], 1))], axis=2)
        return states @ self.w["u"], states, one, two

    def gradients(self, s: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of tags ``y`` for symbols ``s`` (both rows by time), and its gradients."""
        e, states, one, two = self._emissions(s, keep=True)
        steps, n, _ = e.shape
        t, rows = self.w["t"], np.arange(n)
        alpha, beta = np.empty_like(e), np.zeros_like(e)
        alpha[0] = e[0]
        for i in range(1, steps):
            alpha[i] = e[i] + _log_sum(alpha[i - 1][:, :, None] + t, 1)
        for i in range(steps - 2, -1, -1):
            beta[i] = _log_sum(t + (e[i + 1] + beta[i + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        de = np.exp(alpha + beta - total[:, None])
        dt = np.exp(alpha[:-1, :, :, None] + t + (e[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(dt, (y[:, :-1], y[:, 1:]), 1)
        gold = t[y[:, :-1], y[:, 1:]].sum(axis=1)
        for i in range(steps):
            gold = gold + e[i, rows, y[:, i]]
            de[i, rows, y[:, i]] -= 1
        out = {"t": dt, "u": np.tensordot(states, de, ([0, 1], [0, 1]))}
        ds = de @ self.w["u"].T
        self._back(s, "f", one, ds[:, :, : self.hidden], out)
        self._back(s[:, ::-1], "b", two, ds[::-1, :, self.hidden: 2 * self.hidden], out)
        return float((total - gold).mean()), {k: g / n for k, g in out.items()}

    def fit(self, s: np.ndarray, y: np.ndarray, rounds: int = 200, batch: int = 48, rate: float = 0.02,
            seed: int = 0) -> Tagger:
        """Train with Adam on random batches, with a falling rate."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for i in range(1, rounds + 1 if len(s) else 1):
            pick = rng.integers(0, len(s), batch)
            _, grads = self.gradients(s[pick], y[pick])
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                step = rate * (1 - i / (rounds + 1)) / (1 - 0.9**i) * np.sqrt(1 - 0.99**i)
                self.w[k] -= step * first[k] / (np.sqrt(second[k]) + 1e-8)
        return self

    def decode(self, s: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every row (Viterbi)."""
        e, *_ = self._emissions(s)
        came, score = np.zeros(e.shape, dtype=np.int64), e[0]
        for i in range(1, len(e)):
            options = score[:, :, None] + self.w["t"]
            came[i] = options.argmax(axis=1)
            score = options.max(axis=1) + e[i]
        tags, rows = np.empty(s.shape, dtype=np.int64), np.arange(len(s))
        tags[:, -1] = score.argmax(axis=1)
        for i in range(len(e) - 1, 0, -1):
            tags[:, i - 1] = came[i, rows, tags[:, i]]
        return tags
