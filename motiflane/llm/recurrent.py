"""A gated recurrent language model in numpy, with a class-factored output.

A word's probability is that of its class times that of the word within the class, so an
output costs the square root of the vocabulary.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
STEPS = 32  # length of the windows that backpropagation is truncated to
LANES = 256  # word streams trained side by side
SCORED_AT_ONCE = 1 << 14  # words whose probabilities are worked out together when scoring


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _odds(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials, in place, and their sum for each row. Logits are small: states lie within -1 and 1."""
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


def _runs(values: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts equal values side by side, and each value with its first and last place there."""
    order = np.argsort(values, kind="stable")
    ends = np.cumsum(np.bincount(values))
    return order, [(v, lo, hi) for v, (lo, hi) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if hi > lo]


class RecurrentModel:
    """Words are numbers 0..n-1, the most frequent first; ``end`` closes every text.

    Parameters, all in ``p``: word inputs to the three gates ``x``, recurrent weights
    ``u`` (reset and update) and ``v`` (candidate), class outputs ``c, c0`` and word
    outputs within each class ``w, w0``. The biases start at the words' frequencies, so an
    untrained model equals word counts.
    """

    def __init__(self, counts: np.ndarray, end: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.end, self.size = end, int(np.ceil(np.sqrt(len(counts))))
        classes = -(-len(counts) // self.size)
        share = np.zeros(classes * self.size)
        share[: len(counts)] = (counts + 1) / (counts + 1).sum()
        share = share.reshape(classes, self.size)
        with np.errstate(divide="ignore"):
            within = np.maximum(np.log(share / share.sum(axis=1, keepdims=True)), -1e4)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {
            "x": small(len(counts), 3 * WIDTH),
            "u": small(WIDTH, 2 * WIDTH),
            "v": small(WIDTH, WIDTH),
            "c": np.zeros((WIDTH, classes), np.float32),
            "c0": np.log(share.sum(axis=1)).astype(np.float32),
            "w": np.zeros((classes, self.size, WIDTH), np.float32),
            "w0": within.astype(np.float32),
        }

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading one word's inputs ``x`` in each lane, and what its gradient needs."""
        gates = state @ self.p["u"]
        gates += x[:, : 2 * WIDTH]
        gates = _sigmoid(gates)
        reset, update = gates[:, :WIDTH], gates[:, WIDTH:]
        candidate = (reset * state) @ self.p["v"]
        candidate += x[:, 2 * WIDTH :]
        np.tanh(candidate, out=candidate)
        return state + update * (candidate - state), gates, candidate

    def log_probabilities(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log probability of each word after its state, class by class."""
        order, runs = _runs((words // self.size).astype(np.int16))
        states, place = states.take(order, axis=0), words[order] % self.size
        sorted_out = np.empty(len(words), np.float32)
        odds = states @ self.p["c"]
        odds += self.p["c0"]
        for one, lo, hi in runs:
            sorted_out[lo:hi] = odds[lo:hi, one]
        sorted_out -= np.log(_odds(odds)[1])
        for one, lo, hi in runs:
            odds = states[lo:hi] @ self.p["w"][one].T
            odds += self.p["w0"][one]
            own = odds[np.arange(hi - lo), place[lo:hi]]
            sorted_out[lo:hi] += own - np.log(_odds(odds)[1])
        out = np.empty_like(sorted_out)
        out[order] = sorted_out
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text; every text ends with ``end``.

        All texts advance together, the longest first, so those that have ended drop off
        the end. Their states are carried from window to window.
        """
        if not texts:
            return np.zeros(0)
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        words, starts = np.concatenate(texts), (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), WIDTH), np.float32)
        last = np.full(len(texts), self.end)
        at = 0
        while at < lengths[0]:
            active = int((lengths > at).sum())
            steps = min(-(-SCORED_AT_ONCE // active), int(lengths[0]) - at)
            places = np.arange(at, at + steps)[:, None]
            window = words[starts[:active] + np.minimum(places, lengths[:active] - 1)]
            state, inputs = state[:active], last[:active]
            states = np.empty((steps, active, WIDTH), np.float32)
            for t in range(steps):
                states[t] = state = self.step(self.p["x"].take(inputs, axis=0), state)[0]
                inputs = window[t]
            last = inputs
            real = places < lengths[:active]
            found = np.zeros(real.shape)
            found[real] = self.log_probabilities(states[real], window[real])
            total[:active] += found.sum(axis=0)
            at += steps
        result = np.empty(len(texts))
        result[order] = total
        return result

    def train(self, stream: np.ndarray, rate: float = 0.05) -> None:
        """One pass over a stream of texts, by backpropagation through windows of STEPS words (Adagrad)."""
        lanes = max(1, min(LANES, len(stream) // (64 * STEPS)))  # few words train in few lanes, for more steps
        columns = np.ascontiguousarray(stream[: len(stream) // lanes * lanes].reshape(lanes, -1).T)
        seen = {k: np.full_like(v, 0.1) for k, v in self.p.items()}
        state, last = np.zeros((lanes, WIDTH), np.float32), np.full(lanes, self.end)
        for at in range(0, len(columns), STEPS):
            y = columns[at : at + STEPS]
            x = np.concatenate([last[None], y[:-1]])
            goes_on = (x != self.end)[:, :, None].astype(np.float32)  # a new text starts afresh
            inputs = self.p["x"].take(x, axis=0)
            before, states, candidates = (np.empty((*y.shape, WIDTH), np.float32) for _ in range(3))
            gates = np.empty((*y.shape, 2 * WIDTH), np.float32)
            for t in range(len(y)):
                before[t] = state * goes_on[t]
                state, gates[t], candidates[t] = self.step(inputs[t], before[t])
                states[t] = state
            last = y[-1]
            back, slopes = self._output_slopes(states.reshape(-1, WIDTH), y.reshape(-1), lanes)
            of_inputs = self._input_slopes(back.reshape(states.shape), goes_on, before, gates, candidates, slopes)
            # Only the words that were read have a gradient; each is summed up over its places.
            order, times = np.argsort(x.reshape(-1).astype(np.min_scalar_type(len(self.p["x"]))), kind="stable"), np.bincount(x.reshape(-1))
            read = np.flatnonzero(times)
            g = np.add.reduceat(of_inputs.take(order, axis=0), (np.cumsum(times) - times)[read], axis=0)
            seen["x"][read] += g * g
            self.p["x"][read] -= rate * g / np.sqrt(seen["x"][read])
            for k, g in slopes.items():
                seen[k] += g * g
                g *= rate
                g /= np.sqrt(seen[k])
                self.p[k] -= g

    def _output_slopes(self, states: np.ndarray, words: np.ndarray, lanes: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients by the states, and by the output parameters, of the mean loss over ``lanes``."""
        p = self.p
        order, runs = _runs((words // self.size).astype(np.int16))
        h, place = states.take(order, axis=0), words[order] % self.size

        def error(logits: np.ndarray, right: np.ndarray | int) -> np.ndarray:
            odds, total = _odds(logits)
            odds /= (total * lanes)[:, None]
            odds[np.arange(len(odds)), right] -= 1 / lanes
            return odds

        g = {k: np.zeros_like(p[k]) for k in ("w", "w0")}
        e = error(h @ p["c"] + p["c0"], np.repeat([one for one, _, _ in runs], [hi - lo for _, lo, hi in runs]))
        g["c"], g["c0"] = h.T @ e, e.sum(axis=0)
        back = e @ p["c"].T
        for one, lo, hi in runs:
            e = error(h[lo:hi] @ p["w"][one].T + p["w0"][one], place[lo:hi])
            g["w"][one], g["w0"][one] = e.T @ h[lo:hi], e.sum(axis=0)
            back[lo:hi] += e @ p["w"][one]
        by_place = np.empty_like(back)
        by_place[order] = back
        return by_place, g

    def _input_slopes(self, back, goes_on, before, gates, candidates, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Gradients by the words' inputs, last word first; those by the recurrent weights go into ``slopes``."""
        reset, update = gates[:, :, :WIDTH], gates[:, :, WIDTH:]
        by_candidate = update * (1 - candidates * candidates)
        by_gates = gates * (1 - gates)
        by_gates[:, :, :WIDTH] *= before
        by_gates[:, :, WIDTH:] *= candidates - before
        kept = 1 - update
        u, v = np.ascontiguousarray(self.p["u"].T), np.ascontiguousarray(self.p["v"].T)
        out = np.empty((*back.shape[:2], 3 * WIDTH), np.float32)
        carried = np.zeros_like(back[0])
        for t in range(len(back) - 1, -1, -1):
            d = carried + back[t]
            d_candidate = d * by_candidate[t]
            d_mixed = d_candidate @ v
            d_gates = by_gates[t]
            d_gates[:, :WIDTH] *= d_mixed
            d_gates[:, WIDTH:] *= d
            out[t, :, : 2 * WIDTH], out[t, :, 2 * WIDTH :] = d_gates, d_candidate
            d *= kept[t]
            d_mixed *= reset[t]
            d += d_mixed
            d += d_gates @ u
            d *= goes_on[t]
            carried = d
        out = out.reshape(-1, 3 * WIDTH)
        slopes["u"] = before.reshape(-1, WIDTH).T @ out[:, : 2 * WIDTH]
        slopes["v"] = (reset * before).reshape(-1, WIDTH).T @ out[:, 2 * WIDTH :]
        return out
