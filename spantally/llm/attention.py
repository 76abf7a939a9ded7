"""A small causal self-attention model of subword ids, in numpy.

The model sees *units*: frequent ids have one each and the rest share the last.
For the next id it mixes two distributions, by a share that it also predicts
from the context: its own softmax, whose last output stands for all ids without
one, and the *counted* probability that corpus counts give the id.  The counts
know words, attention knows the surroundings.
"""

from __future__ import annotations

import numpy as np

#: Sizes of embeddings (also of queries, keys and values) and of the hidden layer.
WIDTH, HIDDEN = 16, 32
#: Windows that are scored together.
TOGETHER = 256
Parameters = dict[str, np.ndarray]


def keep_memory() -> None:
    """Let this process keep the memory of arrays for the next ones.

    The C library returns large pieces to the system each time, which can take as long as the sums, until one as large has been freed.
    """
    np.empty(30 << 20, np.uint8)


def initial(units: int, outputs: int, window: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)

    def matrix(rows: int, columns: int, scale: float) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) * scale).astype(np.float32)

    return {"embedding": matrix(units, WIDTH, 0.3), "query": matrix(WIDTH, WIDTH, 0.25), "key": matrix(WIDTH, WIDTH, 0.25),
            "value": matrix(WIDTH, WIDTH, 0.25), "distance": np.zeros(window, np.float32),
            "hidden": matrix(2 * WIDTH, HIDDEN, 0.2), "hidden_bias": np.zeros(HIDDEN, np.float32),
            "output": matrix(HIDDEN, outputs + 1, 0.02), "output_bias": np.zeros(outputs + 1, np.float32)}


def softmax_weights(q: np.ndarray, k: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Attention of the last places to all of their windows, without its division by the sum; that of a place to itself is 1.

    Every place attends to itself and those before it; later ones are masked.
    """
    weight = q @ k.transpose(0, 2, 1)
    away = (np.arange(k.shape[1])[:, None] - np.arange(k.shape[1]))[-q.shape[1]:]
    weight += np.where(away >= 0, distance[np.abs(away)], np.float32(-1e9))
    weight -= weight.diagonal(k.shape[1] - q.shape[1], 1, 2)[..., None].copy()
    return np.exp(np.minimum(weight, 60, out=weight), out=weight)


def projections(p: Parameters) -> np.ndarray:
    """The matrices for queries, keys and values side by side."""
    return np.concatenate([p["query"], p["key"], p["value"]], axis=1)


def attend(p: Parameters, units: np.ndarray) -> tuple[np.ndarray, ...]:
    """Queries, keys, values, attention, its sums, its input with its result, and the hidden layer for ``units`` (windows, places).

    The last three have one row for each place.  A one stands behind each value, so that products with attention also give its sums.
    """
    x = p["embedding"][units.ravel()]
    parts = np.ones((len(x), 3 * WIDTH + 1), x.dtype)
    np.matmul(x, projections(p), out=parts[:, :-1])
    q, k, v = np.split(parts.reshape(*units.shape, -1), (WIDTH, 2 * WIDTH), axis=2)
    weight = softmax_weights(q, k, p["distance"])
    seen = (weight @ v).reshape(len(x), -1)
    both = np.concatenate([x, seen[:, :-1] / seen[:, -1:]], axis=1)
    hidden = both @ p["hidden"]
    hidden += p["hidden_bias"]
    return q, k, v, weight, seen[:, -1:], both, np.maximum(hidden, 0, out=hidden)


def folded(p: Parameters) -> Parameters:
    """The parameters for :func:`score`: query, key, value and share in the hidden layer of each unit are worked out once."""
    x = p["embedding"]
    return p | {name: x @ p[name] for name in ("query", "key", "value")} | {
        "own": x @ p["hidden"][:WIDTH] + p["hidden_bias"], "hidden": p["hidden"][WIDTH:]}


def hidden_layer(t: Parameters, units: np.ndarray, last: int) -> np.ndarray:
    """The hidden layer of the ``last`` places of each window, one row each, from :func:`folded` parameters."""
    own = units[:, -last:]
    weight = softmax_weights(t["query"][own], t["key"][units], t["distance"])
    seen = (weight @ t["value"][units]) / weight.sum(-1, keepdims=True)
    out = seen.reshape(-1, WIDTH) @ t["hidden"]
    out += t["own"][own.ravel()]
    return np.maximum(out, 0, out=out)


def choose(p: Parameters, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of the hidden layer: weights of the outputs, the largest being 1, their sums, and the share of the counted probability."""
    z = p["output"].T @ hidden.T
    z += p["output_bias"][:, None]
    share = 1 / (1 + np.exp(-np.clip(z[-1], -60, 60)))
    soft = z[:-1]
    soft -= soft.max(0)
    np.exp(np.maximum(soft, -40, out=soft), out=soft)
    return soft.T, soft.sum(0), share


class Adam:
    """Moves a copy of the parameters ``start`` against gradients, each weight at a pace of its own."""

    def __init__(self, start: Parameters):
        self.values = np.concatenate([v.ravel() for v in start.values()])
        self.p = shaped(self.values, start)
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)
        self.steps = 0

    def step(self, gradients: Parameters, rate: float) -> None:
        self.steps += 1
        g = np.concatenate([gradients[k].ravel() for k in self.p], dtype=self.values.dtype, casting="same_kind")
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        self.values -= rate / (1 - 0.9**self.steps) * self.mean / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def shaped(values: np.ndarray, like: Parameters) -> Parameters:
    """Parameters of the shapes of ``like`` that share the memory of ``values``, which has them one after another."""
    parts = np.split(values, np.cumsum([v.size for v in like.values()])[:-1])
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), parts)}


def train(units: np.ndarray, counted: np.ndarray, inside: np.ndarray, number: int, outputs: int = 128, steps: int = 2000,
          batch: int = 64, rate: float = 0.01, seed: int = 0) -> Parameters:
    """Fit the model by Adam to windows, the rows of the matrix ``units``: every unit but the first is predicted from those before it.

    ``number`` is the number of units; those from ``outputs`` - 1 on share an
    output.  ``counted`` has the counted probability of each predicted id and
    ``inside`` its share among the ids of its output.
    """
    rng = np.random.default_rng(seed)
    fit = Adam(initial(number, outputs, units.shape[1] - 1, seed))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(units), batch)
        now = rate * min(1, step / 50) * (1 - 0.95 * step / steps)
        fit.step(gradient(fit.p, units[rows], counted[rows].ravel(), inside[rows].ravel(), outputs), now)
    return fit.p


def gradient(p: Parameters, rows: np.ndarray, counted: np.ndarray, inside: np.ndarray, outputs: int) -> Parameters:
    """Gradient of the mean negative log-likelihood."""
    units, target = rows[:, :-1], np.minimum(rows[:, 1:].ravel(), outputs - 1)
    q, k, v, weight, sums, both, hidden = attend(p, units)
    at = np.arange(len(target))
    soft, total, share = choose(p, hidden)
    own = soft[at, target] / total * inside
    mixed = (share * counted + (1 - share) * own + 1e-30) * len(target)
    pull = (1 - share) * own / mixed
    pull[pull < 1e-12] = 0
    # One row for each output, as in the arrays behind soft.
    dz = np.empty((outputs + 1, len(target)), soft.dtype)
    np.multiply(soft.T, pull / total, out=dz[:-1])
    dz[target, at] -= pull
    dz[-1] = (own - counted) / mixed * share * (1 - share)
    dh = dz.T @ p["output"].T
    dh *= hidden > 0
    grad = {"output": (dz @ hidden).T, "output_bias": dz.sum(1), "hidden": both.T @ dh, "hidden_bias": dh.sum(0)}
    dboth = dh @ p["hidden"].T
    dc = np.empty((len(target), WIDTH + 1), dboth.dtype)
    dc[:, :-1] = dboth[:, WIDTH:]
    dc[:, -1] = -np.einsum("ij,ij->i", dboth[:, WIDTH:], both[:, WIDTH:])
    dc /= sums
    dc = dc.reshape(v.shape)
    ds = dc @ v.transpose(0, 2, 1)
    ds *= weight
    # Processors take many times longer for numbers near the least they can hold: this makes them 0, as it does with small pulls.
    ds += np.float32(1e-12)
    ds -= np.float32(1e-12)
    away = np.arange(units.shape[1])[:, None] - np.arange(units.shape[1])
    grad["distance"] = np.bincount(np.maximum(away, 0).ravel(), ds.sum(0).ravel())
    d = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ dc[..., :-1]], axis=2).reshape(len(target), -1)
    x = both[:, :WIDTH]
    grad |= zip(("query", "key", "value"), np.split(x.T @ d, 3, axis=1))
    dx = d @ projections(p).T
    dx += dboth[:, :WIDTH]
    place = units.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    grad["embedding"] = np.bincount(place.ravel(), dx.ravel(), p["embedding"].size).reshape(-1, WIDTH)
    return grad


def score(t: Parameters, units: np.ndarray, counted: np.ndarray, inside: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Log10 probability of all ``units`` but the first, which stands before each sequence; the ``sizes`` of sequences default to one of all.

    ``t`` are :func:`folded` parameters; ``counted`` and ``inside`` are as in :func:`train`.

    Windows overlap by half and their later half counts, so that every place is
    scored once and has half a window of context or all there is.
    """
    half, outputs = len(t["distance"]) // 2, len(t["output_bias"]) - 1
    sizes = np.array([len(units) - 1]) if sizes is None else sizes
    blocks = -(-sizes // half)
    starts = (np.cumsum(blocks) - blocks)[sizes > 0]
    at = np.arange(sizes.sum()) + np.repeat((np.cumsum(blocks) - blocks) * half - np.cumsum(sizes) + sizes, sizes)
    before = np.zeros(blocks.sum() * half, units.dtype)
    before[at[1:]] = units[1:-1]
    before[starts * half] = units[0]
    before = before.reshape(-1, half)
    target, known, part = np.zeros(before.size, units.dtype), np.zeros(before.size, np.float32), np.zeros(before.size, np.float32)
    target[at], known[at], part[at] = np.minimum(units[1:], outputs - 1), counted, inside
    result = np.empty_like(before, np.float32)
    later = np.setdiff1d(np.arange(len(before)), starts, assume_unique=True)
    for own, context in ((starts, 0), (later, 1)):
        for rows in (own[i:i + TOGETHER] for i in range(0, len(own), TOGETHER)):
            seen = np.concatenate([before[rows - 1], before[rows]], axis=1) if context else before[rows]
            weight, total, share = choose(t, hidden_layer(t, seen, half))
            places = (rows[:, None] * half + np.arange(half)).ravel()
            chosen = weight[np.arange(len(places)), target[places]] / total * part[places]
            result[rows] = np.log10(share * known[places] + (1 - share) * chosen + 1e-30).reshape(-1, half)
    return result.ravel()[at]
