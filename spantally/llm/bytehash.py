"""Hashes of many byte strings at once, with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd factor of the polynomial hashes, modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
WHOLE = 2**64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that each of them depends on all."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def gram_hashes(data: np.ndarray, size: int, factor: int = FACTOR) -> np.ndarray:
    """Hash of each string of ``size`` bytes in ``data``, by where it starts.

    Strings of doubled length are put together from two halves.
    """
    power, have, done, part = factor, 1, 0, data.astype(np.uint64) + np.uint64(1)
    out = np.zeros(len(data) + 1, np.uint64)
    left = size
    while left:
        if left & 1:
            n = len(data) - done - have + 1
            out = out[:n] * np.uint64(power) + part[done:done + n]
            done += have
        left >>= 1
        if left:
            part = part[:-have] * np.uint64(power) + part[have:]
            power, have = power * power % WHOLE, have * 2
    return mixed(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column without nulls, one after another, and where each starts (and the last ends)."""
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    if not len(wide) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    return np.frombuffer(wide.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Substrings:
    """Hashes of any substrings of ``data`` from sums of its prefixes."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(2 * len(self._powers), len(data) + 1)
            for name, factor in (("_powers", FACTOR), ("_inverse", pow(FACTOR, -1, WHOLE))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(Substrings, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
