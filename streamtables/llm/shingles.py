"""Sets of hashed word shingles, computed for many texts at once with numpy.

A text's words are its runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, after lower-casing A-Z. Every
``width`` consecutive words form a shingle, held as a 64-bit hash.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240304)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that its order looks random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in the bytes of some texts."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    # A word's sum carries the power of its position; the inverse power removes it.
    return starts, _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def shingle_sets(texts: list[str | None], width: int, part_bytes: int = 4 << 20) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words, or null, has an empty set.
    """
    out: list[np.ndarray] = []
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) <= part_bytes):
            size += len(encoded[last]) + 1
            last += 1
        out += _sets_of(encoded[first:last], width)
        first = last
    return out


def _sets_of(encoded: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    bounds = np.cumsum([0] + [len(t) + 1 for t in encoded])
    starts, words = _words(data)
    firsts = np.searchsorted(starts, bounds)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k: k + len(rolled)] * np.uint64(pow(_MULTIPLIER, 2 * k + 1, 2**64))
    rolled = _mixed(rolled)
    out = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a: b - width + 1]))
        elif b > a:
            weights = _powers(_MULTIPLIER, int(b - a) + 1)[1:] + np.uint64(2 * int(b - a))
            out.append(_mixed((words[a:b] * weights).sum(keepdims=True, dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
