"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Equal words have equal hashes in
every process and on every machine.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes hashed at a time, so that a very long text needs little memory
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE = mix(_FOLDED + np.uint64(1))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended when a longer piece comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            steps = np.full(max(n, PIECE + 4096), _BASE, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _BASE_INVERSE
            self.down = np.cumprod(steps, dtype=np.uint64)


_POWERS = _Powers()


def word_bounds(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    edges = np.flatnonzero(np.diff(_SPACE[buf], prepend=True, append=True))
    return edges[::2], edges[1::2]


def _piece_hashes(buf: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(buf)
    _POWERS.grow(len(buf) + 1)
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE[buf] * _POWERS.up[: len(buf)], out=total[1:])
    return mix((total[ends] - total[starts]) * _POWERS.down[starts])


def pieces(data: bytes, size: int = PIECE):
    """The text as byte arrays of about ``size`` bytes, cut at white space only."""
    buf = np.frombuffer(data, np.uint8)
    start = 0
    while start < len(buf):
        end = start + size
        while end < len(buf):
            near = np.flatnonzero(_SPACE[buf[end : end + size]])
            if len(near):
                end += int(near[0])
                break
            end += size
        yield buf[start:end]
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    found = [_piece_hashes(buf) for buf in pieces(data)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words; repeated runs repeat."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * np.uint64(2 * k * k + 6 * k + 3)
    return mix(total + np.uint64(n))


def shingles(data: bytes, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word runs; a shorter text is one run of all its words, one without words has none."""
    words = word_hashes(data)
    return np.unique(runs(words, min(n, len(words)))) if len(words) else words
