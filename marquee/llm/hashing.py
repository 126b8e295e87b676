"""Hashes of many spans of one text at once.

A text is hashed once from left to right; the hash of any byte span then costs
one subtraction and one multiplication, so all words, shingles or windows of a
text are hashed without a Python loop. Values depend on the bytes of the span
only, and are the same in every process.
"""

from __future__ import annotations

import numpy as np

#: Longest text, in bytes, whose powers stay in memory between texts.
_KEPT_POWERS = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= _KEPT_POWERS:
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class SpanHasher:
    """Hashes of byte spans of one text."""

    def __init__(self, data: bytes | np.ndarray):
        codes = np.frombuffer(data, np.uint8)
        self.size = len(codes)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _powers_of(_BASE, self.size), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * _powers_of(_INVERSE, self.size + 1)[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of `width` bytes, by start; none if the text is shorter.

        Only their high bits are well spread; they differ from the hashes of spans().
        """
        n = max(0, self.size - width + 1)
        hashes = self._sums[self.size + 1 - n :] - self._sums[:n]
        hashes *= _powers_of(_INVERSE, n)
        return hashes


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text whose words are joined by single spaces."""
    if not joined:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all runs of `width` words in order; fewer words count as one run, none as none."""
    joined = b" ".join(words)
    starts, ends = word_bounds(joined)
    reach = min(width, len(words))
    return SpanHasher(joined).spans(starts[: len(starts) - reach + 1], ends[reach - 1 :]) if words else np.zeros(0, np.uint64)
