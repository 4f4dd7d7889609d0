"""Hashes of words and word windows in UTF-8 texts, computed with NumPy inside tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are polynomial over the bytes modulo 2**64 and then mixed,
so the hash of any window comes from two prefix sums however long the window is.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACES = b" \t\n\v\f\r"

# Windows are hashed this many words at a time, which bounds the memory for any text.
SEGMENT_WORDS = 100_000
LONG_WORD = 1_000
MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """`n` fixed, unrelated 64-bit numbers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(STEP))


BYTE_VALUES = seeds(256, start=1_000)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for i, base in enumerate((STEP, pow(STEP, -1, MASK + 1))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def window_hashes(text: bytes | None, width: int, lower: bool = True) -> np.ndarray:
    """One hash for each window of `width` consecutive words, in order.

    A text with fewer words has one window, all of them; a text without words has none.
    """
    words = (text or b"").translate(LOWER if lower else None).split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    parts = []
    for first in range(0, len(words) - width + 1, SEGMENT_WORDS):
        segment = words[first : first + SEGMENT_WORDS + width - 1]
        joined = b" ".join(segment)
        if len(joined) > 40 * SEGMENT_WORDS:
            joined = b" ".join(
                w if len(w) < LONG_WORD else xxhash.xxh3_128_hexdigest(w).encode() for w in segment
            )
        data = np.frombuffer(joined, np.uint8)
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], gaps + 1))[: len(segment) - width + 1]
        ends = np.concatenate((gaps, [len(data)]))[width - 1 :]
        parts.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct window hashes of a text with A-Z lower-cased."""
    return distinct(window_hashes(text, width))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.empty(len(values), bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
