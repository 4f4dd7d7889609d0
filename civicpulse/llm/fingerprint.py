"""Document fingerprints from statistically improbable byte windows.

The entropy of every window of 8 bytes follows from how many of its bytes are equal.  How rare
each entropy is comes from the whole corpus.  The rarest window of each neighbourhood is a
feature if it stays the rarest while the neighbourhood moves along.  Features go into a chain
of Bloom filters, a new one whenever one is full.  Two fingerprints are as alike as the bits
that their filters share beyond chance.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.tables import utf8
from civicpulse.llm.words import mix

WINDOW = 8
NEIGHBOURS = 16
POPULAR = 4
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
# Longer texts are worked through in parts of so many bytes as places fit these bits.
PLACE_BITS = 22
PART_BYTES = 1 << PLACE_BITS


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window, its pairs of equal bytes: 0 is the highest entropy, 28 the lowest."""
    n = len(data)
    ahead, behind = np.zeros(n, np.int8), np.zeros(n, np.int8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.int8)
        ahead[: n - lag] += same
        behind[lag:] += same
    counts = np.bincount(data[:WINDOW])
    first = int((counts * (counts - 1)).sum() // 2)
    change = behind[WINDOW:] - ahead[: n - WINDOW]
    out = np.empty(n - WINDOW + 1, np.int32)
    out[0] = first
    np.cumsum(change, out=out[1:], dtype=np.int32)
    out[1:] += first
    return out


def _parts(text: bytes | None):
    """The bytes of a text in overlapping parts; a text shorter than a window is filled up with zeros."""
    if text:
        data = np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint8)
        for at in range(0, max(1, len(data) - WINDOW + 1), PART_BYTES):
            yield data[at : at + PART_BYTES + WINDOW - 1]


def rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of each entropy level in the corpus, 0 for the rarest.

    All windows of all texts count.  Keep the ranks to compare fingerprints of later batches.
    """

    def count(batches):
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for data in _parts(text):
                    total += np.bincount(equal_pairs(data), minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    rows = docs.select(text_col).mapInArrow(count, "counts binary").collect()
    total = sum((np.frombuffer(r[0], np.int64) for r in rows), np.zeros(LEVELS, np.int64))
    ranks = np.empty(LEVELS, np.int32)
    ranks[np.argsort(total, kind="stable")] = np.arange(LEVELS)
    return ranks


def features(text: bytes | None, ranks: np.ndarray) -> np.ndarray:
    """Hashes of a text's improbable windows in order, each once."""
    found = []
    for data in _parts(text):
        # Rank and place in one number, so that the first of the rarest windows is the lowest.
        lowest = (ranks << PLACE_BITS)[equal_pairs(data)] + np.arange(len(data) - WINDOW + 1, dtype=np.int32)
        width, wanted = 1, min(NEIGHBOURS, len(lowest))
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        places = lowest & (1 << PLACE_BITS) - 1
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        popular = np.diff(np.append(starts, len(places))) >= min(POPULAR, len(places))
        chosen = places[starts[popular]]
        found.append(mix(data[chosen[:, None] + np.arange(WINDOW)].view("<u8")[:, 0]))
    if not found:
        return np.empty(0, np.uint64)
    found = np.concatenate(found)
    _, first = np.unique(found, return_index=True)
    return found[np.sort(first)]


def filters(text: bytes | None, ranks: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a text, one row of bits each; no row for an empty text."""
    hashes = features(text, ranks)
    out = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES * FILTER_BITS
    for i in range(BITS_PER_FEATURE):
        out.ravel()[row + (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return out


def written(chain: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode() if len(chain) else ""


def read(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(data, axis=1).astype(bool)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two chains are, from 0 to 1.

    Each filter of the shorter chain counts with its best match in the other, by its bits.
    Two empty chains are alike; an empty one is like no other.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    few, many = sorted((one, other), key=lambda chain: (len(chain), chain.sum()))
    a, b = few.sum(1, keepdims=True), many.sum(1, keepdims=True).T
    common = few.astype(np.float32) @ many.astype(np.float32).T
    chance = a * b / FILTER_BITS
    best = np.clip((common - chance) / (np.minimum(a, b) - chance), 0, 1).max(axis=1)
    return float((best * a[:, 0]).sum() / a.sum())

