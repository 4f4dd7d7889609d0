"""Bloom filters that Spark fills and every task can hold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.words import mix, seeds

BITS_PER_KEY = 10
HASHES = 7
# 128 MB, enough for 100 million keys; with more keys, more others pass by chance.
MOST_BITS = 1 << 30
# The driver gets a filter in blocks of this many 64-bit words.
BLOCK_WORDS = 1 << 13


class BloomFilter:
    """A filter over BIGINT hashes: it passes all that were filled in, and few others."""

    def __init__(self, keys: int, salt: int = 0, hashes: int = HASHES):
        self.salt, self.hashes = salt, hashes
        self.size = min(MOST_BITS, max(64, -(-keys * BITS_PER_KEY // 64) * 64))
        self.bits = np.zeros(self.size // 64, np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        salts = seeds(self.hashes, start=1 + 100 * (self.salt + 1))
        return mix(hashes[:, None] ^ salts) % np.uint64(self.size)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)

    def blocks(self, hashes: DataFrame) -> DataFrame:
        """The filter of the first column of `hashes`: ``block`` and its ``bits``, without empty blocks."""
        size = len(self.bits)

        def words(batches):
            for batch in batches:
                at = self.places(batch.column(0).to_numpy().view(np.uint64)).ravel()
                word, back = np.unique(at >> np.uint64(6), return_inverse=True)
                value = np.zeros(len(word), np.uint64)
                np.bitwise_or.at(value, back, np.uint64(1) << (at & np.uint64(63)))
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "value": value.view(np.int64)})

        def pack(key, rows):
            first = key[0].as_py() * BLOCK_WORDS
            bits = np.zeros(min(BLOCK_WORDS, size - first), np.int64)
            bits[rows.column("word").to_numpy() - first] = rows.column("value").to_numpy()
            return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})

        placed = hashes.mapInArrow(words, "word bigint, value bigint").groupBy("word").agg(F.bit_or("value").alias("value"))
        return placed.groupBy(F.expr(f"word div {BLOCK_WORDS}").alias("block")).applyInArrow(pack, "block bigint, bits binary")

    def fill(self, hashes: DataFrame) -> BloomFilter:
        """Add the first column of `hashes`; the driver gets no more bytes than the filter has."""
        for batch in self.blocks(hashes).toArrow().to_batches():
            for block, bits in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.frombuffer(bits.as_buffer(), np.uint64)
                self.bits[block * BLOCK_WORDS :][: len(found)] |= found
        return self

    def passes(self, hashes: Column) -> Column:
        """Whether each hash passes."""
        return F.pandas_udf(lambda h: pd.Series(self.holds(h.to_numpy().view(np.uint64))), "boolean")(hashes)
