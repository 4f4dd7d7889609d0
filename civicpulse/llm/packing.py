"""Packing tokenised documents into as few fixed-length sequences as possible.

Minimum bin slack: for each sequence, subset sums over the lengths at hand (bits of one
integer) find the fullest combination that holds the longest piece left.  Pieces of equal length
are interchangeable, so a combination is found once and repeated as often as the pieces allow.
Only the number of pieces of each length is needed for that, at most one number per length.
The pieces are numbered within their length in parallel and look up their places.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from civicpulse.llm.tables import stored, utf8

CAPACITY = 1024
END = 2
# Pieces of one length are numbered in so many separate groups.
GROUPS = 256

# A text may hold this mark, which has the id after the last rank.
END_OF_TEXT = "<|endoftext|>"

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file with a base64 token and its id on each line."""
    with open(ranks, "rb") as lines:
        ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={END_OF_TEXT: max(ids.values()) + 1})


@functools.cache
def vocabulary(ranks: str) -> Tokenizer:
    """The tokenizer of the vocabulary file (.json) beside the rank file: slower, but for any text."""
    return Tokenizer.from_file(ranks.removesuffix(".tiktoken") + ".json")


def token_ids(text: str, ranks: str) -> list[int]:
    """The token ids of a text."""
    try:
        return tokenizer(ranks).encode(text, allowed_special="all")
    except ValueError:
        # A run of about a million spaces or line feeds exceeds the stack of the splitting pattern.
        return vocabulary(ranks).encode(text, add_special_tokens=False).ids


def checksum(ids: Column) -> Column:
    """The CRC-32 of token ids as little-endian 32-bit numbers."""
    return F.pandas_udf(lambda rows: rows.map(lambda r: zlib.crc32(r.astype("<u4").tobytes())).astype("int64"), "bigint")(ids)


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the rest."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids`` of each piece.

    A document is its token ids and an end token; a NULL or empty text is the end token
    alone.  `ranks` is the path of the tokenizer's rank file on every executor, with the
    vocabulary's .json file beside it.  The checksum is that of the ids as little-endian 32-bit numbers.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("piece", T.IntegerType())])
    for name in ("start", "length", "ids_crc32"):
        schema = schema.add(name, T.LongType())
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches):
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(utf8(batch.column("text"))):
                ids = np.array([*token_ids((text or b"").decode(), ranks), END], "<u4")
                for piece, (start, length) in enumerate(cuts(len(ids), capacity)):
                    part = ids[start : start + length]
                    rows.append(row)
                    out.append((piece, start, length, zlib.crc32(part.tobytes()), part))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            if with_ids:
                columns.append(pa.array([row[4].astype(np.int32) for row in out], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns], names=schema.names
            )

    return source.mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest combination of the lengths in `counts` that holds the longest one.

    Bit s of ``sums`` says that some pieces seen so far add up to s.  Longer pieces come
    first and shorter ones only where they are needed, so that those stay for later gaps.
    """
    longest = max(counts)
    room = capacity - longest
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, block = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not sums >> room & 1:
            take = min(block, left)
            steps.append((sums, length, take))
            sums |= sums << take * length & mask
            left, block = left - take, block * 2
        if sums >> room & 1:
            break
    at, out = sums.bit_length() - 1, defaultdict(int, {longest: 1})
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            out[length] += take
            at -= take * length
    return dict(out)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, np.ndarray]:
    """For each length, where its pieces go.

    A row (first, uses, sequence, offset) says: pieces from number `first` on fill `uses` places each in
    sequences from `sequence` on, from `offset` on.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used, places, sequence = defaultdict(int), defaultdict(list), 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places[length].append((used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """`pieces` with ``sequence_id`` and ``offset``: sequences of at most `capacity` without gaps.

    `keys` name columns that tell pieces apart; those that agree in all of them are
    interchangeable.  Lengths must lie between 1 and `capacity`.

    A piece of full length is a sequence by itself and needs no place among others.  Long documents consist
    of such pieces; they are neither counted nor shuffled, and their sequences have negative numbers.
    """
    every = stored(pieces, "pieces")
    own = every.where(F.col(length_col) == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    pieces = every.where(F.col(length_col).isNull() | (F.col(length_col) != capacity)).withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).cast("int"))
    n = F.count(F.lit(1)).alias("_n")
    groups = pieces.groupBy(F.col(length_col).alias("_length"), "_group").agg(n).collect()
    counts = defaultdict(int)
    before = np.zeros((capacity + 1, GROUPS), np.int64)
    for length, group, number in sorted(map(tuple, groups)):
        if not 1 <= length <= capacity:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        before[length, group] = counts[length]
        counts[length] += number
    places = plan(counts, capacity)

    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        ranks = before[length, group] + number.to_numpy() - 1
        for value, rows in length.groupby(length).indices.items():
            rank, table = ranks[rows], places[value]
            first, uses, sequence, offset = table[np.searchsorted(table[:, 0], rank, "right") - 1].T
            out[rows, 0] = sequence + (rank - first) // uses
            out[rows, 1] = offset + (rank - first) % uses * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy(length_col, "_group").orderBy(*keys))
    at: Column = F.pandas_udf(place, "sequence_id bigint, offset bigint")(F.col(length_col), "_group", "_number")
    kept = [c for c in every.columns if c not in ("sequence_id", "offset")]
    placed = pieces.withColumn("_number", number).withColumn("_at", at).select(*kept, "_at.sequence_id", "_at.offset")
    return placed.unionByName(own.select(*kept, "sequence_id", "offset"))
