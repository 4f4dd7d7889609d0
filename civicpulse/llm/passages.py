"""Removal of passages that several documents share, by hashing lines and parts of lines.

Lines are units; long lines are cut after each word whose hash is lower than those of the four
words on either side in its line.  So equal lines are cut alike whatever stands around them, and
equal passages are cut at equal places wherever they stand in a line, except near their ends.
Units are compared by their letters and digits only, ignoring case, punctuation and spacing; units
without any are compared by their symbols.
The occurrence in the document with the smallest id stays (within a document, the first one).
The others go, if they form a run of at least a given number of words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.tables import row_key, stored, utf8
from civicpulse.llm.words import BYTE_VALUES, LOWER, mix, powers

REACH = 4
MIN_WORDS = 15
# Longer texts are cut into units in parts that end with a line, or at a space in longer lines.
PART_BYTES = 1 << 22

WHITE = " \t\n\v\f\r"
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters, digits and all bytes of characters beyond ASCII.
SPOKEN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FOLDED = BYTE_VALUES[np.frombuffer(LOWER, np.uint8)] * SPOKEN


def _part_units(data: np.ndarray) -> tuple[np.ndarray, ...]:
    word = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    rank = np.concatenate([[0], np.cumsum(SPOKEN[data])])
    up, down = powers(int(rank[-1]) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(FOLDED[data] * up[rank[:-1]], dtype=np.uint64)])

    def hashes(start, end):
        return mix((sums[end] - sums[start]) * down[rank[start]])

    own = hashes(starts, ends)
    line = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    last = np.ones(len(own), bool)
    for step in range(1, REACH + 1):
        other = line[step:] != line[:-step]
        last[:-step] &= other | (own[:-step] < own[step:])
        last[step:] &= other | (own[step:] < own[:-step])
    last[:-1] |= line[1:] > line[:-1]
    last[-1] = True
    final = np.flatnonzero(last)
    first = np.concatenate([[0], final[:-1] + 1])
    starts, ends = starts[first], ends[final]
    digest = hashes(starts, ends)
    for unit in np.flatnonzero(rank[starts] == rank[ends]):
        symbols = data[starts[unit] : ends[unit]]
        digest[unit] = xxhash.xxh3_64_intdigest(symbols[~SPACE[symbols]].tobytes())
    return digest.view(np.int64), final - first + 1, starts, ends


def units(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, number of words, first byte and end of each unit of a text, in order."""
    text, at, parts = text or b"", 0, []
    while at < len(text) or not parts:
        end = at + PART_BYTES
        if end < len(text):
            end = text.rfind(b"\n", at, end) + 1 or text.rfind(b" ", at + 1, end) + 1 or end
        digest, words, start, stop = _part_units(np.frombuffer(text[at:end], np.uint8))
        parts.append((digest, words, start + at, stop + at))
        at = end
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def repeated_spans(text: bytes | None, elsewhere: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Byte spans to remove: runs of units that are in `elsewhere` or came before in the text.

    Where a run ends with just a few words of a line that goes on, these are equal by chance and stay.
    """
    digest, words, start, end = units(text)
    if not len(digest):
        return []
    _, first = np.unique(digest, return_index=True)
    again = np.ones(len(digest), bool)
    again[first] = False
    again |= np.isin(digest, elsewhere)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    total = np.concatenate([[0], np.cumsum(words)])
    line = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) == 10)])[start]
    spans = []
    for a, b in edges.reshape(-1, 2):
        inner = np.searchsorted(line, line[a], "right")
        if a and line[a - 1] == line[a] and inner < b and total[inner] - total[a] <= REACH:
            a = inner
        inner = np.searchsorted(line, line[b - 1])
        if b < len(line) and line[b] == line[b - 1] and inner > a and total[b] - total[inner] <= REACH:
            b = inner
        if total[b] - total[a] >= min_words:
            spans.append((int(start[a]), int(end[b - 1])))
    return spans


def cut(text: str, elsewhere: np.ndarray, min_words: int) -> tuple[str, list[dict]]:
    """The text without its repeated spans, and the spans as character offsets in `text`.

    White space that stood before a removed span goes with it, and what follows one at the start of the
    text loses its leading white space.
    """
    data = text.encode()
    kept, removed, at, chars = [], [], 0, 0
    for start, end in repeated_spans(data, elsewhere, min_words):
        before, inside = data[at:start].decode(), data[start:end].decode()
        kept.append((before if any(kept) or not removed else before.lstrip(WHITE)).rstrip(WHITE))
        removed.append({"start": chars + len(before), "end": chars + len(before) + len(inside)})
        chars, at = removed[-1]["end"], end
    rest = data[at:].decode()
    return "".join(kept) + (rest if any(kept) or not removed else rest.lstrip(WHITE)), removed


def without_shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """`docs` with repeated passages cut from the texts, and ``removed``: where they stood.

    ``removed`` lists ``start`` and ``end`` in characters of the original text.  No row is
    dropped; a text that others hold completely becomes empty, and NULL stays NULL.
    Rows that repeat id and text count as one document.  A NULL id comes after all others;
    rows of one id with different texts, or without an id, follow a hash of their text.
    A column named ``removed`` in `docs` is replaced; ``_row_key``, ``_units`` and ``_cut`` are dropped.
    """
    source = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    schema = T.StructType([source.schema["id"], T.StructField("row", T.LongType()), T.StructField("unit", T.LongType())])

    def digests(batches):
        for batch in batches:
            found = [np.unique(units(text)[0]) for text in utf8(batch.column("text"))]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("row").take(rows),
                 pa.array(np.concatenate([np.empty(0, np.int64), *found]), pa.int64())],
                names=schema.names,
            )

    held = stored(source.mapInArrow(digests, schema), "units")
    # Of a unit that a third of all documents hold, each task sends one row.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    shared = held.groupBy("unit").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = held.join(shared, "unit").where(place > F.col("first"))
    lists = later.groupBy(F.col("row").alias("_row_key")).agg(F.collect_set("unit").alias("_units"))

    def remove(texts: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
        none = np.empty(0, np.int64)
        made = [(None, []) if t is None else cut(t, none if u is None else u, min_words) for t, u in zip(texts, elsewhere, strict=True)]
        return pd.DataFrame(made, columns=["text", "removed"])

    shape = "text string, removed array<struct<start: bigint, end: bigint>>"
    cut_text = F.pandas_udf(remove, shape)(F.col(text_col), F.col("_units"))
    joined = docs.drop("removed").withColumn("_row_key", row_key(id_col, text_col)).join(lists, "_row_key", "left")
    return (
        joined.withColumn("_cut", cut_text)
        .withColumns({text_col: F.col("_cut.text"), "removed": F.col("_cut.removed")})
        .drop("_row_key", "_units", "_cut")
    )
