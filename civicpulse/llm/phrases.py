"""Phrases whose words occur together more often than their parts would by chance.

Counting follows dynamic itemset counting.  The corpus is cut into shards that are scanned in
turn, again and again.  All lengths are counted in the same scans: words from the first
one on, and a longer phrase from the scan after the one in which both phrases that it has with one
word less reached the threshold.  Each phrase is counted for one full cycle, so none that reaches the
threshold is missed.  Phrases that contain a rare one are never counted at all.

These scans count 64-bit hashes, which keeps their rows small.  Last, the phrases that reached the
threshold are spelt out: first those in one shard, then what is left in the others.

Which phrases have reached the threshold is kept in Bloom filters, one for each scan that found new
ones.  A phrase that passes by chance just starts early and is counted for a full cycle too.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.llm.bloom import BloomFilter
from civicpulse.llm.tables import stored, utf8
from civicpulse.llm.words import BYTE_VALUES, SEGMENT_WORDS, STEP, mix, powers
from civicpulse.operators.sizing import skew_safe_join

SHARDS = 3
# Texts are counted together, and longer ones cut, in parts of about so many bytes.
PART_BYTES = 1 << 23

# A-Z become a-z, a tab a space and every character that ends a piece a full stop.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9
)
NEXT_WORD = re.compile(rb" *[^ .]+")
MORE_SPACES = re.compile(rb"  +")
NEVER = 1 << 40
COUNTS = "length int, hash bigint, n bigint"


def parts(text: bytes, longest: int):
    """A plain text in parts, and how many words at a part's end belong to the next one.

    Parts end with a piece where that is possible, and otherwise between words; then the words
    after that are added, so that every phrase lies whole in the part that holds its first word.
    """
    at = 0
    while len(text) - at > PART_BYTES:
        end = text.rfind(b".", at, at + PART_BYTES) + 1
        if end > at:
            yield text[at:end], 0
            at = end
            continue
        end = text.rfind(b" ", at + 1, at + PART_BYTES)
        if end < 0 and (later := re.compile(rb"[ .]").search(text, at + PART_BYTES)):
            end = later.start()
        if end < 0:
            break
        stop, ahead = end, 0
        while ahead < longest - 1 and (word := NEXT_WORD.match(text, stop)):
            stop, ahead = word.end(), ahead + 1
        yield text[at:stop], ahead
        at = end
    yield text[at:], 0


class Words:
    """The words of a plain text: their hashes, their places and whether each goes on in the same piece."""

    def __init__(self, text: bytes, seed: int):
        self.text = MORE_SPACES.sub(b" ", text) if b"  " in text else text
        data = np.frombuffer(self.text, np.uint8)
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = (data == 32) | (data == 46)
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = (self.starts[1:] == self.ends[:-1] + 1) & (data[self.ends[:-1]] == 32)
        self.hashes = np.empty(len(self.starts), np.uint64)
        for first in range(0, len(self.starts), SEGMENT_WORDS):
            some = slice(first, first + SEGMENT_WORDS)
            starts, ends = self.starts[some], self.ends[some]
            segment = data[starts[0] : ends[-1]]
            up, down = powers(len(segment) + 1)
            sums = np.zeros(len(segment) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[segment] * up[:-1], out=sums[1:])
            starts, ends = starts - starts[0], ends - starts[0]
            self.hashes[some] = mix((sums[ends] - sums[starts]) * down[starts] ^ np.uint64(seed))

    def phrases(self, longest: int):
        """For each length: the hash of the phrase at every word, and whether there is one."""
        hashes, whole = self.hashes, np.ones(len(self.hashes), bool)
        yield hashes, whole
        for length in range(2, longest + 1):
            whole = whole[:-1] & self.joined[length - 2 : -1]
            hashes = mix(hashes[:-1] * np.uint64(STEP) + self.hashes[length - 1 :])
            yield hashes, whole

    def spelt(self, places: np.ndarray, length: int) -> list[bytes]:
        return [self.text[a:b] for a, b in zip(self.starts[places], self.ends[places + length - 1], strict=True)]


def first_scan(reached: list[BloomFilter], hashes: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The number of the first filter that holds each hash where `asked`, else NEVER."""
    found = np.full(len(hashes), NEVER)
    left = np.flatnonzero(asked)
    for number, filter_ in enumerate(reached):
        held = filter_.holds(hashes[left])
        found[left[held]] = number
        left = left[~held]
    return found


def count_hashes(words: Words, ahead: int, step: int, shards: int, longest: int, reached: dict[int, list[BloomFilter]]):
    """(length, hashes, counts) of the phrases that are counted in scan number `step`.

    `reached` has the filters of each length, the first one made by scan number length - 1.
    """
    before = None
    for length, (hashes, whole) in enumerate(words.phrases(min(longest, step + 1)), 1):
        if step < length * shards:
            counted = whole.copy()
            counted[len(words.hashes) - ahead :] = False
            if length > 1:
                near = np.append(counted, False) | np.insert(counted, 0, False)
                first = first_scan(reached[length - 1], before, near)
                start = np.maximum(first[:-1], first[1:]) + length - 1
                counted &= (start <= step) & (step < start + shards)
            found = np.sort(hashes[counted])
            if len(found):
                at = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                yield length, found[at], np.diff(np.append(at, len(found)))
        before = hashes


def spell_out(words: Words, ahead: int, frequent: list[BloomFilter]):
    """(length, phrases, hashes) of the phrases that a length's filter holds."""
    for length, (hashes, counted) in enumerate(words.phrases(len(frequent)), 1):
        counted = counted.copy()
        counted[len(words.hashes) - ahead :] = False
        at = np.flatnonzero(counted)
        at = at[frequent[length - 1].holds(hashes[at])]
        found, first = np.unique(hashes[at], return_index=True)
        yield length, words.spelt(at[first], length), found


def by_part(texts: DataFrame, longest: int, count, names: str, schema: str) -> DataFrame:
    """What ``count(lang, words, ahead)`` yields for each part of the texts, as rows."""

    def read(batches):
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def found(lang: str, text: bytes, ahead: int = 0):
            words = Words(text, xxhash.xxh3_64_intdigest(lang.encode()))
            if len(words.hashes):
                for columns in count(lang, words, ahead):
                    yield pa.RecordBatch.from_arrays(list(columns), names=names.split())

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text")), strict=True):
                *cut, (rest, _) = parts(text.translate(PLAIN), longest)
                for part, ahead in cut:
                    yield from found(lang, part, ahead)
                waiting.setdefault(lang, []).append(rest)
                size[lang] = size.get(lang, 0) + len(rest) + 1
                if sum(size.values()) > 2 * PART_BYTES:
                    fullest = max(size, key=size.get)
                    size.pop(fullest)
                    yield from found(fullest, b".".join(waiting.pop(fullest)))
        for lang, texts in waiting.items():
            yield from found(lang, b".".join(texts))

    return texts.mapInArrow(read, schema)


def filled(hashes: DataFrame) -> Broadcast[BloomFilter]:
    """A filter of the hashes that tasks load once and the driver doesn't keep in memory."""
    found = BloomFilter(2 * hashes.count(), hashes=1).fill(hashes.select("hash"))
    return hashes.sparkSession.sparkContext.broadcast(found)


def spelt(texts: DataFrame, frequent: list[Broadcast[BloomFilter]]) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and ``hash`` of the phrases that the filters hold, one for each
    length; rows of length 0 have the number of all ``words`` of a language."""

    def spell(lang: str, words: Words, ahead: int):
        every = [(0, [b""], np.zeros(1, np.uint64)), *spell_out(words, ahead, [f.value for f in frequent])]
        for length, phrases, hashes in every:
            n = len(hashes)
            yield (
                pa.repeat(lang, n), pa.repeat(pa.scalar(length, pa.int32()), n), pa.array(phrases, pa.binary()).cast(pa.string()),
                pa.array(hashes.view(np.int64)), pa.repeat(0 if length else len(words.hashes) - ahead, n),
            )

    found = by_part(
        texts.select("lang", "text"), len(frequent), spell, "lang length phrase hash words",
        "lang string, length int, phrase string, hash bigint, words bigint",
    )
    return found.groupBy("lang", "length", "phrase", "hash").agg(F.sum("words").alias("words"))


def frequent_phrases(
    docs: DataFrame, longest: int, least: int, lang_col: str = "lang", text_col: str = "text", shards: int = SHARDS,
    unnamed: str = "und",
) -> tuple[list[DataFrame], DataFrame]:
    """``lang``, ``phrase`` and ``n`` of the phrases of 1 to `longest` words found `least` times or more,
    one table for each length; and the number ``words`` of all words of each ``lang``."""
    spark = docs.sparkSession
    root = storage.scratch_dir(spark, "phrases")
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(unnamed)).alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"),
    )
    texts.where("text <> ''").write.partitionBy("shard").parquet(f"{root}/texts")
    kept = spark.read.schema("lang string, text string, shard int").parquet(f"{root}/texts")

    reached: dict[int, list[Broadcast[BloomFilter]]] = {length: [] for length in range(1, longest + 1)}
    totals = []
    for step in range(longest * shards):

        def count(lang: str, words: Words, ahead: int, step: int = step):
            filters = {length: [f.value for f in reached[length]] for length in range(1, longest)}
            for length, hashes, n in count_hashes(words, ahead, step, shards, longest, filters):
                yield pa.repeat(pa.scalar(length, pa.int32()), len(n)), pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())

        shard = kept.where(F.col("shard") == step % shards).drop("shard")
        by_part(shard, longest, count, "length hash n", COUNTS).write.partitionBy("length").parquet(f"{root}/step={step}")
        for length in range(1 + step // shards, min(longest, step + 1) + 1):
            complete = step == length * shards - 1
            if length == longest and not complete:
                # No longer phrase waits for these.
                continue
            first = length - 1 if complete else step
            counts = spark.read.schema(COUNTS).option("basePath", root).parquet(*[f"{root}/step={i}" for i in range(first, step + 1)])
            counts = counts.where(F.col("length") == length).select("hash", "n")
            if complete:
                counts = counts.groupBy("hash").agg(F.sum("n").alias("n"))
            # Until a cycle is complete, what a single part of this scan proves is enough for a start.
            proven = stored(counts.where(F.col("n") >= least), "frequent-hashes")
            reached[length].append(filled(proven))
            if complete:
                totals.append(proven)

    first = stored(spelt(kept.where("shard = 0"), [filters[-1] for filters in reached.values()]), "phrases")
    left = [stored(total.join(first, "hash", "left_anti"), "phrases-left") for total in totals]
    rest = stored(spelt(kept.where("shard > 0"), [filled(total) for total in left]), "phrases")
    tables = []
    for length, (total, other) in enumerate(zip(totals, left, strict=True), 1):
        found = [n.join(names.where(F.col("length") == length), "hash") for n, names in ((total, first), (other, rest))]
        tables.append(stored(found[0].unionByName(found[1]).select("lang", "phrase", "n"), "frequent-phrases"))
    words = first.unionByName(rest).where("length = 0").groupBy("lang").agg(F.sum("words").alias("words"))
    return tables, words


def _key(phrase: Column) -> Column:
    return F.concat("lang", F.lit("\n"), phrase)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2_000, covered: int = 50,
    lang_col: str = "lang", text_col: str = "text", shards: int = SHARDS,
) -> DataFrame:
    """The `most` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split at ``.,;:!?`` and line ends, then into words at spaces and tabs; A-Z count as a-z.
    Candidates have 2 to `longest` words and occur `a` >= `least` times.  Cut into two parts that occur
    `l` and `r` times, one scores floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts,
    the first of equal ones.  Candidates within a longer one that occurs at least `covered` %
    as often are left out.  Equal scores are ordered by `a`, descending, then by phrase.

    NULL and empty texts have no words, repeated rows count each time, a NULL language is ``und``,
    and other columns are ignored.
    """
    frequent, words = frequent_phrases(docs, longest, least, lang_col, text_col, shards)
    known = functools.reduce(DataFrame.unionByName, frequent)
    size = F.size(F.split("phrase", " "))
    candidates = known.withColumn("size", size).where("size > 1")

    # What covers a phrase has a part with just one word more than it, which covers it as well.
    parts_of = [F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")]
    inner = [candidates.where("size > 2").select("lang", F.col("n").alias("longer"), part.alias("phrase")) for part in parts_of]
    longer = inner[0].unionByName(inner[1]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n"))
    )

    cuts = left.select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size"
    ).withColumns({
        "first": _key(F.expr("substring_index(phrase, ' ', k)")), "rest": _key(F.expr("substring_index(phrase, ' ', k - size)")),
    })
    times = known.select(_key(F.col("phrase")).alias("first"), F.col("n").alias("l"))
    cuts = skew_safe_join(cuts, times, "first")
    cuts = skew_safe_join(cuts, times.withColumnsRenamed({"first": "rest", "l": "r"}), "rest")
    exact = "1000000 * cast(a as decimal(19)) * a div (cast(l as decimal(19)) * r)"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )
