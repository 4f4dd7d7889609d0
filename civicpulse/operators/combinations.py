"""Words that say more about a comment's sentiment together than alone.

Sets grow word by word: a set can only be frequent if every smaller set within it is.  How many
words and sets are frequent depends on the lowest share asked for and on how many words a comment
has, but not on the number of comments, so they fit on the driver and in every task.

Tasks count with one bit for each comment and word.  A set's comments are then found 64 at a time.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.features import active_indices
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir

FLAGS = ("positive", "negative")
# Comments and sets that a task looks at together.
BLOCK_ROWS = 1 << 12
BLOCK_SETS = 1 << 14
COUNTS = "items array<int>, rows bigint, positive bigint, negative bigint"


def bit_rows(batch: pa.RecordBatch, n_words: int) -> np.ndarray:
    """A row of bits for each word and flag, with a bit for each of at most BLOCK_ROWS comments."""
    active = batch.column("active")
    held = np.zeros((n_words + len(FLAGS), BLOCK_ROWS), bool)
    comment = np.repeat(np.arange(len(active)), pc.list_value_length(active).to_numpy(zero_copy_only=False))
    held[active.flatten().to_numpy(), comment] = True
    for i, flag in enumerate(FLAGS):
        held[n_words + i, : len(active)] = batch.column(flag).to_numpy() == 1
    return np.packbits(held, axis=1).view(np.uint64)


def count_sets(comments: DataFrame, sets: np.ndarray, n_words: int) -> DataFrame:
    """How many comments, and flagged ones, hold all words (``items``) of each row of `sets`."""

    def count(batches):
        found = np.zeros((len(sets), 1 + len(FLAGS)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                bits = bit_rows(batch.slice(start, BLOCK_ROWS), n_words)
                for at in range(0, len(sets), BLOCK_SETS):
                    some = sets[at : at + BLOCK_SETS]
                    together = bits[some[:, 0]]
                    for column in some.T[1:]:
                        together &= bits[column]
                    found[at : at + len(some), 0] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
                    for i in range(len(FLAGS)):
                        flagged = np.bitwise_count(together & bits[n_words + i])
                        found[at : at + len(some), i + 1] += flagged.sum(axis=1, dtype=np.int64)
        place = np.flatnonzero(found[:, 0])
        width = sets.shape[1]
        items = pa.ListArray.from_arrays(
            pa.array(np.arange(len(place) + 1) * width, pa.int32()), pa.array(sets[place].ravel(), pa.int32()))
        yield pa.RecordBatch.from_arrays([items, *map(pa.array, found[place].T.copy())], ["items", "rows", *FLAGS])

    partial = comments.mapInArrow(count, COUNTS)
    return partial.groupBy("items").agg(*[F.sum(c).alias(c) for c in ("rows", *FLAGS)])


def grown(pairs: np.ndarray, n_words: int) -> np.ndarray:
    """Sets of three words of which every two are in `pairs` (rows in ascending order)."""
    linked = np.zeros((n_words, n_words), bool)
    linked[pairs[:, 0], pairs[:, 1]] = True
    found = [np.empty((0, 3), np.int64)]
    for at in range(0, len(pairs), BLOCK_ROWS):
        one, two = pairs[at : at + BLOCK_ROWS].T
        pair, three = np.nonzero(linked[one] & linked[two])
        found.append(np.column_stack([one[pair], two[pair], three]))
    return np.concatenate(found)


def telling_word_sets(scored: DataFrame, min_share: float = 0.01, min_lift: float = 1.25) -> DataFrame:
    """Sets of two or three words with a higher share of flagged comments than every smaller set within them.

    `scored` has a comment's ``words`` and its flags ``positive`` and ``negative``.  Sets count if at least
    `min_share` of all comments hold them, and if their flagged share is more than `min_lift` times that
    of each smaller set, the empty one (all comments) included.  Returned are ``flag``, ``terms`` in
    code-point order, ``rows``, ``flagged_rows`` and ``lift``, the share over that of all comments.

    Repeated words of a comment count once, a NULL flag is no flag, and comments without words only count
    among all comments.
    """
    spark = scored.sparkSession
    scored = scored.select("words", *[F.coalesce(F.col(f).cast("int"), F.lit(0)).alias(f) for f in FLAGS])
    every = scored.agg(F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FLAGS]).first()
    least = max(1, math.ceil(Fraction(str(min_share)) * every["rows"]))
    held = scored.select(F.explode_outer(F.array_distinct("words")).alias("word"), *FLAGS).where("word is not null")
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f).alias(f) for f in FLAGS])
    singles = sorted(counts.where(F.col("rows") >= least).collect())
    words = [r["word"] for r in singles]
    comments = snapshot(active_indices(scored, "words", words, list(FLAGS)), scratch_dir(spark, "frequent_words"))

    rows = [([i], r["rows"], *[r[f] for f in FLAGS]) for i, r in enumerate(singles)]
    counted = spark.createDataFrame(rows, COUNTS)
    sets = np.column_stack(np.triu_indices(len(words), 1))
    for size in (2, 3):
        if len(sets):
            found = count_sets(comments, sets, len(words)).where(F.col("rows") >= least)
            found = snapshot(found, scratch_dir(spark, "word_sets"))
            counted = counted.unionByName(found)
            if size == 2:
                pairs = np.array([r["items"] for r in found.select("items").collect()], np.int64).reshape(-1, 2)
                sets = grown(pairs, len(words))

    by_flag = counted.select("items", "rows", F.inline(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).alias("flagged_rows")) for f in FLAGS
    ])))
    lift = Fraction(str(min_lift))

    def tells_more(rows, flagged) -> F.Column:
        """Whether the set's share is more than `min_lift` times flagged / rows, in whole numbers."""
        one, two = (a.cast("decimal(13,0)") * b.cast("decimal(13,0)") for a, b in (
            (F.col("flagged_rows"), rows), (flagged, F.col("rows"))))
        return one * F.lit(lift.denominator) > two * F.lit(lift.numerator)

    overall = F.when(F.col("flag") == FLAGS[0], F.lit(every[FLAGS[0]])).otherwise(F.lit(every[FLAGS[1]]))
    larger = by_flag.where((F.size("items") > 1) & tells_more(F.lit(every["rows"]), overall))
    without_one = F.transform("items", lambda x: F.array_remove("items", x))
    alone = F.transform("items", lambda x: F.array(x))
    smaller = by_flag.select("flag", F.col("items").alias("part"), F.col("rows").alias("part_rows"), F.col("flagged_rows").alias("part_flagged"))
    compared = larger.withColumn("part", F.explode(F.array_union(without_one, alone))).join(smaller, ["flag", "part"])
    kept = compared.groupBy("flag", "items", "rows", "flagged_rows").agg(
        F.min(tells_more(F.col("part_rows"), F.col("part_flagged"))).alias("kept")).where("kept")
    dictionary = F.lit(words) if words else F.array().cast("array<string>")
    return kept.select(
        "flag", F.transform("items", lambda i: F.get(dictionary, i)).alias("terms"), "rows", "flagged_rows",
        (F.col("flagged_rows") / F.col("rows") / (overall / F.lit(every["rows"]))).alias("lift"),
    )
