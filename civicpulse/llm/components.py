"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """``u``, ``v``: every linked vertex other than the smallest of its component, and that one.

    `edges` has BIGINT columns ``u`` and ``v``; direction, loops and repeats don't matter.
    Each pass connects every vertex's larger neighbours, then its smaller ones, to the
    smallest vertex near it, until nothing changes.  The passes grow with the logarithm of
    the component size, and every pass is written to shared storage.  A vertex with very
    many neighbours is aggregated before the shuffle; its join partition can be split.
    """
    u, v = F.col("u"), F.col("v")
    flat = edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    current = stored(flat, "edges")
    before = _digest(current)
    while before[0]:
        both = current.unionByName(current.select(v.alias("u"), u.alias("v")))
        near = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(near, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        current = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    return current
