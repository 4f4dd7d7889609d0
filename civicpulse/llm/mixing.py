"""Mixing the sources of a corpus to target weights by repeating whole documents.

The mixture takes ``rate = target / size`` of each source: every document goes in
floor(rate) times, and once more with the fraction as probability.  That draw hashes the
document and a seed, so reruns agree wherever a document is processed.  Of a fixed list of
seeds, each source uses the one whose draw comes nearest to its target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import row_key, stored
from civicpulse.operators.sizing import skew_safe_join

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class Mixture:
    """Relative weights of the sources and the mixture's size.

    Sources sort by code point, NULL last, and take `weights` in turn.  Together they
    share `share` of the corpus; no source goes in more than `most` times, and what it can't
    take is shared among the others by weight.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0


def targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """`sizes`, of columns ``source`` and ``size``, with the ``target`` of each source: the words that
    the mixture takes of it.

    No source takes more than its limit, and the others take `level` times their weight.  Each step
    finds the level at which the sources below their limit share what the full ones leave.
    """
    ordered = stored(
        sizes.orderBy(F.asc_nulls_last("source")).select(
            "source", "size", F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"),
        ),
        "sources",
    )
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("before"))
    turn = (F.col("before") + F.col("row")) % len(mixture.weights) + 1
    weights = F.array(*[F.lit(float(w)) for w in mixture.weights])
    weighed = ordered.join(F.broadcast(starts), "part").select(
        "source", "size", F.element_at(weights, turn.cast("int")).alias("weight"),
        (F.col("size") * float(mixture.most)).alias("limit"),
    )
    level, n_full = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        now = weighed.agg(
            F.count(F.when(full, 1)).alias("n_full"), F.sum(F.when(full, F.col("limit"))).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"), F.sum("size").alias("size"),
        ).first()
        if now["n_full"] == n_full:
            break
        n_full = now["n_full"]
        if not now["weight"]:
            level = math.inf
            break
        level = (mixture.share * now["size"] - (now["taken"] or 0)) / now["weight"]
    return weighed.select("source", "size", F.least("limit", F.col("weight") * level).alias("target"))


def _name(source: Column) -> Column:
    """A source's name as a join key, which NULL has too."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to 1 for each row key and seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 40)) / float(1 << 40)


def _counted(
    docs: DataFrame, mixture: Mixture, id_col: str, text_col: str, source_col: str, size: Column | None
) -> tuple[DataFrame, str]:
    """`docs` with ``size``, ``source_size``, ``target`` and ``copies``, named with the returned prefix."""
    size = word_count(F.col(text_col)) if size is None else size
    sized = stored(
        docs.select(F.col(source_col).alias("source"), size.alias("size"), row_key(id_col, text_col).alias("key")),
        "sizes",
    )
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(mixture.most)), F.col("target") / F.col("size"))).otherwise(0.0)
    rates = stored(
        targets(sized.groupBy("source").agg(F.sum("size").alias("size")), mixture).select(
            _name(F.col("source")).alias("name"), F.col("size").alias("source_size"), "target",
            F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("part"),
        ),
        "rates",
    )
    drawn = skew_safe_join(
        sized.select(_name(F.col("source")).alias("name"), "size", "key"), rates.select("name", "part"), "name"
    )
    extra = [F.sum(F.when(_draw(F.col("key"), i) < F.col("part"), F.col("size")).otherwise(0)) for i in range(SEEDS)]
    misses = F.transform(
        "extra", lambda n, i: F.struct(F.abs(n - F.col("part") * F.col("source_size")).alias("miss"), i.alias("seed"))
    )
    chosen = rates.join(drawn.groupBy("name").agg(F.array(*extra).alias("extra")), "name")
    chosen = stored(chosen.withColumn("seed", F.array_min(misses)["seed"]).drop("extra"), "seeds")

    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    named = chosen.select([F.col(c).alias(own + c) for c in chosen.columns])
    joined = skew_safe_join(docs.withColumn(f"{own}name", _name(F.col(source_col))), named, f"{own}name")
    extra_copy = _draw(row_key(id_col, text_col), F.col(f"{own}seed")) < F.col(f"{own}part")
    counted = joined.withColumns({f"{own}size": size, f"{own}copies": F.col(f"{own}whole") + extra_copy.cast("int")})
    return counted.drop(*[own + c for c in ("name", "whole", "part", "seed")]), own


def mix(
    docs: DataFrame, mixture: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", size: Column | None = None,
) -> DataFrame:
    """`docs` with ``size``, ``source_size``, ``target`` (its source's) and ``copies``.

    Sizes count words unless `size` gives another measure.  NULL texts have size 0; a NULL
    source is a source of its own.  Rows that repeat id and text are drawn alike.  Columns of
    these four names in `docs` are replaced.
    """
    counted, own = _counted(docs, mixture, id_col, text_col, source_col, size)
    made = ("size", "source_size", "target", "copies")
    return counted.drop(*made).withColumnsRenamed({own + name: name for name in made})


def mixed(
    docs: DataFrame, mixture: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", size: Column | None = None,
) -> DataFrame:
    """The mixture itself: each document as often as it goes in, columns unchanged."""
    counted, own = _counted(docs, mixture, id_col, text_col, source_col, size)
    copies = F.col(f"{own}copies")
    repeated = counted.where(copies > 0).withColumn(f"{own}copy", F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*docs.columns)
