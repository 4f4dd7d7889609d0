"""URL rules looked up in a cascade of Bloom filters instead of a join.

A rule names a host and the beginning of a path and holds for that host's subdomains too.
The first filter encodes the listed keys.  Some other keys that occur in the corpus pass it by
chance; the next filter encodes those, the one after it the listed keys which pass that one, and so
on until no key is left.  The first filter that rejects a key tells whether it is listed,
with certainty for every key in the corpus.  The filters are small enough for every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.bloom import BITS_PER_KEY, MOST_BITS, BloomFilter
from civicpulse.llm.tables import stored


def host(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class RuleShape:
    """What limits the keys to look up: labels in a rule's host, and lengths of the rules' paths."""

    most_labels: int
    path_lengths: tuple[int, ...]


def rule_shape(rules: DataFrame) -> RuleShape:
    """The shape of rules with columns ``host`` and ``path``."""
    labels, lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.array_sort(F.collect_set(F.length("path")))
    ).first()
    return RuleShape(labels or 0, tuple(lengths or ()))


def candidate_keys(host: Column, path: Column, shape: RuleShape) -> Column:
    """The host and its parent domains, each with the beginnings of the path that a rule may name."""
    labels = F.split(host, r"\.")
    depth = F.least(F.size(labels), F.lit(shape.most_labels))
    hosts = F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    lengths = F.filter(F.array(*map(F.lit, shape.path_lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, path.substr(F.lit(1), n)))))


@dataclass
class Cascade:
    """Exact membership in a list for all keys it was built over."""

    filters: list[BloomFilter]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key (as an unsigned hash) is listed."""
        listed = np.full(len(hashes), len(self.filters) % 2 == 1)
        open_ = np.arange(len(hashes))
        for level, bloom in enumerate(self.filters):
            passed = bloom.holds(hashes[open_])
            listed[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade over tables with one column, ``key``: the listed keys, and all keys of the corpus.

    NULL keys are left out; repeated keys count once.
    """
    def hashed(keys: DataFrame) -> DataFrame:
        return keys.where("key is not null").select(F.xxhash64("key").alias("h")).distinct()

    inside = stored(hashed(listed), "listed")
    outside = None
    filters: list[BloomFilter] = []
    encoded = inside
    while n := encoded.count():
        if n * BITS_PER_KEY > MOST_BITS:
            raise ValueError(f"{n} keys are too many for a filter that every task holds")
        bloom = BloomFilter(n, salt=len(filters)).fill(encoded)
        filters.append(bloom)
        if outside is None:
            keys = universe.where("key is not null").select(F.xxhash64("key").alias("h"))
            rest = keys.where(bloom.passes(F.col("h"))).distinct().join(inside, "h", "left_anti")
        else:
            rest = outside.where(bloom.passes(F.col("h")))
        outside, encoded = encoded, stored(rest, "passed")
    return Cascade(filters)


def listed_keys(keys: Column, cascade: Cascade) -> Column:
    """Those of an array of keys that the cascade holds."""

    def look_up(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy(np.int64)
        flat = np.concatenate([np.empty(0, np.int64), *hashes]).astype(np.int64)
        found = cascade.holds(flat.view(np.uint64))
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]) if len(sizes) else [], dtype="object")

    marks = F.pandas_udf(look_up, "array<boolean>")(F.transform(keys, lambda k: F.xxhash64(k)))
    both = F.arrays_zip(keys.alias("key"), marks.alias("listed"))
    return F.transform(F.filter(both, lambda x: x["listed"]), lambda x: x["key"])


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """`pages` with ``host``, ``path``, ``rule`` and ``verdict``.

    `rules` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  The longest rule
    that fits decides; of two equally long ones, one that allows, or else that with the longer host.  URLs without a
    rule are allowed.  A NULL url or one without ``://`` has an empty host and path and no
    rule.  Columns of `pages` with these four names are replaced.
    """
    shape = rule_shape(rules)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    if not shape.path_lengths:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = candidate_keys(F.col("host"), F.col("path"), shape)
    universe = split.select(F.explode(keys).alias("key"))
    named = rules.select(F.concat("host", "path").alias("key"), "action")
    by_action = {a: build_cascade(named.where(F.col("action") == a).select("key"), universe) for a in ("allow", "block")}
    found = split.withColumn("_keys", keys)
    for action, cascade in by_action.items():
        found = found.withColumn(f"_{action}", listed_keys(F.col("_keys"), cascade))

    def longest(names: Column) -> Column:
        return F.reduce(names, F.lit(None).cast("string"), lambda best, k: F.when(F.length(k) >= F.coalesce(F.length(best), F.lit(0)), k).otherwise(best))

    allow, block = longest(F.col("_allow")), longest(F.col("_block"))
    blocked = F.coalesce(F.length(block), F.lit(0)) > F.coalesce(F.length(allow), F.lit(0))
    return found.select(
        *kept, "host", "path", F.when(blocked, block).otherwise(allow).alias("rule"),
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
    )
