"""Approximate term statistics in bounded memory.

* :func:`approx_distinct_terms` uses HyperLogLog++ (``approx_count_distinct``); each task
  keeps one fixed-size register array, so the exchange is tiny whatever the corpus size.
* :func:`frequent_terms` finds every term whose document frequency is at least
  ``2·e·N`` and none below ``e·N``, each with an estimate within ``e·N`` of the truth.
  Each task counts the distinct terms of its own rows and, every ``2/e`` rows, forgets
  those that are still rare (lossy counting), so its memory is bounded too.  In the end it keeps
  terms in at least ``e·n/2`` of its ``n`` rows.  Both steps lose less than ``e·n/2`` of a
  count, so summed over partitions the estimate falls short by less than ``e·N``;
  and each task emits at most ``(terms per row) / e`` entries, so the shuffle and the
  final aggregation are bounded no matter how large the corpus grows.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ERROR = 0.001


def approx_distinct_terms(bags: DataFrame, terms_col: str = "terms", rsd: float = 0.005) -> DataFrame:
    """One row: the estimated number of distinct terms over all bags."""
    # explode_outer: an inner explode would make Spark re-run the term-bag expressions
    # in an inferred filter; NULL terms are ignored by the count anyway.
    return bags.select(F.explode_outer(F.col(terms_col)).alias("term")).agg(
        F.approx_count_distinct("term", rsd=rsd).cast("bigint").alias("distinct_terms")
    )


def _partition_counter(error: float):
    def run(batches):
        counts: dict[str, int] = {}
        missed: dict[str, int] = {}  # how often a term may have been counted and forgotten
        rows, step, width = 0, 0, math.ceil(2 / error)
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                part = batch.column(0).slice(start, width)
                rows += len(part)
                found = pc.value_counts(part.flatten().drop_null())
                terms, times = found.field("values"), found.field("counts")
                # Terms that would be forgotten right after this step never become Python objects.
                kept = pc.greater(times, rows // width - step)
                if counts:
                    kept = pc.or_(kept, pc.is_in(terms, value_set=pa.array(counts, terms.type)))
                for t, c in zip(terms.filter(kept).to_pylist(), times.filter(kept).to_pylist(), strict=True):
                    missed.setdefault(t, step)
                    counts[t] = counts.get(t, 0) + c
                if rows // width > step:
                    step = rows // width
                    for t in [t for t, c in counts.items() if c + missed[t] <= step]:
                        del counts[t], missed[t]
        floor = error * rows / 2
        kept = [(t, c) for t, c in counts.items() if c >= floor]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in kept], pa.string()), pa.array([c for _, c in kept], pa.int64())],
            names=["term", "df_local"],
        )

    return run


def frequent_terms(bags: DataFrame, terms_col: str = "terms", error: float = DEFAULT_ERROR) -> DataFrame:
    """(term, df_estimate) for the frequent terms of `bags`, within ``error·N``."""
    # Counting rows needs no term bags, so Catalyst prunes the text work from this job.
    n = bags.count()
    distinct = bags.select(F.array_distinct(F.col(terms_col)).alias("t"))
    partial = distinct.mapInArrow(_partition_counter(error), "term string, df_local bigint")
    return (
        partial.groupBy("term")
        .agg(F.sum("df_local").cast("bigint").alias("df_estimate"))
        .where(F.col("df_estimate") >= F.lit(error * n))
    )
