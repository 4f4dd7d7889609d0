"""Term statistics, the feature vocabulary and binary feature vectors.

* :func:`term_frequencies` counts, per term, its occurrences (tf) and the rows holding
  it (df) in one aggregation with map-side combining.
* :func:`fit_vocabulary` keeps terms with df >= min_df, at most `max_terms` of them by tf,
  numbered by tf descending then term.  The kept list is bounded by `max_terms`, so only
  it ever reaches the driver (to build the MLlib vectoriser).
* :func:`active_indices` lists the vocabulary indices present in each row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DF = 10
MAX_TERMS = 262_144


def term_counts(terms_col: str) -> Column:
    """Each distinct term of a bag with how often it occurs there, as ``term`` and ``occ``."""

    def count(bags: pa.Array) -> pa.Array:
        terms = bags.flatten().dictionary_encode()
        present = terms.is_valid()
        rows = pc.list_parent_indices(bags).filter(present).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = terms.indices.filter(present).to_numpy(zero_copy_only=False)
        width = max(len(terms.dictionary), 1)
        ordered = np.sort(rows * width + codes)
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        row, code = np.divmod(ordered[first], width)
        counts = pa.array(np.diff(np.append(first, len(ordered))), pa.int32())
        found = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(code)), counts], names=["term", "occ"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(bags) + 1)), pa.int32()), found)

    return F.arrow_udf(count, "array<struct<term: string, occ: int>>")(terms_col)


def term_frequencies(bags: DataFrame, terms_col: str = "terms") -> DataFrame:
    """(term, tf, df) over all rows of `bags`; NULL bags contribute nothing."""
    # An outer generator: for an inner one Spark infers a non-empty-array filter and
    # pushes it below the projections, re-running the whole term-bag computation there.
    return (
        bags.select(F.inline_outer(term_counts(terms_col)))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("occ").cast("bigint").alias("tf"), F.count(F.lit(1)).alias("df"))
    )


def fit_vocabulary(
    bags: DataFrame, terms_col: str = "terms", min_df: int = MIN_DF, max_terms: int = MAX_TERMS
) -> DataFrame:
    """(term, tf, df, idx): qualifying terms numbered 0.. by tf descending, then term."""
    kept = (
        term_frequencies(bags, terms_col)
        .where(F.col("df") >= min_df)
        .orderBy(F.col("tf").desc(), F.col("term").asc())
        .limit(max_terms)
    )
    # At most max_terms rows remain, so one ordered window over them is cheap.
    order = Window.orderBy(F.col("tf").desc(), F.col("term").asc())
    return kept.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list in index order (bounded by the vocabulary size cap)."""
    return [r["term"] for r in vocab.orderBy("idx").select("term").collect()]


def vectorizer(terms: list[str], input_col: str = "terms", output_col: str = "features"):
    """MLlib 0/1 vectoriser over a fixed vocabulary; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol=input_col, outputCol=output_col, binary=True
    )


def non_null_bag(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Replace a NULL bag by an empty one (MLlib vectorisers reject NULL)."""
    return df.withColumn(
        terms_col, F.coalesce(F.col(terms_col), F.array().cast("array<string>"))
    )


def active_indices(
    df: DataFrame, terms_col: str, terms: list[str], keep: list[str], out_col: str = "active"
) -> DataFrame:
    """`keep` columns plus the ascending distinct indices in `terms` of each row's terms.

    A row without known terms gets ``[]``.
    """
    bags = non_null_bag(df.select(*keep, terms_col), terms_col)
    if not terms:
        return bags.select(*keep, F.array().cast("array<int>").alias(out_col))
    vectors = vectorizer(terms, terms_col, "_found").transform(bags)
    return vectors.select(*keep, F.unwrap_udt("_found").getField("indices").alias(out_col))


def dropped_terms(bags: DataFrame, kept: int, terms_col: str = "terms", min_df: int = MIN_DF,
                  max_terms: int = MAX_TERMS) -> int:
    """How many qualifying terms a vocabulary of `kept` terms had no room for."""
    if kept < max_terms:
        return 0
    return term_frequencies(bags, terms_col).where(F.col("df") >= min_df).count() - kept
