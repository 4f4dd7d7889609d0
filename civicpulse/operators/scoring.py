"""Scoring comments with linear sentiment models given as term weights.

A model is an intercept, a decision threshold and a weight per term.  For a comment
``z = intercept + sum(weight of each distinct bag term the model lists)``,
``p = 1 / (1 + exp(-z))`` and the flag is ``p > threshold``.

The terms of a row are looked up by a vectoriser over the models' terms, which every task
holds; weights are multiplied and added within the row, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.features import non_null_bag, vectorizer

POLARITIES = ("positive", "negative")
SHORT = {"positive": "pos", "negative": "neg"}


@dataclass
class LinearModels:
    """Term weights of both polarities plus each model's intercept and threshold."""

    weights: DataFrame  # term, w_pos, w_neg
    intercepts: dict
    thresholds: dict


def linear_models(model_terms: DataFrame, model_heads: DataFrame) -> LinearModels:
    """Read a model pair from its term table and its head table (one row per model)."""
    heads = {r["model"]: r for r in model_heads.select("model", "intercept", "threshold").collect()}
    missing = [m for m in POLARITIES if m not in heads]
    if missing:
        raise ValueError(f"model heads lack {missing}")
    weights = model_terms.groupBy("term").agg(
        *[
            F.max(F.when(F.col("model") == m, F.col("weight"))).alias(f"w_{SHORT[m]}")
            for m in POLARITIES
        ]
    )
    return LinearModels(
        weights=weights,
        intercepts={m: float(heads[m]["intercept"]) for m in POLARITIES},
        thresholds={m: float(heads[m]["threshold"]) for m in POLARITIES},
    )


# A dictionary up to this many terms is handed to every task.
MAX_LOCAL_TERMS = 1_000_000


def term_sums(df: DataFrame, terms_col: str, models: LinearModels, keep: list[str],
              max_local_terms: int = MAX_LOCAL_TERMS) -> DataFrame:
    """``keep`` columns plus ``_sum_pos``/``_sum_neg``: weight sums over each row's distinct terms.

    Every input row yields exactly one output row (repeats kept); a NULL or empty bag
    sums to 0.  Larger dictionaries than `max_local_terms` are joined instead.
    """
    weights = models.weights.where(F.col("term").isNotNull())
    known = weights.limit(max_local_terms + 1).collect()
    if len(known) > max_local_terms:
        return _joined_term_sums(df, terms_col, weights, keep)
    if not known:
        return df.select(*keep, F.lit(0.0).alias("_sum_pos"), F.lit(0.0).alias("_sum_neg"))
    found = vectorizer([r["term"] for r in known], terms_col, "_found").transform(
        non_null_bag(df.select(*keep, terms_col), terms_col))
    for short in SHORT.values():
        scale = ElementwiseProduct(
            scalingVec=Vectors.dense([r[f"w_{short}"] or 0.0 for r in known]),
            inputCol="_found", outputCol=f"_weights_{short}",
        )
        found = scale.transform(found)

    def total(short: str):
        values = F.unwrap_udt(f"_weights_{short}").getField("values")
        return F.aggregate(values, F.lit(0.0), lambda x, w: x + w).alias(f"_sum_{short}")

    return found.select(*keep, total("pos"), total("neg"))


def _joined_term_sums(df: DataFrame, terms_col: str, weights: DataFrame, keep: list[str]) -> DataFrame:
    keyed = df.select(*keep, terms_col).withColumn("_row", F.monotonically_increasing_id())
    exploded = keyed.select(
        "_row", *keep, F.explode_outer(F.array_distinct(F.col(terms_col))).alias("_term")
    )
    joined = exploded.join(weights.withColumnRenamed("term", "_term"), "_term", "left")
    return joined.groupBy("_row", *keep).agg(
        F.coalesce(F.sum("w_pos"), F.lit(0.0)).alias("_sum_pos"),
        F.coalesce(F.sum("w_neg"), F.lit(0.0)).alias("_sum_neg"),
    ).drop("_row")


def logistic(z) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_terms(df: DataFrame, terms_col: str, models: LinearModels, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_pos``, ``p_neg`` and the 0/1 flags ``positive``, ``negative``."""
    sums = term_sums(df, terms_col, models, keep)
    p_pos = logistic(F.lit(models.intercepts["positive"]) + F.col("_sum_pos"))
    p_neg = logistic(F.lit(models.intercepts["negative"]) + F.col("_sum_neg"))
    return (
        sums.select(*keep, p_pos.alias("p_pos"), p_neg.alias("p_neg"))
        .withColumn("positive", (F.col("p_pos") > models.thresholds["positive"]).cast("int"))
        .withColumn("negative", (F.col("p_neg") > models.thresholds["negative"]).cast("int"))
    )


def threshold_flags(df: DataFrame, pos: float = 0.2, neg: float = 0.25) -> DataFrame:
    """Flags from probabilities: 1 when strictly above the polarity's threshold."""
    return df.withColumn("positive", (F.col("p_pos") > pos).cast("int")).withColumn(
        "negative", (F.col("p_neg") > neg).cast("int")
    )
