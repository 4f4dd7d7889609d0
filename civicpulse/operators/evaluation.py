"""Area under the ROC curve, computed exactly and distributed.

MLlib's binary evaluator with ``numBins=0`` sorts the scores across the cluster, groups
equal scores (so ties count one half) and integrates the curve partition by partition.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label_col: str) -> tuple[int, int]:
    row = df.agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("n1"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("n0"),
    ).first()
    return int(row["n1"]), int(row["n0"])


def exact_auc(df: DataFrame, score_col: str, label_col: str, counts=None) -> float | None:
    """P(score of a random class-1 row > score of a random class-0 row), ties one half.

    NULL (None) when either class is empty.
    """
    n1, n0 = counts if counts is not None else class_counts(df, label_col)
    if n1 == 0 or n0 == 0:
        return None
    data = df.select(
        F.col(score_col).cast("double").alias("_score"),
        F.col(label_col).cast("double").alias("_label"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data))
