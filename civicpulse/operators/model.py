"""Training, checking and applying the positive/negative logistic classifiers.

The split is a hash of a seed and the comment id, so it is repeatable, independent of
partitioning and shared by both models.  A bundle is one MLlib ``PipelineModel``: the
vocabulary vectoriser followed by the two logistic models, each carrying its decision
threshold, so saving and loading it needs no side files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.scalar import class_probability
from civicpulse.operators.evaluation import exact_auc
from civicpulse.operators.features import non_null_bag, vectorizer

SPLIT_SEED = 42
FOLDS = 5
REG_PARAM = 1.0
MAX_ITER = 10
THRESHOLDS = {"positive": 0.2, "negative": 0.25}
TARGETS = {"positive": "positive", "negative": "negative"}
SHORT = {"positive": "pos", "negative": "neg"}
_HALF = 2147483648  # 2^31: the lower half of the 32-bit hash range is the train half


def split_hash(id_col: str, seed: int = SPLIT_SEED):
    """Integer value of the first 8 hex digits of md5('<seed>:' + id)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_split(df: DataFrame, id_col: str = "Input_id", seed: int = SPLIT_SEED,
                 folds: int = FOLDS) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` (0..folds-1) from the id hash."""
    h = split_hash(id_col, seed)
    return df.withColumn("_h", h).withColumn(
        "split", F.when(F.col("_h") < F.lit(_HALF), F.lit("train")).otherwise(F.lit("test"))
    ).withColumn("fold", (F.col("_h") % F.lit(folds)).cast("int")).drop("_h")


def logistic(reg: float = REG_PARAM, max_iter: int = MAX_ITER, label_col: str = "label",
             features_col: str = "features") -> LogisticRegression:
    """Binary logistic regression with an intercept and an L2 penalty on standardised features."""
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, maxIter=max_iter, regParam=reg,
        elasticNetParam=0.0, standardization=True, fitIntercept=True,
    )


def with_label(df: DataFrame, target_col: str) -> DataFrame:
    return df.withColumn("label", F.col(target_col).cast("double"))


def class1_probability(model: LogisticRegressionModel, df: DataFrame, out_col: str) -> DataFrame:
    scored = model.transform(df)
    prob_col = model.getProbabilityCol()
    return scored.withColumn(out_col, class_probability(prob_col))


def fit_and_auc(train: DataFrame, target_col: str, reg: float, max_iter: int):
    """Fit on `train` and return (model, AUC of its class-1 probability on `train`)."""
    data = with_label(train, target_col)
    model = logistic(reg, max_iter).fit(data)
    p = class1_probability(model, data, "_p")
    return model, exact_auc(p, "_p", "label")


def fit_polarity(train: DataFrame, polarity: str, reg: float = REG_PARAM,
                 max_iter: int = MAX_ITER, suffix: str = "") -> LogisticRegressionModel:
    """The model of one polarity with its threshold and output columns of its own."""
    model = logistic(reg, max_iter).fit(with_label(train, TARGETS[polarity]))
    name = SHORT[polarity] + suffix
    model.setRawPredictionCol(f"raw_{name}").setProbabilityCol(f"probability_{name}")
    return model.setPredictionCol(f"prediction_{name}").setThreshold(THRESHOLDS[polarity])


def cross_validate(train: DataFrame, target_col: str, reg: float = REG_PARAM,
                   max_iter: int = MAX_ITER, folds: int = FOLDS) -> list[dict]:
    """Per fold k: fit on rows with fold != k, AUC on rows with fold = k; then a refit row."""
    data = with_label(train, target_col)

    sizes = {(r["fold"], r["label"]): r["count"] for r in data.groupBy("fold", "label").count().collect()}
    rows, out = sum(sizes.values()), []
    for k in range(folds):
        valid_rows, auc = sum(n for (fold, _), n in sizes.items() if fold == k), None
        classes = {label for fold, label in sizes if fold != k}
        if len(classes) == 2 and valid_rows:
            model = logistic(reg, max_iter).fit(data.where(F.col("fold") != k))
            valid_part = data.where(F.col("fold") == k)
            auc = exact_auc(class1_probability(model, valid_part, "_p"), "_p", "label")
        out.append({"fold": k, "fit_rows": rows - valid_rows, "valid_rows": valid_rows, "auc": auc})
    out.append({"fold": None, "fit_rows": rows, "valid_rows": 0, "auc": None})
    return out


def grid_search(train: DataFrame, target_col: str, grid, max_iter: int = MAX_ITER,
                folds: int = FOLDS) -> list[dict]:
    """Mean fold AUC per penalty; the best is chosen, ties going to the larger penalty."""
    rows = []
    for reg in grid:
        aucs = [r["auc"] for r in cross_validate(train, target_col, reg, max_iter, folds)
                if r["fold"] is not None and r["auc"] is not None]
        rows.append({"reg": float(reg), "mean_auc": sum(aucs) / len(aucs) if aucs else None})
    ranked = sorted(rows, key=lambda r: (r["mean_auc"] if r["mean_auc"] is not None else -1.0,
                                         r["reg"]))
    best = ranked[-1]["reg"] if ranked else None
    for r in rows:
        r["chosen"] = r["reg"] == best
    return rows


def make_bundle(vocab_terms: list[str], models: dict) -> PipelineModel:
    """Vectoriser plus both models, each with its threshold, as one pipeline model."""
    return PipelineModel([
        vectorizer(vocab_terms, "terms", "features"),
        models["positive"],
        models["negative"],
    ])


def bundle_parts(bundle: PipelineModel):
    vec, pos, neg = bundle.stages
    return vec, {"positive": pos, "negative": neg}


def score_with_bundle(bundle: PipelineModel, df: DataFrame, keep: list[str],
                      terms_col: str = "terms") -> DataFrame:
    """`keep` columns plus p_pos, p_neg and the threshold flags, from a loaded bundle."""
    _, models = bundle_parts(bundle)
    data = non_null_bag(df.select(*keep, F.col(terms_col).alias("terms")), "terms")
    scored = bundle.transform(data)
    p_pos = class_probability("probability_pos")
    p_neg = class_probability("probability_neg")
    return scored.select(*keep, p_pos.alias("p_pos"), p_neg.alias("p_neg")).withColumn(
        "positive", (F.col("p_pos") > models["positive"].getThreshold()).cast("int")
    ).withColumn(
        "negative", (F.col("p_neg") > models["negative"].getThreshold()).cast("int")
    )


def save_bundle(bundle: PipelineModel, path: str) -> None:
    bundle.write().save(path)


def load_bundle(path: str) -> PipelineModel:
    return PipelineModel.load(path)
