"""Jobs that build the labelled training set, fit the vocabulary and train the models.

Each job reads ``labeled_data`` and ``comments`` (and ``submissions`` where it scores)
from a folder of tables.  Results that are a handful of metrics come back as small
DataFrames built from those metrics; everything row-sized stays distributed.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import storage
from civicpulse.functions.scalar import class_probability, label_class
from civicpulse.functions.text import with_term_bag
from civicpulse.operators import model as M
from civicpulse.operators.evaluation import class_counts, exact_auc
from civicpulse.operators.features import (
    MAX_TERMS,
    MIN_DF,
    dropped_terms,
    fit_vocabulary,
    non_null_bag,
    vectorizer,
    vocabulary_terms,
)
from civicpulse.operators.prepare import binarize_labels, story_join
from civicpulse.operators.prepare import labelled_training_set as _training_set
from civicpulse.operators.sizing import skew_safe_join
from civicpulse.tables import Tables

# No term of a text is empty.
NO_TERM = ""


@dataclass
class TrainingParams:
    target: str = "labeldjt"
    min_df: int = MIN_DF
    max_terms: int = MAX_TERMS
    reg_grid: tuple = (M.REG_PARAM,)
    max_iter: int = M.MAX_ITER
    folds: int = M.FOLDS
    seed: int = M.SPLIT_SEED
    train_only_vocabulary: bool = False


@dataclass
class Prepared:
    vectors: DataFrame  # training rows with split, fold, terms, features, targets
    vocab: DataFrame
    terms: list
    vocabulary_size: int


def training_rows(spark: SparkSession, folder: str, target: str = "labeldjt") -> DataFrame:
    t = Tables(spark, folder)
    return _training_set(t.labeled_data, t.comments, target)


def prepare(training: DataFrame, params: TrainingParams) -> Prepared:
    """Split the training rows, fit the vocabulary and vectorise (rows are persisted).

    Where no term is frequent enough, the vocabulary holds one that no text has, and the
    models are their intercepts.
    """
    split = M.assign_split(training, "Input_id", params.seed, params.folds).persist()
    source = split.where(F.col("split") == "train") if params.train_only_vocabulary else split
    vocab = fit_vocabulary(source, "terms", params.min_df, params.max_terms)
    found = vocabulary_terms(vocab)
    if dropped := dropped_terms(source, len(found), "terms", params.min_df, params.max_terms):
        warnings.warn(f"the vocabulary has no room for {dropped} of its terms", stacklevel=2)
    terms = found or [NO_TERM]
    vectors = vectorizer(terms).transform(non_null_bag(split)).persist()
    vectors.count()
    split.unpersist()
    return Prepared(vectors, vocab, terms, len(found))


def _metrics_frame(spark: SparkSession, rows: list[tuple], fields: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    return spark.createDataFrame(rows, schema)


def train(prepared: Prepared, params: TrainingParams):
    """Cross-validate each polarity's model on the train half (folds from the id hash),
    keep the best penalty, refit on the whole train half and return
    (bundle, per-model metrics: split sizes, vocabulary size, mean fold AUC, test AUC).
    """
    vectors = prepared.vectors
    train_half = vectors.where(F.col("split") == "train")
    test_half = vectors.where(F.col("split") == "test")
    train_rows, test_rows = train_half.count(), test_half.count()
    if not train_rows:
        return None, [{"model": p, "train_rows": 0, "test_rows": test_rows, "class1_test_rows": 0,
                       "vocabulary_size": prepared.vocabulary_size, "cv_auc": None, "test_auc": None}
                      for p in M.TARGETS]
    models, cv_auc = {}, {}
    for polarity, target in M.TARGETS.items():
        grid = M.grid_search(train_half, target, params.reg_grid, params.max_iter, params.folds)
        best = next(r for r in grid if r["chosen"])
        models[polarity] = M.fit_polarity(train_half, polarity, best["reg"], params.max_iter)
        cv_auc[polarity] = best["mean_auc"]
    bundle = M.make_bundle(prepared.terms, models)
    metrics = []
    for polarity, target in M.TARGETS.items():
        p = M.class1_probability(models[polarity], M.with_label(test_half, target), "_p")
        n1, n0 = class_counts(p, "label")
        metrics.append({
            "model": polarity, "train_rows": train_rows, "test_rows": test_rows,
            "class1_test_rows": n1, "vocabulary_size": prepared.vocabulary_size,
            "cv_auc": cv_auc[polarity],
            "test_auc": exact_auc(p, "_p", "label", (n1, n0)) if prepared.vocabulary_size else None,
        })
    return bundle, metrics


def labelled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Label/comment pairs with the term bag and the positive and negative targets."""
    return training_rows(spark, folder)


def split_labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test half and fold of every training row, from a hash of seed and id."""
    return M.assign_split(training_rows(spark, folder)).select("Input_id", "split", "fold")


def fit_label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return fit_vocabulary(training_rows(spark, folder))


def label_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each raw value occurs in each label column, and its training class."""
    labels = Tables(spark, folder).labeled_data
    long = labels.unpivot(
        [], ["labeldem", "labelgop", "labeldjt"], "label_column", "value"
    )
    return long.groupBy("label_column", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "class", label_class("value")
    )


def fit_polarity_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """One logistic model per polarity on the train half, with its train-half AUC."""
    prepared = prepare(training_rows(spark, folder), TrainingParams())
    train_half = prepared.vectors.where(F.col("split") == "train")
    rows = []
    for polarity, target in M.TARGETS.items():
        n1, n0 = class_counts(train_half, target)
        auc = M.fit_and_auc(train_half, target, M.REG_PARAM, M.MAX_ITER)[1] if n1 + n0 else None
        rows.append((polarity, n1 + n0, n1, prepared.vocabulary_size, auc))
    prepared.vectors.unpersist()
    return _metrics_frame(spark, rows, [
        ("model", T.StringType()), ("train_rows", T.LongType()), ("class1_rows", T.LongType()),
        ("vocabulary_size", T.LongType()), ("train_auc", T.DoubleType()),
    ])


def cross_validate_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and fold: rows fitted, rows validated and validation AUC; plus the refit."""
    prepared = prepare(training_rows(spark, folder), TrainingParams())
    train_half = prepared.vectors.where(F.col("split") == "train")
    rows = []
    for polarity, target in M.TARGETS.items():
        for r in M.cross_validate(train_half, target):
            rows.append((polarity, r["fold"], r["fit_rows"], r["valid_rows"], r["auc"]))
    prepared.vectors.unpersist()
    return _metrics_frame(spark, rows, [
        ("model", T.StringType()), ("fold", T.IntegerType()), ("fit_rows", T.LongType()),
        ("valid_rows", T.LongType()), ("auc", T.DoubleType()),
    ])


def regularization_grid_search(spark: SparkSession, folder: str, grid=(1.0,)) -> DataFrame:
    """Mean cross-validated AUC per penalty strength; the best one per model is chosen."""
    prepared = prepare(training_rows(spark, folder), TrainingParams())
    train_half = prepared.vectors.where(F.col("split") == "train")
    rows = []
    for polarity, target in M.TARGETS.items():
        for r in M.grid_search(train_half, target, grid):
            rows.append((polarity, r["reg"], r["mean_auc"], r["chosen"]))
    prepared.vectors.unpersist()
    return _metrics_frame(spark, rows, [
        ("model", T.StringType()), ("reg", T.DoubleType()), ("mean_auc", T.DoubleType()),
        ("chosen", T.BooleanType()),
    ])


def train_and_save(spark: SparkSession, folder: str, out_dir: str,
                   params: TrainingParams | None = None):
    """Train as the study does, write the training-set snapshot and save the bundle.

    A complete training-set snapshot already in `out_dir` (from an earlier, interrupted
    run) is reused.  Returns (bundle path, the bundle as trained, metrics); without training
    rows there is no bundle.
    """
    from civicpulse.sources.snapshots import write_snapshot

    params = params or TrainingParams()
    snapshot_path = f"{out_dir}/training_set"
    if not storage.exists(spark, snapshot_path):
        write_snapshot(training_rows(spark, folder, params.target), snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    prepared = prepare(snapshot, params)
    bundle, metrics = train(prepared, params)
    path = f"{out_dir}/bundle"
    if bundle is not None:
        storage.publish(spark, lambda tmp: M.save_bundle(bundle, tmp), path)
    prepared.vectors.unpersist()
    return path, bundle, metrics


def trained_bundle(spark: SparkSession, folder: str, out_dir: str):
    """As :func:`train_and_save`, for jobs that go on to use the models: (path, bundle)."""
    path, bundle, _ = train_and_save(spark, folder, out_dir)
    if bundle is None:
        raise ValueError(f"{folder} has no labelled comments to train on")
    return path, bundle


def train_sentiment_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train both classifiers, save them as one bundle and report held-out AUC."""
    out_dir = out_dir or storage.scratch_dir(spark, "training")
    _, _, metrics = train_and_save(spark, folder, out_dir)
    rows = [(m["model"], m["train_rows"], m["test_rows"], m["vocabulary_size"], m["test_auc"])
            for m in metrics]
    return _metrics_frame(spark, rows, [
        ("model", T.StringType()), ("train_rows", T.LongType()), ("test_rows", T.LongType()),
        ("vocabulary_size", T.LongType()), ("test_auc", T.DoubleType()),
    ])


def train_on_any_label(spark: SparkSession, folder: str, target: str = "labeldjt") -> DataFrame:
    """Train and evaluate the classifier pair with targets taken from any stance column."""
    params = TrainingParams(target=target)
    prepared = prepare(training_rows(spark, folder, target), params)
    _, metrics = train(prepared, params)
    prepared.vectors.unpersist()
    rows = [(target, m["model"], m["train_rows"], m["test_rows"], m["class1_test_rows"],
             m["test_auc"]) for m in metrics]
    return _metrics_frame(spark, rows, [
        ("target", T.StringType()), ("model", T.StringType()), ("train_rows", T.LongType()),
        ("test_rows", T.LongType()), ("class1_test_rows", T.LongType()),
        ("test_auc", T.DoubleType()),
    ])


def train_only_vocabulary_models(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier pair with a vocabulary fitted on the train half only."""
    params = TrainingParams(train_only_vocabulary=True)
    prepared = prepare(training_rows(spark, folder), params)
    _, metrics = train(prepared, params)
    prepared.vectors.unpersist()
    rows = [(m["model"], m["vocabulary_size"], m["train_rows"], m["test_rows"], m["test_auc"])
            for m in metrics]
    return _metrics_frame(spark, rows, [
        ("model", T.StringType()), ("vocabulary_size", T.LongType()),
        ("train_rows", T.LongType()), ("test_rows", T.LongType()), ("test_auc", T.DoubleType()),
    ])


def heldout_threshold_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How often each fixed-threshold flag agrees with the hand label on the test half.

    Without rows to train on there are no models, and no row is flagged.
    """
    params = TrainingParams()
    prepared = prepare(training_rows(spark, folder), params)
    bundle, _ = train(prepared, params)
    test_half = prepared.vectors.where(F.col("split") == "test").select(
        "terms", F.col("positive").alias("y_pos"), F.col("negative").alias("y_neg")
    )
    if bundle is None:
        scored = test_half.withColumns({"positive": F.lit(0), "negative": F.lit(0)})
    else:
        scored = M.score_with_bundle(bundle, test_half, ["y_pos", "y_neg"])
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y_pos").alias("c_pos"), F.sum("positive").alias("f_pos"),
        F.sum(F.col("positive") * F.col("y_pos")).alias("t_pos"),
        F.sum("y_neg").alias("c_neg"), F.sum("negative").alias("f_neg"),
        F.sum(F.col("negative") * F.col("y_neg")).alias("t_neg"),
    )
    out = agg.select(F.inline(F.array(
        F.struct(F.lit("positive").alias("model"), F.col("n").alias("test_rows"),
                 F.col("c_pos").alias("class1_rows"), F.col("f_pos").alias("flagged_rows"),
                 F.col("t_pos").alias("true_flags")),
        F.struct(F.lit("negative").alias("model"), F.col("n").alias("test_rows"),
                 F.col("c_neg").alias("class1_rows"), F.col("f_neg").alias("flagged_rows"),
                 F.col("t_neg").alias("true_flags")),
    ))).select(
        "model",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("test_rows", "class1_rows", "flagged_rows", "true_flags")],
    )
    return out


def score_feature_study(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of each model on text alone, and with the comment's or its story's score added."""
    t = Tables(spark, folder)
    terms = vocabulary_terms(fit_vocabulary(training_rows(spark, folder))) or [NO_TERM]
    labels = t.labeled_data.select("Input_id", "labeldjt")
    labelled = skew_safe_join(t.comments.withColumn("Input_id", F.col("id")), labels, "Input_id")
    rows = story_join(labelled, t.submissions, extra=("Input_id", "labeldjt"))
    rows = M.assign_split(binarize_labels(rows))
    vectors = vectorizer(terms, "terms", "text").transform(non_null_bag(with_term_bag(rows, "comments_body")))
    kept = ["text", "comments_score", "story_score", "split", *M.TARGETS.values()]
    vectors = vectors.select(*kept).persist()
    halves = [vectors.where(F.col("split") == half) for half in ("train", "test")]
    results = []
    for polarity, target in M.TARGETS.items():
        trained, tested = (class_counts(half, target) for half in halves)
        for name, extra in (("text", []), ("text+comment_score", ["comments_score"]), ("text+story_score", ["story_score"])):
            auc = None
            if all(trained) and all(tested):
                features = VectorAssembler(inputCols=["text", *extra], outputCol="features")
                model = M.fit_polarity(features.transform(halves[0]), polarity)
                p = class_probability(model.getProbabilityCol())
                scored = model.transform(features.transform(halves[1])).withColumn("_p", p)
                auc = exact_auc(scored, "_p", target, tested)
            results.append((polarity, name, sum(trained), sum(tested), tested[0], auc))
    vectors.unpersist()
    return _metrics_frame(spark, results, [
        ("model", T.StringType()), ("features", T.StringType()), ("train_rows", T.LongType()),
        ("test_rows", T.LongType()), ("class1_test_rows", T.LongType()), ("test_auc", T.DoubleType()),
    ])
