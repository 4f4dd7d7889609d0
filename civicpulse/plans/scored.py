"""Jobs that score the corpus with the models this project trains, and publish reports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.functions.scalar import class_probability
from civicpulse.functions.text import with_term_bag
from civicpulse.operators import model as M
from civicpulse.operators import reports as R
from civicpulse.operators.features import non_null_bag
from civicpulse.operators.prepare import binarize_labels, filtered_corpus
from civicpulse.operators.sizing import spread
from civicpulse.plans.given_weights import CONTEXT, scored_with_given_weights
from civicpulse.plans.training import TrainingParams, prepare, trained_bundle, training_rows
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.sources.reports import write_report_csv
from civicpulse.sources.snapshots import snapshot
from civicpulse.tables import Tables


def corpus_with_terms(corpus: DataFrame) -> DataFrame:
    narrow = spread(corpus).select(
        F.col("comments_id").alias("id"),
        "time_created", "title", "state", "comments_score", "story_score", "comments_body",
    )
    return non_null_bag(with_term_bag(narrow, "comments_body"))


def vectorise(bundle, bags: DataFrame) -> DataFrame:
    vec, _ = M.bundle_parts(bundle)
    return vec.transform(bags).drop("terms")


def score_vectors(bundle, vectors: DataFrame) -> DataFrame:
    """Apply the two logistic models of `bundle` to already vectorised rows."""
    _, models = M.bundle_parts(bundle)
    scored = models["negative"].transform(models["positive"].transform(vectors))
    return scored.select(
        *CONTEXT,
        class_probability("probability_pos").alias("p_pos"),
        class_probability("probability_neg").alias("p_neg"),
    ).withColumn(
        "positive", (F.col("p_pos") > models["positive"].getThreshold()).cast("int")
    ).withColumn(
        "negative", (F.col("p_neg") > models["negative"].getThreshold()).cast("int")
    ).select(*SCORED_COLUMNS)


def score_corpus_with_bundle(spark: SparkSession, corpus: DataFrame, bundle_path: str,
                             out_dir: str, resume: bool = False) -> DataFrame:
    """Load the saved bundle, write the vectorised corpus and the scored table snapshots,
    and return the scored table as stored.  Nothing is retrained.

    With `resume`, a complete vectorised-corpus snapshot already in `out_dir` is reused.
    """
    bundle = M.load_bundle(bundle_path)
    vectors_path = f"{out_dir}/vectorised_corpus"
    if resume and storage.exists(spark, vectors_path):
        vectors = spark.read.parquet(vectors_path)
    else:
        vectors = snapshot(vectorise(bundle, corpus_with_terms(corpus)), vectors_path)
    return snapshot(score_vectors(bundle, vectors), f"{out_dir}/scored")


def trained_scored(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or storage.scratch_dir(spark, "study")
    bundle_path, _ = trained_bundle(spark, folder, out_dir)
    t = Tables(spark, folder)
    corpus = filtered_corpus(t.comments, t.submissions)
    return score_corpus_with_bundle(spark, corpus, bundle_path, out_dir)


def score_comment_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every filtered comment scored by the trained bundle, with both flags."""
    return trained_scored(spark, folder)


def learned_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_rates(trained_scored(spark, folder))


def publish_reports(scored: DataFrame, out_dir: str, overwrite: bool = False,
                    resume: bool = False) -> DataFrame:
    """All five reports from one aggregation: a long table plus one CSV folder each.

    With `resume`, outputs that already exist complete are kept and only missing ones are
    written (each output is published atomically, so "exists" means complete).
    """
    spark = scored.sparkSession
    table_path = f"{out_dir}/report_table"
    if resume and storage.exists(spark, table_path):
        long = spark.read.parquet(table_path)
    else:
        long = snapshot(R.all_reports(scored), table_path, overwrite=overwrite)
    for name, report in R.split_reports(long).items():
        path = f"{out_dir}/reports/{name}"
        if resume and storage.exists(spark, path):
            continue
        write_report_csv(report, path, overwrite=overwrite)
    return long


def publish_sentiment_reports(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = storage.scratch_dir(spark, "study")
    return publish_reports(trained_scored(spark, folder, out_dir), out_dir)


def bundle_differences(bags: DataFrame, one, other) -> DataFrame:
    """Per model: rows scored, and rows whose probability differs by more than 1e-12 between
    two bundles or whose flag differs.  Each bundle vectorises the term bags itself."""
    both, parts = bags, []
    for name, bundle in (("one", one), ("other", other)):
        vec, models = M.bundle_parts(bundle.copy())
        both = vec.setOutputCol(f"{name}_features").transform(both)
        for polarity, model in models.items():
            model.setFeaturesCol(f"{name}_features").setPredictionCol(f"{name}_{polarity}_class")
            model.setRawPredictionCol(f"{name}_{polarity}_raw").setProbabilityCol(f"{name}_{polarity}")
            both = model.transform(both)
    for polarity in M.TARGETS:
        p, q = (class_probability(f"{name}_{polarity}") for name in ("one", "other"))
        flags = (M.bundle_parts(b)[1][polarity].getThreshold() for b in (one, other))
        differs = (F.abs(p - q) > 1e-12) | ((p > next(flags)) != (q > next(flags)))
        parts += [F.struct(F.lit(polarity).alias("model"), F.count(F.lit(1)).alias("rows_scored"),
                           F.count(F.when(differs, 1)).alias("rows_differing"))]
    return both.agg(F.array(*parts).alias("parts")).select(F.inline("parts"))


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the bundle as trained and as reloaded in a fresh session, and compare."""
    path, trained = trained_bundle(spark, folder, storage.scratch_dir(spark, "roundtrip"))
    # A fresh session shares nothing with this one but the cluster and the saved files.
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    t = Tables(spark, folder)
    return bundle_differences(corpus_with_terms(filtered_corpus(t.comments, t.submissions)), trained, reloaded)


def write_report_csvs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five given-weights reports as CSV folders and count the written rows."""
    from civicpulse.sources.reports import count_data_lines

    out_dir = out_dir or storage.scratch_dir(spark, "reports")
    scored = scored_with_given_weights(spark, folder)
    long = snapshot(R.all_reports(scored), f"{out_dir}/report_table")
    counts = []
    for name, report in R.split_reports(long).items():
        path = f"{out_dir}/{name}"
        write_report_csv(report, path)
        counts.append((name, count_data_lines(spark, path)))
    return spark.createDataFrame(counts, "report string, rows_written bigint")


def learned_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficient of every vocabulary term in each trained model (on standardised
    features MLlib reports coefficients on the original 0/1 scale), with the intercept.

    The coefficients already live on the driver inside the fitted models and number at
    most the vocabulary cap, so they are turned into a table there.
    """
    out_dir = storage.scratch_dir(spark, "term_weights")
    _, bundle = trained_bundle(spark, folder, out_dir)
    vec, models = M.bundle_parts(bundle)
    terms = vec.vocabulary
    rows = []
    for polarity, model in models.items():
        coefficients = model.coefficients.toArray().tolist()
        intercept = float(model.intercept)
        rows.extend(
            (polarity, term, idx, float(w), intercept)
            for idx, (term, w) in enumerate(zip(terms, coefficients))
        )
    return spark.createDataFrame(
        rows, "model string, term string, idx int, weight double, intercept double"
    )


SUBJECTS = ("labeldem", "labelgop", "labeldjt")


def compare_subject_sentiment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Positive and negative rates per flair state for each hand-labelled subject.

    A model pair is trained and saved for each subject.  All pairs share one vocabulary, as
    they learn from the same texts, so the corpus is vectorised and scored in a single pass.
    """
    out_dir = out_dir or storage.scratch_dir(spark, "subjects")
    prepared = prepare(training_rows(spark, folder), TrainingParams())
    train_half = prepared.vectors.where(F.col("split") == "train")
    if train_half.isEmpty():
        raise ValueError(f"{folder} has no labelled comments to train on")
    t = Tables(spark, folder)
    scored = corpus_with_terms(filtered_corpus(t.comments, t.submissions)).select("state", "terms")
    scored, rates = M.vectorizer(prepared.terms).transform(scored), []
    for subject in SUBJECTS:
        labelled = binarize_labels(train_half, subject)
        models = {p: M.fit_polarity(labelled, p, suffix=f"_{subject}") for p in M.TARGETS}
        bundle = M.make_bundle(prepared.terms, models)
        storage.publish(spark, lambda tmp, b=bundle: M.save_bundle(b, tmp), f"{out_dir}/{subject}")
        for polarity, model in models.items():
            scored = model.transform(scored)
            flag = class_probability(model.getProbabilityCol()) > model.getThreshold()
            rates.append(F.avg(flag.cast("int")).alias(f"{polarity}_{subject}"))
    prepared.vectors.unpersist()
    by_state = scored.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), *rates)
    return by_state.select("state", "rows", F.inline(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"positive_{s}").alias("average_pos"),
                 F.col(f"negative_{s}").alias("average_neg"))
        for s in SUBJECTS
    ]))).select("subject", "state", "rows", "average_pos", "average_neg")
