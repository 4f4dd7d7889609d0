"""Jobs that score the corpus with a given pair of linear models and report rates.

Each job takes a folder holding the ``comments``, ``submissions``, ``model_terms`` and
``model_heads`` tables (and ``regions`` or ``labeled_data`` where needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.text import with_term_bag
from civicpulse.operators import reports as R
from civicpulse.operators.evaluation import class_counts, exact_auc
from civicpulse.operators.prepare import (
    labelled_training_set,
    scorable_comments,
    story_join,
    story_join_with_id,
)
from civicpulse.operators.quality import latest_per_id
from civicpulse.operators.sizing import skew_safe_join, spread
from civicpulse.operators.scoring import LinearModels, linear_models, score_terms
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir
from civicpulse.tables import Tables

CONTEXT = ["id", "time_created", "title", "state", "comments_score", "story_score"]


def given_models(t: Tables) -> LinearModels:
    return linear_models(t.model_terms, t.model_heads)


def score_corpus(corpus: DataFrame, models: LinearModels, extra: list[str] | None = None) -> DataFrame:
    """Score filtered-corpus rows; returns the scored columns (plus `extra` ones)."""
    extra = extra or []
    narrow = spread(corpus).select(
        F.col("comments_id").alias("id"),
        "time_created",
        "title",
        "state",
        "comments_score",
        "story_score",
        *extra,
        "comments_body",
    )
    with_terms = with_term_bag(narrow, "comments_body")
    scored = score_terms(with_terms, "terms", models, CONTEXT + extra)
    return scored.select(*SCORED_COLUMNS, *extra)


def scored_with_given_weights(
    spark: SparkSession, folder: str, comments: DataFrame | None = None
) -> DataFrame:
    t = Tables(spark, folder)
    source = comments if comments is not None else t.comments
    corpus = story_join(scorable_comments(source), t.submissions)
    return score_corpus(corpus, given_models(t))


def score_with_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every filtered comment with p_pos, p_neg and the two threshold flags."""
    return scored_with_given_weights(spark, folder)


def overall_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.overall_rates(scored_with_given_weights(spark, folder))


def state_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_rates(scored_with_given_weights(spark, folder))


def daily_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_rates(scored_with_given_weights(spark, folder))


def rate_by_local_day(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Daily rates where the day is the calendar date in time zone `tz`."""
    return R.daily_rates(scored_with_given_weights(spark, folder), tz=tz)


def comment_score_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.comment_score_rates(scored_with_given_weights(spark, folder))


def story_score_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.story_score_rates(scored_with_given_weights(spark, folder))


def state_day_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_day_rates(scored_with_given_weights(spark, folder))


def flag_combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.flag_combinations(scored_with_given_weights(spark, folder))


def story_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per story with its title and score; stories sharing a title stay apart."""
    t = Tables(spark, folder)
    corpus = story_join_with_id(scorable_comments(t.comments), t.submissions)
    scored = score_corpus(corpus, given_models(t), extra=["story_id"])
    return R.rates(scored, "story_id", "title", "story_score")


def daily_series_for_plot(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_series(R.daily_rates(scored_with_given_weights(spark, folder)))


def score_scatter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per story score and per comment score, from one pass over the comments."""
    reports = R.all_reports(scored_with_given_weights(spark, folder))
    parts = R.split_reports(snapshot(reports, scratch_dir(spark, "score_reports")))
    return R.score_scatter(parts["story_score"], parts["comment_score"])


def region_rate_map(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.region_map(t.regions, R.state_rates(scored_with_given_weights(spark, folder)))


def sampled_scored(spark: SparkSession, folder: str, fraction: float, seed: int) -> DataFrame:
    """Scored rows of a Bernoulli sample of the comments.

    A hash of the seed and the crawled row decides, so the same seed gives the same sample
    however the files are split (and repeated rows share their draw).  Rows that are left
    out reach neither the join nor the text work.
    """
    t = Tables(spark, folder)
    draw = F.pmod(F.xxhash64(F.lit(seed), "id", "retrieved_on"), F.lit(1 << 30))
    sample = t.comments.where(draw < int(fraction * (1 << 30)))
    return scored_with_given_weights(spark, folder, comments=sample)


def sampled_sentiment_rates(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    return R.overall_rates(sampled_scored(spark, folder, fraction, seed)).withColumnRenamed(
        "rows", "sample_rows"
    )


def sampled_state_rates(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    return R.state_rates(sampled_scored(spark, folder, fraction, seed)).withColumnRenamed(
        "rows", "sample_rows"
    )


def auc_of_given_models(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the given models on the labelled comments, one row per model."""
    t = Tables(spark, folder)
    models = given_models(t)
    training = labelled_training_set(t.labeled_data, t.comments).select(
        "terms", F.col("positive").alias("y_pos"), F.col("negative").alias("y_neg")
    )
    scored = score_terms(training, "terms", models, ["y_pos", "y_neg"]).select(
        "p_pos", "p_neg", "y_pos", "y_neg"
    ).persist()
    rows = []
    for model, p, y in (("positive", "p_pos", "y_pos"), ("negative", "p_neg", "y_neg")):
        counts = class_counts(scored, y)
        rows.append((model, counts[0], counts[1], exact_auc(scored, p, y, counts)))
    scored.unpersist()
    schema = T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("class1_rows", T.LongType()),
            T.StructField("class0_rows", T.LongType()),
            T.StructField("auc", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def weekly_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per ISO week (Monday start, UTC): a smoother series than the daily one."""
    return R.weekly_rates(scored_with_given_weights(spark, folder))


def state_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The state report with 95% Wilson intervals around both rates."""
    return R.with_intervals(R.state_rates(scored_with_given_weights(spark, folder)))


def author_rates_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per comment author, to show whether a few prolific accounts drive the shares."""
    t = Tables(spark, folder)
    corpus = story_join(scorable_comments(t.comments), t.submissions, extra=("author",))
    scored = score_corpus(corpus, given_models(t), extra=["author"])
    return R.rates(scored, "author")


def normalised_region_rate_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map data with flairs matched to regions after trimming and lower-casing."""
    t = Tables(spark, folder)
    return R.region_map_normalised(t.regions, scored_with_given_weights(spark, folder))


def story_title_term_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative rates per word of the story title, under the given models."""
    return R.title_term_rates(scored_with_given_weights(spark, folder))


def current_corpus(t: Tables, *extra: str) -> DataFrame:
    """The filtered corpus over the latest crawl of each comment, with `extra` comment columns."""
    columns = ["id", "link_id", "retrieved_on", "created_utc", "score", "author_flair_text", "body", *extra]
    latest = latest_per_id(t.comments.select(*columns))
    return story_join(scorable_comments(latest), t.submissions, extra=extra, crawled=t.comments)


def reply_rates_by_parent_flags(spark: SparkSession, folder: str) -> DataFrame:
    """How often replies are positive or negative, by the flags of the comment they answer.

    Replies are added up per answered comment before the join, so a comment with very many
    replies is one row there.
    """
    t = Tables(spark, folder)
    scored = score_corpus(current_corpus(t, "parent_id"), given_models(t), extra=["parent_id"])
    scored = snapshot(
        scored.select("id", "parent_id", "positive", "negative"), scratch_dir(spark, "scored_replies")
    )
    replies = scored.where(F.col("parent_id").startswith("t1_")).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"), F.sum("negative").alias("neg")
    )
    parents = scored.select(
        F.concat(F.lit("t1_"), "id").alias("parent_id"),
        F.col("positive").alias("parent_positive"), F.col("negative").alias("parent_negative"),
    )
    return replies.join(parents, "parent_id").groupBy("parent_positive", "parent_negative").agg(
        F.sum("n").alias("replies"), (F.sum("pos") / F.sum("n")).alias("average_pos"),
        (F.sum("neg") / F.sum("n")).alias("average_neg"),
    )


def comments_to_label_next(spark: SparkSession, folder: str, k: int = 1_000) -> DataFrame:
    """Per model, the `k` unlabelled comments whose probability is nearest to its threshold.

    Only ids and distances are ranked; the texts of the chosen comments are looked up after that.
    """
    t = Tables(spark, folder)
    models = given_models(t)
    withdrawn = F.col("comments_body").isin("[deleted]", "[removed]")
    corpus = current_corpus(t).where(~withdrawn).select(F.col("comments_id").alias("id"), "comments_body")
    labelled = t.labeled_data.select(F.col("Input_id").alias("id")).distinct()
    bags = with_term_bag(spread(skew_safe_join(corpus, labelled, "id", "left_anti")), "comments_body", keep_text=True)
    bags = bags.withColumn("n_terms", F.size("terms"))
    scored = snapshot(
        score_terms(bags, "terms", models, ["id", "comments_body", "n_terms"]), scratch_dir(spark, "label_candidates")
    ).where("n_terms > 0")
    picked = []
    for model, p in (("positive", "p_pos"), ("negative", "p_neg")):
        distance = F.abs(F.col(p) - models.thresholds[model])
        nearest = scored.select("id", F.col(p).alias("p")).orderBy(distance.asc(), "id").limit(k)
        picked.append(nearest.select(F.lit(model).alias("model"), "id", "p"))
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return scored.join(chosen, "id").select("model", "id", F.col("comments_body").alias("body"), "p")


def error_corrected_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The overall share of each flag, corrected for how often the flag errs on hand labels.

    With true and false flag rates t and f, a share s of flagged comments is expected where
    (s - f) / (t - f) of them really are positive (or negative).
    """
    t = Tables(spark, folder)
    labelled = labelled_training_set(t.labeled_data, t.comments).select(
        "terms", F.col("positive").alias("y_pos"), F.col("negative").alias("y_neg")
    )
    flagged = score_terms(labelled, "terms", given_models(t), ["y_pos", "y_neg"])
    measured = flagged.agg(*[
        F.avg(F.when(F.col(y) == target, F.col(model))).alias(f"{kind}_{model}")
        for model, y in (("positive", "y_pos"), ("negative", "y_neg"))
        for kind, target in (("true", 1), ("false", 0))
    ]).first()
    overall = R.overall_rates(scored_with_given_weights(spark, folder)).first()
    rows = []
    for model, observed in (("positive", overall["average_pos"]), ("negative", overall["average_neg"])):
        true, false, corrected = measured[f"true_{model}"], measured[f"false_{model}"], None
        if None not in (true, false, observed) and true > false:
            corrected = min(1.0, max(0.0, (observed - false) / (true - false)))
        rows.append((model, true, false, observed, corrected))
    return spark.createDataFrame(
        rows, "model string, true_flag_rate double, false_flag_rate double, observed_rate double, corrected_rate double"
    )
