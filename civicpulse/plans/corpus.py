"""Jobs over the comment corpus: joining, filtering, auditing, text and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions import text as tx
from civicpulse.functions.scalar import utc_day
from civicpulse.operators import prepare as P
from civicpulse.operators.features import (
    active_indices,
    fit_vocabulary,
    term_frequencies,
    vocabulary_terms,
)
from civicpulse.operators.sizing import TEXTS_PER_TASK, even_tasks, shuffles_for, spread
from civicpulse.operators.sketches import DEFAULT_ERROR, approx_distinct_terms, frequent_terms
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir
from civicpulse.tables import Tables


def story_enriched_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment with its story: time, title, both scores, flair state, id and body."""
    t = Tables(spark, folder)
    return P.story_join(t.comments, t.submissions)


def filtered_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Story-joined comments without NULL, sarcasm-tagged or quoted-first bodies."""
    t = Tables(spark, folder)
    return P.filtered_corpus(t.comments, t.submissions)


def filter_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.filter_loss_audit(spark, t.comments, t.submissions)


def orphan_comment_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.orphan_stories(t.comments, t.submissions)


def comment_term_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment row's id and term bag (NULL body gives NULL)."""
    comments = spread(Tables(spark, folder).comments.select("id", "body"))
    return tx.with_term_bag(comments, "body").select("id", "terms")


def sanitize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment row's id with its parsed text and uni-, bi- and trigram strings."""
    comments = spread(Tables(spark, folder).comments.select("id", "body"))
    s = tx.sanitize("body")
    return comments.select(
        "id",
        s.parsed.alias("parsed"),
        s.unigrams.alias("unigrams"),
        s.bigrams.alias("bigrams"),
        s.trigrams.alias("trigrams"),
    )


def corpus_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Term bags of the filtered corpus (comments_id, terms)."""
    corpus = spread(filtered_corpus(spark, folder).select("comments_id", "comments_body"))
    return tx.with_term_bag(corpus, "comments_body")


def corpus_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """tf and df of every term found in the filtered corpus."""
    bodies = spread(filtered_corpus(spark, folder).select("comments_body"))
    return term_frequencies(bodies.select(tx.batched_term_bag("comments_body").alias("terms")))


def approx_distinct_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct terms in the filtered corpus (HyperLogLog++)."""
    return approx_distinct_terms(corpus_bags(spark, folder))


def approx_term_document_frequency(
    spark: SparkSession, folder: str, error: float = DEFAULT_ERROR
) -> DataFrame:
    """Frequent terms of the filtered corpus with document counts within error·N."""
    return frequent_terms(corpus_bags(spark, folder), error=error)


def vectorize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered comments as the ascending vocabulary indices their text contains."""
    from civicpulse.plans.training import training_rows

    terms = vocabulary_terms(fit_vocabulary(training_rows(spark, folder)))
    return active_indices(corpus_bags(spark, folder), "terms", terms, ["comments_id"])


def daily_distinctive_terms(spark: SparkSession, folder: str, n: int = 20, min_rows: int = 10,
                            texts_per_task: int = TEXTS_PER_TASK) -> DataFrame:
    """Per UTC day, the `n` terms whose share of the day's comments exceeds their overall share most.

    Terms in fewer than `min_rows` of a day's comments don't count for that day.  A task counts the terms
    of about `texts_per_task` comments.
    """
    corpus = filtered_corpus(spark, folder).select(utc_day("time_created").alias("day"), "comments_body")
    days = corpus.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    total = days.agg(F.sum("rows")).first()[0] or 0
    bags = tx.with_term_bag(even_tasks(corpus, total, texts_per_task), "comments_body")
    per_day = (
        bags.select("day", F.explode_outer(F.array_distinct("terms")).alias("term"))
        .where("term is not null").groupBy("term", "day").agg(F.count(F.lit(1)).alias("day_rows"))
    )
    # One row per term lists its days, of which there are few.
    listed = F.when(F.col("day_rows") >= min_rows, F.struct("day", "day_rows"))
    terms = per_day.groupBy("term").agg(F.sum("day_rows").alias("total_rows"), F.collect_list(listed).alias("days"))
    frequent = terms.select("term", "total_rows", F.inline_outer("days")).where("day is not null")
    with shuffles_for(spark, total, texts_per_task):
        frequent = snapshot(frequent, scratch_dir(spark, "daily_terms"))
    order = [(F.col("day_rows") / F.col("total_rows")).desc(), F.col("day_rows").desc(), F.col("term").asc()]
    top = frequent.withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    lift = (F.col("day_rows") / F.col("rows")) / (F.col("total_rows") / F.lit(total))
    return top.where(F.col("place") <= n).join(days, "day").select(
        "day", "place", "term", "day_rows", "total_rows", lift.alias("lift")
    )
