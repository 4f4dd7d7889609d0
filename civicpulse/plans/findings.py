"""Jobs that tell real differences in sentiment from chance, and final figures from early ones.

They use the latest crawl of each comment, scored with the given models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.functions.scalar import utc_day
from civicpulse.functions.text import with_term_bag
from civicpulse.operators import findings
from civicpulse.operators import reports as R
from civicpulse.operators.combinations import telling_word_sets
from civicpulse.operators.prepare import scorable_comments, story_join
from civicpulse.operators.scoring import score_terms
from civicpulse.operators.sizing import spread
from civicpulse.operators.topics import story_topics
from civicpulse.plans.given_weights import current_corpus, given_models, score_corpus
from civicpulse.sources.snapshots import snapshot
from civicpulse.tables import Tables

DAY = 86_400


def current_scored(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """The latest crawl of each comment that can be scored, with its flags and `extra` comment columns."""
    t = Tables(spark, folder)
    return score_corpus(current_corpus(t, *extra), given_models(t), extra=list(extra))


def report_error_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports with error ranges that allow for authors who write much."""
    return findings.error_ranges(current_scored(spark, folder, "author"))


def states_that_differ(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each state's rates differ from everyone else's by more than chance."""
    return findings.differing_states(current_scored(spark, folder))


def daily_rate_revisions(spark: SparkSession, folder: str, delays: tuple[int, ...] = (0, 1, 7, 30)) -> DataFrame:
    """Each day's rates as known at its end and `delays` days later.

    A crawl of a comment is current at a moment if it was made before it, and the next crawl wasn't.
    Every crawled row is scored once, for all moments at which it was current.
    """
    t = Tables(spark, folder)
    last = t.comments.agg(F.max("retrieved_on")).first()[0] or 0
    crawls = Window.partitionBy("id").orderBy("retrieved_on")
    columns = ["id", "link_id", "created_utc", "score", "author_flair_text", "body", "retrieved_on"]
    rows = t.comments.select(*columns).withColumn("_next", F.lead("retrieved_on").over(crawls))

    def moment(delay):
        return (F.floor(F.col("created_utc") / DAY) + 1 + delay) * DAY

    current = F.filter(
        F.array(*map(F.lit, delays)),
        lambda d: (F.col("retrieved_on") < moment(d)) & (moment(d) <= F.coalesce("_next", F.lit(last))) & (moment(d) <= last),
    )
    known = scorable_comments(rows.withColumn("delays", current).where(F.size("delays") > 0))
    corpus = story_join(known, t.submissions, extra=("delays",), crawled=t.comments)
    scored = score_corpus(corpus, given_models(t), extra=["delays"])
    each = scored.select(utc_day("time_created").alias("day"), F.explode("delays").alias("delay_days"), "positive", "negative")
    return R.rates(each, "day", "delay_days")


def add_score_summaries(spark: SparkSession, root: str, batch: str, scored: DataFrame) -> None:
    """Store the daily score summaries of new comments below `root`, unless `batch` is there already."""
    target = f"{root}/summaries/batch={batch}"
    if not storage.exists(spark, target):
        storage.make_dir(spark, f"{root}/summaries")
        storage.make_dir(spark, f"{root}/unfinished")
        storage.publish(spark, findings.score_summaries(scored).write.parquet, target, staging=f"{root}/unfinished")


def stored_score_spread(spark: SparkSession, root: str, ranges: DataFrame | None = None, days: int = 7) -> DataFrame:
    """Comment scores over `ranges` of days, from the summaries below `root` alone.

    By default there is a range of `days` days up to each day with comments.
    """
    summaries = spark.read.parquet(f"{root}/summaries").drop("batch")
    if ranges is None:
        ranges = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()
    return findings.score_spread(summaries, ranges)


def score_spread_by_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """How voters score positive and negative comments, over the week up to each day."""
    root = storage.scratch_dir(spark, "score_summaries")
    add_score_summaries(spark, root, "first", current_scored(spark, folder))
    return stored_score_spread(spark, root).drop("first_day")


def term_sets_by_flag(spark: SparkSession, folder: str, min_share: float = 0.01, min_lift: float = 1.25) -> DataFrame:
    """Two or three words that go with a flag in combination, beyond what each of them says alone."""
    t = Tables(spark, folder)
    bags = with_term_bag(spread(current_corpus(t).select("comments_body")), "comments_body")
    # Only terms of several words hold an underscore.
    words = F.array_distinct(F.filter("terms", lambda term: ~term.contains("_")))
    scored = score_terms(bags.withColumn("words", words), "terms", given_models(t), ["words"])
    scored = snapshot(scored.select("words", "positive", "negative"), storage.scratch_dir(spark, "flagged_words"))
    return telling_word_sets(scored, min_share, min_lift)


def story_topic_rates(spark: SparkSession, folder: str, topics: int = 10) -> DataFrame:
    """How positive and negative the comments on each topic are, with the topic's most typical words.

    Topics are learned from the latest title of every story.  The row without a topic has the stories
    whose titles share no words with others.  A topic without comments has NULL rates.
    """
    t = Tables(spark, folder)
    latest = F.max(F.struct("retrieved_on", "title", "score")).alias("latest")
    stories = t.submissions.where("id is not null").groupBy("id").agg(latest).select("id", "latest.title", "latest.score")
    stories = snapshot(stories, storage.scratch_dir(spark, "stories"))
    placed, terms = story_topics(stories, topics)
    corpus = story_join(scorable_comments(t.comments), stories, keep_story_id=True)
    scored = score_corpus(corpus, given_models(t), extra=["story_id"])
    # Comments are added up per story first, so a story with very many is one row in the join.
    per_story = scored.groupBy(F.col("story_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"), F.sum("negative").alias("neg"))
    totals = placed.join(per_story, "id", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("stories"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        (F.sum("pos") / F.sum("n")).alias("average_pos"), (F.sum("neg") / F.sum("n")).alias("average_neg"),
    )
    return totals.join(terms, "topic", "left").select("topic", "terms", "stories", "rows", "average_pos", "average_neg")
