"""Jobs over reply threads: sentiment by depth, what a reply answered, whose comments draw replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import reports as R
from civicpulse.operators import threads
from civicpulse.operators.quality import latest_per_id
from civicpulse.plans.findings import current_scored
from civicpulse.tables import Tables


def current_comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """`columns` of the latest crawl of each comment."""
    return latest_per_id(Tables(spark, folder).comments.select("id", "retrieved_on", *columns)).drop("retrieved_on")


def rates_by_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative rates by how deep comments stand in their thread."""
    depths = threads.thread_depths(current_comments(spark, folder, "parent_id"))
    scored = current_scored(spark, folder).select("id", "positive", "negative")
    return R.rates(scored.join(depths, "id"), "depth")


def replies_with_parent_as_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply with score and text of the comment it answers, as they were when it was written."""
    replies = current_comments(spark, folder, "parent_id", "created_utc").where("parent_id like 't1\\\\_%'")
    return threads.parents_as_seen(replies, Tables(spark, folder).comments)


def author_reply_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by the replies that they draw."""
    return threads.reply_ranks(current_comments(spark, folder, "parent_id", "author"))
