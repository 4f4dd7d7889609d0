"""Reply threads: how deep comments stand, what they answered and whose comments draw replies."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.sizing import skew_safe_join
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir


def answered() -> Column:
    """The id of the comment that a row answers; NULL, if it answers a story."""
    return F.when(F.col("parent_id").startswith("t1_"), F.expr("substring(parent_id, 4)"))


def thread_depths(comments: DataFrame) -> DataFrame:
    """``id`` and ``depth`` of every comment: 1 below a story, and one more than the comment it answers.

    `comments` has one row per id.  The depth is NULL where a comment further up is missing or
    the answers run in a circle.

    Every comment points to the one it answers, and in each pass to the one that this one points to.
    So the distance doubles, and a thread of a million levels takes twenty passes.
    """

    def kept(df: DataFrame) -> DataFrame:
        return snapshot(df, scratch_dir(comments.sparkSession, "thread_depths"))

    top = F.when(F.col("parent_id").startswith("t3_"), F.lit(1)).cast("bigint")
    nodes = kept(comments.select("id", top.alias("depth"), answered().alias("up"), F.lit(1).cast("bigint").alias("steps")))
    done, open_, reach = [], nodes, 1
    everything = nodes.where("up is not null").count()
    while True:
        done.append(open_.where("up is null").select("id", "depth"))
        open_ = open_.where("up is not null")
        # Whoever is still on the way after as many steps as there are replies is in a circle.
        if reach > 2 * everything or open_.isEmpty():
            break
        known = functools.reduce(DataFrame.unionByName, done)
        targets = known.select(
            F.col("id").alias("up"), F.col("depth").alias("up_depth"), F.lit(None).cast("string").alias("next"),
            F.lit(0).cast("bigint").alias("more"),
        ).unionByName(open_.select(
            F.col("id").alias("up"), F.lit(None).cast("bigint").alias("up_depth"), F.col("up").alias("next"),
            F.col("steps").alias("more"),
        ))
        open_ = kept(skew_safe_join(open_, targets, "up", "left").select(
            "id", (F.col("steps") + F.col("up_depth")).alias("depth"), F.col("next").alias("up"),
            (F.col("steps") + F.col("more")).alias("steps"),
        ))
        reach *= 2
    done.append(open_.select("id", F.lit(None).cast("bigint").alias("depth")))
    return functools.reduce(DataFrame.unionByName, done)


def parents_as_seen(replies: DataFrame, versions: DataFrame) -> DataFrame:
    """Each reply with the comment it answers as last crawled before the reply was written.

    `replies` has ``id``, ``parent_id`` and ``created_utc``; `versions` has a row for every crawl of a comment.
    First only crawl times are looked up, then the text and score of the versions that were seen.
    A comment's crawl times are handled as one list, so they must fit in a task's memory.
    """
    spark = replies.sparkSession
    times = versions.groupBy(F.col("id").alias("answered")).agg(F.collect_set("retrieved_on").alias("times"))
    before = F.array_max(F.filter("times", lambda t: t < F.col("created_utc")))
    found = skew_safe_join(replies.withColumn("answered", answered()), times, "answered", "left").select(
        "id", "parent_id", "created_utc", F.concat("answered", F.lit(" "), before).alias("version"),
        before.alias("parent_retrieved_on"),
    )
    found = snapshot(found, scratch_dir(spark, "versions_seen"))
    stored = versions.select(
        F.concat("id", F.lit(" "), "retrieved_on").alias("version"), F.col("score").alias("parent_score"),
        F.col("body").alias("parent_body"),
    )
    needed = found.select("version").distinct()
    contents = stored.join(needed, "version", "left_semi").dropDuplicates(["version"])
    return skew_safe_join(found, contents, "version", "left").drop("version")


def reply_ranks(comments: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``author``, ``replies`` and ``rank``: replies weigh more from authors who draw many themselves.

    `comments` has one row per id.  A share `damping` of every rank goes to the authors whom its
    owner answers, by the number of answers; all else is dealt out evenly.  Comments by ``[deleted]``
    and answers to oneself don't count.  Ranks add up to 1, each within `error` of its exact value.
    """
    spark = comments.sparkSession
    known = comments.where("author <> '[deleted]'")
    answers = known.select(answered().alias("id"), F.col("author").alias("by")).where("id is not null")
    # Repeated answers to a comment are one row here, so a hot thread stays small.
    answers = answers.groupBy("id", "by").agg(F.count(F.lit(1)).alias("n"))
    pairs = skew_safe_join(answers, known.select("id", "author"), "id").where("by <> author")
    pairs = snapshot(pairs.groupBy("by", "author").agg(F.sum("n").alias("n")), scratch_dir(spark, "answers"))
    given = pairs.groupBy("by").agg(F.sum("n").alias("given"))
    shares = snapshot(
        pairs.join(given, "by").select("by", "author", (F.col("n") / F.col("given")).alias("share")),
        scratch_dir(spark, "answer_shares"),
    )
    drawn = pairs.groupBy("author").agg(F.sum("n").alias("replies"))
    authors = known.select("author").distinct().join(drawn, "author", "left").join(
        given.select(F.col("by").alias("author"), F.lit(True).alias("answers")), "author", "left")
    n = max(1, known.select("author").distinct().count())
    ranks = snapshot(authors.select(
        "author", F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
        F.coalesce("answers", F.lit(False)).alias("answers"), F.lit(1 / n).alias("rank"), F.lit(0.0).alias("last"),
    ), scratch_dir(spark, "ranks"))
    while True:
        silent, change = ranks.agg(
            F.sum(F.when(~F.col("answers"), F.col("rank"))), F.max(F.abs(F.col("rank") - F.col("last")) / F.col("rank"))
        ).first()
        # Later changes shrink by `damping` each time, so they add up to less than the error allowed.
        if change is None or change * damping / (1 - damping) < error:
            return ranks.select("author", "replies", "rank")
        base = (1 - damping + damping * (silent or 0.0)) / n
        flows = shares.join(ranks.select(F.col("author").alias("by"), "rank"), "by")
        flows = flows.groupBy("author").agg(F.sum(F.col("rank") * F.col("share")).alias("flow"))
        ranks = snapshot(ranks.join(flows, "author", "left").select(
            "author", "replies", "answers", (base + damping * F.coalesce("flow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("last"),
        ), scratch_dir(spark, "ranks"))
