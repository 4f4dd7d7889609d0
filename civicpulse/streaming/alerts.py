"""Alerts for stories that suddenly draw many negative comments, raised while comments stream in.

Comments arrive in the order in which they were crawled.  Those crawled within an hour after they
were written count; so an hour is final once comments crawled two hours after its start arrive.
Then it is judged, by what the story drew in the day before.

Between batches, one small table keeps what later alerts need: the counts of the last day, the ids
of the last hour's comments and the time reached.  A batch first writes its alerts, under its own
name, and then commits this table.  Repeating it after a stop gives the same alerts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.operators.prepare import scorable_comments, story_join
from civicpulse.operators.scoring import LinearModels
from civicpulse.plans.given_weights import score_corpus
from civicpulse.sources.snapshots import snapshot
from civicpulse.streaming.jobs import comment_stream, stream_id

HOUR = 3_600
LATEST = HOUR
MEMORY = 24 * HOUR
# What is kept: per story and hour its counts, per recent comment its id and time, and the time reached.
STATE = "kind string, key string, title string, time bigint, comments bigint, negatives bigint"
ALERTS = "story_id string, hour bigint, title string, comments bigint, negatives bigint, previous bigint"


def surges(counts: DataFrame, least: int, times: float) -> DataFrame:
    """Hours with at least `least` negative comments and `times` the story's hourly mean of the day before."""
    day_before = Window.partitionBy("key").orderBy("time").rangeBetween(-MEMORY, -1)
    found = counts.withColumn("previous", F.coalesce(F.sum("negatives").over(day_before), F.lit(0)))
    return found.where((F.col("negatives") >= least) & (F.col("negatives") * (MEMORY // HOUR) >= times * F.col("previous"))).select(
        F.col("key").alias("story_id"), F.col("time").alias("hour"), "title", "comments", "negatives", "previous")


def hourly_counts(comments: DataFrame, submissions: DataFrame, models: LinearModels) -> DataFrame:
    """Scored and negative comments per story and hour, as rows of STATE."""
    joined = story_join(scorable_comments(comments), submissions, keep_story_id=True)
    scored = score_corpus(joined, models, extra=["story_id"])
    hour = F.col("time_created") - F.pmod("time_created", F.lit(HOUR))
    return scored.groupBy(F.lit("hour").alias("kind"), F.col("story_id").alias("key"), "title", hour.alias("time")).agg(
        F.count(F.lit(1)).alias("comments"), F.sum("negative").alias("negatives"))


def add_batch(spark: SparkSession, root: str, name: str, source: str, batch_id: int, batch: DataFrame,
              submissions: DataFrame, models: LinearModels, least: int, times: float) -> None:
    """Count one batch of arriving comments and append the alerts of the hours that it makes final."""
    table = storage.VersionedTable(spark, f"{root}/state")
    if table.has(batch_id, source):
        return
    state = table.read()
    state = spark.createDataFrame([], STATE) if state is None else state
    columns = ["id", "link_id", "created_utc", "retrieved_on", "score", "author_flair_text", "body"]
    first = batch.groupBy("id").agg(F.min_by(F.struct(*columns[1:]), "retrieved_on").alias("row")).select("id", "row.*")
    known = state.where("kind = 'comment'").select(F.col("key").alias("id"))
    first = snapshot(first.join(known, "id", "left_anti"), storage.scratch_dir(spark, "first_crawls"))

    before = state.where("kind = 'clock'").agg(F.max("time")).first()[0] or 0
    now = max(before, batch.agg(F.max("retrieved_on")).first()[0] or 0)
    # Hours that start up to here are final.
    final, judged = now - HOUR - LATEST, before - HOUR - LATEST
    on_time = first.where((F.col("retrieved_on") - F.col("created_utc")).between(0, LATEST))
    counts = state.where("kind = 'hour'").unionByName(hourly_counts(on_time, submissions, models))
    counts = counts.groupBy("kind", "key", "title", "time").agg(
        F.sum("comments").alias("comments"), F.sum("negatives").alias("negatives"))
    counts = snapshot(counts, storage.scratch_dir(spark, "hourly_counts"))

    target = f"{root}/alerts/batch={name}"
    if not storage.exists(spark, target):
        storage.make_dir(spark, f"{root}/alerts")
        storage.make_dir(spark, f"{root}/unfinished")
        alerts = surges(counts, least, times).where((F.col("hour") > judged) & (F.col("hour") <= final))
        storage.publish(spark, alerts.write.parquet, target, staging=f"{root}/unfinished")

    none = [F.lit(None).cast(t).alias(c) for c, t in (("title", "string"), ("comments", "bigint"), ("negatives", "bigint"))]
    ids = first.select(F.lit("comment").alias("kind"), F.col("id").alias("key"), F.col("created_utc").alias("time"), *none)
    recent = state.where("kind = 'comment'").unionByName(ids).where(F.col("time") >= now - LATEST)
    clock = spark.createDataFrame([("clock", None, None, now, None, None)], STATE)
    kept = counts.where(F.col("time") > final - MEMORY).unionByName(recent).unionByName(clock)
    table.commit(batch_id, kept, source)


def stream_surge_alerts(spark: SparkSession, source: str, submissions: DataFrame, models: LinearModels, root: str,
                        checkpoint: str, least: int = 10, times: float = 3.0) -> DataFrame:
    """Run the stream until the available comments are used up; returns the alerts so far.

    These are the appended ones and those of hours that are not final yet, as if no more comments came.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        id_ = stream_id(spark, checkpoint)
        add_batch(spark, root, f"{id_}-{batch_id:012d}", id_, batch_id, batch, submissions, models, least, times)

    writer = comment_stream(spark, source).writeStream.foreachBatch(apply)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    state = storage.VersionedTable(spark, f"{root}/state").read()
    if state is None:
        return spark.createDataFrame([], ALERTS)
    now = state.where("kind = 'clock'").first()["time"]
    open_ = surges(state.where("kind = 'hour'"), least, times).where(F.col("hour") > now - HOUR - LATEST)
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts/*").unionByName(open_)
