"""Streaming jobs over comments arriving as files in a folder.

Row-local work (validation, the story join, the filters) runs as a plain streaming plan
into a file sink, whose metadata log makes the output exactly-once across restarts.
Work that groups rows (per-comment scoring, merges by id, running counts) runs per
micro-batch through ``foreachBatch``: each batch is applied as one atomic commit named by
the stream's own id and the batch's, so a batch replayed after a restart is a no-op and a
new stream into an old table adds its batches.

Every job takes the source folder, the static inputs, an output folder and a
checkpoint folder, and runs the stream until the available input is consumed
(``availableNow``); started again with the same folders it continues where it stopped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import schemas, storage
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.operators import quality as Q
from civicpulse.operators.prepare import scorable_comments, story_join
from civicpulse.operators.scoring import LinearModels
from civicpulse.plans import incremental as I


SCORED_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in zip(SCORED_COLUMNS, [
        T.StringType(), T.LongType(), T.StringType(), T.StringType(), T.LongType(),
        T.LongType(), T.DoubleType(), T.DoubleType(), T.IntegerType(), T.IntegerType(),
    ])]
)


def comment_stream(spark: SparkSession, source: str) -> DataFrame:
    """Comments arriving as Parquet files in `source`; a batch takes all files that have arrived.

    So an arrival written as many files is read by many tasks, and costs one batch.
    """
    return spark.readStream.schema(schemas.COMMENTS).parquet(source)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps across restarts from its checkpoint folder."""
    return json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_story_join(spark: SparkSession, source: str, submissions: DataFrame,
                      out_dir: str, checkpoint: str) -> DataFrame:
    """Append each arriving comment joined to its (static) story; orphans are dropped."""
    joined = story_join(comment_stream(spark, source), submissions)
    _run(joined.writeStream.format("parquet").option("path", out_dir), checkpoint)
    return spark.read.parquet(out_dir)


def stream_quarantine(spark: SparkSession, source: str, out_dir: str,
                      checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Route each arriving row to the clean or the quarantine output, with its reason."""
    tagged = Q.tag_comments(comment_stream(spark, source)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    _run(
        tagged.writeStream.format("parquet").partitionBy("outcome").option("path", out_dir),
        checkpoint,
    )
    stored = spark.read.parquet(out_dir)
    clean = stored.where(F.col("outcome") == "clean").drop("outcome", "reason")
    bad = stored.where(F.col("outcome") == "quarantine").drop("outcome")
    return clean, bad


def _scored_batch(batch: DataFrame, submissions: DataFrame, models: LinearModels) -> DataFrame:
    from civicpulse.plans.given_weights import score_corpus

    return score_corpus(story_join(scorable_comments(batch), submissions), models)


def stream_scored_comments(spark: SparkSession, source: str, submissions: DataFrame,
                           models: LinearModels, out_dir: str, checkpoint: str) -> DataFrame:
    """Score arriving comments with the given models and append them with their flags."""
    batches = f"{out_dir}/batches"

    def apply(batch: DataFrame, batch_id: int) -> None:
        target = f"{batches}/batch={stream_id(spark, checkpoint)}-{batch_id:012d}"
        if storage.exists(spark, target):
            return
        storage.make_dir(spark, batches)
        storage.make_dir(spark, f"{out_dir}/unfinished")
        storage.publish(spark, _scored_batch(batch, submissions, models).write.parquet, target,
                        staging=f"{out_dir}/unfinished")

    _run(comment_stream(spark, source).writeStream.foreachBatch(apply), checkpoint)
    if not storage.exists(spark, batches):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.parquet(batches).drop("batch")


def _stream_counts(spark: SparkSession, source: str, submissions: DataFrame,
                   models: LinearModels, root: str, checkpoint: str, key: str, counts_fn):
    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = _scored_batch(batch, submissions, models)
        I.update_daily_report(spark, root, batch_id, scored, key=key, counts_fn=counts_fn,
                              source=stream_id(spark, checkpoint))

    _run(comment_stream(spark, source).writeStream.foreachBatch(apply), checkpoint)
    counts = I.current_table(spark, root)
    if counts is None:
        key_type = "date" if key == "day" else "string"
        counts = spark.createDataFrame(
            [], f"{key} {key_type}, rows bigint, pos_rows bigint, neg_rows bigint")
    return I.rates_from_counts(counts, key)


def stream_daily_rates(spark: SparkSession, source: str, submissions: DataFrame,
                       models: LinearModels, root: str, checkpoint: str) -> DataFrame:
    """Running daily rates; a late comment updates the day it was written on."""
    return _stream_counts(spark, source, submissions, models, root, checkpoint, "day",
                          I.daily_counts)


def state_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("positive").cast("bigint").alias("pos_rows"),
        F.sum("negative").cast("bigint").alias("neg_rows"),
    )


def stream_state_rates(spark: SparkSession, source: str, submissions: DataFrame,
                       models: LinearModels, root: str, checkpoint: str) -> DataFrame:
    """Running per-state rates (state exactly as stored; NULL is one group)."""
    return _stream_counts(spark, source, submissions, models, root, checkpoint, "state",
                          state_counts)


def stream_comment_snapshot(spark: SparkSession, source: str, root: str, checkpoint: str,
                            columns: list[str]) -> DataFrame:
    """Keep one current row per comment id as crawls stream in."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        I.apply_comment_batch(spark, root, batch_id, batch, columns,
                              source=stream_id(spark, checkpoint))

    _run(comment_stream(spark, source).writeStream.foreachBatch(apply), checkpoint)
    current = I.current_comments(spark, root)
    if current is None:
        fields = {f.name: f for f in schemas.COMMENTS.fields}
        return spark.createDataFrame([], T.StructType([fields[c] for c in columns]))
    return current


