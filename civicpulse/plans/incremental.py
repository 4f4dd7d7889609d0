"""Incremental maintenance of stored tables: daily reports and the current-comment table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.scalar import utc_day
from civicpulse.operators.quality import latest_per_id
from civicpulse.operators.reports import report_groups
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import BlockTable, VersionedTable, scratch_dir

DAILY_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("pos_rows", T.LongType()),
        T.StructField("neg_rows", T.LongType()),
    ]
)


def daily_counts(scored: DataFrame) -> DataFrame:
    """Per UTC day of creation: scored rows and how many are flagged each way.

    Counts, unlike means, can be added, so a stored day can absorb new rows.
    """
    return (
        scored.withColumn("day", utc_day("time_created"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("positive").cast("bigint").alias("pos_rows"),
            F.sum("negative").cast("bigint").alias("neg_rows"),
        )
    )


def merge_counts(stored: DataFrame, batch: DataFrame, key: str = "day") -> DataFrame:
    """Add batch counts into the stored ones, recomputing only the keys the batch touches.

    Keys are compared NULL-safely, so a NULL key (a comment without flair) is one group.
    """
    touched = batch.select(F.col(key).alias("_touched")).distinct()
    same = stored[key].eqNullSafe(touched["_touched"])
    untouched = stored.join(touched, same, "left_anti")
    updated = (
        stored.join(touched, same, "left_semi")
        .unionByName(batch)
        .groupBy(key)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "pos_rows", "neg_rows")])
    )
    return untouched.unionByName(updated)


def rates_from_counts(counts: DataFrame, key: str = "day") -> DataFrame:
    return counts.select(
        key,
        "rows",
        (F.col("pos_rows") / F.col("rows")).alias("average_pos"),
        (F.col("neg_rows") / F.col("rows")).alias("average_neg"),
    )


def update_daily_report(spark: SparkSession, root: str, version: int, scored_batch: DataFrame,
                        key: str = "day", counts_fn=daily_counts,
                        source: str = "batches") -> bool:
    """Fold one batch of scored rows into the stored per-key counts as one atomic commit.

    Returns False (and changes nothing) when batch `version` of `source` was already
    applied.  The batch's few counts are stored first, so its rows are scored once.
    """
    table = VersionedTable(spark, root)
    if table.has(version, source):
        return False
    batch = snapshot(counts_fn(scored_batch), scratch_dir(spark, "batch_counts"))
    stored = table.read()
    merged = batch if stored is None else merge_counts(stored, batch, key)
    return table.commit(version, merged, source)


# Ids are sequential base-36 numbers: dropping the last BLOCK_DIGITS characters groups
# 36^5 (about 60 million) consecutive ids, i.e. comments written close together in time.
BLOCK_DIGITS = 5
BLOCKS = 1 << 20


def id_block(key: str = "id", digits: int = BLOCK_DIGITS):
    """Block number of an id: a hash of its length and its leading characters."""
    k = F.col(key)
    lead = F.expr(f"substring({key}, 1, greatest(length({key}) - {digits}, 0))")
    return F.pmod(
        F.xxhash64(F.length(k), F.coalesce(lead, F.lit(""))), F.lit(BLOCKS)
    ).cast("int")


def apply_comment_batch(spark: SparkSession, root: str, version: int, batch: DataFrame,
                        columns: list[str], key: str = "id", source: str = "batches") -> bool:
    """Upsert one crawl batch into the current-comment table as one atomic commit.

    An unknown id is inserted; a stored row is replaced only by a strictly later crawl.
    The batch becomes a new piece of each id block that it touches.  Now and then the newest pieces
    are merged, so the work doesn't grow with all that is stored, wherever a batch's ids lie.
    Returns False (a no-op) when this batch of `source` was already merged.
    """
    table = BlockTable(spark, root)
    if table.has(version, source):
        return False
    incoming = batch.select(*columns)
    # One entry per touched block; bounded by the number of blocks, not by rows.
    due = table.due({r[0] for r in incoming.select(id_block(key)).distinct().collect()})
    stored = table.read_pieces([piece for pieces in due.values() for piece in pieces], incoming.schema)
    merged = latest_per_id(incoming if stored is None else stored.unionByName(incoming), key)
    # A block's rows come together, so it gets one file unless it is large.
    merged = merged.withColumn("_block", id_block(key)).hint("rebalance", F.col("_block"))
    return table.commit(version, merged, "_block", source, merged=due)


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a table kept by :func:`update_daily_report`."""
    return VersionedTable(spark, root).read()


def current_comments(spark: SparkSession, root: str, key: str = "id") -> DataFrame | None:
    """The current rows of a table kept by :func:`apply_comment_batch`."""
    stored = BlockTable(spark, root).read()
    return None if stored is None else latest_per_id(stored, key)


# What the current-comment table keeps of a comment for scoring and for its report groups.
SCORED_COMMENT = ["id", "link_id", "retrieved_on", "created_utc", "author_flair_text", "score", "body"]
FLAGS = ["story_score", "positive", "negative"]


def _report_changes(flagged: DataFrame, sign: int) -> DataFrame:
    """What scored comments add to the counts of the five reports, or take away (`sign` -1)."""
    scored = flagged.where("positive is not null").select(
        F.col("created_utc").alias("time_created"), F.col("author_flair_text").alias("state"),
        F.col("score").alias("comments_score"), *FLAGS,
    )
    return report_groups(
        scored, (sign * F.count(F.lit(1))).alias("rows"),
        (sign * F.sum("positive")).alias("pos_rows"), (sign * F.sum("negative")).alias("neg_rows"),
    )


def refresh_reports(spark: SparkSession, root: str, version: int, crawl: DataFrame,
                    score: Callable[[DataFrame], DataFrame], source: str = "batches") -> bool:
    """Merge a crawl into the current comments below `root` and correct the five reports.

    `score` gets new and changed comments only and returns ``id`` and the FLAGS of those
    that can be scored.  A changed comment leaves its old report groups and enters its new ones.

    The reports change in one commit, and the comments in a second one.  Where a run stops
    between them, repeating the crawl finds the reports done and only finishes the comments.
    Returns False (and changes nothing) when this crawl of `source` was already merged.
    """
    table, reports = BlockTable(spark, f"{root}/comments"), VersionedTable(spark, f"{root}/reports")
    if table.has(version, source):
        return False
    incoming = latest_per_id(crawl.select(*SCORED_COMMENT))
    touched = {r[0] for r in incoming.select(id_block()).distinct().collect()}
    schema = T.StructType(incoming.schema.fields + [
        T.StructField("story_score", T.LongType()),
        T.StructField("positive", T.IntegerType()), T.StructField("negative", T.IntegerType()),
    ])
    stored = table.read(schema, touched)
    stored = spark.createDataFrame([], schema) if stored is None else stored
    known = stored.select("id", F.col("retrieved_on").alias("_known"))
    fresh = incoming.join(known, "id", "left").where("_known is null or _known < retrieved_on").drop("_known")
    fresh = snapshot(fresh, scratch_dir(spark, "fresh_comments"))
    flagged = snapshot(
        fresh.join(score(fresh).select("id", *FLAGS), "id", "left"), scratch_dir(spark, "fresh_flags")
    )
    if not reports.has(version, source):
        replaced = stored.join(fresh.select("id"), "id", "left_semi")
        changes = _report_changes(flagged, 1).unionByName(_report_changes(replaced, -1))
        counts = reports.read()
        counts = changes if counts is None else counts.unionByName(changes)
        merged = counts.groupBy("report", "group_value").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "pos_rows", "neg_rows")]
        )
        reports.commit(version, merged.where("rows > 0 or report = 'overall'"), source)
    kept = stored.join(fresh.select("id"), "id", "left_anti").unionByName(flagged)
    return table.commit(version, kept.withColumn("_block", id_block()), "_block", source)


def refreshed_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five reports kept by :func:`refresh_reports`, shaped as those of a full run."""
    none = spark.createDataFrame(
        [("overall", None, 0, 0, 0)],
        "report string, group_value string, rows bigint, pos_rows bigint, neg_rows bigint",
    )
    stored = VersionedTable(spark, f"{root}/reports").read()
    counts = none if stored is None else stored.unionByName(none)
    total = counts.groupBy("report", "group_value").agg(
        *[F.sum(c).alias(c) for c in ("rows", "pos_rows", "neg_rows")]
    )
    return total.select(
        "report", "group_value", "rows",
        F.try_divide("pos_rows", "rows").alias("average_pos"), F.try_divide("neg_rows", "rows").alias("average_neg"),
    )
