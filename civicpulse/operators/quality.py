"""Validation of raw rows and of hand labels, and reduction of crawls to current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.scalar import is_usable_label, strip_space
from civicpulse.operators.sizing import broadcast_if_bounded

# Reasons a raw comment row is quarantined, in the order they are checked.
REASONS = ("null_id", "bad_link", "null_body", "null_time")


def comment_reason():
    """First failed rule of a comment row, or NULL for a valid row."""
    return (
        F.when(F.col("id").isNull() | (strip_space("id") == ""), F.lit("null_id"))
        .when(
            F.col("link_id").isNull() | ~F.col("link_id").startswith("t3_")
            | (F.length("link_id") < 4),
            F.lit("bad_link"),
        )
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("created_utc").isNull(), F.lit("null_time"))
    )


def tag_comments(comments: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) to every raw comment row."""
    return comments.withColumn("reason", comment_reason())


def label_report(labels: DataFrame, comments: DataFrame, target: str = "labeldjt") -> DataFrame:
    """Per Input_id: label rows, usable target rows, distinct usable targets, comment found.

    Labels are aggregated per id first.  Their ids are broadcast to the comments if they
    are small enough, so only comments that have a label are shuffled.
    """
    usable = is_usable_label(target)
    per_id = labels.groupBy("Input_id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count(F.when(usable, 1)).alias("usable_rows"),
        F.count_distinct(F.when(usable, strip_space(target))).alias("target_values"),
    )
    found = (
        comments.select(F.col("id").alias("Input_id"))
        .join(broadcast_if_bounded(per_id.select("Input_id")), "Input_id", "left_semi")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    return per_id.join(found, "Input_id", "left").select(
        "Input_id",
        F.col("label_rows").cast("bigint"),
        F.col("usable_rows").cast("bigint"),
        F.col("target_values").cast("bigint"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("has_comment"),
    )


def unusable_labels(labels: DataFrame, target: str = "labeldjt") -> DataFrame:
    """Label rows whose target value cannot be used for training."""
    return labels.where(~is_usable_label(target))


def latest_per_id(df: DataFrame, key: str = "id", version: str = "retrieved_on") -> DataFrame:
    """One row per `key`: the row with the greatest `version`.

    ``max_by`` over a struct of the row aggregates partially on the map side, so repeated
    crawls of an id collapse before the shuffle.  Rows equal in key and version are
    identical, so the pick is unique.
    """
    cols = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(key).agg(F.max_by(packed, F.col(version)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols]
    ).select(*df.columns)


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "id",
                 version: str = "retrieved_on") -> DataFrame:
    """Upsert `batch` into `current`: unknown keys are inserted and a stored row is
    replaced only by a strictly later version.  Applying the same batch again is a no-op.
    """
    return latest_per_id(current.unionByName(batch.select(*current.columns)), key, version)
