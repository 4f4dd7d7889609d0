"""Joins and filters that turn raw comments into the corpus the models score.

* :func:`story_join` attaches each comment to its story (inner join on the story id).
* :func:`drop_unscorable` removes NULL, sarcasm-tagged and quoted-first bodies.
* :func:`label_join` pairs hand labels with their comments for training.
* :func:`filter_loss_audit` and :func:`orphan_stories` make the row losses visible.

Story and label joins go through :func:`~civicpulse.operators.sizing.skew_safe_join`: a
small other side (counted first) is broadcast, so no shuffle can skew; otherwise keys
holding a large share of the rows (a megathread, a comment crawled many times) are salted
over many shuffle partitions and only their few matching rows on the other side are copied
per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.scalar import strip_id_prefix
from civicpulse.functions.text import term_bag
from civicpulse.operators.sizing import skew_safe_join
from civicpulse.schemas import JOINED_CORPUS_COLUMNS

SARCASM_TAG = "/s"
QUOTE_MARK = "&gt"


def story_join(comments: DataFrame, submissions: DataFrame, keep_story_id: bool = False,
               extra: tuple = (), crawled: DataFrame | None = None) -> DataFrame:
    """The joined corpus: one row per comment row whose story exists, repeats kept.

    With `keep_story_id` the story id is kept as ``story_id`` (first column); `extra`
    names further comment columns to carry along (after the corpus columns).  If `comments` is
    costly to compute, stories with very many comments are looked for in the stored table `crawled`.
    """
    c = comments.select(
        strip_id_prefix("link_id").alias("story_id"),
        F.col("created_utc").alias("time_created"),
        F.col("score").alias("comments_score"),
        F.col("author_flair_text").alias("state"),
        F.col("id").alias("comments_id"),
        F.col("body").alias("comments_body"),
        *extra,
    )
    s = submissions.select(
        F.col("id").alias("story_id"), "title", F.col("score").alias("story_score")
    )
    counted = None if crawled is None else crawled.select(strip_id_prefix("link_id").alias("story_id"))
    joined = skew_safe_join(c, s, "story_id", "inner", counted=counted)
    head = ["story_id"] if keep_story_id else []
    return joined.select(*head, *JOINED_CORPUS_COLUMNS, *extra)


def story_join_with_id(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """As :func:`story_join`, keeping the story id as ``story_id``."""
    return story_join(comments, submissions, keep_story_id=True)


def scorable_body(body_col: str = "comments_body"):
    """Predicate of bodies that may be scored.

    NULL bodies, bodies holding ``/s`` anywhere (case-sensitive, so ``/S`` stays and a
    ``/s`` inside a URL drops the row) and bodies starting with ``&gt`` are excluded.
    """
    b = F.col(body_col)
    return b.isNotNull() & ~b.contains(SARCASM_TAG) & ~b.startswith(QUOTE_MARK)


def drop_unscorable(df: DataFrame, body_col: str = "comments_body") -> DataFrame:
    return df.where(scorable_body(body_col))


def drop_sarcasm(df: DataFrame, body_col: str = "comments_body") -> DataFrame:
    """Drop rows whose body holds ``/s`` anywhere (case-sensitive); NULL bodies go too."""
    return df.where(~F.col(body_col).contains(SARCASM_TAG))


def drop_quotes(df: DataFrame, body_col: str = "comments_body") -> DataFrame:
    """Drop rows whose body starts with ``&gt`` (a quoted reply); later quotes are kept."""
    return df.where(~F.col(body_col).startswith(QUOTE_MARK))


def binarize_labels(df: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add 0/1 ``positive`` (label is 1) and ``negative`` (label is -1) columns.

    Any other value, NULL and dirty text included, gives 0 and 0.
    """
    from civicpulse.functions.scalar import negative_target, positive_target

    return df.withColumn("positive", positive_target(label_col)).withColumn(
        "negative", negative_target(label_col)
    )


def scorable_comments(comments: DataFrame) -> DataFrame:
    """Raw comment rows whose body may be scored.

    Filtering the comments before the story join (rather than the joined rows after it)
    keeps the predicate at the Parquet scan: the join salts hot keys with a random
    number, and Catalyst does not move filters across such a projection.
    """
    return comments.where(scorable_body("body"))


def filtered_corpus(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Story-joined comments that can be scored, with the seven joined-corpus columns."""
    return story_join(scorable_comments(comments), submissions)


def label_join(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Every (label row, comment row) pair with ``Input_id = id``; the comment body as ``body``."""
    c = comments.select(F.col("id").alias("Input_id"), "body")
    pairs = skew_safe_join(c, labels.select("Input_id", "labeldem", "labelgop", "labeldjt"),
                           "Input_id", "inner")
    return pairs.select("Input_id", "labeldem", "labelgop", "labeldjt", "body")


def labelled_training_set(
    labels: DataFrame, comments: DataFrame, target: str = "labeldjt"
) -> DataFrame:
    """Label pairs with the term bag of the body and 0/1 ``positive``/``negative`` targets.

    Training text is not filtered for sarcasm or quotes.
    """
    from civicpulse.functions.scalar import negative_target, positive_target

    return label_join(labels, comments).select(
        "Input_id",
        "labeldem",
        "labelgop",
        "labeldjt",
        term_bag("body").alias("terms"),
        positive_target(target).alias("positive"),
        negative_target(target).alias("negative"),
    )


def filter_loss_audit(
    spark: SparkSession, comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Rows in and out of each preparation step, from one pass over the comments.

    A left join keeps the unmatched comments so that a single aggregation counts every
    step: read, story join, NULL body, sarcasm tag and quote mark.
    """
    c = comments.select(
        strip_id_prefix("link_id").alias("_story_id"), F.col("body").alias("_body")
    )
    s = submissions.select(F.col("id").alias("_story_id"), F.lit(True).alias("_has_story"))
    joined = skew_safe_join(c, s, "_story_id", "left")
    matched = F.col("_has_story").isNotNull()
    b = F.col("_body")
    has_body = matched & b.isNotNull()
    no_sarcasm = has_body & ~b.contains(SARCASM_TAG)
    no_quote = no_sarcasm & ~b.startswith(QUOTE_MARK)
    counts = joined.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(matched, 1)).alias("story_join"),
        F.count(F.when(has_body, 1)).alias("null_body"),
        F.count(F.when(no_sarcasm, 1)).alias("sarcasm"),
        F.count(F.when(no_quote, 1)).alias("quote"),
    )
    steps = ["read", "story_join", "null_body", "sarcasm", "quote"]
    stack = ", ".join(
        f"'{name}', {i + 1}, `{steps[max(i - 1, 0)]}`, `{name}`" for i, name in enumerate(steps)
    )
    return counts.selectExpr(
        f"stack({len(steps)}, {stack}) AS (step, step_order, rows_in, rows_out)"
    ).select(
        "step",
        F.col("step_order").cast("int"),
        F.col("rows_in").cast("bigint"),
        F.col("rows_out").cast("bigint"),
    )


def orphan_stories(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Story ids that comments point to but the story table lacks, with lost comment rows.

    An anti join keeps NULL story ids, which form one group.
    """
    c = comments.select(strip_id_prefix("link_id").alias("story_id"))
    s = submissions.select(F.col("id").alias("story_id"))
    return (
        skew_safe_join(c, s, "story_id", "left_anti")
        .groupBy("story_id")
        .agg(F.count(F.lit(1)).alias("comment_rows"))
    )
