"""Declared schemas of the inputs, so that no reader needs an inference pass."""

from pyspark.sql import types as T

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_cakeday", T.BooleanType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("can_gild", T.BooleanType()),
        T.StructField("can_mod_post", T.BooleanType()),
        T.StructField("collapsed", T.BooleanType()),
        T.StructField("collapsed_reason", T.StringType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("edited", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("is_submitter", T.BooleanType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("subreddit_type", T.StringType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)

# Hand labels arrive as CSV with a header; every column stays a string.
LABELS = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.StringType()),
        T.StructField("labelgop", T.StringType()),
        T.StructField("labeldjt", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("excluded", T.BooleanType())]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

MODEL_HEADS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

BY_NAME = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "labeled_data": LABELS,
    "regions": REGIONS,
    "model_terms": MODEL_TERMS,
    "model_heads": MODEL_HEADS,
}

# Columns of the story-joined corpus, in their published order.
JOINED_CORPUS_COLUMNS = [
    "time_created",
    "title",
    "comments_score",
    "story_score",
    "state",
    "comments_id",
    "comments_body",
]

# Columns of a scored corpus, in their published order.
SCORED_COLUMNS = [
    "id",
    "time_created",
    "title",
    "state",
    "comments_score",
    "story_score",
    "p_pos",
    "p_neg",
    "positive",
    "negative",
]
