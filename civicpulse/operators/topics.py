"""Topics of stories, learned from the words that their titles share."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.text import clean_text, unigrams_of_clean
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir

MAX_WORDS = 1 << 16


def story_topics(
    stories: DataFrame, topics: int = 10, passes: int = 30, min_stories: int = 2, listed: int = 8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``topic`` of each story, and the `listed` most typical ``terms`` of each ``topic``.

    `stories` has one row for each ``id`` with its ``title``.  Every pass reads all titles.  English stop words and
    words in fewer than `min_stories` titles are ignored; a title without other words has a NULL topic.
    """
    spark = stories.sparkSession
    words = F.coalesce(unigrams_of_clean(clean_text("title")), F.array().cast("array<string>"))
    titles = StopWordsRemover(inputCol="all_words", outputCol="words").transform(stories.select("id", words.alias("all_words")))
    titles = snapshot(titles.select("id", "words"), scratch_dir(spark, "titles"))
    common = titles.select(F.explode_outer(F.array_distinct("words")).alias("word")).where("word is not null")
    if common.groupBy("word").count().where(F.col("count") >= min_stories).isEmpty():
        return (
            titles.select("id", F.lit(None).cast("int").alias("topic")),
            spark.createDataFrame([], "topic int, terms array<string>"),
        )
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=MAX_WORDS, minDF=min_stories).fit(titles)
    counted = counter.transform(titles)
    known = F.size(F.unwrap_udt("features").getField("indices")) > 0
    model = LDA(k=topics, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=1.0).fit(counted.where(known))
    shares = vector_to_array("topicDistribution")
    best = F.when(known, F.array_position(shares, F.array_max(shares)).cast("int") - 1)
    vocabulary = counter.vocabulary
    typical = [(r.topic, [vocabulary[i] for i in r.termIndices]) for r in model.describeTopics(listed).collect()]
    return (
        model.transform(counted).select("id", best.alias("topic")),
        spark.createDataFrame(typical, "topic int, terms array<string>"),
    )
