"""Topics planted in made-up titles."""

import random
from collections import Counter

from civicpulse.operators.topics import story_topics
from civicpulse.plans.findings import story_topic_rates
from civicpulse.plans.given_weights import overall_rates_given_weights

PLANTED = ["tax budget income bank deficit", "goal match player league coach", "storm flood rain wind snow"]


def test_planted_topics_are_found(spark):
    r = random.Random(2)
    rows = [(f"{i}", " the ".join(r.choices(PLANTED[i % 3].split(), k=4))) for i in range(300)]
    placed, terms = story_topics(spark.createDataFrame([*rows, ("x", None), ("y", "unseen")], "id string, title string"), 3)
    found = {row.id: row.topic for row in placed.collect()}
    assert found.pop("x") is None and found.pop("y") is None
    groups = [Counter(found[str(i)] for i in range(start, 300, 3)).most_common(1)[0] for start in range(3)]
    assert {topic for topic, _ in groups} == {0, 1, 2} and min(n for _, n in groups) >= 95
    lists = {row.topic: row.terms for row in terms.collect()}
    assert all(set(lists[topic][:5]) == set(PLANTED[i].split()) for i, (topic, _) in enumerate(groups))


def test_without_shared_words_there_are_no_topics(spark):
    placed, terms = story_topics(spark.createDataFrame([("a", "one"), ("b", None)], "id string, title string"))
    assert {(row.id, row.topic) for row in placed.collect()} == {("a", None), ("b", None)} and terms.isEmpty()


def test_topics_cover_all_stories_and_comments(spark, small_dir):
    rows = story_topic_rates(spark, small_dir, topics=4).collect()
    stories = spark.read.parquet(f"{small_dir}/submissions.parquet").select("id").distinct().count()
    assert sum(r.stories for r in rows) == stories
    assert sum(r.rows for r in rows) == overall_rates_given_weights(spark, small_dir).first().rows
