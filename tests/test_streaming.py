from pyspark.sql import Window
from pyspark.sql import functions as F

from civicpulse.operators import quality as Q
from civicpulse.operators import reports as R
from civicpulse.operators.prepare import story_join
from civicpulse.plans.given_weights import given_models, scored_with_given_weights
from civicpulse.storage import BlockTable
from civicpulse.streaming import jobs
from civicpulse.tables import Tables
from tests.compare import rows_of


def arrival_parts(comments, parts=3):
    ordered = comments.withColumn("_o", F.monotonically_increasing_id())
    n = comments.count()
    size = -(-n // parts)
    ranked = ordered.withColumn("_k", F.floor((F.row_number().over(Window.orderBy("_o")) - 1) / size))
    return [ranked.where(F.col("_k") == k).drop("_o", "_k") for k in range(parts)]


def run_with_restart(source, parts, start):
    """Offer the first file, run; offer the rest, run again on the same checkpoint."""
    parts[0].coalesce(1).write.parquet(f"{source}/p0")
    start()
    for k, part in enumerate(parts[1:], start=1):
        part.coalesce(1).write.parquet(f"{source}/p{k}")
    return start()


def same(a, b):
    assert sorted(rows_of(a.collect())) == sorted(rows_of(b.collect()))


def test_stream_jobs_equal_batch_results(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    models = given_models(t)
    parts = arrival_parts(t.comments)
    src = f"{scratch}/src"
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{src}/p{k}")
    glob = f"{src}/*"

    joined = jobs.stream_story_join(spark, glob, t.submissions, f"{scratch}/j", f"{scratch}/jc")
    same(joined, story_join(t.comments, t.submissions))

    clean, bad = jobs.stream_quarantine(spark, glob, f"{scratch}/q", f"{scratch}/qc")
    tagged = Q.tag_comments(t.comments)
    same(bad.select("id", "reason"), tagged.where("reason IS NOT NULL").select("id", "reason"))
    assert clean.count() + bad.count() == t.comments.count()

    daily = jobs.stream_daily_rates(spark, glob, t.submissions, models, f"{scratch}/d", f"{scratch}/dc")
    same(daily, R.daily_rates(scored_with_given_weights(spark, odd_dir)))


def test_restarted_streams_neither_lose_nor_repeat(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    models = given_models(t)
    parts = arrival_parts(t.comments)
    src = f"{scratch}/src"
    glob = f"{src}/*"

    def scored():
        return jobs.stream_scored_comments(spark, glob, t.submissions, models,
                                           f"{scratch}/s", f"{scratch}/sc")

    same(run_with_restart(src, parts, scored), scored_with_given_weights(spark, small_dir))
    again = scored()  # nothing new arrived: a further run changes nothing
    same(again, scored_with_given_weights(spark, small_dir))

    cols = ["id", "link_id", "body", "retrieved_on"]
    snap = jobs.stream_comment_snapshot(spark, glob, f"{scratch}/c", f"{scratch}/cc", cols)
    same(snap, Q.latest_per_id(t.comments.select(*cols)))

    states = jobs.stream_state_rates(spark, glob, t.submissions, models, f"{scratch}/st", f"{scratch}/stc")
    same(states, R.state_rates(scored_with_given_weights(spark, small_dir)))


def test_empty_stream_gives_empty_results(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    models = given_models(t)
    src = f"{scratch}/src"
    t.comments.limit(0).write.parquet(f"{src}/p0")
    glob = f"{src}/*"
    assert jobs.stream_scored_comments(spark, glob, t.submissions, models, f"{scratch}/s", f"{scratch}/sc").count() == 0
    assert jobs.stream_daily_rates(spark, glob, t.submissions, models, f"{scratch}/d", f"{scratch}/dc").count() == 0
    cols = ["id", "body", "retrieved_on"]
    snap = jobs.stream_comment_snapshot(spark, glob, f"{scratch}/c", f"{scratch}/cc", cols)
    assert snap.count() == 0 and snap.columns == cols


def test_unfinished_batch_is_never_read(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    models, out = given_models(t), f"{scratch}/s"
    parts = arrival_parts(t.comments)
    src = f"{scratch}/src"

    def scored():
        return jobs.stream_scored_comments(spark, f"{src}/*", t.submissions, models, out, f"{scratch}/sc")

    parts[0].coalesce(1).write.parquet(f"{src}/p0")
    # What a run leaves that stops before a batch gets its place: its rows, under a temporary name.
    scored().write.parquet(f"{out}/unfinished/leftover")
    for k, part in enumerate(parts[1:], start=1):
        part.coalesce(1).write.parquet(f"{src}/p{k}")
    same(scored(), scored_with_given_weights(spark, small_dir))


def test_second_stream_adds_to_the_tables_of_the_first(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    models, parts = given_models(t), arrival_parts(t.comments, 2)
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/src{k}/p")
        args = (spark, f"{scratch}/src{k}/*", t.submissions, models)
        scored = jobs.stream_scored_comments(*args, f"{scratch}/s", f"{scratch}/sc{k}")
        daily = jobs.stream_daily_rates(*args, f"{scratch}/d", f"{scratch}/dc{k}")
    expected = scored_with_given_weights(spark, small_dir)
    same(scored, expected)
    assert {r.day: r.rows for r in daily.collect()} == {r.day: r.rows for r in R.daily_rates(expected).collect()}


def test_arrival_of_many_files_is_one_batch(spark, small_dir, scratch):
    comments = Tables(spark, small_dir).comments
    comments.repartition(6).write.parquet(f"{scratch}/src/p0")
    cols = ["id", "link_id", "body", "retrieved_on"]
    found = jobs.stream_comment_snapshot(spark, f"{scratch}/src/*", f"{scratch}/c", f"{scratch}/cc", cols)
    same(found, Q.latest_per_id(comments.select(*cols)))
    assert len(BlockTable(spark, f"{scratch}/c").commits()) == 1
