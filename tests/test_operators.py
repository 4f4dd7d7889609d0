import datetime

import pytest
from civicpulse import schemas
from civicpulse.functions import scalar as S
from civicpulse.operators import prepare as P
from civicpulse.operators import quality as Q
from civicpulse.operators import reports as R
from civicpulse.operators.features import active_indices, fit_vocabulary, term_frequencies
from civicpulse.operators.scoring import linear_models, score_terms, threshold_flags
from civicpulse.plans import incremental as I


def comments_frame(spark, rows):
    """Made-up comment rows for the tests, given as dicts; unspecified columns are NULL."""
    names = [f.name for f in schemas.COMMENTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.COMMENTS)


def test_label_targets(spark):
    df = spark.createDataFrame(
        [("1",), ("-1",), ("0",), ("x",), (None,), ("",), (" 1",), ("-1 ",), ("1.0",), ("\t1",)],
        "v string",
    )
    got = df.select(S.positive_target("v"), S.negative_target("v")).collect()
    assert [tuple(r) for r in got] == [
        (1, 0), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0), (1, 0), (0, 1), (0, 0), (1, 0)
    ]


def test_scorable_body_filters(spark):
    bodies = ["ok /s", "https://a.org/story", None, "ok /S", "&gt; a", "&gtx", "a &gt; b",
              "> a", " &gt; x", "", "[deleted]"]
    df = spark.createDataFrame([(b,) for b in bodies], "comments_body string")
    kept = [r[0] for r in P.drop_unscorable(df).collect()]
    assert kept == ["ok /S", "a &gt; b", "> a", " &gt; x", "", "[deleted]"]


def test_strip_id_prefix_and_days(spark):
    df = spark.createDataFrame(
        [("t3_ab", 1514764799), ("t3", 1514764800), (None, None)], "link string, t bigint"
    )
    got = df.select(S.strip_id_prefix("link"), S.utc_day("t"), S.local_day("t", "America/New_York")).collect()
    assert got[0][0] == "ab" and got[1][0] == "" and got[2][0] is None
    assert got[0][1] == datetime.date(2017, 12, 31) and got[1][1] == datetime.date(2018, 1, 1)
    assert got[1][2] == datetime.date(2017, 12, 31) and got[2][1] is None


def test_day_does_not_follow_session_time_zone(spark):
    df = spark.createDataFrame([(1514764800,)], "t bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        a = df.select(S.utc_day("t"), S.local_day("t", "America/New_York")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a[0] == datetime.date(2018, 1, 1) and a[1] == datetime.date(2017, 12, 31)


def test_report_day_keys_and_intensity(spark):
    df = spark.createDataFrame(
        [("20171231", 0.0, 0.25), ("201812365", 1.0, 1.0), ("20260230", 0.5, 0.5),
         ("2026-01-05", 0.5, 0.5), ("", 0.1, 0.1), (None, 0.1, 0.1)],
        "day string, average_pos double, average_neg double",
    )
    got = R.clean_report_dates(df).collect()
    assert [tuple(r) for r in got] == [(datetime.date(2017, 12, 31), 0.0, 0.25)]
    m = spark.createDataFrame([(0.0,), (0.25,), (1.0,)], "r double").select(S.map_intensity("r"))
    assert [r[0] for r in m.collect()] == [1.0, 0.5, 0.0]


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.2, 0.2), (0.25, 0.25), (0.26, 0.26)], "p_pos double, p_neg double")
    got = threshold_flags(df).select("positive", "negative").collect()
    assert [tuple(r) for r in got] == [(0, 0), (1, 0), (1, 1)]


def test_joins_keep_pairs_and_drop_orphans(spark):
    comments = comments_frame(spark, [
        {"id": "a", "link_id": "t3_s1", "body": "x", "created_utc": 1, "score": 1},
        {"id": "a", "link_id": "t3_s1", "body": "x", "created_utc": 1, "score": 1},
        {"id": "b", "link_id": "t3_gone", "body": "y", "created_utc": 2, "score": 2},
        {"id": "c", "link_id": None, "body": "z", "created_utc": 3, "score": 3},
    ])
    subs = spark.createDataFrame([("s1", "T", 5)], "id string, title string, score bigint")
    joined = P.story_join(comments, subs).collect()
    assert len(joined) == 2 and all(r.title == "T" for r in joined)
    orphans = {r.story_id: r.comment_rows for r in P.orphan_stories(comments, subs).collect()}
    assert orphans == {"gone": 1, None: 1}
    labels = spark.createDataFrame(
        [("a", "0", "0", "1"), ("a", "0", "0", "-1"), ("nobody", "1", "1", "1")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    pairs = P.label_join(labels, comments).collect()
    assert len(pairs) == 4  # two labels x two crawls of comment a; no row for "nobody"


def test_state_report_groups_null(spark):
    df = spark.createDataFrame(
        [(None, 1, 0), (None, 0, 0), (None, 0, 1), (None, 1, 1), ("", 1, 1)],
        "state string, positive int, negative int",
    )
    got = {r.state: (r.rows, r.average_pos) for r in R.state_rates(df).collect()}
    assert got == {None: (4, 0.5), "": (1, 1.0)}


def test_region_map_matches_exact_names(spark):
    regions = spark.createDataFrame(
        [("Harmont", False), ("Ulland", False), ("Gone", True)], "name string, excluded boolean"
    )
    rates = spark.createDataFrame(
        [("Harmont", 4, 0.25, 1.0), ("harmont ", 9, 0.5, 0.5), ("Gone", 3, 0.1, 0.1)],
        "state string, rows bigint, average_pos double, average_neg double",
    )
    got = {r.name: tuple(r)[1:] for r in R.region_map(regions, rates).collect()}
    assert got == {"Harmont": (4, 0.25, 1.0, 0.5, 0.0), "Ulland": (0, None, None, None, None)}


def test_vocabulary_min_df_and_order(spark):
    rows = [(["common", "rare"] if i == 0 else ["common"],) for i in range(10)]
    rows += [(["heavy"] * 50,) for _ in range(9)]
    bags = spark.createDataFrame(rows, "terms array<string>")
    vocab = {r.term: (r.tf, r.df, r.idx) for r in fit_vocabulary(bags).collect()}
    assert vocab == {"common": (10, 10, 0)}
    tied = spark.createDataFrame([(["b", "a"],)] * 10, "terms array<string>")
    assert [(r.term, r.idx) for r in fit_vocabulary(tied).orderBy("idx").collect()] == [("a", 0), ("b", 1)]
    freq = {r.term: (r.tf, r.df) for r in term_frequencies(bags).collect()}
    assert freq["heavy"] == (450, 9) and freq["rare"] == (1, 1)


def test_active_indices(spark):
    df = spark.createDataFrame(
        [("r1", ["y", "x", "y"]), ("r2", ["zzz"]), ("r3", None), ("r3", ["y"])],
        "id string, terms array<string>",
    )
    got = sorted((r.id, r.active) for r in active_indices(df, "terms", ["x", "y"], ["id"]).collect())
    assert got == [("r1", [0, 1]), ("r2", []), ("r3", []), ("r3", [1])]


def test_linear_scoring_counts_distinct_terms(spark):
    terms = spark.createDataFrame(
        [("positive", "good", 1.0), ("negative", "bad", 2.0), ("negative", "good", -0.5)],
        "model string, term string, weight double",
    )
    heads = spark.createDataFrame(
        [("positive", 0.0, 0.2), ("negative", -1.0, 0.25)], "model string, intercept double, threshold double"
    )
    models = linear_models(terms, heads)
    df = spark.createDataFrame(
        [("a", ["good", "good", "meh"]), ("a", ["good", "good", "meh"]), ("b", []), ("c", None)],
        "id string, terms array<string>",
    )
    got = sorted(tuple(r) for r in score_terms(df, "terms", models, ["id"]).select("id", "p_pos", "p_neg").collect())
    import math

    def sig(z):
        return 1 / (1 + math.exp(-z))

    assert len(got) == 4
    assert got[0][1] == pytest.approx(sig(1.0)) and got[0][2] == pytest.approx(sig(-1.5))
    assert got[1] == got[0]
    assert got[2][1] == pytest.approx(0.5) and got[3][2] == pytest.approx(sig(-1.0))


def test_latest_per_id_and_idempotent_merge(spark):
    cols = ["id", "retrieved_on", "body"]
    a = spark.createDataFrame([("x", 1, "old"), ("x", 1, "old"), ("y", 5, "y1")], "id string, retrieved_on bigint, body string")
    b = spark.createDataFrame([("x", 3, "[deleted]"), ("y", 4, "older")], "id string, retrieved_on bigint, body string")
    latest = sorted(tuple(r) for r in Q.merge_latest(Q.latest_per_id(a), b).select(*cols).collect())
    assert latest == [("x", 3, "[deleted]"), ("y", 5, "y1")]
    again = sorted(tuple(r) for r in Q.merge_latest(Q.merge_latest(Q.latest_per_id(a), b), b).select(*cols).collect())
    assert again == latest


def test_versioned_merge_is_a_no_op_when_replayed(spark, scratch):
    cols = ["id", "retrieved_on", "body"]
    root = f"{scratch}/current"
    batch = spark.createDataFrame([("x", 1, "a"), ("x", 2, "b")], "id string, retrieved_on bigint, body string")
    assert I.apply_comment_batch(spark, root, 0, batch, cols)
    assert not I.apply_comment_batch(spark, root, 0, batch, cols)
    later = spark.createDataFrame([("x", 1, "stale"), ("z", 9, "c")], "id string, retrieved_on bigint, body string")
    assert I.apply_comment_batch(spark, root, 1, later, cols)
    got = sorted(tuple(r) for r in I.current_comments(spark, root).collect())
    assert got == [("x", 2, "b"), ("z", 9, "c")]


def test_comment_validation_reasons(spark):
    comments = comments_frame(spark, [
        {"id": " ", "link_id": "t3_a", "body": "b", "created_utc": 1},
        {"id": "i", "link_id": "t3_", "body": "b", "created_utc": 1},
        {"id": "i", "link_id": "T3_a", "body": "b", "created_utc": 1},
        {"id": "i", "link_id": "t3_a", "body": None, "created_utc": None},
        {"id": "i", "link_id": "t3_a", "body": "   ", "created_utc": None},
        {"id": "i", "link_id": "t3_a", "body": "", "created_utc": 1},
    ])
    got = [r.reason for r in Q.tag_comments(comments).collect()]
    assert got == ["null_id", "bad_link", "bad_link", "null_body", "null_time", None]


def test_label_report(spark):
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "-1"), ("a", "x"), ("b", " 1"), ("b", "1"), ("c", None)],
        "Input_id string, labeldjt string",
    )
    comments = comments_frame(spark, [{"id": "a"}, {"id": "a"}])
    got = {r.Input_id: tuple(r)[1:] for r in Q.label_report(labels, comments).collect()}
    assert got == {"a": (3, 2, 2, True), "b": (2, 2, 1, False), "c": (1, 0, 0, False)}


def test_all_reports_in_one_pass(spark):
    df = spark.createDataFrame(
        [(86400 * 3, None, 1, 7, 1, 0), (86400 * 3 + 5, "S", -2, 7, 0, 1)],
        "time_created bigint, state string, comments_score bigint, story_score bigint, positive int, negative int",
    )
    got = {(r.report, r.group_value): r.rows for r in R.all_reports(df).collect()}
    assert got == {
        ("overall", None): 2, ("state", None): 1, ("state", "S"): 1, ("day", "1970-01-04"): 2,
        ("comment_score", "1"): 1, ("comment_score", "-2"): 1, ("story_score", "7"): 2,
    }


def test_merge_polarities_keeps_keys_from_either_side(spark):
    pos = spark.createDataFrame([(1, 0.5), (None, 0.1)], "k bigint, average_pos double")
    neg = spark.createDataFrame([(2, 0.7), (None, 0.2)], "k bigint, average_neg double")
    got = sorted(R.merge_polarities(pos, neg, "k").collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [(1, 0.5, None), (2, None, 0.7), (None, 0.1, 0.2)]


def test_filter_loss_audit_chain(spark):
    comments = comments_frame(spark, [
        {"id": "a", "link_id": "t3_s", "body": "fine"},
        {"id": "b", "link_id": "t3_s", "body": None},
        {"id": "c", "link_id": "t3_s", "body": "x /s"},
        {"id": "d", "link_id": "t3_s", "body": "&gt; q"},
        {"id": "e", "link_id": "t3_none", "body": "fine"},
    ])
    subs = spark.createDataFrame([("s", "T", 1)], "id string, title string, score bigint")
    got = [tuple(r) for r in P.filter_loss_audit(spark, comments, subs).orderBy("step_order").collect()]
    assert got == [("read", 1, 5, 5), ("story_join", 2, 5, 4), ("null_body", 3, 4, 3),
                   ("sarcasm", 4, 3, 2), ("quote", 5, 2, 1)]


def test_named_filters_and_label_binarising(spark):
    df = spark.createDataFrame([("a /s", "1"), ("&gt; q", "-1"), ("fine", "x"), (None, None)],
                               "comments_body string, labeldjt string")
    assert [r[0] for r in P.drop_sarcasm(df).collect()] == ["&gt; q", "fine"]
    assert [r[0] for r in P.drop_quotes(df).collect()] == ["a /s", "fine"]
    got = [(r.positive, r.negative) for r in P.binarize_labels(df).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0)]


def test_skew_safe_join_equals_plain_join(spark):
    from civicpulse.operators.sizing import hot_keys, skew_safe_join

    left = spark.createDataFrame(
        [("hot", i) for i in range(60)] + [(f"k{i}", i) for i in range(40)] + [(None, 0)],
        "k string, v int",
    )
    right = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), ("zz", "Z")],
                                  "k string, w string")
    assert hot_keys(left, "k", 0.1) == ["hot"]
    other = spark.createDataFrame([("k1",)] * 5 + [("absent",)] * 5, "k string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        b = sorted(repr(tuple(r)) for r in left.join(right, "k", how).collect())
        for counted in (None, other):
            salted = skew_safe_join(left, right, "k", how, 0.1, max_bytes=0, counted=counted)
            assert sorted(repr(tuple(r)) for r in salted.collect()) == b, how


def test_block_merge_rewrites_only_touched_blocks(spark, scratch):
    from civicpulse.storage import BlockTable

    cols = ["id", "retrieved_on", "body"]
    root = f"{scratch}/blocks"
    first = spark.createDataFrame(
        [("aaaaaaa01", 1, "x"), ("aaaaaaa02", 1, "y"), ("zzzzzzz01", 1, "z")],
        "id string, retrieved_on bigint, body string",
    )
    I.apply_comment_batch(spark, root, 0, first, cols)
    before = BlockTable(spark, root).manifest()
    assert len(before) == 2  # ids sharing their leading characters share a block
    later = spark.createDataFrame([("zzzzzzz01", 5, "[deleted]")], "id string, retrieved_on bigint, body string")
    I.apply_comment_batch(spark, root, 1, later, cols)
    after = BlockTable(spark, root).manifest()
    changed = [b for b in after if after[b] != before[b]]
    assert len(changed) == 1
    got = sorted(tuple(r) for r in I.current_comments(spark, root).collect())
    assert got == [("aaaaaaa01", 1, "x"), ("aaaaaaa02", 1, "y"), ("zzzzzzz01", 5, "[deleted]")]


def test_local_day_follows_daylight_saving(spark):
    summer = int(datetime.datetime(2025, 7, 1, 4, 30, tzinfo=datetime.timezone.utc).timestamp())
    winter = int(datetime.datetime(2025, 12, 1, 4, 30, tzinfo=datetime.timezone.utc).timestamp())
    df = spark.createDataFrame([(summer,), (winter,)], "t bigint")
    got = [r[0] for r in df.select(S.local_day("t", "America/New_York")).collect()]
    # 04:30 UTC is 00:30 under daylight saving (UTC-4) but 23:30 the day before in winter (UTC-5).
    assert got == [datetime.date(2025, 7, 1), datetime.date(2025, 11, 30)]


def test_even_tasks_bound_the_rows_of_a_task(spark):
    from pyspark.sql import functions as F

    from civicpulse.operators.sizing import even_tasks

    cores = spark.sparkContext.defaultParallelism
    rows = 100 * cores
    dealt = even_tasks(spark.range(0, rows, 1, 2), rows, most=20)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows and max(sizes) <= 40
    assert even_tasks(spark.range(3), 3).rdd.getNumPartitions() == cores
