"""Threads, tests of differences and steady periods against plain Python.  All rows are made up for the tests."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.operators import findings, threads
from civicpulse.plans import expected_sql as X
from civicpulse.plans import findings as jobs
from civicpulse.plans.given_weights import given_models
from civicpulse.streaming.alerts import stream_surge_alerts
from civicpulse.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir

THREADS = "id string, parent_id string, author string"


def test_depth_of_chains_gaps_and_circles(spark):
    chain = [("a0", "t3_s", "x")] + [(f"a{i}", f"t1_a{i - 1}", "x") for i in range(1, 70)]
    odd = [("b", "t1_missing", "x"), ("c", "t1_b", "x"), ("d", "t1_e", "x"), ("e", "t1_d", "x"), ("f", "t1_e", "x"),
           ("g", "t1_g", "x"), ("h", "other", "x"), ("A1", "t1_A0", "x"), ("i", None, "x")]
    found = {r.id: r.depth for r in threads.thread_depths(spark.createDataFrame(chain + odd, THREADS)).collect()}
    assert found == {f"a{i}": i + 1 for i in range(70)} | {id_: None for id_, *_ in odd}
    assert threads.thread_depths(spark.createDataFrame([], THREADS)).isEmpty()


def test_ranks_solve_their_equations(spark):
    r = random.Random(4)
    authors = [f"u{i}" for i in range(25)] + ["[deleted]"]
    rows = [(str(i), f"t1_{r.randint(0, 130)}" if i % 3 else "t3_s", authors[min(25, int(r.expovariate(0.15)))]) for i in range(120)]
    owner = {id_: author for id_, _, author in rows}
    names = sorted(set(owner.values()) - {"[deleted]"})
    times = np.zeros((len(names), len(names)))
    for _, parent, author in rows:
        other = owner.get(parent[3:]) if parent.startswith("t1_") else None
        if author != other and author in names and other in names:
            times[names.index(author), names.index(other)] += 1
    given = times.sum(axis=1, keepdims=True)
    flow = np.where(given > 0, times / np.maximum(given, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow.T, np.full(len(names), 0.15 / len(names)))
    found = {row.author: row for row in threads.reply_ranks(spark.createDataFrame(rows, THREADS)).collect()}
    assert sorted(found) == names and abs(sum(row["rank"] for row in found.values()) - 1) < 1e-9
    for i, name in enumerate(names):
        assert found[name].replies == times[:, i].sum() and found[name]["rank"] == pytest.approx(exact[i], rel=1e-3)
    assert threads.reply_ranks(spark.createDataFrame([], THREADS)).isEmpty()


def scored_days(spark, rows):
    return spark.createDataFrame(rows, "state string, time_created bigint, positive int, negative int")


def test_planted_shifts_are_found_and_chance_is_not(spark):
    r, day = random.Random(1), 86_400
    rows = [
        (state, d * day + k, int(r.random() < rate), 0)
        for state, before, after in (("moved", 0.1, 0.8), ("steady", 0.3, 0.3), (None, 0.9, 0.2))
        for d in range(40) for k, rate in enumerate([before if d < 25 else after] * 30)
    ]
    found = findings.sentiment_shifts(scored_days(spark, rows)).collect()
    spans = {(p.state, p.flag, p.first_day.toordinal() - datetime.date(1970, 1, 1).toordinal()) for p in found}
    assert spans == {("moved", "positive", 0), ("moved", "positive", 25), (None, "positive", 0), (None, "positive", 25),
                     ("steady", "positive", 0), *((s, "negative", 0) for s in ("moved", "steady", None))}
    assert all(p.rate == 0 for p in found if p.flag == "negative") and sum(p.rows for p in found) == 2 * len(rows)


def test_equal_cuts_take_the_earliest():
    assert findings.periods(np.array([50, 50, 50]), np.array([0, 50, 0]), 10) == [(0, 0), (1, 1), (2, 2)]
    assert findings.periods(np.array([5]), np.array([2]), 10) == [(0, 0)]


def test_only_real_differences_are_reported(spark):
    r = random.Random(7)
    rows = [(f"s{i:02}", 0, int(r.random() < {0: 0.6, 1: 0.6, 2: 0.0, 3: 0.0}.get(i, 0.3)), int(r.random() < 0.4)) for i in range(40) for _ in range(400)]
    rows += [("few", 0, 1, 1)] * 3 + [(None, 0, 0, 1)] * 30
    found = {(t.state, t.flag): t for t in findings.differing_states(scored_days(spark, rows)).collect()}
    assert len(found) == 84 and {t[0] for t, v in found.items() if v.differs} == {"s00", "s01", "s02", "s03", None}
    assert found["few", "positive"].p is None and not found["few", "positive"].differs
    tested = sorted((v.p, v.adjusted_p) for v in found.values() if v.p is not None)
    for i, (_, adjusted) in enumerate(tested):
        assert adjusted == pytest.approx(min(p * len(tested) / (j + 1) for j, (p, _) in enumerate(tested) if j >= i))
    n, k, all_n, all_k = 400, sum(x[2] for x in rows if x[0] == "s09"), len(rows), sum(x[2] for x in rows)
    q = all_k / all_n
    z = (k / n - (all_k - k) / (all_n - n)) / math.sqrt(q * (1 - q) * (1 / n + 1 / (all_n - n)))
    assert found["s09", "positive"].p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_score_points_hold_after_merging(spark, small_dir, scratch):
    scored = jobs.current_scored(spark, small_dir).select("time_created", "comments_score", "positive", "negative").persist()
    half = F.pmod("time_created", F.lit(2)) == 0
    for name, part in (("a", scored.where(half)), ("b", scored.where(~half)), ("b", scored)):
        jobs.add_score_summaries(spark, scratch, name, part)
    rows = [(r.time_created // 86_400, r.comments_score, r.positive, r.negative) for r in scored.collect()]
    found = jobs.stored_score_spread(spark, scratch, days=20).collect()
    assert len({r.last_day for r in found}) == len({r[0] for r in rows})
    for r in found:
        last = r.last_day.toordinal() - datetime.date(1970, 1, 1).toordinal()
        scores = [s for d, s, pos, neg in rows if last - 20 < d <= last and {"all": 1, "positive": pos, "negative": neg}[r.comment_group]]
        assert r.comments == len(scores)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in scores and sum(s < v for s in scores) <= (q + 0.01) * len(scores) and sum(s <= v for s in scores) >= (q - 0.01) * len(scores)


@pytest.mark.parametrize("files", [2, 5])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, files):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    cuts = t.comments.agg(F.percentile_approx("retrieved_on", [k / files for k in range(1, files)])).first()[0]
    edges = [-1, *cuts, 1 << 60]

    def run():
        return stream_surge_alerts(spark, f"{scratch}/in/*", t.submissions, given_models(t), f"{scratch}/out", f"{scratch}/ckpt", 3, 2.0)

    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        t.comments.where((F.col("retrieved_on") > a) & (F.col("retrieved_on") <= b)).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        if k == 0:
            run()
    found = run()
    assert found.count() > 3
    assert_same(found, duck(folder), X.surge_alerts(3, 2.0))
    assert_same(run(), duck(folder), X.surge_alerts(3, 2.0))
