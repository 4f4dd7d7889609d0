"""Keeping stored tables up to date: new crawls and withdrawn comments."""

import pytest
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.plans import expected_sql as X
from civicpulse.plans import given_weights, incremental, scored, training
from civicpulse.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_reports_equal_a_full_run(spark, scale, scratch, monkeypatch):
    folder = data_dir(scale)
    comments = Tables(spark, folder).comments
    middle = comments.agg(F.median("retrieved_on")).first()[0]
    scored_rows = []

    def score(fresh):
        scored_rows.append(fresh.count())
        return given_weights.scored_with_given_weights(spark, folder, fresh)

    def merge(version, crawl):
        return incremental.refresh_reports(spark, scratch, version, crawl, score)

    later = comments.where(F.col("retrieved_on") > middle)
    assert merge(0, comments.where(F.col("retrieved_on") <= middle))

    # A run that stops after the reports were committed is finished by the next one.
    with monkeypatch.context() as broken:
        def stop(*args, **kwargs):
            raise OSError("stopped")

        broken.setattr(storage.BlockTable, "commit", stop)
        with pytest.raises(OSError, match="stopped"):
            merge(1, later)
    assert merge(1, later)
    assert not merge(1, later)
    assert_same(incremental.refreshed_reports(spark, scratch), duck(folder), X.REPORTS_OF_LATEST_COMMENTS)

    # Comments that are known already are neither scored nor counted again.
    assert merge(2, comments)
    assert scored_rows[-1] == 0
    assert_same(incremental.refreshed_reports(spark, scratch), duck(folder), X.REPORTS_OF_LATEST_COMMENTS)


def test_no_comments_give_an_overall_row_of_zero(spark, scratch):
    assert [tuple(r) for r in incremental.refreshed_reports(spark, scratch).collect()] == [("overall", None, 0, None, None)]


def test_score_features_are_compared_on_equal_rows(spark, small_dir):
    rows = training.score_feature_study(spark, small_dir).collect()
    assert len({(r.model, r.features) for r in rows}) == 6
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    assert all(r.test_auc is None or 0 <= r.test_auc <= 1 for r in rows)


def test_every_subject_covers_the_whole_corpus(spark, small_dir, scratch):
    rates = scored.compare_subject_sentiment(spark, small_dir, scratch).collect()
    groups = {s: {(r.state, r.rows) for r in rates if r.subject == s} for s in scored.SUBJECTS}
    states = {(r[0], r[1]) for r in duck(small_dir).execute(
        f"SELECT state, count(*) FROM ({X.FILTERED_CORPUS}) GROUP BY state").fetchall()}
    assert all(found == states for found in groups.values())
    assert all(storage.exists(spark, f"{scratch}/{s}") for s in scored.SUBJECTS)


def test_later_batches_leave_most_stored_rows_alone(spark, scratch):
    root, rewritten = f"{scratch}/table", 0
    for batch in range(17):
        # Every batch has new comments, and a new crawl of an old one, in the same block.
        rows = [(f"aaaa{batch:02d}{i:03d}", batch, f"{batch}") for i in range(10)] + [("aaaa00000", batch, f"{batch}")]
        before = storage.BlockTable(spark, root).manifest()
        assert incremental.apply_comment_batch(
            spark, root, batch, spark.createDataFrame(rows, "id string, retrieved_on bigint, body string"), ["id", "retrieved_on", "body"])
        (pieces,) = storage.BlockTable(spark, root).manifest().values()
        assert sum(n for _, n in pieces) == batch + 1 and len(pieces) < 7
        rewritten += sum(n for piece in before.values() for path, n in piece if path not in [p for p, _ in pieces])
    # Rewriting the whole block each time would make this 136.
    assert rewritten <= 2 * 17
    found = {r.id: r.body for r in incremental.current_comments(spark, root).collect()}
    assert len(found) == 170 and found["aaaa00000"] == "16" and found["aaaa03001"] == "3"
