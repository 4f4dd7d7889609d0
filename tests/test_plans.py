"""Whole jobs over the small tables, and over empty or tiny inputs."""

import math

import pytest
from pyspark.sql import functions as F
from civicpulse.plans import corpus, given_weights, scored, training
from civicpulse.sources.snapshots import snapshot
from civicpulse.tables import TABLES, Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def halves(spark, small_dir):
    """Rows of the train and the test half."""
    split = training.split_labelled_rows(spark, small_dir).groupBy("split").count().collect()
    return {r["split"]: r["count"] for r in split}


@pytest.fixture()
def tables_with(spark, small_dir, scratch):
    """Copies the small tables with some of them replaced."""

    def make(**replaced):
        for name in TABLES:
            replaced.get(name, getattr(Tables(spark, small_dir), name)).write.parquet(f"{scratch}/t/{name}.parquet")
        return f"{scratch}/t"

    return make


def is_share(x):
    return x is None or 0 <= x <= 1


@pytest.mark.parametrize("job", [training.train_sentiment_models, training.train_on_any_label,
                                 training.train_only_vocabulary_models])
def test_training_reports_both_halves(spark, small_dir, halves, job):
    rows = job(spark, small_dir).collect()
    assert [r.model for r in rows] == ["positive", "negative"]
    for r in rows:
        assert (r.train_rows, r.test_rows) == (halves["train"], halves["test"]) and is_share(r.test_auc)


@pytest.mark.parametrize(("job", "auc", "least"), [
    (training.train_sentiment_models, "test_auc", 0.65), (training.train_on_any_label, "test_auc", 0.65),
    (training.train_only_vocabulary_models, "test_auc", 0.65), (training.fit_polarity_classifiers, "train_auc", 0.7),
    (training.score_feature_study, "test_auc", 0.65),
])
def test_models_tell_the_classes_apart(spark, job, auc, least):
    folder = data_dir("sf0.01")
    split = training.split_labelled_rows(spark, folder).select("Input_id", "split").distinct()
    classes = training.labelled_training_set(spark, folder).join(split, "Input_id").groupBy("split").agg(
        *[F.sum(F.col(c)) for c in ("positive", "negative")], *[F.sum(1 - F.col(c)) for c in ("positive", "negative")]
    ).collect()
    assert len(classes) == 2 and min(n for r in classes for n in r[1:]) >= 20
    rows = job(spark, folder).collect()
    assert rows and all(r[auc] >= least for r in rows)


def test_checks_on_the_train_half(spark, small_dir, halves):
    for r in training.fit_polarity_classifiers(spark, small_dir).collect():
        assert r.train_rows == halves["train"] and is_share(r.train_auc)
    folds = training.cross_validate_classifiers(spark, small_dir).where("fold is not null").collect()
    assert len(folds) == 10 and all(r.fit_rows + r.valid_rows == halves["train"] for r in folds)
    assert sum(r.valid_rows for r in folds) == 2 * halves["train"]
    grid = training.regularization_grid_search(spark, small_dir, (0.1, 1.0)).collect()
    assert sorted((r.model, r.reg) for r in grid if r.chosen).__len__() == 2 and len(grid) == 4
    for r in training.heldout_threshold_quality(spark, small_dir).collect():
        assert r.test_rows == halves["test"] and r.true_flags <= min(r.class1_rows, r.flagged_rows)


def test_learned_models_score_every_comment_once(spark, small_dir):
    n = corpus.filtered_corpus(spark, small_dir).count()
    assert scored.score_comment_corpus(spark, small_dir).count() == n
    assert scored.learned_state_rates(spark, small_dir).agg(F.sum("rows")).first()[0] == n
    overall = scored.publish_sentiment_reports(spark, small_dir).where("report = 'overall'").collect()
    assert [r.rows for r in overall] == [n]
    weights = scored.learned_term_weights(spark, small_dir)
    assert weights.groupBy("term").count().where("count != 2").isEmpty()
    for r in scored.model_bundle_roundtrip(spark, small_dir).collect():
        assert (r.rows_scored, r.rows_differing) == (n, 0)


def test_changed_weights_show_in_the_round_trip(spark, small_dir):
    prepared = training.prepare(training.training_rows(spark, small_dir), training.TrainingParams(min_df=2))
    one, _ = training.train(prepared, training.TrainingParams())
    other, _ = training.train(prepared, training.TrainingParams(reg_grid=(0.5,)))
    bags = prepared.vectors.select("terms").na.drop()
    for r in scored.bundle_differences(bags, one, other).collect():
        assert r.rows_differing > 0
    for r in scored.bundle_differences(bags, one, one).collect():
        assert r.rows_differing == 0


@pytest.mark.parametrize("labels", [0, 6])
def test_few_labels_give_counts_without_a_vocabulary(spark, small_dir, tables_with, labels):
    folder = tables_with(labeled_data=Tables(spark, small_dir).labeled_data.limit(labels))
    n = training.labelled_training_set(spark, folder).count()
    assert (n > 0) == (labels > 0)
    for r in training.train_sentiment_models(spark, folder).collect():
        assert r.train_rows + r.test_rows == n and r.vocabulary_size == 0 and r.test_auc is None
    fitted = training.fit_polarity_classifiers(spark, folder).collect()
    assert [r.vocabulary_size for r in fitted] == [0, 0]
    held_out = training.heldout_threshold_quality(spark, folder).collect()
    assert all(f.train_rows + h.test_rows == n for f, h in zip(fitted, held_out, strict=True))
    if not labels:
        with pytest.raises(ValueError, match="no labelled comments"):
            scored.score_comment_corpus(spark, folder)


def test_sample_depends_on_the_seed_alone(spark, small_dir, tables_with):
    split = tables_with(comments=Tables(spark, small_dir).comments.repartition(7))
    n, f = given_weights.scored_with_given_weights(spark, small_dir).count(), 0.3
    one = given_weights.sampled_sentiment_rates(spark, small_dir, f).first()
    assert given_weights.sampled_sentiment_rates(spark, split, f).first() == one
    assert abs(one.sample_rows - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    by_state = given_weights.sampled_state_rates(spark, small_dir, f).agg(F.sum("sample_rows")).first()[0]
    assert by_state == one.sample_rows


def test_scoring_and_vectors_need_no_shuffle(spark, small_dir):
    comments = spark.createDataFrame([("a", ["x"])], "id string, terms array<string>")
    models = given_weights.given_models(Tables(spark, small_dir))
    from civicpulse.operators.features import active_indices
    from civicpulse.operators.scoring import score_terms

    for made in (score_terms(comments, "terms", models, ["id"]), active_indices(comments, "terms", ["x"], ["id"])):
        assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()


def test_a_term_is_one_row_per_text_that_holds_it(spark):
    from civicpulse.operators.features import term_counts, term_frequencies

    df = spark.createDataFrame([(["b", "a", "b", None],), (None,), ([],), (["a"],)], "terms array<string>").coalesce(1)
    assert sorted(map(tuple, df.select(F.inline(term_counts("terms"))).collect())) == [("a", 1), ("a", 1), ("b", 2)]
    assert sorted(map(tuple, term_frequencies(df).collect())) == [("a", 2, 2), ("b", 2, 1)]


def test_batched_term_bags_equal_the_native_ones(spark, odd_dir):
    from civicpulse.functions.text import batched_term_bag, term_bag

    texts = spark.read.parquet(f"{odd_dir}/comments.parquet").select("body")
    bags = texts.select(batched_term_bag("body").alias("a"), term_bag("body").alias("b"))
    assert bags.where("not (a <=> b)").isEmpty() and not bags.where("size(a) > 9").isEmpty()


def test_daily_terms_of_more_comments_are_counted_in_more_partitions(spark, small_dir, monkeypatch):
    setting, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)

    def write(df, path):
        seen.append(int(spark.conf.get(setting)))
        return snapshot(df, path)

    monkeypatch.setattr(corpus, "snapshot", write)
    few = corpus.daily_distinctive_terms(spark, small_dir, min_rows=2, texts_per_task=20)
    many = corpus.daily_distinctive_terms(spark, small_dir, min_rows=2)
    assert few.count() and sorted(few.collect()) == sorted(many.collect())
    rows = corpus.filtered_corpus(spark, small_dir).count()
    assert seen == [max(int(before), -(-rows // 20)), int(before)] and seen[0] > seen[1]
    assert spark.conf.get(setting) == before
