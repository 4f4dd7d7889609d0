import random

from pyspark.sql import functions as F

from civicpulse.operators import model as M
from civicpulse.operators.evaluation import exact_auc
from civicpulse.plans.scored import score_vectors, vectorise
from civicpulse.plans.training import TrainingParams, prepare, train


def separable_training(spark, n=240, seed=7):
    """Made-up training rows: 'good' words mark positives, 'awful' words negatives."""
    rnd = random.Random(seed)
    filler = [f"w{i}" for i in range(30)]
    rows = []
    for i in range(n):
        kind = i % 3
        words = rnd.sample(filler, 6)
        if kind == 0:
            words += ["good", "great"]
            label = "1"
        elif kind == 1:
            words += ["awful", "bad"]
            label = "-1"
        else:
            label = "0"
        terms = words
        rows.append((f"id{i}", "0", "0", label, terms,
                     int(label == "1"), int(label == "-1")))
    return spark.createDataFrame(
        rows,
        "Input_id string, labeldem string, labelgop string, labeldjt string, "
        "terms array<string>, positive int, negative int",
    )


def test_split_is_repeatable_and_partition_independent(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(500)], "Input_id string")
    a = {r.Input_id: (r.split, r.fold) for r in M.assign_split(df).collect()}
    b = {r.Input_id: (r.split, r.fold) for r in M.assign_split(df.repartition(7)).collect()}
    assert a == b
    assert set(s for s, _ in a.values()) == {"train", "test"}
    assert set(f for _, f in a.values()) == set(range(5))


def test_training_learns_and_bundle_round_trips(spark, scratch):
    params = TrainingParams(min_df=5)
    prepared = prepare(separable_training(spark), params)
    bundle, metrics = train(prepared, params)
    for m in metrics:
        assert m["test_auc"] is not None and m["test_auc"] > 0.9
        assert m["train_rows"] + m["test_rows"] == 240
    path = f"{scratch}/bundle"
    M.save_bundle(bundle, path)
    loaded = M.load_bundle(path)
    bags = prepared.vectors.select(
        F.col("Input_id").alias("id"), F.lit(0).cast("bigint").alias("time_created"),
        F.lit("t").alias("title"), F.lit(None).cast("string").alias("state"),
        F.lit(0).cast("bigint").alias("comments_score"), F.lit(0).cast("bigint").alias("story_score"),
        "terms",
    )
    a = {r.id: (r.p_pos, r.positive) for r in score_vectors(bundle, vectorise(bundle, bags)).collect()}
    b = {r.id: (r.p_pos, r.positive) for r in score_vectors(loaded, vectorise(loaded, bags)).collect()}
    assert a == b
    _, models = M.bundle_parts(loaded)
    assert models["positive"].getThreshold() == 0.2 and models["negative"].getThreshold() == 0.25
    prepared.vectors.unpersist()


def test_cross_validation_counts(spark):
    prepared = prepare(separable_training(spark), TrainingParams(min_df=5))
    train_half = prepared.vectors.where(F.col("split") == "train")
    rows = M.cross_validate(train_half, "positive")
    folds = [r for r in rows if r["fold"] is not None]
    total = train_half.count()
    assert len(folds) == 5
    assert sum(r["valid_rows"] for r in folds) == total
    assert all(r["fit_rows"] + r["valid_rows"] == total for r in folds)
    assert rows[-1] == {"fold": None, "fit_rows": total, "valid_rows": 0, "auc": None}
    grid = M.grid_search(train_half, "positive", [0.1, 1.0])
    assert sum(r["chosen"] for r in grid) == 1
    prepared.vectors.unpersist()


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame(
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.5, 0)], "p double, y int"
    )
    # positives: 0.9 beats all three negatives (3); 0.5 beats 0.1 (1) and ties two (2 x 0.5)
    assert exact_auc(df, "p", "y") == (3 + 1 + 1) / 6
    one_class = spark.createDataFrame([(0.3, 1)], "p double, y int")
    assert exact_auc(one_class, "p", "y") is None
