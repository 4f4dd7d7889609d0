"""Put newly trained models into use where they beat the ones in use, and publish their reports."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.operators import model as M
from civicpulse.operators.evaluation import exact_auc
from civicpulse.operators.prepare import filtered_corpus
from civicpulse.operators.scoring import SHORT, LinearModels, linear_models, score_terms
from civicpulse.plans.given_weights import CONTEXT
from civicpulse.plans.scored import corpus_with_terms, publish_reports
from civicpulse.plans.training import train_and_save
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.sources.snapshots import snapshot
from civicpulse.tables import Tables

SCORES = ("p_pos", "p_neg", "positive", "negative")


def weight_tables(spark: SparkSession, bundle: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """The models of `bundle` as a table of term weights and one of intercepts and thresholds."""
    vectoriser, models = M.bundle_parts(bundle)
    weights = [
        (name, term, float(weight))
        for name, model in models.items()
        for term, weight in zip(vectoriser.vocabulary, model.coefficients.toArray(), strict=True)
    ]
    heads = [(name, float(model.intercept), float(model.getThreshold())) for name, model in models.items()]
    return (
        spark.createDataFrame(weights, "model string, term string, weight double"),
        spark.createDataFrame(heads, "model string, intercept double, threshold double"),
    )


def score_with_both(bags: DataFrame, given: LinearModels, new: LinearModels | None, keep: list[str]) -> DataFrame:
    """`keep` columns and the scores of both model pairs, as ``given_`` and ``new_`` columns.

    Without new models their columns are NULL.
    """
    first = score_terms(bags.withColumn("_bag", F.col("terms")), "terms", given, [*keep, "_bag"])
    first = first.withColumnsRenamed({c: f"given_{c}" for c in SCORES})
    keep = [*keep, *[f"given_{c}" for c in SCORES]]
    if new is None:
        kinds = ("double", "double", "int", "int")
        return first.select(*keep, *[F.lit(None).cast(k).alias(f"new_{c}") for c, k in zip(SCORES, kinds, strict=True)])
    return score_terms(first, "_bag", new, keep).withColumnsRenamed({c: f"new_{c}" for c in SCORES})


def replace_models_if_better(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train on the current hand labels and put each new model into use if it ranks held-out comments better.

    Both pairs score the same half of the labelled comments, which neither was fitted on here.  The result
    has one row per model with both areas under the ROC curve, both shares of flagged comments and
    which model was ``chosen``; the given one stays where an area is unknown or equal.

    Below `out_dir`, a folder ``new-...`` of each run holds its new models.  ``in_use`` holds the chosen pair as ``model_terms`` and
    ``model_heads``, the scored comments and the five reports.  It appears once all of it is complete;
    what was in use before is kept beside it, and the given models are never written to.
    """
    out_dir = out_dir or storage.scratch_dir(spark, "replacement")
    t = Tables(spark, folder)
    trained = f"{out_dir}/new-{uuid.uuid4().hex[:8]}"
    _, bundle, _ = train_and_save(spark, folder, trained)
    tables = {"given": (t.model_terms, t.model_heads)}
    if bundle is not None:
        tables["new"] = weight_tables(spark, bundle)
    pairs = {name: linear_models(*pair) for name, pair in tables.items()}

    labelled = M.assign_split(spark.read.parquet(f"{trained}/training_set")).where("split = 'test'")
    labelled = labelled.select("terms", *[F.col(m).alias(f"is_{m}") for m in SHORT])
    tested = score_with_both(labelled, pairs["given"], pairs.get("new"), [f"is_{m}" for m in SHORT]).persist()
    corpus = corpus_with_terms(filtered_corpus(t.comments, t.submissions))
    scored = snapshot(score_with_both(corpus, pairs["given"], pairs.get("new"), CONTEXT), f"{trained}/scored")
    shares = scored.agg(*[F.avg(f"{name}_{m}").alias(f"{name}_{m}") for name in ("given", "new") for m in SHORT]).first()

    rows, chosen, test_rows = [], {}, tested.count()
    for m, short in SHORT.items():
        given, new = (exact_auc(tested, f"{name}_p_{short}", f"is_{m}") if name in pairs else None for name in ("given", "new"))
        chosen[m] = "new" if None not in (given, new) and new > given else "given"
        rows.append((m, test_rows, given, new, shares[f"given_{m}"], shares[f"new_{m}"], chosen[m]))
    tested.unpersist()

    flags = [F.col(f"{chosen[m]}_{c}").alias(c) for m, short in SHORT.items() for c in (f"p_{short}", m)]

    def write(path: str) -> None:
        layout = {"model_terms": ("model", "term", "weight"), "model_heads": ("model", "intercept", "threshold")}
        for i, (table, columns) in enumerate(layout.items()):
            parts = [tables[name][i].where(F.col("model") == m).select(*columns) for m, name in chosen.items()]
            parts[0].unionByName(parts[1]).write.parquet(f"{path}/{table}.parquet")
        publish_reports(snapshot(scored.select(*CONTEXT, *flags).select(*SCORED_COLUMNS), f"{path}/scored"), path)

    storage.publish(spark, write, f"{out_dir}/in_use", overwrite=True)
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, given_auc double, new_auc double, given_rate double, new_rate double, chosen string")
