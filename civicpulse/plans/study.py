"""The whole study in one entry point: raw dumps to published reports.

Stages, each published atomically under the output folder and skipped when its complete
output already exists (so a stopped run resumes where it stopped, reusing the saved
bundle rather than retraining):

1. ``ingest``   Parquet snapshots of the comment and story dumps and the label CSV
2. ``train``    training-set snapshot and the saved model bundle
3. ``join``     the story-joined corpus snapshot
4. ``score``    vectorised-corpus and scored-table snapshots
5. ``report``   the long report table and one CSV folder per report
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from civicpulse import schemas, storage
from civicpulse.operators.prepare import drop_unscorable, story_join
from civicpulse.plans.scored import publish_reports, score_corpus_with_bundle
from civicpulse.plans.training import TrainingParams, train_and_save
from civicpulse.sources.dumps import ingest_json, read_label_csv
from civicpulse.sources.snapshots import write_snapshot
from civicpulse.tables import Tables

STAGES = ("ingest", "train", "join", "score", "report")


@dataclass
class StudyInputs:
    comments: str  # JSON Lines (any Hadoop codec, e.g. .bz2)
    submissions: str  # JSON Lines
    labels: str  # CSV with a header


@dataclass
class StudyParams:
    training: TrainingParams = field(default_factory=TrainingParams)


def _ingest(spark: SparkSession, inputs: StudyInputs, raw: str) -> None:
    for name, dump in (("comments", inputs.comments), ("submissions", inputs.submissions)):
        path = f"{raw}/{name}.parquet"
        if not storage.exists(spark, path):
            ingest_json(spark, dump, schemas.BY_NAME[name], path)
    labels = f"{raw}/labeled_data.parquet"
    if not storage.exists(spark, labels):
        write_snapshot(read_label_csv(spark, inputs.labels), labels)


def run_study(spark: SparkSession, inputs: StudyInputs, out_dir: str,
              params: StudyParams | None = None, stages=STAGES) -> DataFrame | None:
    """Run (or resume) the study; returns the long report table once reports exist.

    `stages` limits which stages this call may run, e.g. to refresh only the training.
    """
    params = params or StudyParams()
    out = out_dir.rstrip("/")
    raw = f"{out}/raw"
    if "ingest" in stages:
        _ingest(spark, inputs, raw)
    bundle = f"{out}/bundle"
    if "train" in stages and not storage.exists(spark, bundle):
        train_and_save(spark, raw, out, params.training)
    joined = f"{out}/joined_corpus"
    if "join" in stages and not storage.exists(spark, joined):
        t = Tables(spark, raw)
        write_snapshot(story_join(t.comments, t.submissions), joined)
    scored_path = f"{out}/scored"
    if "score" in stages and not storage.exists(spark, scored_path):
        corpus = drop_unscorable(spark.read.parquet(joined))
        score_corpus_with_bundle(spark, corpus, bundle, out, resume=True)
    report_table = f"{out}/report_table"
    if "report" in stages:
        publish_reports(spark.read.parquet(scored_path), out, resume=True)
    if storage.exists(spark, report_table):
        return spark.read.parquet(report_table)
    return None
