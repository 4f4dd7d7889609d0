from civicpulse import storage
from civicpulse.plans.study import StudyInputs, run_study
from civicpulse.tables import Tables
from tests.compare import rows_of


def raw_inputs(spark, folder, out):
    t = Tables(spark, folder)
    t.comments.write.option("compression", "bzip2").json(f"{out}/comments.json.bz2")
    t.submissions.write.option("compression", "bzip2").json(f"{out}/submissions.json.bz2")
    (t.labeled_data.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{out}/labels.csv"))
    return StudyInputs(f"{out}/comments.json.bz2", f"{out}/submissions.json.bz2", f"{out}/labels.csv")


def test_resumed_study_equals_uninterrupted(spark, small_dir, scratch):
    inputs = raw_inputs(spark, small_dir, f"{scratch}/raw")
    full = run_study(spark, inputs, f"{scratch}/a")
    for name in ("raw/comments.parquet", "training_set", "bundle", "joined_corpus",
                 "vectorised_corpus", "scored", "report_table", "reports/state", "reports/day"):
        assert storage.exists(spark, f"{scratch}/a/{name}")
    assert run_study(spark, inputs, f"{scratch}/b", stages=("ingest", "train")) is None
    bundle_files = storage.list_names(spark, f"{scratch}/b/bundle")
    resumed = run_study(spark, inputs, f"{scratch}/b")
    assert storage.list_names(spark, f"{scratch}/b/bundle") == bundle_files
    assert sorted(rows_of(resumed.collect())) == sorted(rows_of(full.collect()))
    reports = {r.report for r in full.select("report").distinct().collect()}
    assert reports == {"overall", "state", "day", "comment_score", "story_score"}
