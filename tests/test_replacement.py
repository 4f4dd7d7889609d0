"""Replacing the models in use: choice, flags and what is published."""

import pytest
from pyspark.sql import functions as F

from civicpulse import storage
from civicpulse.operators.scoring import linear_models
from civicpulse.plans.given_weights import overall_rates_given_weights
from civicpulse.plans.replacement import replace_models_if_better
from civicpulse.tables import Tables
from tests.conftest import data_dir


def test_better_models_come_into_use_with_their_reports(spark, scratch):
    folder = data_dir("sf0.01")
    rows = {r.model: r for r in replace_models_if_better(spark, folder, scratch).collect()}
    given = overall_rates_given_weights(spark, folder).first()
    assert rows["positive"].given_rate == pytest.approx(given.average_pos)
    assert rows["negative"].given_rate == pytest.approx(given.average_neg)
    reports = spark.read.parquet(f"{scratch}/in_use/report_table")
    overall = reports.where("report = 'overall'").first()
    for model, share in (("positive", overall.average_pos), ("negative", overall.average_neg)):
        row = rows[model]
        assert row.new_auc >= 0.65 and row.chosen == ("new" if row.new_auc > row.given_auc else "given")
        assert share == pytest.approx(row.new_rate if row.chosen == "new" else row.given_rate)
    assert len(storage.list_names(spark, f"{scratch}/in_use/reports")) == 5
    in_use = Tables(spark, f"{scratch}/in_use")
    assert linear_models(in_use.model_terms, in_use.model_heads).thresholds == {"positive": 0.2, "negative": 0.25}
    # The published pair flags comments as the published scores say.
    for name in ("comments", "submissions", "labeled_data"):
        getattr(Tables(spark, folder), name).write.parquet(f"{scratch}/in_use/{name}.parquet")
    again = overall_rates_given_weights(spark, f"{scratch}/in_use").first()
    assert again.average_pos == pytest.approx(overall.average_pos) and again.average_neg == pytest.approx(overall.average_neg)


def test_without_labels_the_given_models_stay(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    for name in ("comments", "submissions", "model_terms", "model_heads"):
        getattr(t, name).write.parquet(f"{scratch}/in/{name}.parquet")
    t.labeled_data.where(F.lit(False)).write.parquet(f"{scratch}/in/labeled_data.parquet")
    for _ in range(2):
        rows = replace_models_if_better(spark, f"{scratch}/in", f"{scratch}/out").collect()
        assert [(r.test_rows, r.given_auc, r.new_auc, r.new_rate, r.chosen) for r in rows] == [(0, None, None, None, "given")] * 2
    names = storage.list_names(spark, f"{scratch}/out")
    assert "in_use" in names and len([n for n in names if n.startswith("in_use.replaced-")]) == 1
