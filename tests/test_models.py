"""Learned suggestions: held-out quality and output shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from dashgov.operators import ml
from dashgov.plans import jobs
from dashgov.schemas import PERSONAS


def test_persona_model_beats_majority_baseline(spark, data_dir):
    r = jobs.persona_model_report(spark, f"{data_dir}/sf0.01").first()
    assert r.held_out_apps > 0
    assert r.accuracy >= r.baseline + 0.10, (r.accuracy, r.baseline)


def test_persona_suggestion_covers_apps_without_persona(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    out = jobs.persona_suggestion(spark, path)
    catalog = jobs.build_catalog(spark, path)
    gov = spark.read.parquet(f"{path}/governance_records.parquet").select("app_id", "persona")
    todo = catalog.join(gov, "app_id", "left").where(
        F.col("persona").isNull() | F.col("persona").isin("None", "Unassigned")).select("app_id")
    assert out.count() == todo.count() == out.select("app_id").distinct().count()
    assert out.join(todo, "app_id", "left_anti").count() == 0
    bad = out.where(~F.col("suggested_persona").isin(*[p for p in PERSONAS if p != "Unassigned"])
                    | (F.col("confidence") < 0) | (F.col("confidence") > 1))
    assert bad.count() == 0


def test_approval_prediction_scores_every_pending_app(spark, data_dir):
    path = f"{data_dir}/odd"
    out = jobs.approval_prediction(spark, path)
    catalog = jobs.build_catalog(spark, path)
    gov = spark.read.parquet(f"{path}/governance_records.parquet").select("app_id", "approved_status")
    pending = catalog.join(gov, "app_id", "left").where(
        F.col("approved_status").isNull() | (F.col("approved_status") == "Pending"))
    assert out.count() == pending.count() == out.select("app_id").distinct().count()
    assert out.where((F.col("approval_probability") < 0) | (F.col("approval_probability") > 1)).count() == 0


def test_models_are_fitted_from_saved_rows(spark, data_dir, monkeypatch):
    # Fitting reads its rows several times, so they are not joined anew each time.
    read, fit = [], ml.fit_persona_model
    monkeypatch.setattr(ml, "fit_persona_model", lambda train: (read.extend(train.inputFiles()), fit(train))[1])
    jobs.persona_model_report(spark, f"{data_dir}/sf0.001")
    assert read and not [f for f in read if "governance_records" in f]
