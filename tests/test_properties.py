"""Laws the serving and write jobs keep, and plan shapes every job avoids."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from dashgov.plans import jobs
from dashgov.schemas import DEFAULT_CLOCK



@pytest.fixture(scope="module")
def path(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def steward(spark, path):
    return spark.read.parquet(f"{path}/steward_list.parquet").orderBy("email").first().email


def a_viewer(spark, path):
    stewards = spark.read.parquet(f"{path}/steward_list.parquet").select("email")
    users = spark.read.parquet(f"{path}/directory_users.parquet").select(F.trim("email").alias("email"))
    return users.join(stewards, "email", "left_anti").orderBy("email").first()[0]


def test_viewer_rows_are_a_subset_of_a_stewards(spark, path, steward):
    viewer = a_viewer(spark, path)
    seen = jobs.browse_catalog(spark, path, user_email=viewer).select("app_id")
    everything = jobs.browse_catalog(spark, path, user_email=steward).select("app_id")
    assert seen.join(everything, "app_id", "left_anti").count() == 0
    assert seen.count() <= everything.count()


def test_serving_keeps_one_row_per_catalog_app(spark, path, steward):
    served = jobs.browse_catalog(spark, path, user_email=steward)
    assert served.count() == served.select("app_id").distinct().count() == jobs.build_catalog(spark, path).count()


def test_pending_plus_reviewed_is_total(spark, path, steward):
    for user in (steward, a_viewer(spark, path), None):
        r = jobs.review_counts(spark, path, user_email=user).first()
        assert r.pending + r.reviewed == r.total


def test_upsert_with_the_same_clock_is_idempotent(spark, path):
    from dashgov.operators import governance
    edits = spark.read.parquet(f"{path}/review_edits.parquet")
    gov = spark.read.parquet(f"{path}/governance_records.parquet")
    latest = governance.latest_edit_per_app(edits)
    once = governance.upsert_governance(gov, latest, DEFAULT_CLOCK)
    twice = governance.upsert_governance(once, latest, DEFAULT_CLOCK)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_ingesting_twice_appends_nothing(spark, path):
    from dashgov.session import run_folder
    bronze = run_folder(spark, "test-bronze-twice")
    first = jobs.bronze_ingest_apps(spark, path, bronze_path=bronze).count()
    assert jobs.bronze_ingest_apps(spark, path, bronze_path=bronze).count() == first
    assert first == spark.read.parquet(f"{path}/app_extracts.parquet").count()


SIMPLE_JOBS = sorted(n for n, f in vars(jobs).items()
                     if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                     and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
                     and all(p.default is not inspect.Parameter.empty
                             for p in list(inspect.signature(f).parameters.values())[2:])
                     and n not in {"persona_model_report", "persona_suggestion", "approval_prediction",
                                   "identity_resolution", "app_sprawl_clusters", "user_visuals"})


@pytest.mark.parametrize("name", SIMPLE_JOBS)
def test_plan_has_no_python_rows_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
