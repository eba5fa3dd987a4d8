"""Generated stand-in tables follow their domains, weights and references, and are reproducible."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dashgov.plans import jobs

N = 20000


@pytest.fixture(scope="module")
def path(data_dir):
    return f"{data_dir}/sf0.001"


def shares(df, col):
    total = df.count()
    return {r[0]: r[1] / total for r in df.groupBy(col).count().collect()}


@pytest.mark.parametrize("platform", ["Qlik", "Power BI"])
def test_workspaces(spark, path, platform):
    ws = jobs.synthetic_workspaces(spark, path, n=N, platform=platform, seed=7).cache()
    assert ws.count() == N == ws.select("workspace_id").distinct().count()
    depts = {r[0] for r in spark.read.parquet(f"{path}/bi_workspaces.parquet").select("department").collect()}
    rows = ws.collect()
    types = {"Shared", "Managed", "Personal"} if platform == "Qlik" else {"Workspace", "Premium Workspace"}
    pat = re.compile(r"^(.+) Analytics - (.+) \[(PROD|UAT|DEV)\]$")
    for r in rows:
        m = pat.match(r.workspace_name)
        assert m and m.group(1) == r.department and r.department in depts
        assert r.platform == platform and r.workspace_type in types
    env = shares(ws.withColumn("env", F.regexp_extract("workspace_name", r"\[(\w+)\]$", 1)), "env")
    for tag, w in (("PROD", 0.7), ("UAT", 0.2), ("DEV", 0.1)):
        assert abs(env[tag] - w) <= 0.02


def test_workspaces_do_not_depend_on_partitioning(spark, path):
    a = jobs.synthetic_workspaces(spark, path, n=500, seed=3).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.synthetic_workspaces(spark, path, n=500, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(jobs.synthetic_workspaces(spark, path, n=500, seed=4).collect())


def test_apps_resolve_to_current_workspaces(spark, path):
    apps = jobs.synthetic_apps(spark, path, n=N, seed=5).cache()
    assert apps.count() == N == apps.select("app_id").distinct().count()
    ws = jobs.silver_workspaces(spark, path)
    assert apps.join(ws, ["workspace_id", "platform"], "left_anti").count() == 0
    assert apps.where(F.col("owner_name").isNull() | F.col("app_id").isNull()).count() == 0
    window = apps.where((F.col("created_at") >= F.lit("2025-07-01").cast("timestamp_ntz"))
                        & (F.col("created_at") < F.lit("2026-07-01").cast("timestamp_ntz")))
    assert window.count() == N


def test_users_and_access(spark, path):
    users = jobs.synthetic_users(spark, path, n=N, seed=9).cache()
    assert users.count() == N == users.select("user_id").distinct().count()
    assert users.select("email").distinct().count() >= 0.99 * N
    assert users.where(F.size(F.split("email", "@")) != 2).count() == 0
    grants = jobs.synthetic_access(spark, path, n=N, seed=11).cache()
    assert grants.count() == N == grants.select("assignment_id").distinct().count()
    dir_users = spark.read.parquet(f"{path}/directory_users.parquet").select("user_id")
    assert grants.join(dir_users, "user_id", "left_anti").count() == 0
    assert grants.join(jobs.silver_workspaces(spark, path), "workspace_id", "left_anti").count() == 0
    role = shares(grants, "role")
    for r, w in (("Viewer", 0.6), ("Contributor", 0.2), ("Admin", 0.1), ("Data Steward", 0.1)):
        assert abs(role[r] - w) <= 0.02
    assert grants.where(~F.col("granted_at").startswith("2026-07-")).count() == 0
