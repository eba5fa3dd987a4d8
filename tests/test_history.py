"""Version histories agree with the current-row rule of the silver tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dashgov.plans import jobs


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_current_workspace_versions_equal_silver(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    cols = ["workspace_id", "platform", "workspace_name", "workspace_type", "department", "environment"]
    current = jobs.workspace_history_scd2(spark, path).where("is_current").select(*cols)
    silver = jobs.silver_workspaces(spark, path).select(*cols)
    assert sorted(current.collect()) == sorted(silver.collect())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_current_app_versions_equal_silver(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    current = jobs.app_history_scd2(spark, path).where("is_current").select("app_id", "app_name", "workspace_id")
    silver = jobs.silver_apps(spark, path).select("app_id", "app_name", "workspace_id")
    # Every app has exactly one open version.
    assert current.count() == current.select("app_id").distinct().count() == silver.count()
    assert current.join(silver, "app_id", "left_anti").count() == 0


def test_rejections_add_up_to_rejected_edits(spark, data_dir):
    path = f"{data_dir}/odd"
    v = jobs.validate_review_edits(spark, path)
    per_reason = v.where(~F.col("accepted")).select(F.explode("reasons")).count()
    assert jobs.review_rejections(spark, path).agg(F.sum("rejected_edits")).first()[0] == per_reason
