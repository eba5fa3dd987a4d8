"""Comparing two listings of grants does not gather a platform's grants in one task."""

from __future__ import annotations

from dashgov.plans import jobs


def test_grants_are_not_dealt_out_by_platform(spark, data_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        changes = jobs.grant_changes_between_batches(spark, f"{data_dir}/sf0.001")
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
