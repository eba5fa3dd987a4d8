"""Saving edits month by month counts the apps once, not after each month."""

from __future__ import annotations

from dashgov.plans import jobs
from dashgov.sources.readers import read_table


def test_rounds_do_not_count_all_apps_again(spark, data_dir, tmp_path, monkeypatch):
    for name in ("steward_list", "governance_records", "app_extracts", "review_edits"):
        rows = read_table(spark, f"{data_dir}/sf0.001", name)
        if name == "review_edits":
            end = rows.selectExpr("min(submitted_at) + INTERVAL 60 DAYS AS t").first().t
            rows = rows.where(rows.submitted_at < end)
        rows.write.parquet(f"{tmp_path}/{name}.parquet")

    def unread(*_):
        raise AssertionError("the whole state is read again")

    monkeypatch.setattr(jobs.storage, "read_snapshot", unread)
    state = f"{tmp_path}/state"
    report = jobs.review_rounds(spark, str(tmp_path), state).orderBy("round").collect()
    monkeypatch.undo()
    assert len(report) >= 2
    apps = jobs.refine.silver_apps(read_table(spark, str(tmp_path), "app_extracts")).select("app_id")
    after = jobs.storage.read_snapshot(spark, f"{state}/governance")
    pending = apps.join(after, "app_id", "left").where("coalesce(approved_status, 'Pending') = 'Pending'").count()
    assert (report[-1].pending, report[-1].reviewed) == (pending, apps.count() - pending)
