"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from dashgov.plans import jobs, reference_sql
from tests.compare import duck


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_favoriters_within_error(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    exact = dict(duck(path).execute(
        "SELECT app_id, count(DISTINCT user_email) FROM favorite_pins GROUP BY app_id").fetchall())
    est = {r.app_id: r.users_estimate for r in jobs.approx_distinct_favoriters(spark, path).collect()}
    assert est.keys() == exact.keys()
    for app, n in exact.items():
        if n <= 100:
            assert abs(est[app] - n) <= 1, (app, n, est[app])
        else:
            assert abs(est[app] - n) <= 0.1 * n, (app, n, est[app])


def test_distinct_favoriters_on_a_hot_app(spark):
    # One app pinned by many distinct users, plus repeated pins of the same users.
    rows = [(f"user{i}@example.test", "hot-app") for i in range(20000)] + \
           [(f"user{i}@example.test", "hot-app") for i in range(500)] + [("solo@example.test", "cold-app")]
    pins = spark.createDataFrame(rows, "user_email string, app_id string") \
        .selectExpr("user_email", "app_id", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS added_at")
    from dashgov.operators.reports import approx_distinct_favoriters
    got = {r.app_id: r.users_estimate for r in approx_distinct_favoriters(pins.repartition(8)).collect()}
    assert got["cold-app"] == 1
    assert abs(got["hot-app"] - 20000) <= 0.05 * 20000


LATENCIES = f"""WITH {reference_sql.CATALOG}
SELECT c.department, (epoch_us(g.last_updated) - epoch_us(c.created_at)) / 3600000000.0 AS h
FROM catalog c JOIN governance_records g ON c.app_id = g.app_id
WHERE c.created_at IS NOT NULL AND g.last_updated IS NOT NULL AND g.approved_status <> 'Pending'
  AND g.last_updated >= c.created_at"""


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_latency_quantiles_rank_error(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    groups: dict = {}
    for dept, h in duck(path).execute(LATENCIES).fetchall():
        groups.setdefault(dept, []).append(h)
    got = {r.department: r for r in jobs.review_latency_quantiles(spark, path).collect()}
    assert got.keys() == groups.keys()
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        row = got[dept]
        assert row.apps == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            below = sum(1 for x in values if x < v - 1e-9)
            at_or_below = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            # Some rank held by the reported value lies within 1% of n of the target rank.
            dist = 0 if below <= target <= at_or_below else min(abs(below - target), abs(at_or_below - target))
            assert dist <= math.ceil(0.01 * n) + 1, (dept, q, v, below, at_or_below, n)
