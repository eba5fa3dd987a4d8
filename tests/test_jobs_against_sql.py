"""Every job with an independent SQL statement returns exactly that statement's rows.

Run on the smallest table set and on the set with NULLs, repeated rows and
repeated keys. Stream and incremental jobs are checked in their own tests.
"""

from __future__ import annotations

import pytest

from dashgov.plans import jobs, reference_sql
from tests.compare import assert_same_rows, duck

DIRECT = sorted(reference_sql.QUERIES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", DIRECT)
def test_job_matches_sql(spark, table_set, name):
    path, con = table_set
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, con, reference_sql.QUERIES[name])


SERVING = ["browse_catalog", "catalog_search", "review_counts", "pinned_dashboards"]
VIEWERS = {
    "anonymous": "SELECT NULL",
    "top_pinner": "SELECT user_email FROM favorite_pins GROUP BY user_email ORDER BY count(*) DESC, user_email LIMIT 1",
    "steward": "SELECT email FROM steward_list ORDER BY email LIMIT 1",
    "owner": f"""WITH {reference_sql.DIRECTORY}
        SELECT login FROM named WHERE name_key IN (SELECT lower(owner_name) FROM app_extracts)
        ORDER BY login LIMIT 1""",
}


@pytest.mark.parametrize("who", sorted(VIEWERS))
@pytest.mark.parametrize("name", SERVING)
def test_serving_jobs_for_named_viewers(spark, table_set, name, who):
    path, con = table_set
    viewer = con.execute(VIEWERS[who]).fetchone()[0]
    df = getattr(jobs, name)(spark, path, user_email=viewer)
    assert_same_rows(df, con, reference_sql.serving_queries(viewer)[name])


def test_the_default_viewer_has_pins(spark, table_set):
    assert not jobs.pinned_dashboards(spark, table_set[0]).isEmpty()
