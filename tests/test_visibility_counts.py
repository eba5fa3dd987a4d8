"""The counts served to each login come from one pass over the catalog."""

from __future__ import annotations

from dashgov.plans import jobs


def test_the_catalog_is_counted_once(spark, data_dir):
    files = jobs.visibility_kpis_per_user(spark, f"{data_dir}/sf0.001").inputFiles()
    assert not [f for f in files if "governance_records" in f or "/catalog" in f]
