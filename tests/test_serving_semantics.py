"""Serving rules on a small made-up catalog: hidden tags, stored-value filters, search, pins and links."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dashgov import schemas
from dashgov.operators import catalog as cat
from dashgov.sources.readers import json_scan

STEWARD = "lead.steward@x.test"
VIEWER = "mary-jane.o'neil@x.test"


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up catalog rows covering lower-case tags, NULL spaces, NULL owners and a quote in a name.
    rows = [
        ("a1", "Revenue (EU)", "w1", "Someone Else", None, "Power BI", "Sales Analytics - EU [PROD]", "W", "Sales", "PROD"),
        ("a2", "Margin", "w2", "Someone Else", None, "Qlik", "Sales Analytics - EU [dev]", "W", "Sales", "dev"),
        ("a3", "Own dev app", "w2", "Mary-Jane O'Neil", None, "Qlik", "Sales Analytics - EU [DEV]", "W", "Sales", "DEV"),
        ("a4", "No space", None, "Someone Else", None, "Power BI", None, None, None, "Unknown"),
        ("a5", "Ownerless", "w3", None, None, None, "Ops Analytics - NA [UAT]", "W", "Ops", "UAT"),
        ("a6", None, "w1", "Someone Else", None, "Power BI", "Sales Analytics - EU [PROD]", "W", "Sales", "PROD"),
    ]
    catalog = spark.createDataFrame(rows, schemas.CATALOG)
    gov = spark.createDataFrame([("a1", "Yes", "Sales Rep", None, None, None, dt.datetime(2026, 1, 2)),
                                 ("a3", "No", None, "", "", "", dt.datetime(2026, 1, 3))], schemas.GOVERNANCE)
    pins = spark.createDataFrame([(VIEWER, "a1", dt.datetime(2026, 1, 1)), (VIEWER, "a1", dt.datetime(2026, 1, 5)),
                                  (VIEWER, "a2", dt.datetime(2026, 1, 6))], schemas.FAVORITES)
    stewards = spark.createDataFrame([(STEWARD, dt.datetime(2025, 1, 1))], schemas.STEWARD_LIST)
    return catalog, gov, pins, stewards


def served(tables, user, **facets):
    catalog, gov, pins, stewards = tables
    return cat.served_rows(catalog, gov, pins, stewards, user, **facets)


def ids(df):
    return sorted(r.app_id for r in df.select("app_id").collect())


def test_tags_hidden_ignoring_case_and_own_apps_visible(tables):
    # [dev] is hidden like [DEV]; the viewer owns a3 by display name, quote included.
    assert ids(served(tables, VIEWER)) == ["a1", "a3", "a6"]
    assert ids(served(tables, STEWARD)) == ["a1", "a2", "a3", "a4", "a5", "a6"]
    assert ids(served(tables, None)) == ["a1", "a6"]


def test_unknown_owner_name_owns_nothing(tables):
    assert ids(served(tables, "unknown.owner@x.test")) == ["a1", "a6"]


def test_filters_read_stored_values(tables):
    # Environment filter is exact on the stored tag; 'Unassigned' matches apps without a record.
    assert ids(served(tables, STEWARD, environment="dev")) == ["a2"]
    assert ids(served(tables, STEWARD, persona="Unassigned")) == ["a2", "a3", "a4", "a5", "a6"]
    assert ids(served(tables, STEWARD, platform="Qlik", space="Sales Analytics - EU [DEV]")) == ["a3"]


def test_defaults_links_and_favorites(tables):
    rows = {r.app_id: r for r in served(tables, VIEWER).collect()}
    assert len(rows) == 3  # two pins of a1 do not multiply its row
    assert rows["a1"].favorite and not rows["a3"].favorite
    assert rows["a3"].approved_status == "No" and rows["a3"].persona == "Unassigned"
    assert rows["a6"].approved_status == "Pending" and rows["a6"].documentation_link == ""
    assert rows["a1"].app_link == "https://app.powerbi.com/groups/w1/reports/a1"
    everything = {r.app_id: r for r in served(tables, STEWARD).collect()}
    assert everything["a4"].app_link is None  # NULL workspace id makes the Power BI link NULL
    assert everything["a5"].app_link.endswith("/sense/app/a5") and everything["a5"].app_owner_name == "Unknown Owner"


def test_search_regex_literal_and_nulls(tables):
    s = served(tables, STEWARD)
    assert ids(cat.catalog_search(s, "REVENUE")) == ["a1"]
    assert ids(cat.catalog_search(s, "^a[12]$")) == ["a1", "a2"]
    assert ids(cat.catalog_search(s, "(eu)", literal=True)) == ["a1"]
    assert ids(cat.catalog_search(s, "")) == ids(s)
    assert ids(cat.catalog_search(s, "a6")) == ["a6"]  # a NULL name can still match on the id
    with pytest.raises(Exception):
        cat.catalog_search(s, "(").count()


def test_counts_on_empty_input_are_zero(tables):
    r = cat.review_counts(served(tables, VIEWER, platform="No such platform")).first()
    assert (r.total, r.pending, r.reviewed) == (0, 0, 0)


def test_viewer_facets(tables):
    catalog = tables[0]
    opts = {}
    for r in cat.facet_options(catalog, steward=False).collect():
        opts.setdefault(r.facet, []).append((r.position, r.value))
    assert [v for _, v in sorted(opts["space_name"])] == ["Sales Analytics - EU [PROD]"]
    # The environment facet hides ACC/DEV/UAT exactly, so a lower-case 'dev' stays selectable.
    assert [v for _, v in sorted(opts["environment"])] == ["PROD", "Unknown", "dev"]
    assert [v for _, v in sorted(opts["platform"])] == ["Power BI", "Qlik"]


def test_json_scan_reads_pretty_printed_arrays(spark, tmp_path):
    # A made-up provider payload written as one pretty-printed JSON array.
    payload = [{"app_id": "a1", "app_name": "One", "extra": {"n": 1}}, {"app_id": "a2", "app_name": None}]
    (tmp_path / "apps.json").write_text(json.dumps(payload, indent=2))
    df = json_scan(spark, str(tmp_path), multi_line=True)
    assert "_corrupt_record" not in df.columns
    assert sorted(r.app_id for r in df.select("app_id").collect()) == ["a1", "a2"]
    assert df.where(F.col("app_id") == "a1").first().extra.n == "1"
