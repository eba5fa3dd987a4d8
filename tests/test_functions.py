"""Column builders on odd values: zoned and junk timestamps, separators in names, empty tags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dashgov.functions import (app_link, apply_visual_height, day_month_year_label, display_name, embed_host,
                               environment_tag, name_key, normalise_tag, parse_iso_timestamp, pinned_label,
                               strip_whitespace, whole_days_between)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_iso_timestamp(spark):
    values = ["2025-04-25T01:30:16", "2025-07-17T01:12:54.600548", "2025-01-01T10:00:00Z",
              "2025-01-01T10:00:00+02:00", "2025-01-01T10:00:00-0530", "2025-01-01", "not-a-date", "", None,
              "31/12/2025 10:00"]
    got = one_column(spark, values, parse_iso_timestamp)
    assert got == [dt.datetime(2025, 4, 25, 1, 30, 16), dt.datetime(2025, 7, 17, 1, 12, 54, 600548),
                   dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 15, 30),
                   dt.datetime(2025, 1, 1), None, None, None, None]


def test_parse_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_column(spark, ["2025-01-01T10:00:00+02:00", "2025-06-01T00:00:00"], parse_iso_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 6, 1)]


def test_display_name(spark):
    values = ["mary-jane.o'neil@corp.test", "svc_reporting@corp.test", "zoë.ångström@x.test", "no-at-sign.here",
              "", None]
    assert one_column(spark, values, display_name) == [
        "Mary-Jane O'Neil", "Svc Reporting", "Zoë Ångström", "No-At-Sign.Here", "", None]


def test_environment_tag(spark):
    values = ["Sales Analytics - EMEA [PROD]", "Sales [uat] and [DEV]", "Finance []", "No tag", None]
    assert one_column(spark, values, environment_tag) == ["PROD", "uat", "", "Unknown", "Unknown"]


def test_name_key_and_tags(spark):
    assert one_column(spark, ["  Revenue\t Overview ", "REVENUE OVERVIEW", "   ", None], name_key) == [
        "revenue overview", "revenue overview", None, None]
    assert one_column(spark, [" Certified ", "\u00a0", "", None], normalise_tag) == ["certified", None, None, None]
    assert one_column(spark, ["\t x y \n", "\u3000x\u2003y\u00a0"], strip_whitespace) == ["x y", "x\u2003y"]
    assert one_column(spark, ["a\u00a0\u2003 b"], name_key) == ["a b"]


@pytest.mark.parametrize("code,host", [
    ('<iframe src="https://Reports.Example.test/view?id=1" style="height:100%"></iframe>', "reports.example.test"),
    ("<iframe src='http://plain.test:8080/x'></iframe>", "plain.test:8080"),
    ("<div>no url</div>", None),
])
def test_embed_host(spark, code, host):
    assert one_column(spark, [code], embed_host) == [host]


def test_links_labels_and_heights(spark):
    df = spark.createDataFrame([("Power BI", "w1", "a1", "Sales", 300), ("Qlik", None, "a2", None, 450),
                                (None, "w3", "a3", "X", 200)],
                               "platform string, ws string, app string, name string, h int")
    rows = df.select(app_link("platform", "ws", "app").alias("link"), pinned_label("platform", "name").alias("label"),
                     apply_visual_height(F.lit('<iframe style="height:100%">'), "h").alias("code")).collect()
    assert [r.link for r in rows] == ["https://app.powerbi.com/groups/w1/reports/a1",
                                      "https://your-tenant.eu.qlikcloud.com/sense/app/a2",
                                      "https://your-tenant.eu.qlikcloud.com/sense/app/a3"]
    assert [r.label for r in rows] == ["\U0001F4CA Sales", "\U0001F4C8", "\U0001F4C8 X"]
    assert [r.code for r in rows] == ['<iframe style="height:300px">', '<iframe style="height:450px">',
                                      '<iframe style="height:200px">']


def test_day_labels_and_day_counts(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 10), dt.datetime(2026, 2, 3, 9)),
                                (dt.datetime(2026, 2, 3, 9), dt.datetime(2026, 2, 1, 10))],
                               "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(day_month_year_label("a").alias("label"), whole_days_between("a", "b").alias("d")).collect()
    assert [(r.label, r.d) for r in rows] == [("1 Feb 2026", 1), ("3 Feb 2026", -2)]
