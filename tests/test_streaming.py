"""Streams and incremental merges over small made-up batches, stopped and restarted between them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dashgov import schemas
from dashgov.operators import personal, refine
from dashgov.session import run_folder
from dashgov.sources import changes, storage
from dashgov.streaming import bronze, favorites, new_apps, pin_feed, reviews, silver_merge

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


OLD_APP_SCHEMA = ("app_id string, app_name string, workspace_id string, owner_name string, created_at string, "
                  "platform string, batch_id long, extracted_at timestamp_ntz, landed_at timestamp_ntz")


def app_rows_with_tags(rows):
    return [(*r[:6], tags, *r[6:]) for r, tags in rows]


def test_bronze_stream_appends_each_file_once(spark):
    base = run_folder(spark, "test-bronze-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/ckpt"
    # The first file predates the tags field.
    first = [("a1", "Sales", "w1", "Ann", "2025-01-01", "Qlik", 1, ts(0), ts(1)),
             (None, "No id", "w1", "Ann", "junk", "Qlik", 1, ts(0), ts(1))]
    land(spark, first, OLD_APP_SCHEMA, landing)
    run(bronze.start_bronze_stream(spark, landing, out, ckpt))
    second = app_rows_with_tags([
        (("a1", "Sales v2", "w1", "Ann", "2025-01-01", "Qlik", 2, ts(24), ts(25)), ["certified"]),
        (("a1", "Sales v2", "w1", "Ann", "2025-01-01", "Qlik", 2, ts(24), ts(25)), ["certified"]),
        # A late file: extracted before the first one, landed after it.
        (("a2", "Ops", "w2", "Bo", "2024-12-31T23:00:00Z", "Power BI", 0, ts(-24), ts(26)), None)])
    land(spark, second, schemas.APP_EXTRACTS, landing)
    run(bronze.start_bronze_stream(spark, landing, out, ckpt))
    run(bronze.start_bronze_stream(spark, landing, out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == 5
    assert got.where(F.col("ingestion_timestamp").isNull()).count() == 0
    assert {r.source_system for r in got.select("source_system").collect()} == {"BI_API_Extract"}
    assert got.where(F.col("app_id").isNull()).count() == 1
    assert got.where("app_id = 'a1' AND batch_id = 2 AND array_contains(tags, 'certified')").count() == 2
    assert got.where("app_id = 'a1' AND batch_id = 1").first().tags is None
    late = got.where("app_id = 'a2'").first()
    assert late.ingestion_timestamp == ts(26)


def toggle_rows():
    # Made-up requests; seq decides the order, requested_at is deliberately out of order.
    return [
        (1, "u@x.test", "p", False, ts(5)),
        (2, "u@x.test", "p", True, ts(1)),
        (3, "u@x.test", "q", True, ts(2)),
        (4, "v@x.test", "p", True, ts(3)),
        (5, "u@x.test", "q", True, ts(4)),
        (6, "v@x.test", "p", False, ts(0)),
        (7, "w@x.test", "r", False, ts(6)),
        (8, "u@x.test", "q", False, ts(7)),
        (9, "u@x.test", "q", True, ts(8)),
    ]


PIN_ROWS = [("u@x.test", "p", ts(-5)), ("u@x.test", "p", ts(-4)), ("v@x.test", "p", ts(-3)),
            ("w@x.test", "s", ts(-2))]


def test_favorite_stream_equals_batch_apply(spark):
    base = run_folder(spark, "test-favorites-stream")
    pins = spark.createDataFrame(PIN_ROWS, schemas.FAVORITES)
    toggles = toggle_rows()
    args = (f"{base}/landing", f"{base}/state", f"{base}/ckpt", pins)
    land(spark, toggles[:3], schemas.FAVORITE_TOGGLES, f"{base}/landing")
    land(spark, toggles[3:5], schemas.FAVORITE_TOGGLES, f"{base}/landing")
    run(favorites.start_favorites_stream(spark, *args))
    land(spark, toggles[5:], schemas.FAVORITE_TOGGLES, f"{base}/landing")
    run(favorites.start_favorites_stream(spark, *args))
    run(favorites.start_favorites_stream(spark, *args))
    got = {(r.user_email, r.app_id): r.pins for r in favorites.read_favorites_state(spark, f"{base}/state").collect()}
    batch = personal.apply_favorite_toggles(pins, spark.createDataFrame(toggles, schemas.FAVORITE_TOGGLES))
    expected = {(r.user_email, r.app_id): r["count"] for r in batch.groupBy("user_email", "app_id").count().collect()}
    assert got == expected
    # p: unpinned then pinned once by u; q: last unpin at seq 8, then one pin; v's pin removed; s untouched.
    assert got == {("u@x.test", "p"): 1, ("u@x.test", "q"): 1, ("w@x.test", "s"): 1}


def test_pin_feed_gives_only_real_changes(spark):
    base = run_folder(spark, "test-pin-feed")
    pins = spark.createDataFrame(PIN_ROWS, schemas.FAVORITES)
    args = (f"{base}/landing", f"{base}/feed", f"{base}/ckpt", pins)
    for part in (toggle_rows()[:4], toggle_rows()[4:]):
        land(spark, part, schemas.FAVORITE_TOGGLES, f"{base}/landing")
        for _ in range(2):
            run(pin_feed.start_pin_feed(spark, *args))
    got = [(r.seq, r.pinned, r.audience) for r in pin_feed.read_pin_feed(spark, f"{base}/feed").orderBy("seq").collect()]
    # v has p pinned already at 4, and q is pinned already at 5; w never had r.
    assert got == [(1, False, 1), (2, True, 2), (3, True, 1), (6, False, 1), (8, False, 0), (9, True, 1)]
    written = {v: spark.read.parquet(p).count() for v, p in storage.committed_versions(spark, f"{base}/feed/pairs")}
    assert written == {0: 3, 1: 2, 2: 2}


def test_a_late_batch_of_silver_records_counts(spark):
    state = f"{run_folder(spark, 'test-late-merge')}/state"
    row = lambda app, day: (app, f"{app} {day}", "w", "o", None, "Qlik", None, day, ts(24 * day), ts(24 * day))
    for number, rows in ((2, [row("a", 2), row("b", 2)]), (1, [row("a", 1), row("b", 3), row("c", 1)])):
        silver_merge.apply_batch(spark, state, spark.createDataFrame(rows, schemas.APP_EXTRACTS), number)
    assert {r.app_name for r in silver_merge.read_silver(spark, state).collect()} == {"a 2", "b 3", "c 1"}
    late = [p for v, p in storage.committed_versions(spark, state) if v == 1]
    assert spark.read.parquet(*late).count() == 2  # a's older record replaces nothing


def test_versions_of_changes_are_merged(spark, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_AFTER", 2)
    table = changes.ChangeTable(f"{run_folder(spark, 'test-changes')}/t", ("k",), schemas.struct_of(("k", schemas.L), ("x", schemas.S)))
    assert table.read(spark).count() == 0 and table.newest_version(spark) is None
    for v in range(1, 7):
        for _ in range(2):
            table.write(spark.createDataFrame([(v % 3, str(v)), (None, str(v))], table.schema), v)
    assert {tuple(r) for r in table.read(spark).collect()} == {(0, "6"), (1, "4"), (2, "5"), (None, "6")}
    assert storage.committed_versions(spark, f"{table.path}-base") and table.newest_version(spark) == 6
    with pytest.raises(ValueError):
        table.write(table.read(spark), 0)


def test_silver_merge_keeps_newer_records(spark):
    base = run_folder(spark, "test-silver-merge")
    b1 = app_rows_with_tags([(("a1", "New name", "w1", "Ann", "2025-01-01", "Qlik", 5, ts(48), ts(49)), None),
                             (("a2", "Two", "w2", "Bo", "2025-02-01T10:00:00+02:00", "Qlik", 5, ts(48), ts(49)),
                              None)])
    b2 = app_rows_with_tags([(("a1", "Old name", "w1", "Ann", "2025-01-01", "Qlik", 1, ts(0), ts(50)), None),
                             ((None, "Nobody", "w9", None, None, "Qlik", 1, ts(0), ts(50)), None),
                             (("a3", "Three", None, None, "not a date", "Power BI", 1, ts(0), ts(50)), None)])
    batches = [spark.createDataFrame(b, schemas.APP_EXTRACTS) for b in (b1, b2)]
    state = f"{base}/state"
    assert silver_merge.apply_batch(spark, state, batches[0], 1)
    assert silver_merge.apply_batch(spark, state, batches[1], 2)
    assert not silver_merge.apply_batch(spark, state, batches[1], 2)
    got = sorted(tuple(r) for r in silver_merge.read_silver(spark, state).collect())
    whole = refine.silver_apps(batches[0].unionByName(batches[1]))
    assert got == sorted(tuple(r) for r in whole.collect())
    assert {r.app_id: r.app_name for r in silver_merge.read_silver(spark, state).collect()} == {
        "a1": "New name", "a2": "Two", "a3": "Three"}


def test_new_apps_stream_moves_late_first_sightings(spark):
    base = run_folder(spark, "test-new-apps")
    rows1 = app_rows_with_tags([(("a1", "x", "w", "o", None, "Qlik", 3, ts(72), ts(73)), None),
                                (("a2", "y", "w", "o", None, "Qlik", 3, ts(72), ts(73)), None)])
    rows2 = app_rows_with_tags([(("a1", "x", "w", "o", None, "Qlik", 4, ts(96), ts(97)), None),
                                (("a3", "z", "w", "o", None, "Power BI", 4, ts(96), ts(97)), None)])
    # Landed last but extracted first: a2 was already seen on day 1.
    rows3 = app_rows_with_tags([(("a2", "y", "w", "o", None, "Qlik", 1, ts(24), ts(98)), None)])
    args = (f"{base}/landing", f"{base}/counts", f"{base}/ckpt")
    land(spark, rows1, schemas.APP_EXTRACTS, args[0])
    run(new_apps.start_new_apps_stream(spark, *args))
    land(spark, rows2, schemas.APP_EXTRACTS, args[0])
    land(spark, rows3, schemas.APP_EXTRACTS, args[0])
    run(new_apps.start_new_apps_stream(spark, *args))
    got = {(r.batch_id, r.platform): r.new_apps for r in new_apps.read_new_app_counts(spark, args[1]).collect()}
    assert got == {(3, "Qlik"): 1, (1, "Qlik"): 1, (4, "Power BI"): 1}


def test_review_stream_applies_valid_changes_once(spark):
    base = run_folder(spark, "test-review-stream")
    steward = "steward@x.test"
    gov = spark.createDataFrame([("a1", "Pending", None, None, None, None, ts(-10)),
                                 ("a2", "Yes", "Data Analyst", "", "", "", ts(-5))], schemas.GOVERNANCE)
    stewards = spark.createDataFrame([(steward, ts(-100))], schemas.STEWARD_LIST)
    apps = spark.createDataFrame([("a1", "Qlik", "One", "w", "Ann", None), ("a2", "Qlik", "Two", "w", "Bo", None),
                                  ("a3", "Qlik", "Three", "w", "Cy", None)], schemas.SILVER_APPS)
    # Made-up edits: e1 changes a1; e2 repeats it (no-op); e3 comes from a non-steward; e4 names an
    # unknown app; e5 sets a3's defaults (no-op on a new app); e6 changes a2.
    edits = [(1, steward, "a1", "Yes", "Sales Rep", "", "", "", ts(1)),
             (2, f" {steward} ", "a1", "Yes", "Sales Rep", None, None, None, ts(2)),
             (3, "someone@x.test", "a2", "No", None, None, None, None, ts(3)),
             (4, steward, "zz", "Yes", None, None, None, None, ts(4)),
             (5, steward, "a3", None, None, None, None, None, ts(5)),
             (6, steward, "a2", "Needs Review", "Data Analyst", "https://docs.x.test/a2", "", "", ts(6))]
    args = (f"{base}/landing", f"{base}/governance", f"{base}/rejected", f"{base}/ckpt", gov, stewards, apps)
    land(spark, edits[:3], schemas.REVIEW_EDITS, args[0])
    run(reviews.start_review_stream(spark, *args))
    land(spark, edits[3:], schemas.REVIEW_EDITS, args[0])
    run(reviews.start_review_stream(spark, *args))
    run(reviews.start_review_stream(spark, *args))
    got = {r.app_id: tuple(r)[1:] for r in reviews.state_table(args[1]).read(spark).collect()}
    assert got == {"a1": ("Yes", "Sales Rep", "", "", "", ts(1)),
                   "a2": ("Needs Review", "Data Analyst", "https://docs.x.test/a2", "", "", ts(6))}
    rejected = {r.edit_id for v, p in storage.committed_versions(spark, args[2])
                for r in spark.read.parquet(p).collect()}
    assert rejected == {3, 4}
