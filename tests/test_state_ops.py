"""Single-kind batch mutations of favorites and visuals agree with the ordered appliers."""

from __future__ import annotations

import datetime as dt

from dashgov import schemas
from dashgov.operators import personal

T0 = dt.datetime(2026, 5, 1, 9, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_favorite_adds_then_removes(spark):
    pins = spark.createDataFrame([("u@x.test", "a", at(0)), ("u@x.test", "a", at(1)), ("v@x.test", "b", at(2))],
                                 schemas.FAVORITES)
    adds = spark.createDataFrame([(1, "u@x.test", "c", True, at(3)), (2, "v@x.test", "b", True, at(4))],
                                 schemas.FAVORITE_TOGGLES)
    removes = spark.createDataFrame([(3, "u@x.test", "a", False, at(5)), (4, "u@x.test", "a", False, at(6))],
                                    schemas.FAVORITE_TOGGLES)
    stepwise = personal.remove_favorites(personal.add_favorites(pins, adds), removes)
    ordered = personal.apply_favorite_toggles(pins, adds.unionByName(removes))
    assert rows(stepwise) == rows(ordered) == [("u@x.test", "c", at(3)), ("v@x.test", "b", at(2)),
                                               ("v@x.test", "b", at(4))]


def test_visual_add_resize_remove(spark):
    # Made-up snippets; one add is not an iframe, one resize is out of bounds.
    frame = '<iframe src="https://r.example.test/1" style="height:100%"></iframe>'
    other = '<IFRAME src="https://r.example.test/2">'
    visuals = spark.createDataFrame([("u@x.test", frame, None, None, at(0)), ("u@x.test", frame, "Full", 600, at(1)),
                                     ("v@x.test", other, "Half", 400, at(2))], schemas.VISUALS)
    changes = [(1, "u@x.test", other, "add", None, None, at(3)),
               (2, "u@x.test", "<div>", "add", None, None, at(4)),
               (3, "u@x.test", frame, "resize", "Half", 250, at(5)),
               (4, "u@x.test", frame, "resize", "Full", 900, at(6)),
               (5, "v@x.test", other, "remove", None, None, at(7))]
    ch = spark.createDataFrame(changes, schemas.VISUAL_CHANGES)
    added, rejected = personal.add_visuals(visuals, ch.where("action = 'add'"))
    stepwise = personal.remove_visuals(personal.resize_visuals(added, ch.where("action = 'resize'")),
                                       ch.where("action = 'remove'"))
    ordered, _ = personal.apply_visual_changes(visuals, ch)
    assert rows(stepwise) == rows(ordered) == [("u@x.test", other, "Half", 400, at(3)),
                                               ("u@x.test", frame, "Half", 250, at(0)),
                                               ("u@x.test", frame, "Half", 250, at(1))]
    assert [r.reason for r in rejected.collect()] == ["not_iframe"]
