"""Users' personal state: pinned dashboards and embedded visuals.

Favorites and visuals have no key and may repeat. Reads collapse repeats;
deletes remove every copy. Request batches carry a ``seq`` column that gives
their order, so a whole batch is applied as set operations keyed by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.functions import (app_link, apply_visual_height, display_name, embed_host, embed_scheme_is_insecure,
                               pinned_label, strip_whitespace)
from dashgov.operators.access import owned_by, public_app, with_steward_flag
from dashgov.operators.ordering import position_in_order
from dashgov.schemas import DEFAULT_HEIGHT, DEFAULT_WIDTH, GRID_WIDTHS, HEIGHT_MAX, HEIGHT_MIN, HEIGHT_STEP

PAIR = ["user_email", "app_id"]
VISUAL_KEY = ["user_email", "iframe_code"]


def user_favorites(pins: DataFrame) -> DataFrame:
    """Distinct pinned (user, app) pairs with their pin count and first pin time."""
    return pins.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pins"), F.min("added_at").alias("first_added_at"))


def pinned_dashboards(served: DataFrame) -> DataFrame:
    """A user's favorites that the catalog still serves them, each once, with a platform label."""
    return served.where("favorite").select(
        "app_id", "platform", "app_name", pinned_label("platform", "app_name").alias("label"), "app_link")


def apply_favorite_toggles(pins: DataFrame, toggles: DataFrame) -> DataFrame:
    """Apply ordered pin/unpin requests to the favorites table.

    An unpin removes every row of its pair present at that point; a pin appends
    one row. Per pair only the last unpin matters: original rows survive when a
    pair has no unpin, and pins after its last unpin are appended. That last
    unpin is a per-pair maximum, aggregated partially before the shuffle.
    """
    last_unpin = toggles.groupBy(*PAIR).agg(F.max(F.when(~F.col("is_adding"), F.col("seq"))).alias("_last_unpin"))
    unpinned = last_unpin.where(F.col("_last_unpin").isNotNull())
    kept = pins.select(*PAIR, "added_at").join(unpinned.select(*PAIR), PAIR, "left_anti")
    adds = toggles.where("is_adding").join(unpinned, PAIR, "left") \
        .where(F.col("_last_unpin").isNull() | (F.col("seq") > F.col("_last_unpin")))
    return kept.unionByName(adds.select(*PAIR, F.col("requested_at").alias("added_at")))


def add_favorites(pins: DataFrame, adds: DataFrame) -> DataFrame:
    """Append one pin per request row ``(user_email, app_id, requested_at)``; repeats are kept."""
    return pins.select(*PAIR, "added_at").unionByName(
        adds.select(*PAIR, F.col("requested_at").alias("added_at")))


def remove_favorites(pins: DataFrame, removes: DataFrame) -> DataFrame:
    """Drop every pin of each requested ``(user_email, app_id)`` pair."""
    return pins.join(removes.select(*PAIR).distinct(), PAIR, "left_anti")


def with_visual_defaults(visuals: DataFrame) -> DataFrame:
    """Width 'Half' and height 400 where they are missing."""
    return visuals.withColumns({"grid_width": F.coalesce("grid_width", F.lit(DEFAULT_WIDTH)),
                                "height_px": F.coalesce("height_px", F.lit(DEFAULT_HEIGHT))})


def user_visuals(visuals: DataFrame) -> DataFrame:
    """Each user's visuals, oldest first, with the stored height written into the snippet.

    The position comes from a global range-partitioned order, so a user with
    very many visuals does not end up sorted in a single task.
    """
    v = with_visual_defaults(visuals).withColumn("rendered_code", apply_visual_height("iframe_code", "height_px"))
    order = [F.col("added_at").asc_nulls_first(), "iframe_code", "grid_width", "height_px"]
    v = position_in_order(v, order, group=["user_email"])
    return v.select("user_email", "position", "iframe_code", "grid_width", "height_px", "rendered_code",
                    "added_at")


def is_iframe(code: Column) -> Column:
    return F.lower(code).contains("<iframe")


def valid_width(width: Column) -> Column:
    return width.isin(*GRID_WIDTHS)


def valid_height(height: Column) -> Column:
    return height.between(HEIGHT_MIN, HEIGHT_MAX) & (height % HEIGHT_STEP == 0)


def validate_visuals(visuals: DataFrame) -> DataFrame:
    """Stored visuals checked against the snippet and size rules (after defaults)."""
    v = with_visual_defaults(visuals)
    reasons = F.array_compact(F.array(
        F.when(~F.coalesce(is_iframe(F.col("iframe_code")), F.lit(False)), F.lit("not_iframe")),
        F.when(~F.coalesce(valid_width(F.col("grid_width")), F.lit(False)), F.lit("bad_width")),
        F.when(~F.coalesce(valid_height(F.col("height_px")), F.lit(False)), F.lit("bad_height"))))
    return v.select("user_email", "iframe_code", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def classify_visual_changes(changes: DataFrame) -> DataFrame:
    """Requests with ``valid`` and a ``reason`` for rejected adds and resizes."""
    a = F.col("action")
    reason = (F.when((a == "add") & ~F.coalesce(is_iframe(F.col("iframe_code")), F.lit(False)), F.lit("not_iframe"))
              .when((a == "resize") & ~F.coalesce(valid_width(F.col("grid_width")), F.lit(False)), F.lit("bad_width"))
              .when((a == "resize") & ~F.coalesce(valid_height(F.col("height_px")), F.lit(False)),
                    F.lit("bad_height"))
              .when(~a.isin("add", "resize", "remove") | a.isNull(), F.lit("unknown_action")))
    return changes.withColumns({"reason": reason, "valid": reason.isNull()})


def add_visuals(visuals: DataFrame, adds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append each valid snippet with width 'Half', height 400 and its request time.

    Returns ``(next_visuals, rejected)``; a snippet without ``<iframe`` is rejected.
    """
    ok = F.coalesce(is_iframe(F.col("iframe_code")), F.lit(False))
    new_rows = adds.where(ok).select(*VISUAL_KEY, F.lit(DEFAULT_WIDTH).alias("grid_width"),
                                     F.lit(DEFAULT_HEIGHT).cast("int").alias("height_px"),
                                     F.col("requested_at").alias("added_at"))
    cols = ["user_email", "iframe_code", "grid_width", "height_px", "added_at"]
    rejected = adds.where(~ok).select(*VISUAL_KEY, F.lit("not_iframe").alias("reason"))
    return visuals.select(*cols).unionByName(new_rows), rejected


def resize_visuals(visuals: DataFrame, resizes: DataFrame) -> DataFrame:
    """Set width and height of every stored row of a key to its last valid resize (by ``seq``).

    Rows keep their ``added_at``; a resize of a key with no stored row inserts nothing.
    """
    ok = F.coalesce(valid_width(F.col("grid_width")) & valid_height(F.col("height_px")), F.lit(False))
    last = resizes.where(ok).groupBy(*VISUAL_KEY).agg(
        F.max(F.struct(F.col("seq").alias("seq"), F.col("grid_width").alias("w"),
                       F.col("height_px").alias("h"))).alias("_r"))
    j = visuals.join(last, VISUAL_KEY, "left")
    hit = F.col("_r").isNotNull()
    return j.select("user_email", "iframe_code",
                    F.when(hit, F.col("_r.w")).otherwise(F.col("grid_width")).alias("grid_width"),
                    F.when(hit, F.col("_r.h")).otherwise(F.col("height_px")).alias("height_px"), "added_at")


def remove_visuals(visuals: DataFrame, removes: DataFrame) -> DataFrame:
    """Drop every stored row of each requested ``(user_email, iframe_code)``."""
    return visuals.join(removes.select(*VISUAL_KEY).distinct(), VISUAL_KEY, "left_anti")


def apply_visual_changes(visuals: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ordered add, resize and remove requests; returns ``(next_visuals, rejected)``.

    Per visual key only three facts matter: its last remove, its last valid
    resize, and the valid adds after that remove. Stored rows survive only when
    the key has no remove; a row takes the last resize issued after it was
    added. All three facts are per-key aggregates combined map-side.
    """
    c = classify_visual_changes(changes)
    valid = c.where("valid")
    per_key = valid.groupBy(*VISUAL_KEY).agg(
        F.max(F.when(F.col("action") == "remove", F.col("seq"))).alias("_last_remove"),
        F.max(F.when(F.col("action") == "resize",
                     F.struct(F.col("seq").alias("seq"), F.col("grid_width").alias("w"),
                              F.col("height_px").alias("h")))).alias("_resize"))

    def resized(df: DataFrame, born: Column) -> DataFrame:
        hit = F.col("_resize").isNotNull() & (F.col("_resize.seq") > born)
        return df.withColumns({"grid_width": F.when(hit, F.col("_resize.w")).otherwise(F.col("grid_width")),
                               "height_px": F.when(hit, F.col("_resize.h")).otherwise(F.col("height_px"))})

    stored = visuals.join(per_key, VISUAL_KEY, "left").where(F.col("_last_remove").isNull())
    stored = resized(stored, F.lit(-(1 << 62)))
    adds = valid.where(F.col("action") == "add").select(
        *VISUAL_KEY, "seq", F.lit(DEFAULT_WIDTH).alias("grid_width"),
        F.lit(DEFAULT_HEIGHT).cast("int").alias("height_px"), F.col("requested_at").alias("added_at"))
    adds = adds.join(per_key, VISUAL_KEY, "left").where(
        F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove")))
    adds = resized(adds, F.col("seq"))
    cols = ["user_email", "iframe_code", "grid_width", "height_px", "added_at"]
    nxt = stored.select(*cols).unionByName(adds.select(*cols))
    rejected = c.where(~F.col("valid")).select("seq", "user_email", "iframe_code", "action", "reason")
    return nxt, rejected


def pinned_tiles(pins: DataFrame, catalog: DataFrame, stewards: DataFrame) -> DataFrame:
    """The pinned dashboards on every user's home page, latest review first.

    ``catalog`` carries each app's review. Only pinned pairs are looked at, so the work grows with the pins and not
    with users times apps. A user's tiles belong to the exact ``user_email``; what they may see is decided without its
    outer whitespace.
    """
    pairs = with_steward_flag(pins.select(*PAIR).distinct().withColumn("_login", strip_whitespace("user_email")),
                              "_login", stewards)
    own = F.coalesce(owned_by(F.col("app_owner_name"), display_name("_login")), F.lit(False))
    seen = pairs.join(catalog, "app_id").where(F.col("is_steward") | public_app(F.col("space_name")) | own).select(
        *PAIR, "last_updated", pinned_label("platform", "app_name").alias("label"),
        app_link("platform", "workspace_id", "app_id").alias("content"))
    placed = position_in_order(seen, [F.col("last_updated").desc_nulls_last(), "app_id"], group=["user_email"])
    return placed.select("user_email", F.lit("pinned").alias("section"), "position", "app_id", "label", "content",
                         F.lit(None).cast("string").alias("grid_width"), F.lit(None).cast("int").alias("height_px"))


def visual_tiles(visuals: DataFrame) -> DataFrame:
    """The embedded visuals on every user's home page, oldest first."""
    nothing = F.lit(None).cast("string")
    return user_visuals(visuals).select("user_email", F.lit("visual").alias("section"), "position", nothing.alias("app_id"),
                                        nothing.alias("label"), F.col("rendered_code").alias("content"), "grid_width",
                                        "height_px")


def embed_hosts(visuals: DataFrame) -> DataFrame:
    """Hosts that embedded visuals load from: rows, distinct users and plain-http rows per host."""
    v = visuals.select("user_email", embed_host("iframe_code").alias("host"),
                       embed_scheme_is_insecure("iframe_code").alias("_insecure"))
    per_user = v.groupBy("host", "user_email").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.count(F.when(F.col("_insecure"), 1)).alias("_i"))
    return per_user.groupBy("host").agg(F.sum("_n").alias("visuals"),
                                        F.count(F.col("user_email")).alias("users"),
                                        F.sum("_i").alias("insecure"))
