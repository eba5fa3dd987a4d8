"""Stewards' review edits: validation, change detection and the governance upsert.

The editor returns whole rows; a save stores all five review fields. Edits are
matched to the stored record by ``app_id`` (never by position), and a cleared
cell first takes its display default so that it compares like the page shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.functions import strip_whitespace
from dashgov.operators.access import steward_logins
from dashgov.operators.catalog import LINKS, REVIEW_FIELDS, review_defaults
from dashgov.operators.common import desc_nulls_last, desc_number, ntz_literal, pick_first
from dashgov.schemas import APPROVAL_STATUSES, PERSONAS

REJECTION_REASONS = ["not_steward", "unknown_app", "bad_status", "bad_persona", "bad_link"]


def _valid_link(c: Column) -> Column:
    return (c == F.lit("")) | c.startswith("https://")


def validate_edits(edits: DataFrame, stewards: DataFrame, current_apps: DataFrame) -> DataFrame:
    """Every edit with its defaulted fields, ``editor`` key, ``reasons`` and ``accepted`` flag.

    Reasons, in order: not_steward, unknown_app, bad_status, bad_persona, bad_link.
    Both lookups are distinct key sets, so the joins never multiply edits.
    """
    e = review_defaults(edits).withColumn("editor", strip_whitespace("editor_email"))
    s = steward_logins(stewards).select(F.col("login").alias("_steward"), F.lit(True).alias("_is_steward"))
    e = e.join(s, F.col("editor") == F.col("_steward"), "left")
    known = current_apps.select(F.col("app_id").alias("_known_app")).distinct()
    e = e.join(known, F.col("app_id") == F.col("_known_app"), "left")
    checks = [
        F.when(F.col("_is_steward").isNull(), F.lit("not_steward")),
        F.when(F.col("_known_app").isNull(), F.lit("unknown_app")),
        F.when(~F.col("approved_status").isin(*APPROVAL_STATUSES), F.lit("bad_status")),
        F.when(~F.col("persona").isin(*PERSONAS), F.lit("bad_persona")),
        F.when(~(_valid_link(F.col(LINKS[0])) & _valid_link(F.col(LINKS[1])) & _valid_link(F.col(LINKS[2]))),
               F.lit("bad_link")),
    ]
    e = e.withColumn("reasons", F.array_compact(F.array(*checks)))
    return e.withColumns({"accepted": F.size("reasons") == 0,
                          "is_steward": F.col("_is_steward").isNotNull()}) \
        .drop("_steward", "_is_steward", "_known_app")


def latest_edit_per_app(edits: DataFrame) -> DataFrame:
    """Per app, the edit with the latest ``submitted_at`` (ties: larger ``edit_id``)."""
    order = desc_nulls_last("submitted_at") + desc_number("edit_id")
    values = ["edit_id", "editor", "submitted_at", *REVIEW_FIELDS]
    return pick_first(edits, ["app_id"], order, [v for v in values if v in edits.columns])


def changed_rows(latest_edits: DataFrame, governance: DataFrame) -> DataFrame:
    """Edits that differ from the served (defaulted) record in any review field.

    An app without a record compares against all defaults.
    """
    stored = review_defaults(governance.select("app_id", *REVIEW_FIELDS))
    stored = stored.select("app_id", *[F.col(c).alias(f"_old_{c}") for c in REVIEW_FIELDS])
    j = latest_edits.join(stored, "app_id", "left")
    j = j.withColumns({f"_old_{c}": F.coalesce(f"_old_{c}", F.lit(d))
                       for c, d in zip(REVIEW_FIELDS, ["Pending", "Unassigned", "", "", ""])})
    same = None
    for c in REVIEW_FIELDS:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else (same & eq)
    return j.where(~same).drop(*[f"_old_{c}" for c in REVIEW_FIELDS])


def upsert_governance(current: DataFrame, changes: DataFrame, clock) -> DataFrame:
    """Insert or replace records by ``app_id``, stamping ``last_updated`` with the clock.

    ``changes`` holds at most one row per app. No history is kept; untouched
    rows pass through unchanged.
    """
    stamped = changes.select("app_id", *REVIEW_FIELDS, ntz_literal(clock).alias("last_updated"))
    keep = current.join(changes.select("app_id"), "app_id", "left_anti")
    return keep.select("app_id", *REVIEW_FIELDS, "last_updated").unionByName(stamped)


def review_cycle(edits: DataFrame, governance: DataFrame, stewards: DataFrame, current_apps: DataFrame,
                 clock) -> tuple[DataFrame, DataFrame]:
    """Validate edits, keep the latest accepted change per app, upsert it.

    Returns ``(next_governance, rejected_edits)``. No-op edits leave their
    records, timestamps included, untouched.
    """
    v = validate_edits(edits, stewards, current_apps)
    accepted = v.where("accepted")
    changed = changed_rows(latest_edit_per_app(accepted), governance)
    rejected = v.where(~F.col("accepted")).select("edit_id", "editor_email", "app_id", "reasons", "submitted_at")
    return upsert_governance(governance, changed, clock), rejected


def steward_activity(validated: DataFrame) -> DataFrame:
    """Per editor key: steward flag, submitted/accepted/rejected edits, apps and last submission."""
    return validated.groupBy("editor").agg(
        F.bool_or("is_steward").alias("is_steward"),
        F.count(F.lit(1)).alias("submitted"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count_distinct("app_id").alias("apps"),
        F.max("submitted_at").alias("last_submitted_at"))


def edit_conflicts(validated: DataFrame) -> DataFrame:
    """Apps whose accepted edits come from two or more editors and disagree, with the winner.

    The distinct counts go through per-(app, editor) and per-(app, tuple)
    pre-aggregation, so a heavily edited app is reduced before its final group.
    """
    acc = validated.where("accepted")
    tuple_col = F.struct(*[F.col(c) for c in REVIEW_FIELDS])
    per_editor = acc.groupBy("app_id", "editor").agg(F.lit(1).alias("_e"))
    editors = per_editor.groupBy("app_id").agg(F.count(F.lit(1)).alias("editors"))
    per_tuple = acc.groupBy("app_id", tuple_col.alias("_t")).agg(F.lit(1).alias("_x"))
    tuples = per_tuple.groupBy("app_id").agg(F.count(F.lit(1)).alias("_tuples"))
    win = latest_edit_per_app(acc).select("app_id", F.col("editor").alias("winner"),
                                          F.col("approved_status").alias("winning_status"))
    out = editors.where(F.col("editors") >= 2).join(tuples.where(F.col("_tuples") >= 2), "app_id") \
        .join(win, "app_id")
    return out.select("app_id", "editors", "winner", "winning_status")


def rejection_report(validated: DataFrame) -> DataFrame:
    """Rejected edits per editor, reason and submission day, with the distinct apps they targeted.

    An edit failing several rules counts once under each of its reasons.
    """
    r = validated.where(~F.col("accepted")).select(
        "editor", "app_id", F.to_date("submitted_at").alias("day"), F.explode("reasons").alias("reason"))
    return r.groupBy("editor", "reason", "day").agg(F.count(F.lit(1)).alias("rejected_edits"),
                                                    F.count_distinct("app_id").alias("apps"))
