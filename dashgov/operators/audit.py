"""Audits of the catalog: rule violations, certified dashboards, access routes, and trails of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashgov.functions import name_key
from dashgov.operators.access import public_app, restricted_space
from dashgov.operators.catalog import LINKS, REVIEW_FIELDS, governance_overlay, review_defaults
from dashgov.operators.directory import WS_KEY, directory_logins, owner_directory_match
from dashgov.operators.ordering import position_in_order
from dashgov.operators.reports import naming_fault
from dashgov.schemas import APPROVAL_STATUSES, DEFAULT_LINK, DEFAULT_PERSONA, DEFAULT_STATUS, PERSONAS

# A whole version by Semantic Versioning 2.0.0: three numbers, then optional pre-release and build parts.
_NUMBER = r"(0|[1-9][0-9]*)"
_PRE_RELEASE = rf"({_NUMBER}|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
_BUILD = r"[0-9A-Za-z-]+"
SEMANTIC_VERSION = (rf"^[vV]{_NUMBER}\.{_NUMBER}\.{_NUMBER}(-{_PRE_RELEASE}(\.{_PRE_RELEASE})*)?"
                    rf"(\+{_BUILD}(\.{_BUILD})*)?\z")


def _bad_version(app_name: Column) -> Column:
    """The first word that starts like a version and is none; NULL without one."""
    return F.get(F.filter(F.split(app_name, " ", -1), lambda w: w.rlike("^[vV][0-9]") & ~w.rlike(SEMANTIC_VERSION)), 0)


def policy_violations(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """One row per app and broken rule, with the offending text.

    Rules read the stored review record, without display defaults: NULL breaks none of them. A workspace
    name is judged only where the app's workspace was found, and may be NULL.
    """
    df = governance_overlay(catalog, governance)
    space, matched = F.col("space_name"), F.col("workspace_type").isNotNull()
    broken = {
        "approved_status": (~F.col("approved_status").isin(*APPROVAL_STATUSES), F.col("approved_status")),
        "persona": (~F.col("persona").isin(*PERSONAS), F.col("persona")),
        **{c: ((F.col(c) != "") & ~F.col(c).startswith("https://"), F.col(c)) for c in LINKS},
        "environment": ((F.col("approved_status") == "Yes") & restricted_space(space), space),
        "workspace_name": (matched & naming_fault(space).isNotNull(), space),
        "version": (_bad_version(F.col("app_name")).isNotNull(), _bad_version(F.col("app_name"))),
    }
    found = F.array_compact(F.array(*[F.when(is_broken, F.struct(F.lit(rule).alias("rule"), value.alias("value")))
                                      for rule, (is_broken, value) in broken.items()]))
    return df.select("app_id", F.explode(found).alias("_v")).select("app_id", "_v.rule", "_v.value")


def certified_dashboards(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """Per dashboard name, how many apps carry it, how many are certified, and which one if it is single.

    Certified means approved ('Yes') and in a workspace open to every viewer.
    """
    df = governance_overlay(catalog, governance).select(
        "app_id", name_key("app_name").alias("name_key"),
        ((F.col("approved_status") == "Yes") & public_app(F.col("space_name"))).alias("_certified"))
    g = df.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("apps"), F.count(F.when(F.col("_certified"), 1)).alias("certified"),
        F.min(F.when(F.col("_certified"), F.col("app_id"))).alias("_app"))
    verdict = F.when(F.col("certified") == 0, "none").when(F.col("certified") == 1, "single").otherwise("conflict")
    return g.select("name_key", "apps", "certified", verdict.alias("verdict"),
                    F.when(F.col("certified") == 1, F.col("_app")).alias("app_id"))


def grant_changes(listings: DataFrame, d1: int, d2: int) -> DataFrame:
    """Net added and removed grants between the listings in force on extract days ``d1`` and ``d2``.

    Each platform's newest full listing up to a day is in force on it. A grant is its workspace, platform,
    user and role; one that was reissued under another id is no change.
    """
    rows = listings.where(F.col("batch_id") <= d2)
    in_force = rows.groupBy("platform").agg(F.max(F.when(F.col("batch_id") <= d1, F.col("batch_id"))).alias("_old"),
                                            F.max("batch_id").alias("_new"))
    grant = [*WS_KEY, "user_id", "role"]
    # One row for each platform: sent to every task, so that a platform's grants stay spread out.
    g = rows.select(*grant, "batch_id").join(F.broadcast(in_force), "platform") \
        .where((F.col("batch_id") == F.col("_old")) | (F.col("batch_id") == F.col("_new"))) \
        .groupBy(*grant).agg(F.bool_or(F.coalesce(F.col("batch_id") == F.col("_old"), F.lit(False))).alias("_before"),
                             F.bool_or(F.col("batch_id") == F.col("_new")).alias("_after"))
    # A user's distinct roles on one workspace are few.
    of_user = Window.partitionBy(*WS_KEY, "user_id")
    g = g.withColumns({"_had": F.bool_or("_before").over(of_user), "_has": F.bool_or("_after").over(of_user)})
    return g.where(F.col("_before") != F.col("_after")).select(
        *grant, F.when(F.col("_after"), "added").otherwise("removed").alias("change"),
        F.when(~F.col("_had"), "gained").when(~F.col("_has"), "lost").otherwise("kept").alias("access"))


def review_audit_trail(validated: DataFrame, governance: DataFrame) -> DataFrame:
    """Every change of a review field by an accepted edit, from what to what.

    An edit is compared with the accepted edit of the same app before it, found by its position: a join
    spreads an app with very many edits over all tasks, where a window would sort them in one.
    """
    edits = validated.where("accepted").select("edit_id", "app_id", "editor", "submitted_at", *REVIEW_FIELDS)
    placed = position_in_order(edits, ["submitted_at", "edit_id"], group=["app_id"])
    before = placed.select("app_id", (F.col("position") + 1).alias("position"),
                           *[F.col(c).alias(f"_old_{c}") for c in REVIEW_FIELDS])
    stored = review_defaults(governance.select("app_id", *REVIEW_FIELDS)).select(
        "app_id", F.lit(1).alias("position"), *[F.col(c).alias(f"_old_{c}") for c in REVIEW_FIELDS])
    defaults = dict(zip(REVIEW_FIELDS, [DEFAULT_STATUS, DEFAULT_PERSONA] + [DEFAULT_LINK] * len(LINKS), strict=True))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.coalesce(f"_old_{c}", F.lit(d)).alias("old_value"),
                                F.col(c).alias("new_value")) for c, d in defaults.items()])
    changes = placed.join(before.unionByName(stored), ["app_id", "position"], "left") \
        .select("edit_id", "app_id", "editor", F.col("submitted_at").alias("changed_at"), F.explode(fields).alias("_f"))
    return changes.where(F.col("_f.old_value") != F.col("_f.new_value")).select(
        "edit_id", "_f.field", "app_id", "_f.old_value", "_f.new_value", "editor", "changed_at")


def access_routes(apps: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """How each person (login) reaches each workspace: roles granted to any account, and apps owned there.

    Grants of unknown accounts and of accounts without an e-mail come together under a NULL login.
    """
    person = directory_logins(users).select("user_id", "login")
    granted = grants.select("user_id", *WS_KEY, "role").join(person, "user_id", "left") \
        .select("login", *WS_KEY, "role", F.lit(1).alias("_grant"), F.lit(0).alias("_own"))
    owned = owner_directory_match(apps, users).where(F.col("status") == "unique").select(
        F.col("owner_login").alias("login"), *WS_KEY, F.lit(None).cast("string").alias("role"),
        F.lit(0).alias("_grant"), F.lit(1).alias("_own"))
    routes = granted.unionByName(owned).groupBy("login", *WS_KEY).agg(
        F.array_sort(F.collect_set("role")).alias("roles"), F.sum("_grant").alias("grants"),
        F.sum("_own").alias("owned_apps"))
    there = apps.groupBy(*WS_KEY).agg(F.count(F.lit(1)).alias("_apps"))
    return routes.join(there, WS_KEY, "left").select(
        "login", *WS_KEY, "roles", "grants",
        F.when(F.col("grants") > 0, F.coalesce("_apps", F.lit(0))).otherwise(0).cast("long").alias("granted_apps"),
        "owned_apps")
