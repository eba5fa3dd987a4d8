"""Directory and access-grant reports: who holds access where, and who owns what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashgov.functions import display_name, parse_iso_timestamp, strip_whitespace
from dashgov.operators.common import asc_nulls_last, desc_nulls_last, pick_first
from dashgov.schemas import EDITOR_ROLES

WS_KEY = ["workspace_id", "platform"]
ROLE_COUNTS = {"viewers": "Viewer", "contributors": "Contributor", "admins": "Admin", "stewards": "Data Steward"}


def latest_workspace_names(workspaces: DataFrame) -> DataFrame:
    """Name of each (workspace_id, platform) from its latest record (ties: smallest name)."""
    order = desc_nulls_last("extracted_at") + asc_nulls_last("workspace_name")
    return pick_first(workspaces, WS_KEY, order, ["workspace_name"])


def workspace_access_summary(grants: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per workspace: distinct users, distinct users per standard role, and other-role grants.

    Grants are first reduced to one row per (workspace, user), so a workspace
    with a very large share of grants is pre-aggregated before its final group.
    """
    per_user = grants.groupBy(*WS_KEY, "user_id").agg(
        *[F.max(F.col("role") == F.lit(r)).alias(k) for k, r in ROLE_COUNTS.items()],
        F.count(F.when(~F.col("role").isin(*ROLE_COUNTS.values()) | F.col("role").isNull(), 1)).alias("_other"))
    summary = per_user.groupBy(*WS_KEY).agg(
        F.count(F.col("user_id")).alias("users"),
        *[F.count(F.when(F.col(k), 1)).alias(k) for k in ROLE_COUNTS],
        F.sum("_other").alias("other_role_grants"))
    j = summary.join(latest_workspace_names(workspaces), WS_KEY, "left")
    return j.select(*WS_KEY, "workspace_name", "users", *ROLE_COUNTS, "other_role_grants")


def users_without_access(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Directory accounts that appear in no access grant."""
    return users.join(grants.select("user_id"), "user_id", "left_anti").select(
        "user_id", "user_name", "email", "platform")


def user_workspace_roles(grants: DataFrame) -> DataFrame:
    """One row per (user, workspace, platform): sorted distinct roles, grant count, first grant."""
    return grants.groupBy("user_id", *WS_KEY).agg(
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.count(F.lit(1)).alias("grants"),
        F.min(parse_iso_timestamp("granted_at")).alias("first_granted_at"))


def grants_per_workspace(grants: DataFrame) -> DataFrame:
    """Distinct granted users and editors per (workspace_id, platform)."""
    per_user = grants.groupBy(*WS_KEY, "user_id").agg(F.max(F.col("role").isin(*EDITOR_ROLES)).alias("_editor"))
    return per_user.groupBy(*WS_KEY).agg(F.count(F.col("user_id")).alias("granted_users"),
                                         F.count(F.when(F.col("_editor"), 1)).alias("granted_editors"))


def effective_viewers_per_app(apps: DataFrame, grants: DataFrame) -> DataFrame:
    """Per current app, the distinct accounts (and editors) granted on its workspace."""
    j = apps.select("app_id", *WS_KEY).join(grants_per_workspace(grants), WS_KEY, "left")
    return j.select("app_id", "workspace_id", F.coalesce("granted_users", F.lit(0)).alias("granted_users"),
                    F.coalesce("granted_editors", F.lit(0)).alias("granted_editors"))


def directory_logins(users: DataFrame) -> DataFrame:
    """Directory accounts with login and lower-cased display-name key."""
    u = users.select("user_id", strip_whitespace("email").alias("login"))
    return u.withColumn("_name_key", F.lower(display_name("login")))


def owner_directory_match(apps: DataFrame, users: DataFrame) -> DataFrame:
    """Match owners to distinct logins by display name; flag ownerless, unmatched and ambiguous apps."""
    logins = directory_logins(users).where(F.col("login").isNotNull())
    per_key = logins.groupBy("_name_key").agg(F.count_distinct("login").alias("_matches"),
                                              F.min("login").alias("_login"))
    a = apps.select("app_id", "app_owner_name", "workspace_id", "platform") \
        .withColumn("_name_key", F.lower("app_owner_name"))
    j = a.join(per_key, "_name_key", "left")
    owner = F.col("app_owner_name")
    matches = F.coalesce("_matches", F.lit(0)).cast("long")
    status = (F.when(owner.isNull() | (owner == "") | (owner == "None"), F.lit("none"))
              .when(matches == 0, F.lit("unmatched")).when(matches == 1, F.lit("unique"))
              .otherwise(F.lit("ambiguous")))
    return j.select("app_id", "app_owner_name", matches.alias("matches"), status.alias("status"),
                    F.when(matches == 1, F.col("_login")).alias("owner_login"), "workspace_id", "platform")


def _deletions(texts: DataFrame, column: str) -> DataFrame:
    """Each text whole and with each one of its characters left out: ``variant``, and the place and sign left out."""
    text = F.col(column)
    places = F.sequence(F.lit(0), F.char_length(text))  # place 0 leaves out nothing
    return texts.withColumn("at", F.explode(places)).withColumns({
        "variant": F.when(F.col("at") == 0, text).otherwise(
            F.concat(F.substring(text, F.lit(1), F.col("at") - 1), F.substring(text, F.col("at") + 1, F.char_length(text)))),
        "sign": F.when(F.col("at") > 0, F.substring(text, F.col("at"), F.lit(1)))})


def misspelt_owners(apps: DataFrame, users: DataFrame) -> DataFrame:
    """Logins whose display name is one typing error away from the name of an owner that matches nobody.

    An error is a character added, left out or replaced, or two neighbours swapped. Two such names are equal after one
    character or none is left out of each, so they meet in a join on these variants and no pairs of all names are made.
    """
    owners = owner_directory_match(apps, users).where("status = 'unmatched'") \
        .groupBy(F.lower("app_owner_name").alias("owner")).agg(F.count(F.lit(1)).alias("apps"))
    people = users.select(strip_whitespace("email").alias("login")).where("login IS NOT NULL").distinct() \
        .withColumn("display_name", display_name("login")).withColumn("name", F.lower("display_name"))
    o, p = _deletions(owners, "owner").alias("o"), _deletions(people, "name").alias("p")
    apart = F.col("o.at") - F.col("p.at")
    one_side = (F.col("o.at") == 0) | (F.col("p.at") == 0)  # one character more on one side
    swapped = (F.abs(apart) == 1) & (F.col("o.sign") == F.col("p.sign"))
    return o.join(p, F.col("o.variant") == F.col("p.variant")) \
        .where((F.col("owner") != F.col("name")) & (one_side | (apart == 0) | swapped)) \
        .select("owner", "login", "display_name", "apps").distinct()


def owners_without_grant(apps: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Apps whose uniquely matched owner holds no grant on the app's workspace."""
    m = owner_directory_match(apps, users).where((F.col("status") == "unique") & F.col("workspace_id").isNotNull())
    accounts = directory_logins(users).select(F.col("login").alias("owner_login"), "user_id")
    owned = m.select("app_id", "owner_login", *WS_KEY).join(accounts, "owner_login")
    granted = owned.join(grants.select("user_id", *WS_KEY).distinct(), ["user_id", *WS_KEY], "left_semi") \
        .select("app_id").distinct()
    return m.join(granted, "app_id", "left_anti").select("app_id", "workspace_id", "owner_login")


def monthly_grants(grants: DataFrame) -> DataFrame:
    """Grants and distinct users per month of grant, platform and role (unparseable dates: NULL month)."""
    g = grants.withColumn("month", F.trunc(parse_iso_timestamp("granted_at").cast("date"), "month"))
    per_user = g.groupBy("month", "platform", "role", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("month", "platform", "role").agg(F.sum("_n").alias("grants"),
                                                             F.count(F.col("user_id")).alias("users"))
