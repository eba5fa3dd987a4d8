"""Governance reports over the catalog, review state and favorites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashgov.functions import display_name, name_key, normalise_tag, strip_whitespace, whole_days_between
from dashgov.operators.access import owned_by, public_app, steward_logins
from dashgov.operators.common import ntz_literal
from dashgov.operators.refine import silver_apps
from dashgov.session import materialize

WS_KEY = ["workspace_id", "platform"]


def _pending(status: F.Column) -> F.Column:
    return status.isNull() | (status == F.lit("Pending"))


def governance_coverage(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """Review and documentation coverage per (department, platform, environment)."""
    j = catalog.join(governance.select("app_id", "approved_status", "documentation_link"), "app_id", "left")
    pending = _pending(F.col("approved_status"))
    g = j.groupBy("department", "platform", "environment").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count(F.when(F.col("approved_status") == "Yes", 1)).alias("approved"),
        F.count(F.when(pending, 1)).alias("pending"),
        F.count(F.when(F.col("documentation_link").startswith("https://"), 1)).alias("documented"))
    return g.select("department", "platform", "environment", "apps", "approved", "pending",
                    (F.col("apps") - F.col("pending")).alias("reviewed"), "documented",
                    ((F.col("apps") - F.col("pending")) / F.col("apps")).cast("double").alias("coverage"))


AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]


def review_backlog_aging(apps: DataFrame, governance: DataFrame, clock) -> DataFrame:
    """Pending apps per platform and age bucket (days since creation at the clock)."""
    j = apps.join(governance.select("app_id", "approved_status"), "app_id", "left") \
        .where(_pending(F.col("approved_status")))
    age = whole_days_between("created_at", ntz_literal(clock))
    bucket = F.when(F.col("created_at").isNull(), F.lit("unknown"))
    for limit, label in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit(">365"))
    return j.groupBy("platform", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("apps"),
                                                             F.min("created_at").alias("oldest_created_at"))


def owner_workload(apps: DataFrame, governance: DataFrame) -> DataFrame:
    """Apps and pending reviews per owner key, with a dense rank by apps (1 = most).

    The rank is computed over the distinct app counts only: there are at most
    about sqrt(2 x apps) of them, so that small window never sees the owners.
    """
    j = apps.join(governance.select("app_id", "approved_status"), "app_id", "left")
    per_owner = j.groupBy(F.lower("app_owner_name").alias("owner_key")).agg(
        F.count(F.lit(1)).alias("apps"), F.count(F.when(_pending(F.col("approved_status")), 1)).alias("pending"))
    ranks = per_owner.select("apps").distinct().withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.col("apps").desc())).cast("int"))
    return per_owner.join(ranks, "apps").select("owner_key", "apps", "pending", "rank")


def duplicate_app_names(apps: DataFrame) -> DataFrame:
    """Normalised names held by two or more current apps, with workspace and platform spread."""
    a = apps.select("app_id", "workspace_id", "platform", name_key("app_name").alias("name_key")) \
        .where(F.col("name_key").isNotNull())
    g = a.groupBy("name_key").agg(F.count(F.lit(1)).alias("apps"),
                                  F.count_distinct("workspace_id").alias("workspaces"),
                                  F.array_sort(F.collect_set("platform")).alias("platforms"))
    return g.where(F.col("apps") >= 2)


def names_in_use(apps: DataFrame) -> DataFrame:
    """Normalised names of current apps and how many apps have each."""
    return apps.select(name_key("app_name").alias("name_key")).where("name_key IS NOT NULL").groupBy("name_key") \
        .agg(F.count(F.lit(1)).alias("apps"))


def derived_dashboards(names: DataFrame) -> DataFrame:
    """Pairs of names where one holds the other as whole words, with the number of apps of each.

    ``names`` comes from ``names_in_use``. Each name offers the parts of it that begin and end between words, and
    these are looked up among the names by hash, so only pairs that belong to the result meet. A name of n words
    offers about n * n / 2 parts.
    """
    # One "a" for each letter or digit of any script; other characters stay.
    shape, size = F.regexp_replace("name_key", r"[\p{L}\p{Nd}]", "a"), F.length("name_key")
    places = F.sequence(F.lit(1), size)
    starts = F.filter(places, lambda i: (F.substr("shape", i, F.lit(1)) != " ") & (
        (i == 1) | (F.substr("shape", i - 1, F.lit(1)) != "a")))
    ends = F.filter(places, lambda i: (F.substr("shape", i, F.lit(1)) != " ") & (
        (i == size) | (F.substr("shape", i + 1, F.lit(1)) != "a")))
    spans = F.flatten(F.transform("starts", lambda i: F.transform(
        F.filter("ends", lambda j: (j >= i) & (j - i + 1 < size)), lambda j: F.struct(i.alias("start"), (j - i + 1).alias("size")))))
    parts = names.withColumn("shape", shape).withColumns({"starts": starts, "ends": ends}) \
        .select("name_key", F.inline(spans)) \
        .select(F.xxhash64("name_key").alias("derived"), "start", "size",
                F.xxhash64(F.substr("name_key", F.col("start"), F.col("size"))).alias("base"))
    bases = names.select(F.xxhash64("name_key").alias("base"), F.col("name_key").alias("base_key"), F.col("apps").alias("base_apps"))
    whole = names.select(F.xxhash64("name_key").alias("derived"), F.col("name_key").alias("derived_key"),
                         F.col("apps").alias("derived_apps"))
    # The texts are compared, so equal hashes of different names do no harm.
    return parts.join(bases, "base").join(whole, "derived") \
        .where(F.substr("derived_key", F.col("start"), F.col("size")) == F.col("base_key")) \
        .select("base_key", "derived_key", "base_apps", "derived_apps").distinct()


def workspace_environment_mix(workspaces: DataFrame, apps: DataFrame) -> DataFrame:
    """Current workspaces and their apps per platform and environment tag (case kept)."""
    ws = workspaces.groupBy("platform", "environment").agg(F.count(F.lit(1)).alias("workspaces"))
    a = apps.select(*WS_KEY).join(workspaces.select(*WS_KEY, "environment"), WS_KEY) \
        .groupBy("platform", "environment").agg(F.count(F.lit(1)).alias("apps"))
    j = ws.join(a, ["platform", "environment"], "left")
    return j.select("platform", "environment", "workspaces", F.coalesce("apps", F.lit(0)).alias("apps"))


NAME_CONVENTION = r"^[^\s\[\]]+( [^\s\[\]]+)* Analytics - [^\s\[\]]+( [^\s\[\]]+)* \[(PROD|UAT|DEV|ACC)\]\z"
SINGLE_END_TAG = r"^[^\[\]]*\[(PROD|UAT|DEV|ACC)\]\z"


def naming_fault(name: Column) -> Column:
    """What is wrong with a workspace name: 'missing', 'tag' or 'format'; NULL if it keeps the convention."""
    missing = name.isNull() | (strip_whitespace(name) == "") | (name == "None")
    return (F.when(missing, F.lit("missing"))
            .when(~name.rlike(SINGLE_END_TAG), F.lit("tag"))
            .when(~name.rlike(NAME_CONVENTION), F.lit("format")))


def naming_convention_violations(workspaces: DataFrame) -> DataFrame:
    """Current workspaces whose names break '<department> Analytics - <region> [<ENV>]'."""
    return workspaces.select(*WS_KEY, "workspace_name", naming_fault(F.col("workspace_name")).alias("reason")) \
        .where(F.col("reason").isNotNull())


def tag_inventory(current_records: DataFrame) -> DataFrame:
    """Current apps per normalised tag (each tag counted once per app)."""
    t = current_records.select("app_id", F.explode(F.array_distinct(
        F.filter(F.transform("tags", normalise_tag), lambda x: x.isNotNull()))).alias("tag"))
    return t.groupBy("tag").agg(F.count(F.lit(1)).alias("apps"))


def favorite_popularity_top_k(pins: DataFrame, extracts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps pinned by the most distinct users (ties: app id), with current names.

    Planned as a per-partition top-k and one merge of k rows per partition. Only the extract records of
    those ``k`` apps are searched for the newest.
    """
    users = pins.groupBy("app_id", "user_email").agg(F.lit(1).alias("_one")) \
        .groupBy("app_id").agg(F.count(F.lit(1)).alias("users"))
    top = users.orderBy(F.col("users").desc(), F.col("app_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("users").desc(), F.col("app_id").asc())).cast("int"))
    apps = silver_apps(extracts.join(F.broadcast(top.select("app_id")), "app_id", "left_semi"))
    j = ranked.join(apps.select("app_id", "app_name"), "app_id", "left")
    return j.select("rank", "app_id", "app_name", "users")


def approx_distinct_favoriters(pins: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct pinning users per app from mergeable HLL sketches (relative error about 1.6%).

    Sketches are combined partially per partition, so a hot app never gathers
    its raw users in one task.
    """
    return pins.groupBy("app_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_email", lg_k))).cast("long").alias("users_estimate"))


def review_latency_quantiles(catalog: DataFrame, governance: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 hours from creation to last review, per department."""
    j = catalog.join(governance.select("app_id", "approved_status", "last_updated"), "app_id")
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("last_updated")) / F.lit(3_600_000_000.0)
    j = j.where(F.col("created_at").isNotNull() & F.col("last_updated").isNotNull()
                & (F.col("approved_status") != "Pending")).withColumn("_h", hours).where(F.col("_h") >= 0)
    q = F.percentile_approx("_h", [0.5, 0.9, 0.99], accuracy)
    g = j.groupBy("department").agg(F.count(F.lit(1)).alias("apps"), q.alias("_q"))
    return g.select("department", "apps", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                    F.col("_q")[2].alias("p99_hours"))


def orphan_apps(apps: DataFrame, workspaces_raw: DataFrame) -> DataFrame:
    """Current apps whose (workspace_id, platform) resolves to no workspace record."""
    keys = workspaces_raw.select(*WS_KEY).distinct()
    ids = workspaces_raw.select("workspace_id").distinct().withColumn("_id_known", F.lit(True))
    o = apps.select("app_id", *WS_KEY).join(keys, WS_KEY, "left_anti").join(ids, "workspace_id", "left")
    reason = (F.when(F.col("workspace_id").isNull(), F.lit("no_workspace_id"))
              .when(F.col("_id_known"), F.lit("platform_mismatch")).otherwise(F.lit("unknown_workspace")))
    return o.select("app_id", "platform", "workspace_id", reason.alias("reason"))


def orphan_governance(governance: DataFrame, extracts: DataFrame) -> DataFrame:
    """Review records of apps that no extract holds."""
    ids = extracts.select("app_id").where(F.col("app_id").isNotNull())
    return governance.join(ids, "app_id", "left_anti").select("app_id", "approved_status", "persona", "last_updated")


def orphan_favorites(pins: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per user with unknown pinned apps: distinct unknown and distinct pinned app counts."""
    ids = extracts.select("app_id").where(F.col("app_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    p = pins.select("user_email", "app_id").distinct().join(ids, "app_id", "left")
    g = p.groupBy("user_email").agg(F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_apps"),
                                    F.count(F.lit(1)).alias("pinned_apps"))
    return g.where(F.col("orphan_apps") > 0)


def hidden_favorites(pins: DataFrame, catalog: DataFrame, stewards: DataFrame) -> DataFrame:
    """Pinned catalog apps that the pinning user may no longer see."""
    p = pins.select("user_email", "app_id").distinct().withColumn("_login", strip_whitespace("user_email"))
    s = steward_logins(stewards).select(F.col("login").alias("_login"), F.lit(True).alias("_steward"))
    p = p.join(s, "_login", "left").where(F.col("_steward").isNull())
    j = p.join(catalog.select("app_id", "space_name", "app_owner_name"), "app_id")
    own = F.coalesce(owned_by(F.col("app_owner_name"), display_name("_login")), F.lit(False))
    return j.where(~public_app(F.col("space_name")) & ~own).select("user_email", "app_id", "space_name")


def visibility_kpis_per_user(users: DataFrame, stewards: DataFrame, catalog: DataFrame,
                             governance: DataFrame) -> DataFrame:
    """Served and pending app counts for every directory login, without pairing users with apps.

    A viewer sees every public app plus the non-public apps they own. Public
    totals are one global aggregate; owned non-public apps are counted per
    lower-cased owner name and joined to logins by display name, so the work
    is linear in users plus apps.
    """
    public = public_app(F.col("space_name"))
    apps = catalog.select("app_id", public.alias("_public"), F.when(~public, F.lower("app_owner_name")).alias("_key"))
    # The apps are joined and counted once; what is left is a row for each owner.
    counts, _ = materialize(apps.join(governance.select("app_id", "approved_status"), "app_id", "left").groupBy("_public", "_key").agg(
        F.count(F.lit(1)).alias("_own"), F.count_if(_pending(F.col("approved_status"))).alias("_own_pending")), "owner-counts")
    # The catalog-wide counts are one scalar subquery, computed once and read as a constant per login.
    totals = counts.select(F.struct(*[F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0)).alias(name) for name, which, c in (
        ("all", F.lit(True), "_own"), ("all_pending", F.lit(True), "_own_pending"),
        ("pub", F.col("_public"), "_own"), ("pub_pending", F.col("_public"), "_own_pending"))])).scalar()
    owned = counts.where(~F.col("_public") & F.col("_key").isNotNull()).drop("_public")
    logins = users.select(strip_whitespace("email").alias("login")).where(F.col("login").isNotNull()).distinct()
    s = steward_logins(stewards)
    u = logins.join(s, "login", "left").withColumn("is_steward", F.coalesce("is_steward", F.lit(False)))
    u = u.withColumn("_key", F.lower(display_name("login")))
    u = u.join(owned, "_key", "left")
    total = F.when(F.col("is_steward"), totals["all"]).otherwise(totals["pub"] + F.coalesce("_own", F.lit(0)))
    pending = F.when(F.col("is_steward"), totals["all_pending"]).otherwise(
        totals["pub_pending"] + F.coalesce("_own_pending", F.lit(0)))
    return u.select("login", "is_steward", total.alias("total"), pending.alias("pending"),
                    (total - pending).alias("reviewed"))
