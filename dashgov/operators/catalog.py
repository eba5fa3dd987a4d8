"""Serving the governed catalog to one user: visibility, facets, search and review counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.functions import app_link, display_name, strip_whitespace
from dashgov.operators.access import owned_by, public_app, viewer_facet_scope
from dashgov.operators.ordering import position_in_order
from dashgov.schemas import (DEFAULT_LINK, DEFAULT_OWNER, DEFAULT_PERSONA, DEFAULT_STATUS, PERSONAS,
                             POWER_BI_BASE, QLIK_BASE)

LINKS = ["documentation_link", "kpi_definitions_link", "work_instructions_link"]
REVIEW_FIELDS = ["approved_status", "persona"] + LINKS
SERVED_COLUMNS = ["favorite", "app_id", "platform", "app_name", "space_name", "environment",
                  "app_owner_name", "app_link", "approved_status", "persona", "documentation_link",
                  "kpi_definitions_link", "work_instructions_link", "last_updated"]
FACETS = ["space_name", "platform", "environment"]
# What a user sees of a dashboard when choosing what to pin.
PICKER_COLUMNS = ["favorite", "app_id", "platform", "environment", "app_name", "space_name", "app_link"]


def _active(selection: str | None) -> bool:
    return selection is not None and selection not in ("All", "")


def governance_overlay(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """Attach each app's review record, if any; the governance key keeps the row count."""
    return catalog.join(governance.select("app_id", *REVIEW_FIELDS, "last_updated"), "app_id", "left")


def review_defaults(df: DataFrame) -> DataFrame:
    """Fill missing review fields with what the page shows: Pending, Unassigned, empty links."""
    return df.withColumns({
        "approved_status": F.coalesce("approved_status", F.lit(DEFAULT_STATUS)),
        "persona": F.coalesce("persona", F.lit(DEFAULT_PERSONA)),
        **{c: F.coalesce(c, F.lit(DEFAULT_LINK)) for c in LINKS},
    })


def is_steward(stewards: DataFrame, login: str | None) -> bool:
    """Whether a login equals a configured steward e-mail exactly (one scalar lookup)."""
    if not login:
        return False
    return stewards.where(F.col("email") == F.lit(login)).limit(1).count() > 0


def viewer_display_name(login: str | None) -> Column:
    """The viewer's display name as a constant expression (folded by the optimizer)."""
    return display_name(F.lit(login).cast("string"))


def apply_visibility(df: DataFrame, steward: bool, login: str | None) -> DataFrame:
    """Keep the rows one user may see: a steward sees all; a viewer public or owned apps."""
    if steward:
        return df
    vis = public_app(F.col("space_name"))
    if login is not None:
        vis = vis | F.coalesce(owned_by(F.col("app_owner_name"), viewer_display_name(login)), F.lit(False))
    return df.where(vis)


def facet_filter(df: DataFrame, space: str | None = "All", platform: str | None = "All",
                 environment: str | None = "All") -> DataFrame:
    """Exact matches on stored space, platform and environment; 'All', '' or None turn one off."""
    for c, v in (("space_name", space), ("platform", platform), ("environment", environment)):
        if _active(v):
            df = df.where(F.col(c) == F.lit(v))
    return df


def persona_filter(df: DataFrame, persona: str | None = "All") -> DataFrame:
    """Exact persona match; 'Unassigned' also matches a NULL persona or no review record."""
    if not _active(persona):
        return df
    cond = F.col("persona") == F.lit(persona)
    if persona == DEFAULT_PERSONA:
        cond = cond | F.col("persona").isNull()
    return df.where(cond)


def favorite_flag(df: DataFrame, favorites: DataFrame, user_email: str | None) -> DataFrame:
    """Mark rows the user has pinned; repeated pins are collapsed first so no row multiplies."""
    pins = favorites.where(F.col("user_email") == F.lit(user_email)) \
        .select(F.col("app_id").alias("_fav_app")).distinct()
    j = df.join(pins, F.col("_fav_app") == F.col("app_id"), "left")
    return j.withColumn("favorite", F.col("_fav_app").isNotNull()).drop("_fav_app")


def normalise_login(user_email: str | None) -> str | None:
    """Strip surrounding whitespace of an identity as the request delivers it."""
    return user_email.strip() if user_email is not None else None


def served_rows(catalog: DataFrame, governance: DataFrame, favorites: DataFrame, stewards: DataFrame,
                user_email: str | None, space: str | None = "All", platform: str | None = "All",
                environment: str | None = "All", persona: str | None = "All",
                power_bi_base: str = POWER_BI_BASE, other_base: str = QLIK_BASE) -> DataFrame:
    """The governed catalog one user is served, unordered.

    Filters read the stored values; the display defaults are applied after them.
    """
    login = normalise_login(user_email)
    steward = is_steward(stewards, login)
    df = governance_overlay(catalog, governance)
    df = apply_visibility(df, steward, login)
    df = facet_filter(df, space, platform, environment)
    df = persona_filter(df, persona)
    df = review_defaults(df).withColumns({
        "app_owner_name": F.coalesce("app_owner_name", F.lit(DEFAULT_OWNER)),
        "environment": F.coalesce("environment", F.lit("Unknown")),
        "app_link": app_link("platform", "workspace_id", "app_id", power_bi_base, other_base),
    })
    df = favorite_flag(df, favorites, login)
    return df.select(*SERVED_COLUMNS)


def order_by_last_action(df: DataFrame) -> DataFrame:
    """Latest review first, never-reviewed apps last, then by app id."""
    return df.orderBy(F.col("last_updated").desc_nulls_last(), F.col("app_id").asc_nulls_last())


def browse(catalog: DataFrame, governance: DataFrame, favorites: DataFrame, stewards: DataFrame,
           user_email: str | None, space: str | None = "All", platform: str | None = "All",
           environment: str | None = "All", persona: str | None = "All") -> DataFrame:
    """The served catalog in display order."""
    return order_by_last_action(served_rows(catalog, governance, favorites, stewards, user_email,
                                            space, platform, environment, persona))


def catalog_search(served: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Rows whose app name or id contains ``term``, ignoring case (Unicode folding).

    The term is a Java regular expression unless ``literal``; NULL names never
    match and an empty term keeps every row.
    """
    if not term:
        return served
    if literal:
        t = F.lower(F.lit(term))
        cond = F.lower("app_name").contains(t) | F.lower("app_id").contains(t)
    else:
        pattern = "(?iu)" + term
        cond = F.col("app_name").rlike(pattern) | F.col("app_id").rlike(pattern)
    return served.where(F.coalesce(cond, F.lit(False)))


def review_counts(served: DataFrame) -> DataFrame:
    """Total, pending and reviewed rows; exactly one row, zeros when nothing is served.

    Anything but 'Pending' counts as reviewed, including 'No' and dirty values.
    """
    pending = F.col("approved_status") == F.lit(DEFAULT_STATUS)
    return served.agg(F.count(F.lit(1)).alias("total"),
                      F.count(F.when(pending, 1)).alias("pending"),
                      F.count(F.when(~pending, 1)).alias("reviewed"))


def facet_options(catalog: DataFrame, steward: bool) -> DataFrame:
    """Values selectable in each facet, with their 1-based position in binary order.

    NULL, the text 'None' and blank values are left out; values are returned
    untrimmed. Viewers lose restricted spaces and environments; the platform
    facet is never restricted. Facets ignore other selections and ownership.
    """
    parts = []
    for facet in FACETS:
        v = F.col(facet)
        keep = v.isNotNull() & (v != F.lit("None")) & (strip_whitespace(v) != F.lit(""))
        if not steward:
            keep = keep & viewer_facet_scope(facet, v)
        parts.append(catalog.where(keep).select(F.lit(facet).alias("facet"), v.alias("value")).distinct())
    opts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Binary order of UTF-8 text: compare the encoded bytes.
    opts = opts.withColumn("_bytes", F.encode("value", "UTF-8"))
    return position_in_order(opts, ["_bytes"], group=["facet"]).select("facet", "value", "position")


def facet_counts(shown: DataFrame, options: DataFrame, space: str | None = "All", platform: str | None = "All",
                 environment: str | None = "All", persona: str | None = "All") -> DataFrame:
    """For each facet value, the apps that have it among those that the other facets' selections leave.

    ``shown`` has the apps that the user may see with their persona, and ``options`` the values of the space, platform
    and environment facets. One pass counts all four facets as grouping sets. Values that no app has left count 0.
    """
    chosen = dict(zip([*FACETS, "persona"], (space, platform, environment, persona), strict=True))
    rows = shown.select(*FACETS, F.coalesce("persona", F.lit(DEFAULT_PERSONA)).alias("persona"))
    fits = {f: F.coalesce(F.col(f) == F.lit(v), F.lit(False)) if _active(v) else F.lit(True) for f, v in chosen.items()}
    for facet in chosen:
        others = F.lit(True)
        for other in chosen:
            if other != facet:
                others = others & fits[other]
        rows = rows.withColumn(f"in_{facet}", others)
    counts = rows.groupingSets([[f] for f in chosen], *chosen).agg(
        *[F.count_if(f"in_{f}").alias(f"n_{f}") for f in chosen], *[F.grouping(f).alias(f"not_{f}") for f in chosen])
    # Each row counts one facet; the others' columns are NULL in it.
    own = F.coalesce(*[F.when(F.col(f"not_{f}") == 0, F.struct(
        F.lit(f).alias("facet"), F.col(f).alias("value"), F.col(f"n_{f}").alias("apps"))) for f in chosen])
    personas = F.explode(F.array(*[F.lit(p) for p in PERSONAS]))
    one_row = shown.sparkSession.range(1)
    listed = options.select("facet", "value").unionByName(one_row.select(F.lit("persona").alias("facet"), personas.alias("value")))
    return listed.join(counts.select(own.alias("c")).select("c.*"), ["facet", "value"], "left") \
        .select("facet", "value", F.coalesce("apps", F.lit(0)).alias("apps"))
