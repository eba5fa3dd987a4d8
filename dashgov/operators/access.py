"""Identity and row visibility.

Visibility is a deny-list on the workspace name plus ownership by display
name; it decides what a catalog page shows and is not access control.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.functions import display_name, strip_whitespace
from dashgov.schemas import RESTRICTED_ENVIRONMENTS, RESTRICTED_SPACE_TAGS


def steward_logins(stewards: DataFrame) -> DataFrame:
    """Distinct configured steward e-mails (exact text), with a marker column."""
    return stewards.select(F.col("email").alias("login")).where(F.col("login").isNotNull()) \
        .distinct().withColumn("is_steward", F.lit(True))


def with_steward_flag(df: DataFrame, login_col: str, stewards: DataFrame) -> DataFrame:
    """Add ``is_steward``: the login equals a steward e-mail exactly (case-sensitive).

    The steward list is configuration of fixed, small size; the join keeps the
    row count because the steward side is distinct.
    """
    s = steward_logins(stewards).withColumnRenamed("login", "_steward_login")
    j = df.join(s, F.col(login_col) == F.col("_steward_login"), "left")
    return j.withColumn("is_steward", F.coalesce(F.col("is_steward"), F.lit(False))).drop("_steward_login")


def user_roles(users: DataFrame, stewards: DataFrame) -> DataFrame:
    """Every directory account with its login, display name and steward flag."""
    u = users.select("user_id", strip_whitespace("email").alias("login"))
    u = u.withColumn("display_name", display_name("login"))
    return with_steward_flag(u, "login", stewards).select("user_id", "login", "display_name", "is_steward")


def restricted_space(space_name: Column) -> Column:
    """The workspace name carries a tag hidden from viewers, ignoring case."""
    cond = None
    for tag in RESTRICTED_SPACE_TAGS:
        c = space_name.ilike(f"%{tag}%")
        cond = c if cond is None else (cond | c)
    return cond


def public_app(space_name: Column) -> Column:
    """Visible to every viewer: a named workspace without a restricted tag."""
    return space_name.isNotNull() & ~restricted_space(space_name)


def owned_by(owner: Column, viewer_display_name: Column) -> Column:
    """Ownership by display name, ignoring case; a NULL owner or name owns nothing."""
    return F.lower(owner) == F.lower(viewer_display_name)


def viewer_facet_scope(facet: str, value: Column) -> Column:
    """Facet values a viewer may pick: no restricted space, no ACC/DEV/UAT environment (exact case)."""
    if facet == "space_name":
        return ~restricted_space(value)
    if facet == "environment":
        return ~value.isin(*RESTRICTED_ENVIRONMENTS)
    return F.lit(True)
