"""Bronze, silver and gold refinement of provider extracts.

bronze: landed records plus audit columns, append-only.
silver: one current, typed row per app and per (workspace, platform).
gold:   the catalog that serving reads, and the five-column mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.functions import environment_tag, parse_iso_timestamp
from dashgov.operators.common import desc_nulls_last, pick_first
from dashgov.schemas import SOURCE_SYSTEM

APP_PAYLOAD = ["app_name", "workspace_id", "owner_name", "created_at", "platform"]
APP_STATE = ["app_name", "workspace_id", "owner_name", "platform"]


def audit_stamp(df: DataFrame, ingestion_timestamp: Column, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add the bronze audit columns ``ingestion_timestamp`` and ``source_system``."""
    return df.withColumns({"ingestion_timestamp": ingestion_timestamp.cast("timestamp_ntz"),
                           "source_system": F.lit(source_system)})


def app_record_order() -> list[Column]:
    """Order of an app's extract records, newest first.

    Latest ``extracted_at`` wins; ties go to the later ``landed_at`` and then to the smallest ``APP_PAYLOAD``,
    which callers name as ties. Late-landing older records therefore never displace newer ones.
    """
    return desc_nulls_last("extracted_at") + desc_nulls_last("landed_at")


def current_app_records(extracts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The current extract record of every non-NULL ``app_id``, raw columns kept."""
    values = APP_PAYLOAD + ["extracted_at", "landed_at", "batch_id"] + (extra or [])
    recs = extracts.where(F.col("app_id").isNotNull())
    return pick_first(recs, ["app_id"], app_record_order(), values, APP_PAYLOAD)


def conform_apps(current: DataFrame) -> DataFrame:
    """Silver app columns: text unchanged, owner renamed, ``created_at`` parsed to UTC."""
    return current.select(
        "app_id", "platform", "app_name", "workspace_id",
        F.col("owner_name").alias("app_owner_name"),
        parse_iso_timestamp("created_at").alias("created_at"))


def silver_apps(extracts: DataFrame) -> DataFrame:
    """One typed, current row per app (NULL ids dropped)."""
    recs = extracts.where(F.col("app_id").isNotNull())
    return conform_apps(pick_first(recs, ["app_id"], app_record_order(), APP_PAYLOAD, APP_PAYLOAD))


def silver_workspaces(workspaces: DataFrame) -> DataFrame:
    """One current row per (workspace_id, platform) with its environment tag.

    Latest ``extracted_at`` wins; ties go to the smallest (name, type,
    department), NULLs last. Text is kept exactly.
    """
    payload = ["workspace_name", "workspace_type", "department"]
    cur = pick_first(workspaces, ["workspace_id", "platform"], desc_nulls_last("extracted_at"), payload, payload)
    return cur.select("workspace_id", "platform", "workspace_name", "workspace_type", "department",
                      environment_tag("workspace_name").alias("environment"))


def build_catalog(apps: DataFrame, workspaces: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The ten-column gold catalog: current apps with their workspace's attributes, and the columns ``more`` of ``apps``.

    Left join on (workspace_id, platform): orphan apps are kept, and NULL ids
    match nothing (SQL semantics). The workspace side is small next to the apps
    and adaptive execution broadcasts it when its measured size allows; beyond
    that it stays a sort-merge join, with hot workspaces split by skew handling.
    """
    ws = workspaces.select("workspace_id", "platform", F.col("workspace_name").alias("space_name"),
                           "workspace_type", "department", F.col("environment").alias("_env"))
    j = apps.join(ws, ["workspace_id", "platform"], "left")
    return j.select("app_id", "app_name", "workspace_id", "app_owner_name", "created_at", "platform",
                    "space_name", "workspace_type", "department",
                    F.coalesce(F.col("_env"), F.lit("Unknown")).alias("environment"), *more)


def gold_mart(apps: DataFrame, workspaces: DataFrame) -> DataFrame:
    """The five-column mart: apps joined to workspaces on ``workspace_id`` alone.

    An id reported by two platforms yields one row per platform for its apps.
    """
    ws = workspaces.select("workspace_id", F.col("workspace_name").alias("space_name"))
    return apps.join(ws, "workspace_id", "left").select(
        "app_id", "platform", "app_name", "space_name", "app_owner_name")


def preview_apps(apps: DataFrame, n: int = 15) -> DataFrame:
    """First ``n`` current apps by platform then app id (NULL platform last).

    Planned as a per-partition top-n followed by one small merge.
    """
    return apps.orderBy(F.col("platform").asc_nulls_last(), F.col("app_id").asc_nulls_last()).limit(n)
