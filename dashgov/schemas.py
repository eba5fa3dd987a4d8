"""Declared schemas, value domains and defaults of the catalog's tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Provider entity contract: the columns every BI platform's extract must supply.
WORKSPACE_ENTITY = struct_of(("workspace_id", S), ("workspace_name", S), ("workspace_type", S),
                           ("platform", S), ("department", S))
APP_ENTITY = struct_of(("app_id", S), ("app_name", S), ("workspace_id", S), ("owner_name", S),
                     ("created_at", S), ("platform", S))
USER_ENTITY = struct_of(("user_id", S), ("user_name", S), ("email", S))
ACCESS_ENTITY = struct_of(("assignment_id", S), ("workspace_id", S), ("user_id", S), ("role", S),
                        ("granted_at", S))

# Landed extract records as they arrive from providers (entity columns plus batch metadata).
APP_EXTRACTS = struct_of(("app_id", S), ("app_name", S), ("workspace_id", S), ("owner_name", S),
                       ("created_at", S), ("platform", S), ("tags", T.ArrayType(S, True)),
                       ("batch_id", L), ("extracted_at", TS), ("landed_at", TS))
BI_WORKSPACES = struct_of(("workspace_id", S), ("workspace_name", S), ("workspace_type", S),
                        ("platform", S), ("department", S), ("batch_id", L), ("extracted_at", TS))
DIRECTORY_USERS = struct_of(("user_id", S), ("user_name", S), ("email", S), ("platform", S),
                          ("batch_id", L), ("extracted_at", TS))
ACCESS_GRANTS = struct_of(("assignment_id", S), ("workspace_id", S), ("user_id", S), ("role", S),
                        ("granted_at", S), ("platform", S))
# Dated full listings of a platform's grants.
GRANT_EXTRACTS = T.StructType(ACCESS_GRANTS.fields + struct_of(("batch_id", L), ("extracted_at", TS)).fields)

# State tables that serving reads and the write jobs replace snapshot by snapshot.
GOVERNANCE = struct_of(("app_id", S), ("approved_status", S), ("persona", S),
                     ("documentation_link", S), ("kpi_definitions_link", S),
                     ("work_instructions_link", S), ("last_updated", TS))
FAVORITES = struct_of(("user_email", S), ("app_id", S), ("added_at", TS))
VISUALS = struct_of(("user_email", S), ("iframe_code", S), ("grid_width", S), ("height_px", I),
                  ("added_at", TS))

# Request and configuration tables.
REVIEW_EDITS = struct_of(("edit_id", L), ("editor_email", S), ("app_id", S), ("approved_status", S),
                       ("persona", S), ("documentation_link", S), ("kpi_definitions_link", S),
                       ("work_instructions_link", S), ("submitted_at", TS))
FAVORITE_TOGGLES = struct_of(("seq", L), ("user_email", S), ("app_id", S), ("is_adding", B),
                           ("requested_at", TS))
VISUAL_CHANGES = struct_of(("seq", L), ("user_email", S), ("iframe_code", S), ("action", S),
                         ("grid_width", S), ("height_px", I), ("requested_at", TS))
STEWARD_LIST = struct_of(("email", S), ("added_at", TS))

# Every input table by its stored name.
TABLES: dict[str, T.StructType] = {
    "app_extracts": APP_EXTRACTS,
    "bi_workspaces": BI_WORKSPACES,
    "directory_users": DIRECTORY_USERS,
    "access_grants": ACCESS_GRANTS,
    "grant_extracts": GRANT_EXTRACTS,
    "governance_records": GOVERNANCE,
    "review_edits": REVIEW_EDITS,
    "favorite_pins": FAVORITES,
    "favorite_toggles": FAVORITE_TOGGLES,
    "visual_embeds": VISUALS,
    "visual_changes": VISUAL_CHANGES,
    "steward_list": STEWARD_LIST,
}

# Bronze layouts: landed records with audit columns.
_AUDIT = struct_of(("ingestion_timestamp", TS), ("source_system", S)).fields
BRONZE_APPS = T.StructType([f for f in APP_EXTRACTS.fields if f.name != "landed_at"] + _AUDIT)
BRONZE_WORKSPACES = T.StructType(BI_WORKSPACES.fields + _AUDIT)
BRONZE_GRANTS = T.StructType(ACCESS_GRANTS.fields + _AUDIT)

# Rows of the feed of pin and unpin requests that changed something.
PIN_CHANGES = struct_of(("seq", L), ("user_email", S), ("app_id", S), ("pinned", B), ("audience", L),
                        ("requested_at", TS))

# Silver, gold and catalog layouts.
SILVER_APPS = struct_of(("app_id", S), ("platform", S), ("app_name", S), ("workspace_id", S),
                      ("app_owner_name", S), ("created_at", TS))
SILVER_WORKSPACES = struct_of(("workspace_id", S), ("platform", S), ("workspace_name", S),
                            ("workspace_type", S), ("department", S), ("environment", S))
GOLD_MART = struct_of(("app_id", S), ("platform", S), ("app_name", S), ("space_name", S),
                    ("app_owner_name", S))
CATALOG = struct_of(("app_id", S), ("app_name", S), ("workspace_id", S), ("app_owner_name", S),
                  ("created_at", TS), ("platform", S), ("space_name", S), ("workspace_type", S),
                  ("department", S), ("environment", S))

# Value domains of the review editor.
APPROVAL_STATUSES = ["Pending", "Yes", "No", "Needs Review"]
PERSONAS = [
    "Unassigned",
    "Executive Leadership",
    "Department Head",
    "Operations Manager",
    "Data Analyst",
    "Frontline Worker",
    "Sales Rep",
    "Finance Controller",
]
GRID_WIDTHS = ["Half", "Full"]
ACCESS_ROLES = ["Viewer", "Contributor", "Admin", "Data Steward"]
EDITOR_ROLES = ["Contributor", "Admin", "Data Steward"]

# Defaults shown for missing review fields and visual sizes.
DEFAULT_STATUS = "Pending"
DEFAULT_PERSONA = "Unassigned"
DEFAULT_LINK = ""
DEFAULT_ENVIRONMENT = "Unknown"
DEFAULT_OWNER = "Unknown Owner"
DEFAULT_WIDTH = "Half"
DEFAULT_HEIGHT = 400
HEIGHT_MIN, HEIGHT_MAX, HEIGHT_STEP = 200, 800, 50

# Workspace tags hidden from viewers, and the environment values hidden from their facet.
RESTRICTED_SPACE_TAGS = ["[ACC]", "[DEV]", "[UAT]"]
RESTRICTED_ENVIRONMENTS = ["ACC", "DEV", "UAT"]

# Audit value stamped on every bronze row.
SOURCE_SYSTEM = "BI_API_Extract"

# Link bases of the two platforms' report pages.
POWER_BI_BASE = "https://app.powerbi.com"
QLIK_BASE = "https://your-tenant.eu.qlikcloud.com"

# Default run clock of the batch jobs (the day after the data's activity window).
DEFAULT_CLOCK = _dt.datetime(2026, 7, 1, 0, 0, 0)
