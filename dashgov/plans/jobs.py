"""Runnable jobs of the catalog, one per report or pipeline step.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
landed tables as ``<name>.parquet``, plus keyword parameters with defaults.
Jobs that write tables write under a new folder of the shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov import schemas
from dashgov.operators import audit
from dashgov.operators import catalog as cat
from dashgov.operators import directory, governance, history, personal, refine, reports
from dashgov.operators.access import user_roles as _user_roles
from dashgov.session import checkpoint_dir, materialize, run_folder
from dashgov.sources import storage
from dashgov.sources.readers import provider_extract, read_table, union_providers

# Stands for the user with the most pins (of several, the first by e-mail), whom serving shows by default.
# None as a user e-mail is an anonymous viewer, who sees public apps only.
TOP_PINNER = "*"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _silver_apps(spark, root) -> DataFrame:
    return refine.silver_apps(_t(spark, root, "app_extracts"))


def _silver_workspaces(spark, root) -> DataFrame:
    return refine.silver_workspaces(_t(spark, root, "bi_workspaces"))


def _serving_folder(spark: SparkSession, root: str) -> str:
    """Where the catalog of the landed tables in ``root`` is published for serving."""
    return f"{checkpoint_dir(spark)}/serving/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def _catalog_table(spark: SparkSession, root: str) -> str:
    """Where the catalog of the extracts that ``root`` holds now is published: newer extracts have another place."""
    extracts = storage.input_fingerprint(spark, _t(spark, root, "app_extracts"), _t(spark, root, "bi_workspaces"))
    return f"{_serving_folder(spark, root)}/catalog-{extracts}"


def _catalog(spark, root) -> DataFrame:
    """The published catalog; built on first use, and again once other extracts have landed."""
    table = _catalog_table(spark, root)
    if storage.current_version(spark, table) is None:
        return build_catalog(spark, root)
    return storage.read_snapshot(spark, table, schemas.CATALOG)


def _published(df: DataFrame, folder: str, schema) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` at once, and read it back."""
    storage.publish(df, folder)
    return storage.read_snapshot(df.sparkSession, folder, schema)


# ---------------------------------------------------------------- bronze

def append_new_batches(landed: DataFrame, bronze_path: str, batch_key: list[str]) -> int:
    """Append the batches of ``landed`` that bronze does not hold yet; returns batches appended.

    A batch is identified by ``batch_key``; re-running over batches already
    landed appends nothing. New columns widen the table (read with mergeSchema).
    """
    spark = landed.sparkSession
    todo = landed
    done = storage.landed_batches(spark, bronze_path)
    if done is not None:
        todo = landed.join(done, batch_key, "left_anti")
    if todo.limit(1).count() == 0:
        return 0
    storage.append(todo, bronze_path, batch_key)
    return 1


def land_app_extracts(landed: DataFrame, bronze_path: str) -> None:
    """Stamp landed app records (ingestion time = file landing time) and append new batches."""
    stamped = refine.audit_stamp(landed, F.col("landed_at")).drop("landed_at")
    append_new_batches(stamped, bronze_path, ["batch_id", "ingestion_timestamp"])


def land_workspace_extracts(landed: DataFrame, bronze_path: str) -> None:
    """Stamp landed workspace records (ingestion time = extracted_at) and append new batches."""
    stamped = refine.audit_stamp(landed, F.col("extracted_at"))
    append_new_batches(stamped, bronze_path, ["batch_id"])


BRONZE_APP_COLUMNS = schemas.BRONZE_APPS.names
BRONZE_WS_COLUMNS = schemas.BRONZE_WORKSPACES.names


def bronze_ingest_apps(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Land app extracts into append-only bronze; returns the bronze table."""
    bronze_path = bronze_path or run_folder(spark, "bronze_apps")
    land_app_extracts(_t(spark, root, "app_extracts"), bronze_path)
    return storage.read_appended(spark, bronze_path, schemas.BRONZE_APPS).select(*BRONZE_APP_COLUMNS)


def bronze_ingest_workspaces(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Land workspace extracts into append-only bronze; returns the bronze table."""
    bronze_path = bronze_path or run_folder(spark, "bronze_workspaces")
    land_workspace_extracts(_t(spark, root, "bi_workspaces"), bronze_path)
    return storage.read_appended(spark, bronze_path, schemas.BRONZE_WORKSPACES).select(*BRONZE_WS_COLUMNS)


def bronze_ingest_directory(spark: SparkSession, root: str, out: str | None = None,
                            clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Land directory accounts and grants into two bronze tables stamped with the run clock."""
    from dashgov.operators.common import ntz_literal
    out = out or run_folder(spark, "bronze_directory")
    users = refine.audit_stamp(_t(spark, root, "directory_users"), ntz_literal(clock))
    grants = refine.audit_stamp(_t(spark, root, "access_grants"), ntz_literal(clock))
    storage.append(users, f"{out}/users")
    storage.append(grants, f"{out}/grants")
    return storage.read_appended(spark, f"{out}/grants", schemas.BRONZE_GRANTS).select(
        "assignment_id", "workspace_id", "user_id", "role", "granted_at", "platform", "ingestion_timestamp",
        "source_system")


# ---------------------------------------------------------------- silver and gold

def silver_apps(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the silver table of apps: one typed, current row per app."""
    warehouse = warehouse or run_folder(spark, "silver")
    return _published(_silver_apps(spark, root), f"{warehouse}/silver_apps", schemas.SILVER_APPS)


def silver_workspaces(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the silver table of workspaces: one current row per (workspace_id, platform) with its environment."""
    warehouse = warehouse or run_folder(spark, "silver")
    return _published(_silver_workspaces(spark, root), f"{warehouse}/silver_workspaces", schemas.SILVER_WORKSPACES)


def gold_mart(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the five-column mart: current apps joined to current workspaces on workspace id alone."""
    warehouse = warehouse or run_folder(spark, "gold")
    mart = refine.gold_mart(_silver_apps(spark, root), _silver_workspaces(spark, root))
    return _published(mart, f"{warehouse}/gold_mart", schemas.GOLD_MART)


def medallion_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bronze appends, silver and gold rebuilds, each published atomically; returns the gold mart.

    Rerunning after a stop appends no batch twice and rebuilds silver and gold in full.
    """
    warehouse = warehouse or run_folder(spark, "medallion")
    land_app_extracts(_t(spark, root, "app_extracts"), f"{warehouse}/bronze_apps")
    land_workspace_extracts(_t(spark, root, "bi_workspaces"), f"{warehouse}/bronze_workspaces")
    bronze_apps = storage.read_appended(spark, f"{warehouse}/bronze_apps", schemas.BRONZE_APPS) \
        .withColumnRenamed("ingestion_timestamp", "landed_at")
    bronze_ws = storage.read_appended(spark, f"{warehouse}/bronze_workspaces", schemas.BRONZE_WORKSPACES)
    storage.publish(refine.silver_apps(bronze_apps), f"{warehouse}/silver_apps")
    storage.publish(refine.silver_workspaces(bronze_ws), f"{warehouse}/silver_workspaces")
    s_apps = storage.read_snapshot(spark, f"{warehouse}/silver_apps", schemas.SILVER_APPS)
    s_ws = storage.read_snapshot(spark, f"{warehouse}/silver_workspaces", schemas.SILVER_WORKSPACES)
    storage.publish(refine.gold_mart(s_apps, s_ws), f"{warehouse}/gold_mart")
    return storage.read_snapshot(spark, f"{warehouse}/gold_mart", schemas.GOLD_MART)


STATE_TABLES = {"governance_records": schemas.GOVERNANCE, "favorite_pins": schemas.FAVORITES,
                "visual_embeds": schemas.VISUALS}


def init_state_tables(spark: SparkSession, state_root: str) -> DataFrame:
    """Create missing state tables empty with their declared schemas; never touch existing ones.

    Returns one row per state table with its row count after the run.
    """
    counts = []
    for name, schema in STATE_TABLES.items():
        storage.ensure_table(spark, f"{state_root}/{name}", schema)
        counts.append(storage.read_snapshot(spark, f"{state_root}/{name}", schema)
                      .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def unified_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every provider's landed app export read with the entity schema and stacked by name.

    The landed table holds each provider's export as the rows of its platform,
    so one scan projected to the entity schema is already the stacked union
    (every row kept, duplicates included) without a pass per provider. Exports
    that arrive as separate tables are stacked with ``union_providers``.
    """
    return union_providers([provider_extract(_t(spark, root, "app_extracts"))])


def build_catalog(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the ten-column catalog from all providers and publish it for serving; create missing state tables.

    Serving reads the published catalog, and builds it itself when it finds extracts that landed since.
    """
    table = f"{warehouse}/catalog" if warehouse else _catalog_table(spark, root)
    warehouse = warehouse or _serving_folder(spark, root)
    apps = union_providers([_t(spark, root, "app_extracts")])
    catalog = refine.build_catalog(refine.silver_apps(apps), _silver_workspaces(spark, root))
    storage.publish(catalog, table)
    for name, schema in STATE_TABLES.items():
        storage.ensure_table(spark, f"{warehouse}/{name}", schema)
    return storage.read_snapshot(spark, table, schemas.CATALOG)


def preview_apps(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The first ``n`` current apps by platform and app id."""
    return refine.preview_apps(_silver_apps(spark, root), n)


# ---------------------------------------------------------------- serving

def _reviews(spark, root, state_root: str | None) -> DataFrame:
    """The newest review state published in ``state_root``; the landed records if there is none."""
    if state_root and storage.current_version(spark, f"{state_root}/governance") is not None:
        return storage.read_snapshot(spark, f"{state_root}/governance", schemas.GOVERNANCE)
    return _t(spark, root, "governance_records")


def _pins(spark, root, state_root: str | None) -> DataFrame:
    """The newest favorites published in ``state_root``; the landed pins if there are none."""
    if state_root and storage.current_version(spark, f"{state_root}/favorites") is not None:
        return storage.read_snapshot(spark, f"{state_root}/favorites", schemas.FAVORITES)
    return _t(spark, root, "favorite_pins")


def _served(spark, root, user_email, space, platform, environment, persona, state_root=None) -> DataFrame:
    if user_email == TOP_PINNER:
        pins = _pins(spark, root, state_root).groupBy("user_email").count()
        top = pins.orderBy(F.col("count").desc(), "user_email").first()
        user_email = top.user_email if top else None
    return cat.served_rows(_catalog(spark, root), _reviews(spark, root, state_root),
                           _pins(spark, root, state_root), _t(spark, root, "steward_list"),
                           user_email, space, platform, environment, persona)


def browse_catalog(spark: SparkSession, root: str, user_email: str | None = TOP_PINNER, space: str = "All",
                   platform: str = "All", environment: str = "All", persona: str = "All",
                   state_root: str | None = None) -> DataFrame:
    """The governed catalog served to one user, latest review first.

    ``state_root`` is where ``review_cycle``, ``review_rounds`` or ``save_requests`` saved the state to show.
    """
    return cat.order_by_last_action(_served(spark, root, user_email, space, platform, environment, persona, state_root))


def catalog_search(spark: SparkSession, root: str, term: str = "scorecard", literal: bool = False,
                   user_email: str | None = TOP_PINNER, space: str = "All", platform: str = "All",
                   environment: str = "All", persona: str = "All") -> DataFrame:
    """Served rows whose app name or id matches ``term`` (regular expression unless ``literal``)."""
    served = _served(spark, root, user_email, space, platform, environment, persona)
    return cat.order_by_last_action(cat.catalog_search(served, term, literal))


def review_counts(spark: SparkSession, root: str, user_email: str | None = TOP_PINNER, space: str = "All",
                  platform: str = "All", environment: str = "All", persona: str = "All") -> DataFrame:
    """Total, pending and reviewed apps served to one user."""
    return cat.review_counts(_served(spark, root, user_email, space, platform, environment, persona))


def facet_options(spark: SparkSession, root: str, steward: bool = False) -> DataFrame:
    """Selectable values of the space, platform and environment facets."""
    return cat.facet_options(_catalog(spark, root), steward)


def pinned_dashboards(spark: SparkSession, root: str, user_email: str | None = TOP_PINNER) -> DataFrame:
    """A user's pinned dashboards that they can still see."""
    return personal.pinned_dashboards(_served(spark, root, user_email, "All", "All", "All", "All"))


def dashboard_picker(spark: SparkSession, root: str, user_email: str | None = TOP_PINNER,
                     state_root: str | None = None) -> DataFrame:
    """The dashboards one user can pin, and whether they did, in the order of ``browse_catalog``."""
    return browse_catalog(spark, root, user_email, state_root=state_root).select(*cat.PICKER_COLUMNS)


def facet_counts(spark: SparkSession, root: str, user_email: str | None = "dev_user", space: str = "All",
                 platform: str = "Power BI", environment: str = "PROD", persona: str = "All") -> DataFrame:
    """How many dashboards each facet value would leave under the selections made in the other facets."""
    login = cat.normalise_login(user_email)
    steward = cat.is_steward(_t(spark, root, "steward_list"), login)
    catalog = _catalog(spark, root)
    shown = cat.apply_visibility(cat.governance_overlay(catalog, _t(spark, root, "governance_records")), steward, login)
    return cat.facet_counts(shown, cat.facet_options(catalog, steward), space, platform, environment, persona)


REQUEST_RUNS = 3


def save_requests(spark: SparkSession, root: str, state_root: str, up_to: int | None = None) -> None:
    """Apply the pin and visual requests up to the number ``up_to`` that are not in the saved state yet.

    A run starts from the newest favorites and visuals in ``state_root``, or from the landed tables, and publishes
    the next ones under the last request's number. Rejected visual requests are published beside them.
    """
    for table, requests, stored, apply in (
            ("favorites", "favorite_toggles", "favorite_pins", personal.apply_favorite_toggles),
            ("visuals", "visual_changes", "visual_embeds", personal.apply_visual_changes)):
        schema = schemas.TABLES[stored]
        done = storage.current_version(spark, f"{state_root}/{table}")
        new = _t(spark, root, requests)
        new = new.where((F.col("seq") > (done[0] if done else -1)) & (F.lit(up_to is None) | (F.col("seq") <= up_to)))
        last = new.agg(F.max("seq")).first()[0]
        if last is None and done:
            continue
        before = storage.read_snapshot(spark, f"{state_root}/{table}", schema) if done else _t(spark, root, stored)
        after, version = apply(before, new), last or 0
        if table == "visuals":
            after, rejected = after
            storage.publish(rejected, f"{state_root}/rejected_visual_changes", version)
        storage.publish(after, f"{state_root}/{table}", version)


def home_pages(spark: SparkSession, root: str, state_root: str | None = None, runs: int = REQUEST_RUNS) -> DataFrame:
    """Every user's home page from the saved state: dashboards that they pinned and still see, and their visuals.

    Requests that are not saved yet are saved first, in ``runs`` runs over equal ranges of request numbers.
    """
    state_root = state_root or run_folder(spark, "home_pages")
    last = max(_t(spark, root, t).agg(F.max("seq")).first()[0] or 0 for t in ("favorite_toggles", "visual_changes"))
    for i in range(1, runs + 1):
        save_requests(spark, root, state_root, last * i // runs)
    catalog = cat.governance_overlay(_catalog(spark, root), _reviews(spark, root, state_root))
    pinned = personal.pinned_tiles(_pins(spark, root, state_root), catalog, _t(spark, root, "steward_list"))
    visuals = personal.visual_tiles(storage.read_snapshot(spark, f"{state_root}/visuals", schemas.VISUALS))
    return pinned.unionByName(visuals)


def user_roles(spark: SparkSession, root: str) -> DataFrame:
    """Login, display name and steward flag of every directory account."""
    return _user_roles(_t(spark, root, "directory_users"), _t(spark, root, "steward_list"))


def last_action_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of each review record's last action date."""
    from dashgov.functions import day_month_year_label
    g = _t(spark, root, "governance_records")
    return g.select("app_id", "last_updated", day_month_year_label("last_updated").alias("label"))


# ---------------------------------------------------------------- governance writes

def validate_review_edits(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted flag and rejection reasons of every submitted edit; rejected edits are quarantined."""
    v = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                  _silver_apps(spark, root))
    storage.publish(v.where(~F.col("accepted")), quarantine or run_folder(spark, "rejected_edits"))
    return v.select("edit_id", "app_id", "accepted", "reasons")


def changed_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted edit per app where it differs from the served record."""
    v = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                  _silver_apps(spark, root))
    latest = governance.latest_edit_per_app(v.where("accepted"))
    ch = governance.changed_rows(latest, _t(spark, root, "governance_records"))
    return ch.select("app_id", *cat.REVIEW_FIELDS, "edit_id")


def upsert_governance(spark: SparkSession, root: str, clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Governance after upserting every edit as an accepted change (latest per app wins)."""
    latest = governance.latest_edit_per_app(_t(spark, root, "review_edits"))
    return governance.upsert_governance(_t(spark, root, "governance_records"), latest, clock)


def review_cycle(spark: SparkSession, root: str, clock: _dt.datetime = schemas.DEFAULT_CLOCK,
                 state_root: str | None = None) -> DataFrame:
    """Validate, diff and upsert stewards' edits; publish the next governance snapshot and return it.

    A run starts from the newest snapshot in ``state_root``, or from the landed records if there is none. The
    rejected edits and the catalog served under the new state are published beside it.
    """
    state_root = state_root or run_folder(spark, "review_cycle")
    before = _reviews(spark, root, state_root)
    nxt, rejected = governance.review_cycle(_t(spark, root, "review_edits"), before,
                                            _t(spark, root, "steward_list"), _silver_apps(spark, root), clock)
    storage.publish(rejected, f"{state_root}/rejected_edits")
    state = _published(nxt, f"{state_root}/governance", schemas.GOVERNANCE)
    storage.publish(cat.served_rows(_catalog(spark, root), state, _t(spark, root, "favorite_pins"),
                                    _t(spark, root, "steward_list"), None, "All", "All", "All", "All"),
                    f"{state_root}/served")
    return state


def steward_activity(spark: SparkSession, root: str) -> DataFrame:
    """Submitted, accepted and rejected edits per editor."""
    v = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                  _silver_apps(spark, root))
    return governance.steward_activity(v)


def review_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected review edits per editor, reason and day."""
    v = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                  _silver_apps(spark, root))
    return governance.rejection_report(v)


def edit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose accepted edits from different stewards disagree, with the winning editor."""
    v = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                  _silver_apps(spark, root))
    return governance.edit_conflicts(v)


# ---------------------------------------------------------------- personal state

def user_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pinned pairs with pin counts."""
    return personal.user_favorites(_t(spark, root, "favorite_pins"))


def apply_favorite_toggles(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Next favorites table after an ordered batch of pin and unpin requests (published atomically)."""
    state_root = state_root or run_folder(spark, "favorites")
    nxt = personal.apply_favorite_toggles(_t(spark, root, "favorite_pins"), _t(spark, root, "favorite_toggles"))
    storage.publish(nxt, f"{state_root}/favorites")
    return storage.read_snapshot(spark, f"{state_root}/favorites", schemas.FAVORITES)


def apply_visual_changes(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Next visuals table after ordered add/resize/remove requests; rejected requests are quarantined."""
    state_root = state_root or run_folder(spark, "visuals")
    nxt, rejected = personal.apply_visual_changes(_t(spark, root, "visual_embeds"),
                                                  _t(spark, root, "visual_changes"))
    storage.publish(rejected, f"{state_root}/rejected_visual_changes")
    storage.publish(nxt, f"{state_root}/visuals")
    return storage.read_snapshot(spark, f"{state_root}/visuals", schemas.VISUALS)


def user_visuals(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visuals in display order with heights applied."""
    return personal.user_visuals(_t(spark, root, "visual_embeds"))


def validate_visuals(spark: SparkSession, root: str) -> DataFrame:
    """Stored visuals checked against the snippet and size rules."""
    return personal.validate_visuals(_t(spark, root, "visual_embeds"))


def embed_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts that embedded visuals load from."""
    return personal.embed_hosts(_t(spark, root, "visual_embeds"))


# ---------------------------------------------------------------- reports

def visibility_kpis_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Served and pending app counts for every directory login."""
    return reports.visibility_kpis_per_user(_t(spark, root, "directory_users"), _t(spark, root, "steward_list"),
                                            _catalog(spark, root), _t(spark, root, "governance_records"))


def governance_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Review and documentation coverage per department, platform and environment."""
    return reports.governance_coverage(_catalog(spark, root), _t(spark, root, "governance_records"))


def review_backlog_aging(spark: SparkSession, root: str, clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Pending apps per platform and age bucket."""
    return reports.review_backlog_aging(_silver_apps(spark, root), _t(spark, root, "governance_records"), clock)


def stale_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed apps changed in the extracts after their last review."""
    return history.stale_reviews(_t(spark, root, "app_extracts"), _t(spark, root, "governance_records"))


def orphan_apps(spark: SparkSession, root: str) -> DataFrame:
    """Current apps whose workspace cannot be resolved on id and platform."""
    return reports.orphan_apps(_silver_apps(spark, root), _t(spark, root, "bi_workspaces"))


def orphan_governance(spark: SparkSession, root: str) -> DataFrame:
    """Review records of apps that no extract holds."""
    return reports.orphan_governance(_t(spark, root, "governance_records"), _t(spark, root, "app_extracts"))


def orphan_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Per user, favorites of apps that no extract holds."""
    return reports.orphan_favorites(_t(spark, root, "favorite_pins"), _t(spark, root, "app_extracts"))


def hidden_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Pinned catalog apps their users may no longer see."""
    return reports.hidden_favorites(_t(spark, root, "favorite_pins"), _catalog(spark, root),
                                    _t(spark, root, "steward_list"))


def workspace_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Who holds access to each workspace, by role."""
    return directory.workspace_access_summary(_t(spark, root, "access_grants"), _t(spark, root, "bi_workspaces"))


def users_without_access(spark: SparkSession, root: str) -> DataFrame:
    """Directory accounts without any grant."""
    return directory.users_without_access(_t(spark, root, "directory_users"), _t(spark, root, "access_grants"))


def user_workspace_roles(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and workspace with all roles held."""
    return directory.user_workspace_roles(_t(spark, root, "access_grants"))


def effective_viewers_per_app(spark: SparkSession, root: str) -> DataFrame:
    """Distinct granted accounts and editors per current app."""
    return directory.effective_viewers_per_app(_silver_apps(spark, root), _t(spark, root, "access_grants"))


def owner_directory_match(spark: SparkSession, root: str) -> DataFrame:
    """Owner names matched to directory logins by display name."""
    m = directory.owner_directory_match(_silver_apps(spark, root), _t(spark, root, "directory_users"))
    return m.select("app_id", "app_owner_name", "matches", "status")


def misspelt_owners(spark: SparkSession, root: str) -> DataFrame:
    """Directory logins that unmatched owner names one typing error away may stand for."""
    return directory.misspelt_owners(_silver_apps(spark, root), _t(spark, root, "directory_users"))


def owners_without_grant(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose uniquely matched owner holds no grant on the app's workspace."""
    return directory.owners_without_grant(_silver_apps(spark, root), _t(spark, root, "directory_users"),
                                          _t(spark, root, "access_grants"))


def owner_workload(spark: SparkSession, root: str) -> DataFrame:
    """Apps and pending reviews per owner, ranked."""
    return reports.owner_workload(_silver_apps(spark, root), _t(spark, root, "governance_records"))


def duplicate_app_names(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard names used by several current apps."""
    return reports.duplicate_app_names(_silver_apps(spark, root))


def derived_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Names that hold another dashboard's whole name and more: drafts, versions and copies."""
    names, _ = materialize(reports.names_in_use(_silver_apps(spark, root)), "app-names")
    return reports.derived_dashboards(names)


def app_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each app."""
    return history.app_history_scd2(_t(spark, root, "app_extracts"))


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """What the catalog said about each app over time, its workspace's attributes included."""
    return history.catalog_history(_t(spark, root, "app_extracts"), _t(spark, root, "bi_workspaces"))


def workspace_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each workspace's name, type and department."""
    return history.workspace_history_scd2(_t(spark, root, "bi_workspaces"))


def app_changes_between_batches(spark: SparkSession, root: str, d1: int = 300, d2: int = 500) -> DataFrame:
    """Apps added, removed and changed between two extract days."""
    return history.app_changes_between_batches(_t(spark, root, "app_extracts"), d1, d2)


def workspace_environment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current workspaces and apps per platform and environment."""
    return reports.workspace_environment_mix(_silver_workspaces(spark, root), _silver_apps(spark, root))


def naming_convention_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current workspaces whose names break the naming convention."""
    return reports.naming_convention_violations(_silver_workspaces(spark, root))


def extract_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch profile of missing ids, bad dates, duplicates and unresolved workspaces."""
    return history.extract_quality_report(_t(spark, root, "app_extracts"), _t(spark, root, "bi_workspaces"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches holding rows that landed after a newer batch."""
    return history.late_arrival_report(_t(spark, root, "app_extracts"))


def favorite_popularity_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most pinned dashboards by distinct users."""
    return reports.favorite_popularity_top_k(_t(spark, root, "favorite_pins"), _t(spark, root, "app_extracts"), k)


def approx_distinct_favoriters(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct pinning users per app."""
    return reports.approx_distinct_favoriters(_t(spark, root, "favorite_pins"))


def review_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate review-latency quantiles per department."""
    return reports.review_latency_quantiles(_catalog(spark, root), _t(spark, root, "governance_records"))


def monthly_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants per month, platform and role."""
    return directory.monthly_grants(_t(spark, root, "access_grants"))


def tag_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current apps per tag."""
    return reports.tag_inventory(refine.current_app_records(_t(spark, root, "app_extracts"), ["tags"]))


# ---------------------------------------------------------------- graphs, models, generators

def identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Person id (smallest account id of its component) for every directory account."""
    from dashgov.operators.graph import identity_resolution as resolve
    return resolve(_t(spark, root, "directory_users"))


def app_sprawl_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of current apps that are copies of one another."""
    from dashgov.operators.graph import app_sprawl_clusters as clusters
    return clusters(_silver_apps(spark, root))


def persona_suggestion(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Suggested persona and confidence for catalog apps without one.

    How well the suggestions do on held-out apps is published in the folder ``report``.
    """
    from dashgov.operators.ml import persona_suggestion as suggest
    storage.publish(persona_model_report(spark, root), report or run_folder(spark, "persona_report"))
    return suggest(_catalog(spark, root), _t(spark, root, "governance_records"))


def persona_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the persona suggestion against the most-frequent-label baseline."""
    from dashgov.operators.ml import persona_model_report as report
    return report(_catalog(spark, root), _t(spark, root, "governance_records"))


def approval_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Approval probability of every pending catalog app."""
    from dashgov.operators.ml import approval_prediction as predict
    return predict(_catalog(spark, root), _t(spark, root, "governance_records"))


def synthetic_workspaces(spark: SparkSession, root: str, n: int | None = None, platform: str = "Qlik",
                         seed: int = 42) -> DataFrame:
    """Stand-in workspaces of one platform; by default as many as the source holds records."""
    from dashgov.operators.synthetic import generate_workspaces
    ws = _t(spark, root, "bi_workspaces")
    n = ws.count() if n is None else n
    return generate_workspaces(spark, ws, n, platform, seed)


def synthetic_apps(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                   clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Stand-in apps on existing workspaces; by default as many as the source holds extract records."""
    from dashgov.operators.synthetic import generate_apps
    n = _t(spark, root, "app_extracts").count() if n is None else n
    return generate_apps(spark, _silver_workspaces(spark, root), n, seed, clock)


def synthetic_users(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Stand-in directory users; by default as many as the directory holds."""
    from dashgov.operators.synthetic import generate_users
    users = _t(spark, root, "directory_users")
    n = users.count() if n is None else n
    return generate_users(spark, users, n, seed)


def synthetic_access(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                     clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Stand-in grants between existing users and workspaces; by default as many as the source holds."""
    from dashgov.operators.synthetic import generate_access
    n = _t(spark, root, "access_grants").count() if n is None else n
    return generate_access(spark, _t(spark, root, "directory_users"), _silver_workspaces(spark, root), n, seed,
                           clock)


# ---------------------------------------------------------------- audits

def _validated_edits(spark, root) -> DataFrame:
    return governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"),
                                     _silver_apps(spark, root))


def policy_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the rules for reviews, links, production approval, workspace names and version numbers."""
    return audit.policy_violations(_catalog(spark, root), _t(spark, root, "governance_records"))


def certified_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Which dashboard of each name is certified for production, or that none or several are."""
    return audit.certified_dashboards(_catalog(spark, root), _t(spark, root, "governance_records"))


def grant_changes_between_batches(spark: SparkSession, root: str, d1: int = 300, d2: int = 500) -> DataFrame:
    """Net added and removed access grants between two extract days."""
    return audit.grant_changes(_t(spark, root, "grant_extracts"), d1, d2)


def review_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Who changed which review field of which dashboard, when, from what to what."""
    return audit.review_audit_trail(_validated_edits(spark, root), _t(spark, root, "governance_records"))


def access_routes(spark: SparkSession, root: str) -> DataFrame:
    """The roles and ownerships by which each person reaches each workspace's dashboards."""
    return audit.access_routes(_silver_apps(spark, root), _t(spark, root, "directory_users"),
                               _t(spark, root, "access_grants"))


REVIEW_ROUND = "round date, submitted long, accepted long, changed long, pending long, reviewed long"


def review_rounds(spark: SparkSession, root: str, state_root: str | None = None,
                  clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> DataFrame:
    """Save stewards' edits month by month and report the backlog after each round.

    A round starts from the newest review state in ``state_root`` and publishes the next one, with its rejected
    edits and its row of the report. The report row is written last: a round without one is finished by the
    next run, and finished rounds are not repeated. ``browse_catalog`` with the same ``state_root`` serves
    the newest state.
    """
    state_root = state_root or run_folder(spark, "review_rounds")
    apps, _ = materialize(_silver_apps(spark, root).select("app_id"), "current-apps")
    edits = governance.validate_edits(_t(spark, root, "review_edits"), _t(spark, root, "steward_list"), apps)
    edits, _ = materialize(edits.withColumn("round", F.trunc(F.to_date("submitted_at"), "month")), "validated-edits")
    states, reports = f"{state_root}/governance", f"{state_root}/rounds"
    finished = dict(storage.committed_versions(spark, reports))
    pending = F.coalesce("approved_status", F.lit(schemas.DEFAULT_STATUS)) == schemas.DEFAULT_STATUS
    counts = [F.count_if(pending), F.count_if(~pending)]
    backlog = None
    # One value per calendar month.
    for (month,) in edits.select("round").distinct().orderBy("round").collect():
        version = month.year * 100 + month.month
        if version in finished:
            backlog = spark.read.schema(REVIEW_ROUND).parquet(finished[version]).select("pending", "reviewed").first()
            continue
        earlier = [folder for v, folder in storage.committed_versions(spark, states) if v < version]
        before = spark.read.schema(schemas.GOVERNANCE).parquet(earlier[-1]) if earlier \
            else _t(spark, root, "governance_records")
        own = edits.where(F.col("round") == F.lit(month))
        # The month's edits are written before they meet the whole state, so Spark knows how few they are.
        latest, _ = materialize(governance.latest_edit_per_app(own.where("accepted")), "latest-edits")
        replaced = before.join(latest.select("app_id"), "app_id", "left_semi")
        changed, _ = materialize(governance.changed_rows(latest, replaced), "changed-reviews")
        storage.publish(own.where(~F.col("accepted")), f"{state_root}/rejected_edits", version)
        storage.publish(governance.upsert_governance(before, changed, clock), states, version)
        # All apps are counted once; each round then moves the apps that it changed.
        backlog = backlog or apps.join(before, "app_id", "left").agg(*counts).first()
        gone = changed.select("app_id").join(replaced, "app_id", "left")
        backlog = [n - old + new for n, old, new in zip(backlog, gone.agg(*counts).first(), changed.agg(*counts).first(), strict=True)]
        submitted = own.agg(F.count(F.lit(1)), F.count_if("accepted")).first()
        storage.publish(spark.createDataFrame([(month, *submitted, changed.count(), *backlog)], REVIEW_ROUND), reports, version)
    done = [folder for _, folder in storage.committed_versions(spark, reports)]
    return spark.read.schema(REVIEW_ROUND).parquet(*done) if done else spark.createDataFrame([], REVIEW_ROUND)
