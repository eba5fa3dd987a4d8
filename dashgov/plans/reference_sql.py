"""Independent SQL statements of what the jobs return, in DuckDB's dialect.

Each statement reads the landed tables as views named after them and states a
job's result with plain window functions and joins, written separately from
the Spark code. Tests run both on small table sets and compare the rows as
multisets. Job parameters are their defaults (viewer, clock, days, k).
"""

from __future__ import annotations

CLOCK = "TIMESTAMP '2026-07-01 00:00:00'"


def parse_ts(x: str) -> str:
    """ISO-8601 text to UTC wall time; zoned text through an instant, junk to NULL."""
    return (f"(CASE WHEN regexp_matches({x}, '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
            f"THEN CAST(TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
            f"ELSE TRY_CAST({x} AS TIMESTAMP) END)")


# Unicode White_Space characters, the set that surrounding whitespace is stripped of.
WS = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def display(x: str) -> str:
    local = f"(CASE WHEN contains({x}, '@') THEN translate(split_part({x}, '@', 1), '._', '  ') ELSE {x} END)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({local}, '(\\p{{L}}+|\\P{{L}}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END)")


def env_tag(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '\\[.*?\\]') THEN regexp_extract({x}, '\\[(.*?)\\]', 1) ELSE 'Unknown' END)"


RESTRICTED = "(lower({s}) LIKE '%[acc]%' OR lower({s}) LIKE '%[dev]%' OR lower({s}) LIKE '%[uat]%')"


def restricted(s: str) -> str:
    return RESTRICTED.format(s=s)


def public(s: str) -> str:
    return f"({s} IS NOT NULL AND NOT {restricted(s)})"


APP_ORDER = ("extracted_at DESC, landed_at DESC, app_name NULLS LAST, workspace_id NULLS LAST, "
             "owner_name NULLS LAST, created_at NULLS LAST, platform NULLS LAST")

CURRENT_RECORDS = f"""current_records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY {APP_ORDER}) AS rn
    FROM app_extracts WHERE app_id IS NOT NULL) WHERE rn = 1)"""

SILVER_APPS = f"""{CURRENT_RECORDS},
silver_apps AS (
  SELECT app_id, platform, app_name, workspace_id, owner_name AS app_owner_name,
         {parse_ts('created_at')} AS created_at
  FROM current_records)"""

SILVER_WS = f"""silver_ws AS (
  SELECT workspace_id, platform, workspace_name, workspace_type, department,
         {env_tag('workspace_name')} AS environment
  FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, platform ORDER BY extracted_at DESC,
               workspace_name NULLS LAST, workspace_type NULLS LAST, department NULLS LAST) AS rn
        FROM bi_workspaces) WHERE rn = 1)"""

CATALOG = f"""{SILVER_APPS},
{SILVER_WS},
catalog AS (
  SELECT a.app_id, a.app_name, a.workspace_id, a.app_owner_name, a.created_at, a.platform,
         w.workspace_name AS space_name, w.workspace_type, w.department,
         coalesce(w.environment, 'Unknown') AS environment
  FROM silver_apps a LEFT JOIN silver_ws w ON a.workspace_id = w.workspace_id AND a.platform = w.platform)"""

TOP_PINNER = "(SELECT user_email FROM favorite_pins GROUP BY user_email ORDER BY count(*) DESC, user_email LIMIT 1)"


def served_sql(viewer: str | None) -> str:
    """The served catalog of one viewer as CTEs ending in ``served``.

    None is an anonymous viewer, and ``TOP_PINNER`` the user with the most pins.
    """
    login = "CAST(NULL AS VARCHAR)" if viewer is None else "'" + viewer.replace("'", "''") + "'"
    if viewer == TOP_PINNER:
        login = TOP_PINNER
    return f"""{CATALOG},
viewer AS (
  SELECT login, {display('login')} AS dname, login IN (SELECT email FROM steward_list) IS TRUE AS steward
  FROM (SELECT {login} AS login)),
served AS (
  SELECT EXISTS (SELECT 1 FROM favorite_pins f WHERE f.user_email = v.login AND f.app_id = c.app_id) AS favorite,
         c.app_id, c.platform, c.app_name, c.space_name, coalesce(c.environment, 'Unknown') AS environment,
         coalesce(c.app_owner_name, 'Unknown Owner') AS app_owner_name,
         CASE WHEN c.platform = 'Power BI'
              THEN 'https://app.powerbi.com/groups/' || c.workspace_id || '/reports/' || c.app_id
              ELSE 'https://your-tenant.eu.qlikcloud.com/sense/app/' || c.app_id END AS app_link,
         coalesce(g.approved_status, 'Pending') AS approved_status, coalesce(g.persona, 'Unassigned') AS persona,
         coalesce(g.documentation_link, '') AS documentation_link,
         coalesce(g.kpi_definitions_link, '') AS kpi_definitions_link,
         coalesce(g.work_instructions_link, '') AS work_instructions_link, g.last_updated
  FROM catalog c LEFT JOIN governance_records g ON c.app_id = g.app_id, viewer v
  WHERE v.steward OR {public('c.space_name')} OR lower(c.app_owner_name) = lower(v.dname))"""

VALIDATED = f"""{SILVER_APPS},
defaulted AS (
  SELECT edit_id, editor_email, {strip('editor_email')} AS editor, app_id,
         coalesce(approved_status, 'Pending') AS approved_status, coalesce(persona, 'Unassigned') AS persona,
         coalesce(documentation_link, '') AS documentation_link,
         coalesce(kpi_definitions_link, '') AS kpi_definitions_link,
         coalesce(work_instructions_link, '') AS work_instructions_link, submitted_at
  FROM review_edits),
validated AS (
  SELECT d.*, list_filter([
      CASE WHEN d.editor NOT IN (SELECT email FROM steward_list) THEN 'not_steward' END,
      CASE WHEN d.app_id NOT IN (SELECT app_id FROM silver_apps) THEN 'unknown_app' END,
      CASE WHEN d.approved_status NOT IN ('Pending', 'Yes', 'No', 'Needs Review') THEN 'bad_status' END,
      CASE WHEN d.persona NOT IN ('Unassigned', 'Executive Leadership', 'Department Head', 'Operations Manager',
                                  'Data Analyst', 'Frontline Worker', 'Sales Rep', 'Finance Controller')
           THEN 'bad_persona' END,
      CASE WHEN NOT ((d.documentation_link = '' OR starts_with(d.documentation_link, 'https://'))
                 AND (d.kpi_definitions_link = '' OR starts_with(d.kpi_definitions_link, 'https://'))
                 AND (d.work_instructions_link = '' OR starts_with(d.work_instructions_link, 'https://')))
           THEN 'bad_link' END], lambda r: r IS NOT NULL) AS reasons
  FROM defaulted d),
accepted AS (SELECT * FROM validated WHERE len(reasons) = 0)"""

CHANGED = f"""{VALIDATED},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY submitted_at DESC, edit_id DESC) AS rn
    FROM accepted) WHERE rn = 1),
changed AS (
  SELECT l.* FROM latest l LEFT JOIN governance_records g ON l.app_id = g.app_id
  WHERE l.approved_status IS DISTINCT FROM coalesce(g.approved_status, 'Pending')
     OR l.persona IS DISTINCT FROM coalesce(g.persona, 'Unassigned')
     OR l.documentation_link IS DISTINCT FROM coalesce(g.documentation_link, '')
     OR l.kpi_definitions_link IS DISTINCT FROM coalesce(g.kpi_definitions_link, '')
     OR l.work_instructions_link IS DISTINCT FROM coalesce(g.work_instructions_link, ''))"""

GOV_COLS = "app_id, approved_status, persona, documentation_link, kpi_definitions_link, work_instructions_link"

DIRECTORY = f"""logins AS (
  SELECT user_id, {strip('email')} AS login, platform FROM directory_users),
named AS (SELECT user_id, login, platform, lower({display('login')}) AS name_key FROM logins)"""

OWNER_MATCH = f"""{SILVER_APPS},
{DIRECTORY},
per_key AS (SELECT name_key, count(DISTINCT login) AS matches, min(login) AS one_login
            FROM named WHERE login IS NOT NULL GROUP BY name_key),
matched AS (
  SELECT a.app_id, a.app_owner_name, a.workspace_id, a.platform, coalesce(k.matches, 0) AS matches,
         CASE WHEN a.app_owner_name IS NULL OR a.app_owner_name = '' OR a.app_owner_name = 'None' THEN 'none'
              WHEN coalesce(k.matches, 0) = 0 THEN 'unmatched' WHEN k.matches = 1 THEN 'unique'
              ELSE 'ambiguous' END AS status,
         CASE WHEN k.matches = 1 THEN k.one_login END AS owner_login
  FROM silver_apps a LEFT JOIN per_key k ON lower(a.app_owner_name) = k.name_key)"""

PENDING = "(g.approved_status IS NULL OR g.approved_status = 'Pending')"

def serving_queries(viewer: str | None) -> dict[str, str]:
    """SQL of the serving jobs for one viewer (their other parameters at defaults)."""
    served = served_sql(viewer)
    return {
        "browse_catalog": f"WITH {served} SELECT * FROM served",
        "catalog_search": f"""WITH {served} SELECT * FROM served
            WHERE regexp_matches(app_name, '(?i)scorecard') OR regexp_matches(app_id, '(?i)scorecard')""",
        "review_counts": f"""WITH {served}
            SELECT count(*) AS total, count(*) FILTER (WHERE approved_status = 'Pending') AS pending,
                   count(*) FILTER (WHERE approved_status <> 'Pending') AS reviewed FROM served""",
        "pinned_dashboards": f"""WITH {served}
            SELECT app_id, platform, app_name,
                   CASE WHEN platform = 'Power BI' THEN '\U0001F4CA' ELSE '\U0001F4C8' END
                   || coalesce(' ' || app_name, '') AS label, app_link
            FROM served WHERE favorite""",
    }


NAMING = f"""WITH {SILVER_WS}
    SELECT workspace_id, platform, workspace_name,
      CASE WHEN workspace_name IS NULL OR {strip('workspace_name')} = '' OR workspace_name = 'None' THEN 'missing'
           WHEN NOT regexp_full_match(workspace_name, '[^\\[\\]]*\\[(PROD|UAT|DEV|ACC)\\]') THEN 'tag'
           WHEN NOT regexp_full_match(workspace_name,
             '[^\\s\\[\\]]+( [^\\s\\[\\]]+)* Analytics - [^\\s\\[\\]]+( [^\\s\\[\\]]+)* \\[(PROD|UAT|DEV|ACC)\\]')
             THEN 'format' END AS reason
    FROM silver_ws WHERE reason IS NOT NULL"""

# Semantic Versioning 2.0.0, the whole text.
_SEMVER_PART = "(0|[1-9][0-9]*|[0-9]*[a-zA-Z-][0-9a-zA-Z-]*)"
SEMVER = (r"(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)"
          rf"(-{_SEMVER_PART}(\.{_SEMVER_PART})*)?(\+[0-9a-zA-Z-]+(\.[0-9a-zA-Z-]+)*)?")

QUERIES: dict[str, str] = {
    **serving_queries(TOP_PINNER),
    "silver_apps": f"WITH {SILVER_APPS} SELECT * FROM silver_apps",
    "silver_workspaces": f"WITH {SILVER_WS} SELECT * FROM silver_ws",
    "build_catalog": f"WITH {CATALOG} SELECT * FROM catalog",
    "gold_mart": f"""WITH {SILVER_APPS}, {SILVER_WS}
        SELECT a.app_id, a.platform, a.app_name, w.workspace_name AS space_name, a.app_owner_name
        FROM silver_apps a LEFT JOIN silver_ws w ON a.workspace_id = w.workspace_id""",
    "medallion_refresh": f"""WITH {SILVER_APPS}, {SILVER_WS}
        SELECT a.app_id, a.platform, a.app_name, w.workspace_name AS space_name, a.app_owner_name
        FROM silver_apps a LEFT JOIN silver_ws w ON a.workspace_id = w.workspace_id""",
    "preview_apps": f"""WITH {SILVER_APPS} SELECT * FROM silver_apps
        ORDER BY platform NULLS LAST, app_id LIMIT 15""",
    "unified_extract": """SELECT app_id, app_name, workspace_id, owner_name, created_at, platform
        FROM app_extracts""",
    "bronze_ingest_apps": """SELECT app_id, app_name, workspace_id, owner_name, created_at, platform, tags,
        batch_id, extracted_at, landed_at AS ingestion_timestamp, 'BI_API_Extract' AS source_system
        FROM app_extracts""",
    "bronze_ingest_workspaces": """SELECT *, extracted_at AS ingestion_timestamp,
        'BI_API_Extract' AS source_system FROM bi_workspaces""",
    "bronze_ingest_directory": f"""SELECT *, {CLOCK} AS ingestion_timestamp, 'BI_API_Extract' AS source_system
        FROM access_grants""",
    "facet_options": f"""WITH {CATALOG},
        vals AS (
          SELECT 'space_name' AS facet, space_name AS value FROM catalog
          WHERE space_name IS NOT NULL AND NOT {restricted('space_name')}
          UNION SELECT 'platform', platform FROM catalog WHERE platform IS NOT NULL
          UNION SELECT 'environment', environment FROM catalog
          WHERE environment IS NOT NULL AND environment NOT IN ('ACC', 'DEV', 'UAT'))
        SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
        FROM vals WHERE value <> 'None' AND {strip('value')} <> ''""",
    "user_favorites": """SELECT user_email, app_id, count(*) AS pins, min(added_at) AS first_added_at
        FROM favorite_pins GROUP BY user_email, app_id""",
    "user_roles": f"""WITH {DIRECTORY}
        SELECT l.user_id, l.login, {display('l.login')} AS display_name,
               coalesce(l.login IN (SELECT email FROM steward_list), false) AS is_steward
        FROM logins l""",
    "last_action_labels": """SELECT app_id, last_updated, strftime(last_updated, '%-d %b %Y') AS label
        FROM governance_records""",
    "validate_review_edits": f"""WITH {VALIDATED}
        SELECT edit_id, app_id, len(reasons) = 0 AS accepted, reasons FROM validated""",
    "changed_review_rows": f"""WITH {CHANGED}
        SELECT {GOV_COLS}, edit_id FROM changed""",
    "upsert_governance": f"""WITH latest AS (
          SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id
              ORDER BY submitted_at DESC, edit_id DESC) AS rn FROM review_edits) WHERE rn = 1)
        SELECT {GOV_COLS}, last_updated FROM governance_records WHERE app_id NOT IN (SELECT app_id FROM latest)
        UNION ALL SELECT {GOV_COLS}, {CLOCK} FROM latest""",
    "review_cycle": f"""WITH {CHANGED}
        SELECT {GOV_COLS}, last_updated FROM governance_records WHERE app_id NOT IN (SELECT app_id FROM changed)
        UNION ALL SELECT {GOV_COLS}, {CLOCK} FROM changed""",
    "steward_activity": f"""WITH {VALIDATED}
        SELECT editor, bool_or(editor IN (SELECT email FROM steward_list)) AS is_steward, count(*) AS submitted,
               count(*) FILTER (WHERE len(reasons) = 0) AS accepted,
               count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
               count(DISTINCT app_id) AS apps, max(submitted_at) AS last_submitted_at
        FROM validated GROUP BY editor""",
    "edit_conflicts": f"""WITH {VALIDATED},
        win AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id
                ORDER BY submitted_at DESC, edit_id DESC) AS rn FROM accepted) WHERE rn = 1),
        agg AS (SELECT app_id, count(DISTINCT editor) AS editors,
                       count(DISTINCT ({GOV_COLS.replace('app_id, ', '')})) AS tuples
                FROM accepted GROUP BY app_id)
        SELECT a.app_id, a.editors, w.editor AS winner, w.approved_status AS winning_status
        FROM agg a JOIN win w USING (app_id) WHERE a.editors >= 2 AND a.tuples >= 2""",
    "apply_favorite_toggles": """WITH last AS (
          SELECT user_email, app_id, max(CASE WHEN NOT is_adding THEN seq END) AS last_unpin
          FROM favorite_toggles GROUP BY user_email, app_id)
        SELECT p.user_email, p.app_id, p.added_at FROM favorite_pins p
        WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.user_email = p.user_email AND l.app_id = p.app_id
                          AND l.last_unpin IS NOT NULL)
        UNION ALL
        SELECT t.user_email, t.app_id, t.requested_at FROM favorite_toggles t
        JOIN last l ON l.user_email = t.user_email AND l.app_id = t.app_id
        WHERE t.is_adding AND (l.last_unpin IS NULL OR t.seq > l.last_unpin)""",
    "user_visuals": """SELECT user_email, CAST(row_number() OVER (PARTITION BY user_email
               ORDER BY added_at NULLS FIRST, iframe_code, grid_width, height_px) AS INTEGER) AS position,
               iframe_code, grid_width, height_px,
               replace(iframe_code, 'height:100%', 'height:' || height_px || 'px') AS rendered_code, added_at
        FROM (SELECT user_email, iframe_code, coalesce(grid_width, 'Half') AS grid_width,
                     coalesce(height_px, 400) AS height_px, added_at FROM visual_embeds)""",
    "validate_visuals": """SELECT user_email, iframe_code, len(reasons) = 0 AS valid, reasons FROM (
          SELECT user_email, iframe_code, list_filter([
              CASE WHEN NOT contains(lower(iframe_code), '<iframe') THEN 'not_iframe' END,
              CASE WHEN coalesce(grid_width, 'Half') NOT IN ('Half', 'Full') THEN 'bad_width' END,
              CASE WHEN NOT (coalesce(height_px, 400) BETWEEN 200 AND 800 AND coalesce(height_px, 400) % 50 = 0)
                   THEN 'bad_height' END], lambda r: r IS NOT NULL) AS reasons
          FROM visual_embeds)""",
    "apply_visual_changes": """WITH c AS (
          SELECT *, CASE WHEN action = 'add' THEN contains(lower(iframe_code), '<iframe')
                         WHEN action = 'resize' THEN grid_width IN ('Half', 'Full')
                              AND height_px BETWEEN 200 AND 800 AND height_px % 50 = 0
                         WHEN action = 'remove' THEN true ELSE false END AS ok
          FROM visual_changes),
        k AS (SELECT user_email, iframe_code,
                     max(CASE WHEN action = 'remove' THEN seq END) AS last_remove,
                     max(CASE WHEN action = 'resize' THEN seq END) AS rs
              FROM c WHERE ok GROUP BY user_email, iframe_code),
        r AS (SELECT k.*, c.grid_width AS rw, c.height_px AS rh FROM k LEFT JOIN c
              ON c.user_email = k.user_email AND c.iframe_code = k.iframe_code AND c.seq = k.rs),
        rows_ AS (
          SELECT v.user_email, v.iframe_code, v.grid_width, v.height_px, v.added_at, -1 AS born
          FROM visual_embeds v
          UNION ALL SELECT user_email, iframe_code, 'Half', 400, requested_at, seq FROM c
          WHERE ok AND action = 'add')
        SELECT x.user_email, x.iframe_code,
               CASE WHEN r.rs IS NOT NULL AND r.rs > x.born THEN r.rw ELSE x.grid_width END AS grid_width,
               CASE WHEN r.rs IS NOT NULL AND r.rs > x.born THEN r.rh ELSE x.height_px END AS height_px,
               x.added_at
        FROM rows_ x LEFT JOIN r ON r.user_email = x.user_email AND r.iframe_code = x.iframe_code
        WHERE r.last_remove IS NULL OR x.born > r.last_remove""",
    "embed_hosts": """SELECT host, count(*) AS visuals, count(DISTINCT user_email) AS users,
               count(*) FILTER (WHERE lower(scheme) = 'http') AS insecure
        FROM (SELECT user_email,
                     CASE WHEN regexp_matches(iframe_code, '(?i)(https?)://')
                          THEN lower(regexp_extract(iframe_code, '(?i)(https?)://([^/"? ]*)', 2)) END AS host,
                     CASE WHEN regexp_matches(iframe_code, '(?i)(https?)://')
                          THEN regexp_extract(iframe_code, '(?i)(https?)://([^/"? ]*)', 1) END AS scheme
              FROM visual_embeds) GROUP BY host""",
    "orphan_apps": f"""WITH {SILVER_APPS}
        SELECT a.app_id, a.platform, a.workspace_id,
               CASE WHEN a.workspace_id IS NULL THEN 'no_workspace_id'
                    WHEN a.workspace_id IN (SELECT workspace_id FROM bi_workspaces) THEN 'platform_mismatch'
                    ELSE 'unknown_workspace' END AS reason
        FROM silver_apps a WHERE NOT EXISTS (SELECT 1 FROM bi_workspaces w
              WHERE w.workspace_id = a.workspace_id AND w.platform = a.platform)""",
    "orphan_governance": """SELECT app_id, approved_status, persona, last_updated FROM governance_records
        WHERE app_id NOT IN (SELECT app_id FROM app_extracts WHERE app_id IS NOT NULL)""",
    "orphan_favorites": """WITH p AS (SELECT DISTINCT user_email, app_id FROM favorite_pins)
        SELECT user_email,
               count(*) FILTER (WHERE app_id NOT IN (SELECT app_id FROM app_extracts WHERE app_id IS NOT NULL))
                 AS orphan_apps, count(*) AS pinned_apps
        FROM p GROUP BY user_email HAVING orphan_apps > 0""",
    "hidden_favorites": f"""WITH {CATALOG},
        p AS (SELECT DISTINCT user_email, app_id, {strip('user_email')} AS login FROM favorite_pins)
        SELECT p.user_email, p.app_id, c.space_name FROM p JOIN catalog c ON p.app_id = c.app_id
        WHERE p.login NOT IN (SELECT email FROM steward_list)
          AND NOT {public('c.space_name')}
          AND (c.app_owner_name IS NULL OR lower(c.app_owner_name) IS DISTINCT FROM lower({display('p.login')}))""",
    "workspace_access_summary": """WITH names AS (
          SELECT workspace_id, platform, workspace_name FROM (SELECT *, row_number() OVER (
              PARTITION BY workspace_id, platform ORDER BY extracted_at DESC, workspace_name NULLS LAST) AS rn
              FROM bi_workspaces) WHERE rn = 1)
        SELECT g.workspace_id, g.platform, n.workspace_name, count(DISTINCT g.user_id) AS users,
               count(DISTINCT CASE WHEN role = 'Viewer' THEN user_id END) AS viewers,
               count(DISTINCT CASE WHEN role = 'Contributor' THEN user_id END) AS contributors,
               count(DISTINCT CASE WHEN role = 'Admin' THEN user_id END) AS admins,
               count(DISTINCT CASE WHEN role = 'Data Steward' THEN user_id END) AS stewards,
               count(*) FILTER (WHERE role IS NULL OR role NOT IN ('Viewer', 'Contributor', 'Admin', 'Data Steward'))
                 AS other_role_grants
        FROM access_grants g LEFT JOIN names n ON g.workspace_id = n.workspace_id AND g.platform = n.platform
        GROUP BY g.workspace_id, g.platform, n.workspace_name""",
    "users_without_access": """SELECT user_id, user_name, email, platform FROM directory_users
        WHERE user_id NOT IN (SELECT user_id FROM access_grants)""",
    "user_workspace_roles": f"""SELECT user_id, workspace_id, platform,
               list_sort(coalesce(list_distinct(list(role) FILTER (WHERE role IS NOT NULL)), [])) AS roles,
               count(*) AS grants, min({parse_ts('granted_at')}) AS first_granted_at
        FROM access_grants GROUP BY user_id, workspace_id, platform""",
    "effective_viewers_per_app": f"""WITH {SILVER_APPS}
        SELECT a.app_id, a.workspace_id, count(DISTINCT g.user_id) AS granted_users,
               count(DISTINCT CASE WHEN g.role IN ('Contributor', 'Admin', 'Data Steward') THEN g.user_id END)
                 AS granted_editors
        FROM silver_apps a LEFT JOIN access_grants g ON a.workspace_id = g.workspace_id AND a.platform = g.platform
        GROUP BY a.app_id, a.workspace_id""",
    "owner_directory_match": f"""WITH {OWNER_MATCH}
        SELECT app_id, app_owner_name, matches, status FROM matched""",
    "owners_without_grant": f"""WITH {OWNER_MATCH}
        SELECT m.app_id, m.workspace_id, m.owner_login FROM matched m
        WHERE m.status = 'unique' AND m.workspace_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM access_grants g JOIN named n ON g.user_id = n.user_id
          WHERE n.login = m.owner_login AND g.workspace_id = m.workspace_id AND g.platform = m.platform)""",
    "owner_workload": f"""WITH {SILVER_APPS},
        o AS (SELECT lower(a.app_owner_name) AS owner_key, count(*) AS apps,
                     count(*) FILTER (WHERE {PENDING}) AS pending
              FROM silver_apps a LEFT JOIN governance_records g ON a.app_id = g.app_id GROUP BY 1)
        SELECT owner_key, apps, pending, CAST(dense_rank() OVER (ORDER BY apps DESC) AS INTEGER) AS rank FROM o""",
    "duplicate_app_names": f"""WITH {SILVER_APPS},
        k AS (SELECT *, regexp_replace({strip('lower(app_name)')}, '{WS}+', ' ', 'g') AS name_key FROM silver_apps)
        SELECT name_key, count(*) AS apps, count(DISTINCT workspace_id) AS workspaces,
               list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))) AS platforms
        FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING count(*) >= 2""",
    "derived_dashboards": f"""WITH {SILVER_APPS},
        k AS (SELECT regexp_replace({strip('lower(app_name)')}, '{WS}+', ' ', 'g') AS name_key, count(*) AS apps
              FROM silver_apps GROUP BY 1 HAVING name_key <> ''),
        pairs AS MATERIALIZED (
          SELECT b.name_key AS base_key, d.name_key AS derived_key, b.apps AS base_apps, d.apps AS derived_apps
          FROM k b JOIN k d ON b.name_key <> d.name_key AND contains(d.name_key, b.name_key))
        SELECT * FROM pairs
        WHERE regexp_matches(derived_key, '(^|[^\\p{{L}}\\p{{Nd}}])' || regexp_escape(base_key) || '($|[^\\p{{L}}\\p{{Nd}}])')""",
    "workspace_environment_mix": f"""WITH {SILVER_APPS}, {SILVER_WS},
        w AS (SELECT platform, environment, count(*) AS workspaces FROM silver_ws GROUP BY 1, 2),
        a AS (SELECT w.platform, w.environment, count(*) AS apps FROM silver_apps a
              JOIN silver_ws w ON a.workspace_id = w.workspace_id AND a.platform = w.platform GROUP BY 1, 2)
        SELECT w.platform, w.environment, w.workspaces, coalesce(a.apps, 0) AS apps
        FROM w LEFT JOIN a ON w.platform = a.platform AND w.environment = a.environment""",
    "naming_convention_violations": NAMING,
    "extract_quality_report": f"""WITH keys AS (SELECT DISTINCT workspace_id, platform FROM bi_workspaces),
        d AS (SELECT batch_id, count(*) - 1 AS extra FROM app_extracts
              GROUP BY app_id, app_name, workspace_id, owner_name, created_at, platform, tags, batch_id,
                       extracted_at, landed_at)
        SELECT e.batch_id, count(*) AS rows, count(*) FILTER (WHERE e.app_id IS NULL) AS null_ids,
               count(*) FILTER (WHERE {parse_ts('e.created_at')} IS NULL) AS bad_dates,
               (SELECT sum(extra) FROM d WHERE d.batch_id = e.batch_id) AS duplicate_rows,
               count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.workspace_id = e.workspace_id
                                                  AND k.platform = e.platform)) AS unresolved
        FROM app_extracts e GROUP BY e.batch_id""",
    "late_arrival_report": """WITH b AS (SELECT batch_id, min(landed_at) AS first_landing FROM app_extracts GROUP BY 1),
        n AS (SELECT batch_id, min(first_landing) OVER (ORDER BY batch_id DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer FROM b)
        SELECT e.batch_id, count(*) AS late_rows,
               max(CAST(epoch(e.landed_at) - epoch(e.extracted_at) AS BIGINT)) AS max_delay
        FROM app_extracts e JOIN n ON e.batch_id = n.batch_id WHERE e.landed_at > n.newer GROUP BY e.batch_id""",
    "favorite_popularity_top_k": f"""WITH {SILVER_APPS},
        u AS (SELECT app_id, count(DISTINCT user_email) AS users FROM favorite_pins GROUP BY app_id),
        t AS (SELECT *, CAST(row_number() OVER (ORDER BY users DESC, app_id) AS INTEGER) AS rank FROM u)
        SELECT t.rank, t.app_id, a.app_name, t.users FROM t LEFT JOIN silver_apps a USING (app_id)
        WHERE t.rank <= 20""",
    "monthly_grants": f"""SELECT CAST(date_trunc('month', {parse_ts('granted_at')}) AS DATE) AS month, platform, role,
               count(*) AS grants, count(DISTINCT user_id) AS users FROM access_grants GROUP BY 1, 2, 3""",
    "tag_inventory": f"""WITH {CURRENT_RECORDS.replace("platform NULLS LAST", "platform NULLS LAST, extracted_at, landed_at, batch_id, tags NULLS FIRST")},
        t AS (SELECT DISTINCT app_id, lower({strip('x')}) AS tag FROM current_records, unnest(tags) AS u(x))
        SELECT tag, count(*) AS apps FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag""",
    "governance_coverage": f"""WITH {CATALOG}
        SELECT c.department, c.platform, c.environment, count(*) AS apps,
               count(*) FILTER (WHERE g.approved_status = 'Yes') AS approved,
               count(*) FILTER (WHERE {PENDING}) AS pending,
               count(*) - count(*) FILTER (WHERE {PENDING}) AS reviewed,
               count(*) FILTER (WHERE starts_with(g.documentation_link, 'https://')) AS documented,
               CAST(count(*) - count(*) FILTER (WHERE {PENDING}) AS DOUBLE) / count(*) AS coverage
        FROM catalog c LEFT JOIN governance_records g ON c.app_id = g.app_id GROUP BY 1, 2, 3""",
    "review_backlog_aging": f"""WITH {SILVER_APPS},
        p AS (SELECT a.*, CAST(floor((epoch_us({CLOCK}) - epoch_us(a.created_at)) / 86400000000.0) AS BIGINT) AS age
              FROM silver_apps a LEFT JOIN governance_records g ON a.app_id = g.app_id WHERE {PENDING})
        SELECT platform, CASE WHEN created_at IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30'
                              WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
                              WHEN age <= 365 THEN '181-365' ELSE '>365' END AS bucket,
               count(*) AS apps, min(created_at) AS oldest_created_at FROM p GROUP BY 1, 2""",
    "stale_reviews": """WITH r AS (
          SELECT app_id, extracted_at, app_name, workspace_id, owner_name,
                 lag(app_name) OVER w AS pn, lag(workspace_id) OVER w AS pw, lag(owner_name) OVER w AS po,
                 row_number() OVER w AS rn
          FROM app_extracts WHERE app_id IS NOT NULL
          WINDOW w AS (PARTITION BY app_id ORDER BY extracted_at NULLS LAST, landed_at NULLS LAST,
                       app_name NULLS LAST, workspace_id NULLS LAST, owner_name NULLS LAST,
                       created_at NULLS LAST, platform NULLS LAST)),
        c AS (SELECT app_id, max(extracted_at) AS changed_at FROM r WHERE rn > 1 AND (
                app_name IS DISTINCT FROM pn OR workspace_id IS DISTINCT FROM pw OR owner_name IS DISTINCT FROM po) GROUP BY app_id)
        SELECT g.app_id, g.approved_status, g.last_updated, c.changed_at FROM governance_records g JOIN c USING (app_id)
        WHERE g.last_updated IS NOT NULL AND g.approved_status <> 'Pending' AND c.changed_at > g.last_updated""",
    "app_history_scd2": """WITH r AS (
          SELECT app_id, extracted_at, app_name, workspace_id, owner_name, platform,
                 lag(app_name) OVER w AS pn, lag(workspace_id) OVER w AS pw, lag(owner_name) OVER w AS po,
                 lag(platform) OVER w AS pp, row_number() OVER w AS rn
          FROM app_extracts WHERE app_id IS NOT NULL
          WINDOW w AS (PARTITION BY app_id ORDER BY extracted_at NULLS LAST, landed_at NULLS LAST,
                       app_name NULLS LAST, workspace_id NULLS LAST, owner_name NULLS LAST,
                       created_at NULLS LAST, platform NULLS LAST)),
        s AS (SELECT * FROM r WHERE rn = 1 OR app_name IS DISTINCT FROM pn OR workspace_id IS DISTINCT FROM pw
                OR owner_name IS DISTINCT FROM po OR platform IS DISTINCT FROM pp),
        v AS (SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY rn) AS INTEGER) AS version,
                     app_name, workspace_id, owner_name, platform, extracted_at AS valid_from,
                     lead(extracted_at) OVER (PARTITION BY app_id ORDER BY rn) AS valid_to FROM s)
        SELECT *, valid_to IS NULL AS is_current FROM v""",
    "app_changes_between_batches": f"""WITH s1 AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY {APP_ORDER}) AS rn
                         FROM app_extracts WHERE app_id IS NOT NULL AND batch_id <= 300) WHERE rn = 1),
        s2 AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY {APP_ORDER}) AS rn
                         FROM app_extracts WHERE app_id IS NOT NULL AND batch_id <= 500) WHERE rn = 1)
        SELECT coalesce(s1.app_id, s2.app_id) AS app_id,
               CASE WHEN s1.app_id IS NULL THEN 'added' WHEN s2.app_id IS NULL THEN 'removed' ELSE 'changed' END
                 AS change,
               s1.app_name AS old_app_name, s2.app_name AS new_app_name,
               s1.workspace_id AS old_workspace_id, s2.workspace_id AS new_workspace_id
        FROM s1 FULL JOIN s2 ON s1.app_id = s2.app_id
        WHERE s1.app_id IS NULL OR s2.app_id IS NULL OR s1.app_name IS DISTINCT FROM s2.app_name
           OR s1.workspace_id IS DISTINCT FROM s2.workspace_id OR s1.owner_name IS DISTINCT FROM s2.owner_name
           OR s1.platform IS DISTINCT FROM s2.platform""",
    "visibility_kpis_per_user": f"""WITH {CATALOG},
        {DIRECTORY},
        cg AS (SELECT c.*, {PENDING} AS pend FROM catalog c LEFT JOIN governance_records g ON c.app_id = g.app_id),
        u AS (SELECT DISTINCT login FROM logins WHERE login IS NOT NULL),
        s AS (SELECT u.login, coalesce(u.login IN (SELECT email FROM steward_list), false) AS is_steward,
                     lower({display('u.login')}) AS k FROM u)
        SELECT login, is_steward, total, pending, total - pending AS reviewed FROM (
        SELECT s.login, s.is_steward,
               CASE WHEN s.is_steward THEN (SELECT count(*) FROM cg)
                    ELSE (SELECT count(*) FROM cg WHERE {public('space_name')} OR lower(app_owner_name) = s.k) END
                 AS total,
               CASE WHEN s.is_steward THEN (SELECT count(*) FROM cg WHERE pend)
                    ELSE (SELECT count(*) FROM cg WHERE pend AND ({public('space_name')}
                                                             OR lower(app_owner_name) = s.k)) END AS pending
        FROM s)""",
    "review_rejections": f"""WITH {VALIDATED},
        r AS (SELECT editor, app_id, CAST(submitted_at AS DATE) AS day, unnest(reasons) AS reason
              FROM validated WHERE len(reasons) > 0)
        SELECT editor, reason, day, count(*) AS rejected_edits, count(DISTINCT app_id) AS apps
        FROM r GROUP BY editor, reason, day""",
    "workspace_history_scd2": """WITH d AS (
          SELECT DISTINCT workspace_id, platform, extracted_at, workspace_name, workspace_type, department
          FROM bi_workspaces WHERE workspace_id IS NOT NULL),
        r AS (
          SELECT *, lag(workspace_name) OVER w AS pn, lag(workspace_type) OVER w AS pt,
                 lag(department) OVER w AS pd, row_number() OVER w AS rn
          FROM d WINDOW w AS (PARTITION BY workspace_id, platform ORDER BY extracted_at NULLS LAST,
                              workspace_name DESC NULLS FIRST, workspace_type DESC NULLS FIRST,
                              department DESC NULLS FIRST)),
        s AS (SELECT * FROM r WHERE rn = 1 OR workspace_name IS DISTINCT FROM pn
                OR workspace_type IS DISTINCT FROM pt OR department IS DISTINCT FROM pd),
        v AS (SELECT workspace_id, platform,
                     CAST(row_number() OVER (PARTITION BY workspace_id, platform ORDER BY rn) AS INTEGER) AS version,
                     workspace_name, workspace_type, department, extracted_at AS valid_from,
                     lead(extracted_at) OVER (PARTITION BY workspace_id, platform ORDER BY rn) AS valid_to FROM s)
        SELECT *, CASE WHEN regexp_matches(workspace_name, '\\[.*?\\]')
                       THEN regexp_extract(workspace_name, '\\[(.*?)\\]', 1) ELSE 'Unknown' END AS environment,
               valid_to IS NULL AS is_current FROM v""",
    "grant_changes_between_batches": """WITH days AS (
          SELECT platform, max(batch_id) FILTER (WHERE batch_id <= 300) AS d1, max(batch_id) FILTER (WHERE batch_id <= 500) AS d2
          FROM grant_extracts GROUP BY platform),
        a AS (SELECT DISTINCT workspace_id, g.platform, user_id, role FROM grant_extracts g
              JOIN days d ON g.platform = d.platform AND batch_id = d1),
        b AS (SELECT DISTINCT workspace_id, g.platform, user_id, role FROM grant_extracts g
              JOIN days d ON g.platform = d.platform AND batch_id = d2),
        diff AS (SELECT *, 'added' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
                 UNION ALL SELECT *, 'removed' FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
        SELECT *, CASE WHEN (workspace_id, platform, user_id) NOT IN (SELECT (workspace_id, platform, user_id) FROM a) THEN 'gained'
                       WHEN (workspace_id, platform, user_id) NOT IN (SELECT (workspace_id, platform, user_id) FROM b) THEN 'lost'
                       ELSE 'kept' END AS access FROM diff""",
    "certified_dashboards": f"""WITH {CATALOG},
        k AS (SELECT c.app_id, regexp_replace({strip('lower(app_name)')}, '{WS}+', ' ', 'g') AS name_key,
                     coalesce(g.approved_status = 'Yes' AND {public('space_name')}, false) AS ok
              FROM catalog c LEFT JOIN governance_records g ON c.app_id = g.app_id),
        n AS (SELECT name_key, count(*) AS apps, count(*) FILTER (WHERE ok) AS certified,
                     min(app_id) FILTER (WHERE ok) AS one FROM k WHERE name_key <> '' GROUP BY name_key)
        SELECT name_key, apps, certified, CASE certified WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'conflict' END AS verdict,
               CASE certified WHEN 1 THEN one END AS app_id FROM n""",
    "policy_scan": f"""WITH {CATALOG},
        j AS (SELECT c.*, g.* EXCLUDE (app_id) FROM catalog c LEFT JOIN governance_records g ON c.app_id = g.app_id),
        words AS (SELECT app_id, list_filter(string_split(app_name, ' '), lambda w: regexp_matches(w, '^[vV][0-9]')
                    AND NOT regexp_full_match(w[2:], '{SEMVER}'))[1] AS word FROM silver_apps)
        SELECT app_id, 'approved_status' AS rule, approved_status AS value FROM j
          WHERE approved_status NOT IN ('Pending', 'Yes', 'No', 'Needs Review')
        UNION ALL SELECT app_id, 'persona', persona FROM j
          WHERE persona NOT IN ('Unassigned', 'Executive Leadership', 'Department Head', 'Operations Manager',
                                'Data Analyst', 'Frontline Worker', 'Sales Rep', 'Finance Controller')
        UNION ALL SELECT app_id, 'documentation_link', documentation_link FROM j
          WHERE documentation_link <> '' AND NOT starts_with(documentation_link, 'https://')
        UNION ALL SELECT app_id, 'kpi_definitions_link', kpi_definitions_link FROM j
          WHERE kpi_definitions_link <> '' AND NOT starts_with(kpi_definitions_link, 'https://')
        UNION ALL SELECT app_id, 'work_instructions_link', work_instructions_link FROM j
          WHERE work_instructions_link <> '' AND NOT starts_with(work_instructions_link, 'https://')
        UNION ALL SELECT app_id, 'environment', space_name FROM j WHERE approved_status = 'Yes' AND {restricted('space_name')}
        UNION ALL SELECT app_id, 'workspace_name', space_name FROM silver_apps
          JOIN (SELECT workspace_id, platform, workspace_name AS space_name FROM ({NAMING})) USING (workspace_id, platform)
        UNION ALL SELECT app_id, 'version', word FROM words WHERE word IS NOT NULL""",
    "review_audit_trail": f"""WITH {VALIDATED},
        steps AS (
          SELECT NULL AS edit_id, app_id, NULL AS editor, NULL AS submitted_at,
                 coalesce(approved_status, 'Pending') AS approved_status, coalesce(persona, 'Unassigned') AS persona,
                 coalesce(documentation_link, '') AS documentation_link,
                 coalesce(kpi_definitions_link, '') AS kpi_definitions_link,
                 coalesce(work_instructions_link, '') AS work_instructions_link FROM governance_records
          UNION ALL SELECT edit_id, app_id, editor, submitted_at, approved_status, persona, documentation_link,
                 kpi_definitions_link, work_instructions_link FROM accepted),
        fields AS (UNPIVOT steps ON approved_status, persona, documentation_link, kpi_definitions_link,
                   work_instructions_link INTO NAME field VALUE new_value),
        pairs AS (SELECT *, coalesce(lag(new_value) OVER (PARTITION BY app_id, field
                    ORDER BY submitted_at NULLS FIRST, edit_id),
                    CASE field WHEN 'approved_status' THEN 'Pending' WHEN 'persona' THEN 'Unassigned' ELSE '' END) AS old_value
                  FROM fields)
        SELECT edit_id, field, app_id, old_value, new_value, editor, submitted_at AS changed_at
        FROM pairs WHERE edit_id IS NOT NULL AND old_value <> new_value""",
    "access_routes": f"""WITH {OWNER_MATCH},
        held AS (SELECT n.login, g.workspace_id, g.platform, g.role FROM access_grants g LEFT JOIN named n ON g.user_id = n.user_id),
        granted AS (SELECT login, workspace_id, platform, count(*) AS grants,
                           coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles
                    FROM held GROUP BY ALL),
        owned AS (SELECT owner_login AS login, workspace_id, platform, count(*) AS owned_apps
                  FROM matched WHERE status = 'unique' GROUP BY ALL)
        SELECT coalesce(g.login, o.login) AS login, coalesce(g.workspace_id, o.workspace_id) AS workspace_id,
               coalesce(g.platform, o.platform) AS platform, coalesce(roles, []) AS roles, coalesce(grants, 0) AS grants,
               CASE WHEN grants > 0 THEN (SELECT count(*) FROM silver_apps a
                    WHERE a.workspace_id = g.workspace_id AND a.platform = g.platform) ELSE 0 END AS granted_apps,
               coalesce(owned_apps, 0) AS owned_apps
        FROM granted g FULL JOIN owned o ON g.login = o.login AND g.workspace_id = o.workspace_id AND g.platform = o.platform""",
    "review_rounds": f"""WITH {VALIDATED},
        edits AS (SELECT *, CAST(date_trunc('month', submitted_at) AS DATE) AS round FROM validated),
        won AS (SELECT * FROM edits WHERE len(reasons) = 0
                QUALIFY row_number() OVER (PARTITION BY app_id, round ORDER BY submitted_at DESC, edit_id DESC) = 1),
        states AS (
          SELECT round, {GOV_COLS} FROM won UNION ALL
          SELECT NULL, app_id, coalesce(approved_status, 'Pending'), coalesce(persona, 'Unassigned'),
                 coalesce(documentation_link, ''), coalesce(kpi_definitions_link, ''), coalesce(work_instructions_link, '')
          FROM governance_records),
        steps AS (SELECT round, app_id, approved_status,
                         [approved_status, persona, documentation_link, kpi_definitions_link, work_instructions_link] AS now,
                         coalesce(lag(now) OVER (PARTITION BY app_id ORDER BY round NULLS FIRST),
                                  ['Pending', 'Unassigned', '', '', '']) AS before FROM states),
        rounds AS (SELECT round, count(*) AS submitted, count(*) FILTER (WHERE len(reasons) = 0) AS accepted
                   FROM edits GROUP BY round),
        status AS (SELECT r.round, a.app_id, coalesce(arg_max(s.approved_status, coalesce(s.round, DATE '1900-01-01')), 'Pending') AS s
                   FROM rounds r CROSS JOIN silver_apps a
                   LEFT JOIN steps s ON s.app_id = a.app_id AND (s.round IS NULL OR s.round <= r.round) GROUP BY ALL)
        SELECT r.*, (SELECT count(*) FROM steps s WHERE s.round = r.round AND s.now <> s.before) AS changed,
               (SELECT count(*) FROM status s WHERE s.round = r.round AND s.s = 'Pending') AS pending,
               (SELECT count(*) FROM status s WHERE s.round = r.round AND s.s <> 'Pending') AS reviewed
        FROM rounds r""",
    "catalog_history": f"""WITH apps AS (
          SELECT app_id, extracted_at AS moment, app_name, workspace_id, owner_name AS app_owner_name,
                 {parse_ts('created_at')} AS created_at, platform
          FROM app_extracts WHERE app_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY app_id, extracted_at ORDER BY {APP_ORDER}) = 1),
        spaces AS (
          SELECT workspace_id, platform, extracted_at AS moment, workspace_name, workspace_type, department FROM bi_workspaces
          QUALIFY row_number() OVER (PARTITION BY workspace_id, platform, extracted_at
                  ORDER BY workspace_name NULLS LAST, workspace_type NULLS LAST, department NULLS LAST) = 1),
        moments AS (
          SELECT app_id, moment FROM apps UNION
          SELECT a.app_id, s.moment FROM apps a JOIN spaces s USING (workspace_id, platform) WHERE s.moment > a.moment),
        rows_ AS (
          SELECT m.app_id, m.moment, a.* EXCLUDE (app_id, moment), s.workspace_name AS space_name, s.workspace_type, s.department,
                 CASE WHEN s.workspace_id IS NULL THEN 'Unknown' ELSE {env_tag('s.workspace_name')} END AS environment
          FROM moments m ASOF JOIN apps a ON m.app_id = a.app_id AND m.moment >= a.moment
          ASOF LEFT JOIN spaces s ON a.workspace_id = s.workspace_id AND a.platform = s.platform AND m.moment >= s.moment),
        starts AS (
          SELECT * FROM rows_ r WINDOW w AS (PARTITION BY app_id ORDER BY moment) QUALIFY lag(r.moment) OVER w IS NULL
            OR (app_name, workspace_id, app_owner_name, created_at, platform, space_name, workspace_type, department, environment)
               IS DISTINCT FROM lag((app_name, workspace_id, app_owner_name, created_at, platform, space_name, workspace_type,
                                     department, environment)) OVER w)
        SELECT app_id, moment AS valid_from, lead(moment) OVER (PARTITION BY app_id ORDER BY moment) AS valid_to,
               * EXCLUDE (app_id, moment) FROM starts""",
}
QUERIES["facet_counts"] = f"""WITH {served_sql('dev_user')},
    chosen AS (SELECT *, platform IS NOT DISTINCT FROM 'Power BI' AS p, environment = 'PROD' AS e FROM served),
    options AS (SELECT facet, value FROM ({QUERIES['facet_options']}) UNION ALL
        SELECT 'persona', unnest(['Unassigned', 'Executive Leadership', 'Department Head', 'Operations Manager',
                                  'Data Analyst', 'Frontline Worker', 'Sales Rep', 'Finance Controller']))
    SELECT facet, value, CASE facet
        WHEN 'space_name' THEN (SELECT count(*) FROM chosen WHERE p AND e AND space_name = value)
        WHEN 'platform' THEN (SELECT count(*) FROM chosen WHERE e AND platform = value)
        WHEN 'environment' THEN (SELECT count(*) FROM chosen WHERE p AND environment = value)
        ELSE (SELECT count(*) FROM chosen WHERE p AND e AND persona = value) END AS apps
    FROM options"""
QUERIES["home_pages"] = f"""WITH {CATALOG},
    pins AS ({QUERIES['apply_favorite_toggles']}),
    visuals AS ({QUERIES['apply_visual_changes']}),
    pairs AS (SELECT DISTINCT user_email, app_id, {strip('user_email')} AS login FROM pins),
    seen AS (
      SELECT p.user_email, c.*, g.last_updated FROM pairs p JOIN catalog c USING (app_id) LEFT JOIN governance_records g USING (app_id)
      WHERE p.login IN (SELECT email FROM steward_list) OR {public('c.space_name')}
         OR lower(c.app_owner_name) = lower({display('p.login')}))
    SELECT user_email, 'pinned' AS section, CAST(row_number() OVER (PARTITION BY user_email
             ORDER BY last_updated DESC NULLS LAST, app_id) AS INTEGER) AS position, app_id,
           CASE WHEN platform = 'Power BI' THEN '\U0001F4CA' ELSE '\U0001F4C8' END || coalesce(' ' || app_name, '') AS label,
           CASE WHEN platform = 'Power BI' THEN 'https://app.powerbi.com/groups/' || workspace_id || '/reports/' || app_id
                ELSE 'https://your-tenant.eu.qlikcloud.com/sense/app/' || app_id END AS content,
           NULL AS grid_width, NULL AS height_px FROM seen
    UNION ALL
    SELECT user_email, 'visual', position, NULL, NULL, rendered_code, grid_width, height_px
    FROM ({QUERIES['user_visuals'].replace('FROM visual_embeds', 'FROM visuals')})"""

# The catalog after each month is built anew from all records that had arrived by its end.
CATALOG_REFRESH_RUNS = f"""WITH months AS (
      SELECT DISTINCT date_trunc('month', landed_at) AS run FROM app_extracts
      UNION SELECT date_trunc('month', extracted_at) FROM bi_workspaces),
    apps AS (
      SELECT m.run, a.* FROM months m JOIN app_extracts a ON a.landed_at < m.run + INTERVAL 1 MONTH AND a.app_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY m.run, app_id ORDER BY {APP_ORDER}) = 1),
    spaces AS (
      SELECT m.run, w.* FROM months m JOIN bi_workspaces w ON w.extracted_at < m.run + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.run, workspace_id, platform ORDER BY extracted_at DESC,
              workspace_name NULLS LAST, workspace_type NULLS LAST, department NULLS LAST) = 1),
    states AS (
      SELECT a.run, a.app_id, (a.app_name, a.workspace_id, a.owner_name, {parse_ts('a.created_at')}, a.platform) AS own,
             (w.workspace_name, w.workspace_type, w.department) AS space
      FROM apps a LEFT JOIN spaces w ON w.run = a.run AND w.workspace_id = a.workspace_id AND w.platform = a.platform),
    steps AS (
      SELECT *, lag(run) OVER w IS NULL AS new, own IS DISTINCT FROM lag(own) OVER w AS own_differs,
             space IS DISTINCT FROM lag(space) OVER w AS space_differs
      FROM states WINDOW w AS (PARTITION BY app_id ORDER BY run))
    SELECT CAST(m.run AS DATE) AS run, count(app_id) AS apps, count(*) FILTER (WHERE new) AS added,
           count(*) FILTER (WHERE NOT new AND (own_differs OR space_differs)) AS changed,
           count(*) FILTER (WHERE NOT new AND NOT own_differs AND space_differs) AS by_workspace
    FROM months m LEFT JOIN steps s ON s.run = m.run GROUP BY m.run"""
