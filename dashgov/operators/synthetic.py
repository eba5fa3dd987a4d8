"""Stand-in metadata of any size for scale tests, generated as Spark jobs.

Every draw is a hash of ``(seed, platform, field, row number)``, so the same
parameters give the same rows whatever the partitioning (``rand(seed)`` would
not). Values drawn from the source tables (departments, regions, workspaces,
users) are numbered once by a global order and picked by joining on a drawn
index; nothing is collected to the driver except counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.operators.common import ntz_literal
from dashgov.operators.ordering import position_in_order
from dashgov.schemas import ACCESS_ROLES, DEFAULT_CLOCK

# Workspace types by platform family, as the source platforms report them.
QLIK_SPACE_TYPES = ["Shared", "Managed", "Personal"]
OTHER_SPACE_TYPES = ["Workspace", "Premium Workspace"]
# Environment tags and their weights (percent).
ENVIRONMENT_WEIGHTS = [("PROD", 70), ("UAT", 20), ("DEV", 10)]
# Access roles and their weights (percent).
ROLE_WEIGHTS = list(zip(ACCESS_ROLES, [60, 20, 10, 10]))
# Regions used when the source names carry none.
FALLBACK_REGIONS = ["Nordics", "Iberia", "Benelux", "Pacific"]
# What kind of dashboard it is, after the metric in an app's name.
VIEW_TYPES = ["Monthly", "Live Board", "Drilldown", "Benchmark", "Summary"]
# Metrics by the department of the workspace.
DEPARTMENT_METRICS = {
    "Brand": ["Ad Recall", "Share of Voice", "Sponsorship Reach"],
    "Commercial": ["Order Intake", "Price Realisation", "Offer Win Rate"],
    "Executive": ["Group Targets", "Risk Register", "Programme Status"],
    "Finance": ["Receivables Age", "Budget Variance", "Working Capital"],
    "Logistics": ["Truck Fill", "On-Time Delivery", "Stock Days"],
    "People": ["Sick Leave", "Open Positions", "Training Hours"],
    "Plant": ["Scrap Rate", "Line Stops", "Energy per Unit"],
    "Purchasing": ["Supplier Lead Time", "Contract Coverage", "Spend under Contract"],
    "Service": ["First-Call Fixes", "Ticket Age", "Spare Part Demand"],
    "Technology": ["Patch Backlog", "Build Failures", "Licence Use"],
}
# Metrics of any other department, after its name.
GENERIC_METRIC_STEMS = ["Costs per Month", "Workload", "Open Actions"]
# Name parts of generated people (invented).
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Farid", "Greta", "Hugo", "Ilse", "Joost", "Kira", "Lars",
               "Mina", "Nils", "Oona", "Pavel", "Quinn", "Rosa", "Stig", "Tove", "Ulla", "Vito", "Wanda", "Yusuf"]
LAST_NAMES = ["Aldmoor", "Brackwell", "Corrand", "Dunmere", "Elderby", "Fenwold", "Garrow", "Hollin", "Ivesby",
              "Jarrow", "Kestrel", "Lowther", "Marchby", "Norwell", "Osgrove", "Pellham", "Quarry", "Redmayne",
              "Stanwick", "Thorne"]


def draw(seed: int, scope: str, field: str, row: Column) -> Column:
    """A non-negative 63-bit pseudo-random draw fixed by seed, scope, field and row number."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(scope), F.lit(field), row), F.lit(2 ** 62))


def unit_percent(seed: int, scope: str, field: str, row: Column) -> Column:
    return F.pmod(draw(seed, scope, field, row), F.lit(100))


def guid(seed: int, scope: str, kind: str, row: Column) -> Column:
    """GUID-formatted text from a SHA-256 of the draw inputs (collisions are negligible)."""
    h = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(scope), F.lit(kind), row.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def weighted(u: Column, weights: list[tuple[str, int]]) -> Column:
    """Pick a value by cumulative percentage weights from a draw in [0, 100)."""
    out, acc = None, 0
    for value, w in weights:
        acc += w
        out = F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value))
    return out.otherwise(F.lit(weights[-1][0]))


def pick(values: list[str], d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(d, F.lit(len(values))) + 1).cast("int"))


def indexed_domain(values: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct values numbered 0..n-1 in binary order, and n."""
    d = values.select(col).where(F.col(col).isNotNull()).distinct()
    d = position_in_order(d, [col]).select((F.col("position") - 1).cast("long").alias("_idx"), col)
    return d, d.count()


def generate_workspaces(spark: SparkSession, workspaces: DataFrame, n: int, platform: str,
                        seed: int = 42) -> DataFrame:
    """``n`` workspaces of one platform named '<department> Analytics - <region> [<ENV>]'."""
    scope = f"ws|{platform}"
    depts, nd = indexed_domain(workspaces, "department")
    regions_src = workspaces.select(
        F.regexp_extract("workspace_name", r"^.+ Analytics - (.+?) \[[A-Za-z]*\]", 1).alias("region")) \
        .where(F.col("region") != "")
    regions, nr = indexed_domain(regions_src, "region")
    if nr == 0:
        regions = spark.createDataFrame(list(enumerate(FALLBACK_REGIONS)), "_idx long, region string")
        nr = len(FALLBACK_REGIONS)
    if nd == 0 or n <= 0:
        return spark.createDataFrame([], "workspace_id string, workspace_name string, workspace_type string, "
                                         "platform string, department string")
    row = F.col("id")
    base = spark.range(n).select(
        "id", guid(seed, scope, "id", row).alias("workspace_id"),
        F.pmod(draw(seed, scope, "department", row), F.lit(nd)).alias("_d"),
        F.pmod(draw(seed, scope, "region", row), F.lit(nr)).alias("_r"),
        weighted(unit_percent(seed, scope, "environment", row), ENVIRONMENT_WEIGHTS).alias("_env"),
        pick(QLIK_SPACE_TYPES if platform == "Qlik" else OTHER_SPACE_TYPES,
             draw(seed, scope, "type", row)).alias("workspace_type"))
    j = base.join(depts.withColumnRenamed("_idx", "_d"), "_d").join(regions.withColumnRenamed("_idx", "_r"), "_r")
    name = F.concat(F.col("department"), F.lit(" Analytics - "), F.col("region"), F.lit(" ["), F.col("_env"),
                    F.lit("]"))
    return j.select("workspace_id", name.alias("workspace_name"), "workspace_type", F.lit(platform).alias("platform"),
                    "department")


def _metrics_for(department: Column) -> Column:
    known = F.create_map(*[x for k, v in DEPARTMENT_METRICS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    generic = F.transform(F.array(*map(F.lit, GENERIC_METRIC_STEMS)),
                          lambda s: F.concat(F.coalesce(department, F.lit("General")), F.lit(" "), s))
    return F.coalesce(F.element_at(known, F.coalesce(department, F.lit(""))), generic)


def generate_apps(spark: SparkSession, current_workspaces: DataFrame, n: int, seed: int = 42,
                  clock: _dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """``n`` apps on existing workspaces, chosen uniformly, named after the workspace's department."""
    ws = current_workspaces.select("workspace_id", "platform", "department") \
        .where(F.col("workspace_id").isNotNull())
    ws = position_in_order(ws, ["workspace_id", "platform"]).withColumn("_w", F.col("position") - 1) \
        .drop("position")
    nw = ws.count()
    if nw == 0 or n <= 0:
        return spark.createDataFrame([], "app_id string, app_name string, workspace_id string, owner_name string, "
                                         "created_at timestamp_ntz, platform string")
    scope, row = "app", F.col("id")
    base = spark.range(n).select(
        "id", guid(seed, scope, "id", row).alias("app_id"),
        F.pmod(draw(seed, scope, "workspace", row), F.lit(nw)).alias("_w"),
        draw(seed, scope, "metric", row).alias("_m"),
        pick(VIEW_TYPES, draw(seed, scope, "type", row)).alias("_type"),
        F.concat(pick(FIRST_NAMES, draw(seed, scope, "first", row)), F.lit(" "),
                 pick(LAST_NAMES, draw(seed, scope, "last", row))).alias("owner_name"),
        F.timestamp_add("SECOND", -(F.pmod(draw(seed, scope, "created", row), F.lit(365 * 86400)) + 1),
                        ntz_literal(clock)).alias("created_at"))
    j = base.join(ws, "_w")
    metrics = _metrics_for(F.col("department"))
    metric = F.element_at(metrics, (F.pmod(F.col("_m"), F.size(metrics)) + 1).cast("int"))
    return j.select("app_id", F.concat(metric, F.lit(" "), F.col("_type")).alias("app_name"), "workspace_id",
                    "owner_name", "created_at", "platform")


def generate_users(spark: SparkSession, users: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` directory users with unique e-mails on the directory's domains."""
    domains_src = users.select(F.lower(F.regexp_extract(F.trim("email"), r"@([^@\s]+)$", 1)).alias("domain")) \
        .where(F.col("domain") != "")
    domains, ndom = indexed_domain(domains_src, "domain")
    if ndom == 0:
        domains = spark.createDataFrame([(0, "example.com")], "_idx long, domain string")
        ndom = 1
    scope, row = "user", F.col("id")
    first = pick(FIRST_NAMES, draw(seed, scope, "first", row))
    last = pick(LAST_NAMES, draw(seed, scope, "last", row))
    base = spark.range(max(n, 0)).select(
        "id", guid(seed, scope, "id", row).alias("user_id"),
        F.concat(first, F.lit(" "), last).alias("user_name"),
        F.pmod(draw(seed, scope, "domain", row), F.lit(ndom)).alias("_idx"),
        F.lower(F.concat(pick(FIRST_NAMES, draw(seed, scope, "mail_first", row)), F.lit("."),
                         pick(LAST_NAMES, draw(seed, scope, "mail_last", row)), F.lit("."),
                         row.cast("string"))).alias("_local"))
    j = base.join(domains, "_idx")
    return j.select("user_id", "user_name", F.concat("_local", F.lit("@"), "domain").alias("email"))


def generate_access(spark: SparkSession, users: DataFrame, current_workspaces: DataFrame, n: int, seed: int = 42,
                    clock: _dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """``n`` grants linking existing users to existing workspaces, drawn with replacement."""
    u = position_in_order(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), ["user_id"]) \
        .select((F.col("position") - 1).alias("_u"), "user_id")
    w = position_in_order(current_workspaces.select("workspace_id").where(F.col("workspace_id").isNotNull())
                          .distinct(), ["workspace_id"]).select((F.col("position") - 1).alias("_w"), "workspace_id")
    nu, nw = u.count(), w.count()
    if nu == 0 or nw == 0 or n <= 0:
        return spark.createDataFrame([], "assignment_id string, workspace_id string, user_id string, role string, "
                                         "granted_at string")
    month_start = _dt.datetime(clock.year, clock.month, 1)
    nxt = _dt.datetime(clock.year + (clock.month == 12), clock.month % 12 + 1, 1)
    span = int((nxt - month_start).total_seconds())
    scope, row = "access", F.col("id")
    base = spark.range(n).select(
        guid(seed, scope, "id", row).alias("assignment_id"),
        F.pmod(draw(seed, scope, "user", row), F.lit(nu)).alias("_u"),
        F.pmod(draw(seed, scope, "workspace", row), F.lit(nw)).alias("_w"),
        weighted(unit_percent(seed, scope, "role", row), ROLE_WEIGHTS).alias("role"),
        F.date_format(F.timestamp_add("SECOND", F.pmod(draw(seed, scope, "granted", row), F.lit(span)),
                                      ntz_literal(month_start)), "yyyy-MM-dd'T'HH:mm:ss").alias("granted_at"))
    j = base.join(u, "_u").join(w, "_w")
    return j.select("assignment_id", "workspace_id", "user_id", "role", "granted_at")
