"""Keep the gold catalog current from newly arrived records, without rebuilding it.

Three tables of changes hold each app's and each workspace's current record and each app's catalog row. A refresh
looks at the records that arrived, finds the apps that they touch, directly or through their workspace, and writes
only the catalog rows that are new or differ. The catalog is then that of a full build from all records so far.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dashgov import schemas
from dashgov.operators import refine
from dashgov.operators.common import better_rows, desc_nulls_last
from dashgov.operators.membership import possibly_among
from dashgov.session import run_folder
from dashgov.sources import storage
from dashgov.sources.changes import ChangeTable
from dashgov.sources.readers import read_table
from dashgov.streaming import silver_merge

WORKSPACE_KEY = ("workspace_id", "platform")
WORKSPACE_PAYLOAD = ("workspace_name", "workspace_type", "department")
OWN_COLUMNS = ["app_name", "workspace_id", "app_owner_name", "created_at", "platform"]
REFRESH_RUN = "run date, apps long, added long, changed long, by_workspace long"


def _workspace_order():
    return desc_nulls_last("extracted_at")


def workspace_table(folder: str) -> ChangeTable:
    """The current raw record of each workspace."""
    schema = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.BI_WORKSPACES.fields if f.name != "batch_id"])
    return ChangeTable(f"{folder}/workspaces", WORKSPACE_KEY, schema, _workspace_order, WORKSPACE_PAYLOAD)


def catalog_table(folder: str) -> ChangeTable:
    """The catalog that refreshes keep current; each app's newest row counts."""
    return ChangeTable(f"{folder}/catalog", ("app_id",), schemas.CATALOG)


def _newer_workspaces(stored: DataFrame, records: DataFrame) -> DataFrame:
    return better_rows(stored, records, WORKSPACE_KEY, _workspace_order(), [*WORKSPACE_PAYLOAD, "extracted_at"], WORKSPACE_PAYLOAD)


def refresh_catalog(spark: SparkSession, folder: str, app_records: DataFrame, workspace_records: DataFrame,
                    version: int) -> DataFrame:
    """Take newly arrived records into the catalog in ``folder`` as ``version``, higher than those before.

    Returns the catalog rows written, with ``_before``, the row that each replaces. A refresh that was stopped
    can be repeated under its version.
    """
    apps, spaces, catalog = silver_merge.state_table(f"{folder}/apps"), workspace_table(folder), catalog_table(folder)
    apps.write(silver_merge.newer_records(apps.read(spark, version, among=app_records), app_records), version)
    spaces.write(_newer_workspaces(spaces.read(spark, version, among=workspace_records), workspace_records), version)
    arrived, current = spaces.written(spark, version), [*WORKSPACE_KEY, *WORKSPACE_PAYLOAD]
    moved = arrived.select(*current).subtract(spaces.read(spark, version, among=arrived).select(*current))
    # An app's own columns are those of its new record, or else those that the catalog has.
    own = refine.conform_apps(apps.written(spark, version)).select("app_id", F.struct(*OWN_COLUMNS).alias("_own"))
    touched = own.select("app_id").unionByName(
        possibly_among(catalog.rows(spark, version), moved, WORKSPACE_KEY).select("app_id"))
    before = catalog.read(spark, version, among=touched).select("app_id", F.struct(*schemas.CATALOG.names).alias("_before"))
    records = before.join(own, "app_id", "full").select("app_id", "_before", F.coalesce(
        "_own", F.struct(*[F.col(f"_before.{c}").alias(c) for c in OWN_COLUMNS])).alias("_own")).select("app_id", "_before", "_own.*")
    rows = refine.build_catalog(records, refine.silver_workspaces(spaces.read(spark)), more=["_before"])
    catalog.write(rows.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*schemas.CATALOG.names))),
                  version, more=["_before"])
    return catalog.written(spark, version, more=[T.StructField("_before", schemas.CATALOG)])


def catalog_refresh_runs(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Refresh the catalog month by month from the records that arrived, and report what each refresh changed.

    App records arrive when they land, workspace records when they are extracted. The row of the report is written
    last: a run without one is finished by the next call, and finished runs are not repeated.
    """
    state_root = state_root or run_folder(spark, "catalog_refresh")
    month = lambda arrival: F.trunc(F.to_date(arrival), "month").alias("run")
    apps = read_table(spark, root, "app_extracts").select("*", month("landed_at"))
    spaces = read_table(spark, root, "bi_workspaces").select("*", month("extracted_at"))
    reports = f"{state_root}/runs"
    done = {v: path for v, path in storage.committed_versions(spark, reports)}
    # One value per calendar month.
    months: list[_dt.date] = [m for (m,) in apps.select("run").union(spaces.select("run")).distinct().orderBy("run").collect()]
    total = 0
    for run in months:
        version = run.year * 100 + run.month
        if version in done:
            total = spark.read.schema(REFRESH_RUN).parquet(done[version]).first().apps
            continue
        arrived = F.col("run") == F.lit(run)
        changed = refresh_catalog(spark, state_root, apps.where(arrived), spaces.where(arrived), version)
        new = F.col("_before").isNull()
        own = F.struct(*OWN_COLUMNS).eqNullSafe(F.struct(*[F.col(f"_before.{c}").alias(c) for c in OWN_COLUMNS]))
        counts = changed.agg(F.count_if(new).alias("added"), F.count_if(~new).alias("changed"),
                             F.count_if(~new & own).alias("by_workspace")).first()
        total += counts.added
        storage.publish(spark.createDataFrame([(run, total, *counts)], REFRESH_RUN), reports, version)
    done = [path for _, path in storage.committed_versions(spark, reports)]
    return spark.read.schema(REFRESH_RUN).parquet(*done) if done else spark.createDataFrame([], REFRESH_RUN)
