"""Incremental upkeep of silver apps: merge each new batch of records instead of rebuilding.

The merge state keeps each app's current raw record (with its ordering
columns), so a late-landing older record loses against the stored newer one
by the same rule as a full rebuild. A batch writes only the records that replace
a stored one or are new; batches may come in any order, and a batch merged again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dashgov import schemas
from dashgov.operators.refine import APP_PAYLOAD, app_record_order, conform_apps
from dashgov.operators.common import better_rows
from dashgov.sources import storage
from dashgov.sources.changes import ChangeTable

STATE_COLUMNS = ["app_id", *APP_PAYLOAD, "extracted_at", "landed_at"]


def state_table(path: str) -> ChangeTable:
    """The current raw record of each app, whatever the order in which batches were merged."""
    fields = {f.name: f.dataType for f in schemas.APP_EXTRACTS.fields}
    schema = schemas.struct_of(*[(c, fields[c]) for c in STATE_COLUMNS])
    return ChangeTable(path, ("app_id",), schema, app_record_order, tuple(APP_PAYLOAD))


def newer_records(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The apps' best records of ``batch`` that are better than those in ``state``."""
    return better_rows(state, batch.where("app_id IS NOT NULL"), ["app_id"], app_record_order(), STATE_COLUMNS[1:], APP_PAYLOAD)


def apply_batch(spark: SparkSession, state_path: str, batch: DataFrame, batch_number: int) -> bool:
    """Merge one batch under its number (>= 1); returns False when it was already merged."""
    table = state_table(state_path)
    if any(v == batch_number for v, _ in storage.committed_versions(spark, state_path)):
        return False
    table.write(newer_records(table.read(spark, among=batch), batch), batch_number)
    return True


def read_silver(spark: SparkSession, state_path: str) -> DataFrame:
    return conform_apps(state_table(state_path).read(spark))
