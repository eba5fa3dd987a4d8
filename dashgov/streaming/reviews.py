"""Review state maintained from the stream of stewards' edits.

Within a micro-batch, an app's accepted edits are taken in (submitted_at,
edit_id) order; an edit is applied when it differs from the record it
replaces (the previous accepted edit, or the stored defaulted record). The
record then carries the last accepted values and ``last_updated`` is the
submission time of the last applied edit. Rejected edits go to a quarantine
table. Each batch writes only the records that it changes, under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashgov.operators.catalog import REVIEW_FIELDS, review_defaults
from dashgov.operators.governance import validate_edits
from dashgov.schemas import GOVERNANCE, REVIEW_EDITS
from dashgov.sources import storage
from dashgov.sources.changes import ChangeTable


def state_table(path: str) -> ChangeTable:
    """The current review record of each app."""
    return ChangeTable(path, ("app_id",), GOVERNANCE)


def merge_edits(state: DataFrame, batch: DataFrame, stewards: DataFrame, current_apps: DataFrame) -> tuple[
        DataFrame, DataFrame]:
    """The review records that the batch changes, and its rejected edits."""
    v = validate_edits(batch, stewards, current_apps)
    acc = v.where("accepted").select("app_id", "edit_id", "submitted_at", *REVIEW_FIELDS)
    stored = review_defaults(state.select("app_id", *REVIEW_FIELDS)).select(
        "app_id", *[F.col(c).alias("_s_" + c) for c in REVIEW_FIELDS])
    w = Window.partitionBy("app_id").orderBy("submitted_at", "edit_id")
    seq = acc.join(stored, "app_id", "left").select(
        "*", *[F.lag(c).over(w).alias("_p_" + c) for c in REVIEW_FIELDS], F.row_number().over(w).alias("_rn"))
    differs = None
    for c, d in zip(REVIEW_FIELDS, ["Pending", "Unassigned", "", "", ""]):
        prev = F.when(F.col("_rn") == 1, F.coalesce(F.col("_s_" + c), F.lit(d))).otherwise(F.col("_p_" + c))
        x = ~F.col(c).eqNullSafe(prev)
        differs = x if differs is None else (differs | x)
    applied = seq.where(differs)
    order = F.struct("submitted_at", "edit_id")
    last = applied.groupBy("app_id").agg(F.max(F.struct(order.alias("o"), F.col("submitted_at").alias("t"))).alias("_a"))
    final_vals = acc.groupBy("app_id").agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in REVIEW_FIELDS]))
                                           .alias("_v"))
    changed = last.join(final_vals, "app_id").select(
        "app_id", *[F.col("_v." + c).alias(c) for c in REVIEW_FIELDS], F.col("_a.t").alias("last_updated"))
    rejected = v.where(~F.col("accepted")).select("edit_id", "editor_email", "app_id", "reasons", "submitted_at")
    return changed, rejected


def start_review_stream(spark: SparkSession, landing: str, state_path: str, quarantine_path: str, checkpoint: str,
                        initial_governance: DataFrame, stewards: DataFrame, current_apps: DataFrame,
                        max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Run the edit stream (available-now) into the governance state table."""
    table = state_table(state_path)
    if table.newest_version(spark) is None:
        table.write(initial_governance, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed, rejected = merge_edits(table.read(spark, before=version), batch, stewards, current_apps)
        storage.publish(rejected, quarantine_path, version=version)
        table.write(changed, version)

    r = spark.readStream.schema(REVIEW_EDITS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
