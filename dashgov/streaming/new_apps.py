"""Newly seen apps per extract day from the stream of landed extracts.

Spark's state store keeps, per app, the first record seen so far (smallest
batch id, then earliest extraction); a late file that moves an app's first
day earlier simply lowers that minimum. Each micro-batch hands over only the apps
whose first record changed, and these are written under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashgov.schemas import APP_EXTRACTS, TS, L, S, struct_of
from dashgov.sources.changes import ChangeTable


def first_seen_table(path: str) -> ChangeTable:
    return ChangeTable(path, ("app_id",), struct_of(("app_id", S), ("batch_id", L), ("extracted_at", TS), ("platform", S)))


def first_seen_state(records: DataFrame) -> DataFrame:
    """Per app, the first record's batch_id, extracted_at and platform; works on streams and tables."""
    first = F.min(F.struct(F.col("batch_id"), F.col("extracted_at"), F.col("platform")))
    return records.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(first.alias("_first")) \
        .select("app_id", "_first.*")


def start_new_apps_stream(spark: SparkSession, landing: str, first_seen_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Keep the table of first records in ``first_seen_path`` current (available-now)."""
    r = spark.readStream.schema(APP_EXTRACTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    table = first_seen_table(first_seen_path)
    return first_seen_state(r.parquet(landing)).writeStream.outputMode("update") \
        .foreachBatch(lambda batch, batch_id: table.write(batch, batch_id + 1)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_new_app_counts(spark: SparkSession, first_seen_path: str) -> DataFrame:
    """New apps per extract day and platform."""
    return first_seen_table(first_seen_path).read(spark).groupBy("batch_id", "platform") \
        .agg(F.count(F.lit(1)).alias("new_apps"))
