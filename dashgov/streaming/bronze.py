"""Continuous bronze ingestion of landed app extract files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashgov.operators.refine import audit_stamp
from dashgov.schemas import APP_EXTRACTS


def start_bronze_stream(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every landed file to bronze exactly once, stamped with its landing time.

    The declared schema includes ``tags``; files landed before the field
    existed read it as NULL. The parquet sink's commit log makes each
    micro-batch visible atomically and never twice.
    """
    r = spark.readStream.schema(APP_EXTRACTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    src = r.parquet(landing)
    stamped = audit_stamp(src, F.col("landed_at")).drop("landed_at")
    w = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(bronze_path)
