"""A live feed of the pin and unpin requests that change something, with each dashboard's audience after the change.

A pin of a pinned dashboard and an unpin of an unpinned one give no row. What the next batch needs is kept in two
tables, whether each pair is pinned and how many users have each app pinned; a batch writes only the pairs
and apps that it changes. Every table has the batch's id as its version, and a batch reads what the versions before
its own left, so a batch that was stopped half way is repeated with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashgov.operators.personal import PAIR
from dashgov.schemas import FAVORITE_TOGGLES, PIN_CHANGES, B, L, S, struct_of
from dashgov.sources import storage
from dashgov.sources.changes import ChangeTable


def _pairs(folder: str) -> ChangeTable:
    return ChangeTable(f"{folder}/pairs", tuple(PAIR), struct_of(("user_email", S), ("app_id", S), ("pinned", B)))


def _audiences(folder: str) -> ChangeTable:
    return ChangeTable(f"{folder}/audiences", ("app_id",), struct_of(("app_id", S), ("audience", L)))


def pin_changes(batch: DataFrame, pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    """The requests of ``batch`` that change whether their pair is pinned, in ``seq`` order.

    ``pairs`` and ``audiences`` are the state before the batch. The windows see one batch's rows only.
    """
    known = batch.join(pairs.withColumnRenamed("pinned", "_before"), PAIR, "left")
    own = Window.partitionBy(*PAIR).orderBy("seq")
    before = F.coalesce(F.lag("is_adding").over(own), "_before", F.lit(False))
    changed = known.withColumn("_before", before).where(F.col("is_adding") != F.col("_before"))
    step = F.when(F.col("is_adding"), 1).otherwise(-1)
    moved = F.sum(step).over(Window.partitionBy("app_id").orderBy("seq"))
    return changed.join(audiences.withColumnRenamed("audience", "_audience"), "app_id", "left").select(
        "seq", *PAIR, F.col("is_adding").alias("pinned"),
        (F.coalesce("_audience", F.lit(0)) + moved).cast("long").alias("audience"), "requested_at")


def start_pin_feed(spark: SparkSession, landing: str, folder: str, checkpoint: str, initial_pins: DataFrame,
                   max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Turn the toggles that land in ``landing`` into the feed in ``folder`` (available-now)."""
    pairs, audiences = _pairs(folder), _audiences(folder)
    if audiences.newest_version(spark) is None:
        pinned = initial_pins.select(*PAIR).distinct()
        pairs.write(pinned.withColumn("pinned", F.lit(True)), 0)
        audiences.write(pinned.groupBy("app_id").agg(F.count(F.lit(1)).alias("audience")), 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = pin_changes(batch, pairs.read(spark, before=version), audiences.read(spark, before=version))
        storage.publish(rows, f"{folder}/feed", version)
        done = [path for v, path in storage.committed_versions(spark, f"{folder}/feed") if v == version]
        written = spark.read.schema(PIN_CHANGES).parquet(*done)
        pairs.write(written.groupBy(*PAIR).agg(F.max_by("pinned", "seq").alias("pinned")), version)
        audiences.write(written.groupBy("app_id").agg(F.max_by("audience", "seq").alias("audience")), version)

    r = spark.readStream.schema(FAVORITE_TOGGLES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def read_pin_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the feed so far."""
    done = [path for _, path in storage.committed_versions(spark, f"{folder}/feed")]
    return spark.read.schema(PIN_CHANGES).parquet(*done) if done else spark.createDataFrame([], PIN_CHANGES)
