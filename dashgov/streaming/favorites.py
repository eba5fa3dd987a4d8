"""Favorites state maintained from the ordered stream of pin and unpin requests.

The state holds one row per pinned pair with its row count. A micro-batch
(in ``seq`` order after earlier batches) changes a pair as follows: an unpin
in the batch resets it to the pins after the batch's last unpin; otherwise
the batch's pins are added. Only the pairs that a batch names are written, under
the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dashgov.operators.personal import PAIR
from dashgov.schemas import FAVORITE_TOGGLES
from dashgov.sources.changes import ChangeTable

STATE_SCHEMA = T.StructType([T.StructField("user_email", T.StringType()), T.StructField("app_id", T.StringType()),
                             T.StructField("pins", T.LongType())])


def state_table(path: str) -> ChangeTable:
    return ChangeTable(path, tuple(PAIR), STATE_SCHEMA)


def initial_state(pins: DataFrame) -> DataFrame:
    return pins.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pins"))


def merge_toggles(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The pairs that an ordered batch of toggles names, with their new row counts; 0 for an unpinned one."""
    last = batch.groupBy(*PAIR).agg(F.max(F.when(~F.col("is_adding"), F.col("seq"))).alias("_last_unpin"))
    after = batch.where("is_adding").join(last, PAIR).where(
        F.col("_last_unpin").isNull() | (F.col("seq") > F.col("_last_unpin"))) \
        .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_added"))
    j = last.join(after, PAIR, "left").join(state, PAIR, "left")
    pins = F.when(F.col("_last_unpin").isNotNull(), F.lit(0)).otherwise(F.coalesce("pins", F.lit(0))) + \
        F.coalesce("_added", F.lit(0))
    return j.select(*PAIR, pins.cast("long").alias("pins"))


def start_favorites_stream(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
                           initial_pins: DataFrame, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Run the toggle stream (available-now) into the favorites state table."""
    table = state_table(state_path)
    if table.newest_version(spark) is None:
        table.write(initial_state(initial_pins), 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_toggles(table.read(spark, before=batch_id + 1), batch), batch_id + 1)

    r = spark.readStream.schema(FAVORITE_TOGGLES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def read_favorites_state(spark: SparkSession, state_path: str) -> DataFrame:
    return state_table(state_path).read(spark).where("pins > 0")
