"""Tables that jobs write between their steps."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from dashgov.session import materialize


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the session holds on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f.rsplit("/", 1)[-1] for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was = spark.conf.get(setting)
    table, _ = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevens")
    for _ in range(100):  # they are removed in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(setting) == was
    assert len(table.collect()) == 7
