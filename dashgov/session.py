"""Session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against: adaptive execution (runtime broadcast of
# small sides, skew-join splitting, partition coalescing) and UTC wall times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "dashgov") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


_WORK_KEY = "dashgov.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, which happens only on a local master (tests,
    development), a fresh local folder is set; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    d = spark.conf.get(_WORK_KEY, None)
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="dashgov-")
    spark.sparkContext.setCheckpointDir(d + "/rdd")
    spark.conf.set(_WORK_KEY, d)
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


# Spark frees the shuffle files of a query when it ends, not when the driver happens to collect garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df, name: str):
    """Write ``df`` as a parquet table in a new folder of the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows once
    (a reliable checkpoint of an unpersisted plan computes it twice: once for
    the action, once to write the files). The reread plan also carries exact
    sizes for adaptive execution. The shuffle files behind the table are freed at once, so a job
    of many steps holds those of one step only. Returns ``(table, folder)``.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(folder), folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run created with ``materialize`` once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
