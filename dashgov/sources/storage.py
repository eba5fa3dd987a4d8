"""Table storage on plain parquet folders.

Parquet has no ``MERGE`` or transactional overwrite, and overwriting a folder
that the same plan reads destroys the input. State and layer tables are
therefore *snapshot tables*: each write goes to a new version folder
``<table>/v=<version>-<token>`` and becomes visible only once the job's commit
has written ``_SUCCESS`` into it. Readers always take the highest committed
version, so they see either the previous or the new table, never a partial one.
Uncommitted folders of a failed attempt are ignored and never reused. Two writers at once get different
numbers, so both tables are kept and the one with the higher number is current.

Append-only tables (bronze) get a folder of their own for each load. A parquet
write moves its files into place one by one, so a stopped load may leave some of
its rows behind; only loads with ``_SUCCESS`` count, and the others are landed anew.
Loads are read together with ``mergeSchema``, so that one with a new column widens
the table.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Local file systems look for a file and create it in two steps, so threads of one process take turns.
_CLAIMING = threading.Lock()
_VERSION = re.compile(r"^v=(\d+)-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Committed versions of a snapshot table as ``(version, folder)``, oldest first."""
    out = []
    for name in list_children(spark, table_path):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{table_path}/{name}/_SUCCESS"):
            out.append((int(m.group(1)), f"{table_path}/{name}"))
    return sorted(out)


def current_version(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    v = committed_versions(spark, table_path)
    return v[-1] if v else None


def _claim_next(spark: SparkSession, table_path: str, version: int) -> int:
    """The first number from ``version`` on that no other writer has taken; creating its marker file takes it."""
    while True:
        fs, marker = _fs(spark, f"{table_path}/_claims/{version}")
        try:
            with _CLAIMING:
                created = fs.createNewFile(marker)
            if created:
                return version
        except Py4JJavaError:  # some file systems fail instead when another writer creates it meanwhile
            if not fs.exists(marker):
                raise
        version += 1


def publish(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as the next committed version of a snapshot table and return its number.

    With an explicit ``version`` (a streaming batch id, say) the write is skipped
    when that version is already committed, which makes replays idempotent.
    """
    spark = df.sparkSession
    cur = current_version(spark, table_path)
    if version is None:
        version = _claim_next(spark, table_path, (cur[0] + 1) if cur else 1)
    elif any(v == version for v, _ in committed_versions(spark, table_path)):
        return version
    folder = f"{table_path}/v={version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return version


def read_snapshot(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current committed version of a snapshot table."""
    cur = current_version(spark, table_path)
    if cur is None:
        raise FileNotFoundError(f"no committed version of {table_path}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(cur[1])


def ensure_table(spark: SparkSession, table_path: str, schema: T.StructType) -> bool:
    """Create an empty version 1 of a snapshot table if it has no committed version.

    Existing versions are never touched. Returns True when the table was created.
    """
    if current_version(spark, table_path) is not None:
        return False
    publish(spark.createDataFrame([], schema), table_path, version=1)
    return True


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Names of the loads of an append-only table that were written completely."""
    return sorted(n for n in list_children(spark, f"{path}/rows") if path_exists(spark, f"{path}/rows/{n}/_SUCCESS"))


def append(df: DataFrame, path: str, batch_key: Sequence[str] = ()) -> None:
    """Add a load to an append-only table; it becomes visible all at once.

    The distinct values of ``batch_key`` are listed beside the rows first, for ``landed_batches``.
    """
    load = f"load-{uuid.uuid4().hex[:12]}"
    if batch_key:
        df.select(*batch_key).distinct().write.parquet(f"{path}/batches/{load}")
    df.write.parquet(f"{path}/rows/{load}")


def landed_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Batch keys of the committed loads, without a read of their rows; None before the first load."""
    loads = committed_loads(spark, path)
    return spark.read.parquet(*[f"{path}/batches/{n}" for n in loads]) if loads else None


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all committed loads, with the columns of any of them; no rows of ``schema`` before the first load."""
    loads = [f"{path}/rows/{n}" for n in committed_loads(spark, path)]
    return spark.read.option("mergeSchema", True).parquet(*loads) if loads else spark.createDataFrame([], schema)


def input_fingerprint(spark: SparkSession, *tables: DataFrame) -> str:
    """A text that changes when files of the tables are added, removed or replaced."""
    files = sorted(f for t in tables for f in t.inputFiles())
    marks = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        fs, p = _fs(spark, folder)
        marks += [str(fs.getContentSummary(p).getLength()), str(fs.getFileStatus(p).getModificationTime())]
    return hashlib.sha256("\n".join(files + marks).encode()).hexdigest()[:16]
