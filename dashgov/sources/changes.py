"""Tables that are kept current by writing only the rows that changed.

Each write adds a version with its changed rows, so its size follows the change and not the table. A reader takes
the first row of each key, by default that of the highest version. After many versions the rows are merged
into a base, and later readers start from it. Writing a version again changes nothing, which makes a replay safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dashgov.operators.common import desc_number, pick_first
from dashgov.operators.membership import possibly_among
from dashgov.sources import storage

# Versions that readers put together before a write merges them.
MERGE_AFTER = 64


@dataclass(frozen=True)
class ChangeTable:
    """A table in the folder ``path`` with one current row for each value of ``keys``.

    ``order`` and ``ties`` rank a key's rows as in ``pick_first``.
    """

    path: str
    keys: tuple[str, ...]
    schema: T.StructType
    order: Callable[[], list[Column]] = lambda: desc_number("version")
    ties: tuple[str, ...] = ()

    def newest_version(self, spark: SparkSession) -> int | None:
        found = [t[0] for t in (storage.current_version(spark, p) for p in (self.path, f"{self.path}-base")) if t]
        return max(found, default=None)

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows of all versions, or those below ``before``, with their ``version``."""
        base = storage.current_version(spark, f"{self.path}-base")
        folders = [base[1]] if base else []
        folders += [folder for v, folder in storage.committed_versions(spark, self.path)
                    if (not base or v > base[0]) and (before is None or v < before)]
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``before``, those that the versions below it left.

        With ``among``, a table that has the keys, only rows with its keys are needed: few others are read.
        """
        rows = self.rows(spark, before)
        if among is not None:
            rows = possibly_among(rows, among, self.keys)
        values = [c for c in self.schema.names if c not in self.keys]
        return pick_first(rows, self.keys, self.order(), values, self.ties).select(*self.schema.names)

    def written(self, spark: SparkSession, version: int, more: Sequence[T.StructField] = ()) -> DataFrame:
        """The rows that were written as ``version``, with the columns ``more`` that were written beside them."""
        own = [path for v, path in storage.committed_versions(spark, self.path) if v == version]
        return spark.read.schema(T.StructType([*self.schema.fields, *more])).parquet(*own)

    def write(self, rows: DataFrame, version: int, more: Sequence[str] = ()) -> None:
        """Add ``rows``, at most one for each key, as ``version`` unless it was written before.

        The columns ``more`` are written too, but only ``written`` gives them back.
        """
        spark = rows.sparkSession
        done = [v for v, _ in storage.committed_versions(spark, self.path)]
        base = storage.current_version(spark, f"{self.path}-base")
        if version in done:
            return
        if base and version <= base[0]:
            raise ValueError(f"version {version} of {self.path} comes after a merge of versions up to {base[0]}")
        if len([v for v in done if not base or v > base[0]]) >= MERGE_AFTER and version > max(done):
            storage.publish(self.read(spark).withColumn("version", F.lit(max(done)).cast("long")), f"{self.path}-base", max(done))
        storage.publish(rows.select(*self.schema.names, *more, F.lit(version).cast("long").alias("version")), self.path, version)
