"""Reads of landed provider exports and state tables, always with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dashgov.schemas import APP_ENTITY, TABLES


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (column pruning still applies)."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def json_scan(spark: SparkSession, path: str, multi_line: bool = False,
              schema: T.StructType | None = None) -> DataFrame:
    """Raw JSON payloads; schema inferred unless given.

    ``multi_line`` reads files that hold one pretty-printed JSON array or object;
    line mode would turn those into ``_corrupt_record`` rows. Scalars are kept as
    text so that a type drifting between batches never breaks the bronze table.
    """
    r = spark.read.option("multiLine", multi_line)
    if schema is not None:
        return r.schema(schema).json(path)
    return r.option("primitivesAsString", True).json(path)


def provider_extract(df: DataFrame, platform: str | None = None,
                     entity: T.StructType = APP_ENTITY) -> DataFrame:
    """One provider's export projected to the fixed entity schema.

    Columns the provider lacks become NULL; ``platform`` stamps the export's
    platform when the payload does not carry it.
    """
    cols = []
    for f in entity.fields:
        if f.name == "platform" and platform is not None:
            cols.append(F.lit(platform).alias("platform"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_providers(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack providers' tables by column name, keeping duplicates; missing columns become NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("no provider extracts to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
