"""Land providers' raw JSON exports in named bronze tables that later layers read by name.

The tables are partitioned by load. Landing an app export again replaces its own load with the same rows, so
nothing is added and a stopped load is completed. Exports of workspaces, users and access grants grow file by
file: a list beside each table says which files belong to which load, files on it are skipped, and a load that
stopped is completed first.
"""

from __future__ import annotations

import datetime as _dt
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dashgov import schemas
from dashgov.operators import refine
from dashgov.operators.common import ntz_literal
from dashgov.sources import storage
from dashgov.sources.readers import json_scan, provider_extract, union_providers

# What the bronze table has from the start; other fields are added when an export brings them.
BRONZE = T.StructType([f for f in schemas.APP_EXTRACTS.fields if f.name not in ("tags", "landed_at")]
                      + [T.StructField("ingestion_timestamp", schemas.TS), T.StructField("source_system", schemas.S)])
_TYPES = {f.name: f.dataType for f in schemas.APP_EXTRACTS.fields}
# The records of the other exports, with their columns in bronze.
ENTITIES = {name: T.StructType(fields.fields + BRONZE.fields[-2:]) for name, fields in (
    ("workspaces", schemas.BI_WORKSPACES), ("users", schemas.DIRECTORY_USERS), ("access", schemas.ACCESS_GRANTS))}
# Text fields that some providers send as an object, and the member of the object that holds the text.
OBJECT_FIELDS = {"email": "address"}
_FILES = "file string, multi_line boolean"


def create_bronze(spark: SparkSession, table: str, location: str, schema: T.StructType = BRONZE) -> None:
    """Create the named bronze table at ``location`` unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `load` string) USING parquet "
              f"PARTITIONED BY (`load`) LOCATION '{location}'")


def land_export(spark: SparkSession, path: str, table: str, load: str, multi_line: bool = False,
                clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> None:
    """Land the JSON files in ``path`` as the load ``load`` of the named bronze table.

    Fields are learned from the files and matched by name: those the table lacks widen it, those the
    export lacks are NULL. ``multi_line`` is for files that hold one JSON array each.
    """
    export = json_scan(spark, path, multi_line)
    export = export.select(*[F.col(f"`{c}`").cast(_TYPES[c]) if c in _TYPES else F.col(f"`{c}`") for c in export.columns])
    _write_load(refine.audit_stamp(export, ntz_literal(clock)), table, load)


def _write_load(rows: DataFrame, table: str, load: str) -> None:
    """Replace one load of the named table, which gets the columns that it lacks."""
    spark = rows.sparkSession
    known = spark.table(table).columns
    for field in rows.schema.fields:
        if field.name not in known:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")
    rows = rows.select(*[F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in spark.table(table).schema.fields if f.name != "load"])
    rows.createOrReplaceTempView("landed_export")
    name = load.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`load` = '{name}') SELECT * FROM landed_export")
    spark.catalog.dropTempView("landed_export")


def _files(spark: SparkSession, path: str) -> list[str]:
    """The files in a folder and the folders below it, as paths that a reader takes literally."""
    found = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    return sorted(re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in found)


def _entity_records(spark: SparkSession, files: list[str], multi_line: bool, schema: T.StructType) -> DataFrame:
    """The records of JSON files: known fields in their types, other fields as text.

    Each field is read as text first, so that values keep their exact spelling. A number or time that cannot be
    read is NULL.
    """
    names = spark.read.option("multiLine", multi_line).option("primitivesAsString", True).json(files).columns
    types = {f.name: f.dataType for f in schema.fields[:-2]}
    wanted = list(dict.fromkeys([*types, *names]))
    raw = T.StructType([T.StructField(n, T.VariantType() if n in OBJECT_FIELDS else T.StringType()) for n in wanted])
    rows = spark.read.option("multiLine", multi_line).schema(raw).json(files)

    def value(name: str):
        c = F.col(f"`{name}`")
        if name in OBJECT_FIELDS:
            is_object = F.schema_of_variant(c).startswith("OBJECT")
            return F.when(is_object, F.try_variant_get(c, f"$.{OBJECT_FIELDS[name]}", "string")) \
                .otherwise(F.try_variant_get(c, "$", "string"))
        return c.try_cast(types[name]) if name in types else c

    return rows.select(*[value(n).alias(n) for n in wanted])


def land_entity(spark: SparkSession, path: str, table: str, landed: str, entity: str, multi_line: bool = False,
                clock: _dt.datetime = schemas.DEFAULT_CLOCK) -> int:
    """Land those JSON files in ``path`` that the named bronze table of an entity lacks; returns their number.

    ``entity`` is one of ``ENTITIES``. The folder ``landed`` keeps the list of landed files, one version for each
    load. It is written before the load's rows, so a load that stopped in between is known and completed by the
    next call. ``multi_line`` is for files that hold one JSON array each. One call at a time may land in a table.
    """
    def land(version: int, folder: str) -> None:
        listed = spark.read.schema(_FILES).parquet(folder).collect()  # the files of one load
        rows = _entity_records(spark, [r["file"] for r in listed], listed[0]["multi_line"], ENTITIES[entity])
        _write_load(refine.audit_stamp(rows, ntz_literal(clock)), table, str(version))

    complete = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    loads = storage.committed_versions(spark, landed)
    for version, folder in loads:
        if f"load={version}" not in complete:
            land(version, folder)
    new = spark.createDataFrame([(f, multi_line) for f in _files(spark, path)], _FILES)
    if loads:
        new = new.join(spark.read.schema(_FILES).parquet(*[folder for _, folder in loads]), "file", "left_anti")
    new, count = new.coalesce(1), new.count()
    if count:
        storage.publish(new, landed)
        land(*storage.current_version(spark, landed))
    return count


def read_entities(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The records of several entities' bronze tables, stacked; ``tables`` names the table of each entity."""
    return union_providers([provider_extract(spark.table(table), entity=ENTITIES[entity]).select(
        F.lit(entity).alias("entity"), "*") for entity, table in tables.items()])


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The bronze table's app records; fields that no export had are NULL."""
    found = spark.table(table)
    wanted = [f for f in schemas.APP_EXTRACTS.fields if f.name != "landed_at"] + BRONZE.fields[-2:]
    return found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in wanted])


def write_silver(spark: SparkSession, bronze: str, silver: str, location: str) -> DataFrame:
    """Write the named silver table of current apps at ``location`` from the named bronze table."""
    apps = refine.silver_apps(read_bronze(spark, bronze).withColumnRenamed("ingestion_timestamp", "landed_at"))
    apps.write.mode("overwrite").option("path", location).saveAsTable(silver)
    return spark.table(silver)
