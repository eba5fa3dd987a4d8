"""Only rows that may have a wanted key go on to an exact join."""

from __future__ import annotations

from pyspark.sql import functions as F

from dashgov import schemas
from dashgov.operators.membership import possibly_among, without_keys
from dashgov.session import run_folder
from dashgov.sources.changes import ChangeTable


def test_rows_of_a_set_pass_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.col("id").cast("string").alias("x"))
    rows = rows.unionByName(rows.where("k < 5"))
    keys = rows.where("k % 100 = 0").select("k", "x")
    found = [r.k for r in possibly_among(rows, keys, ["k", "x"]).collect()]
    assert set(range(100, 20_000, 100)) <= set(found) and len(found) < 300
    left = sorted((r.k or 0, r.x) for r in without_keys(rows, keys.select("k"), ["k"]).collect())
    assert left == sorted([(i, str(i)) for i in range(20_000) if i % 100 or i == 0] + [(i, str(i)) for i in range(1, 5)])
    assert without_keys(rows, keys.where("false"), ["k"]).count() == rows.count()


def test_a_change_table_reads_the_newest_rows_of_a_few_keys(spark):
    table = ChangeTable(f"{run_folder(spark, 'test-among')}/t", ("k",), schemas.struct_of(("k", schemas.L), ("x", schemas.S)))
    for version in (1, 2):
        table.write(spark.range(0, 10_000, version).select(F.col("id").alias("k"), F.lit(f"v{version}").alias("x")), version)
    found = {r.k: r.x for r in table.read(spark, among=spark.range(10).select(F.col("id").alias("k"))).collect()}
    assert len(found) < 50
    assert [found[k] for k in range(10)] == ["v2", "v1"] * 5
