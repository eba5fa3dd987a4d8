"""Landing survives stopped loads, and written tables can be read back."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from dashgov import schemas
from dashgov.functions import parse_iso_timestamp
from dashgov.operators.ordering import position_in_order
from dashgov.operators.reports import naming_convention_violations
from dashgov.plans import exports, jobs
from dashgov.session import run_folder
from dashgov.sources import storage
from dashgov.sources.readers import provider_extract, union_providers


def test_rows_of_a_stopped_load_are_landed_again(spark, data_dir):
    root, warehouse = f"{data_dir}/sf0.001", run_folder(spark, "stopped")
    landed = spark.read.parquet(f"{root}/app_extracts.parquet")
    # A load that stopped has some of its files, its list of batches, but no mark of success.
    landed.select("batch_id", F.col("landed_at").alias("ingestion_timestamp")).distinct() \
        .write.parquet(f"{warehouse}/bronze_apps/batches/load-stopped")
    landed.limit(40).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{warehouse}/bronze_apps/rows/load-stopped")
    for _ in range(2):
        jobs.medallion_refresh(spark, root, warehouse)
        assert storage.read_appended(spark, f"{warehouse}/bronze_apps", schemas.BRONZE_APPS).count() == landed.count()


def test_a_new_column_widens_bronze(spark):
    path = run_folder(spark, "wider")
    storage.append(spark.createDataFrame([(1, "a")], "batch_id long, app_id string"), path, ["batch_id"])
    storage.append(spark.createDataFrame([(2, "b", "x")], "batch_id long, app_id string, tag string"), path, ["batch_id"])
    assert {tuple(r) for r in storage.read_appended(spark, path, schemas.BRONZE_APPS).select("batch_id", "tag").collect()} == {(1, None), (2, "x")}
    assert {r.batch_id for r in storage.landed_batches(spark, path).collect()} == {1, 2}


def test_jobs_write_their_tables(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", run_folder(spark, "written")
    for job, schema in ((jobs.silver_apps, schemas.SILVER_APPS), (jobs.silver_workspaces, schemas.SILVER_WORKSPACES),
                        (jobs.gold_mart, schemas.GOLD_MART)):
        n = job(spark, root, out).count()
        assert n and storage.read_snapshot(spark, f"{out}/{job.__name__}", schema).count() == n
    rejected = jobs.validate_review_edits(spark, root, f"{out}/rejected").where("NOT accepted").count()
    assert rejected and storage.read_snapshot(spark, f"{out}/rejected").count() == rejected
    first = jobs.review_cycle(spark, root, state_root=f"{out}/reviews").count()
    assert jobs.review_cycle(spark, root, state_root=f"{out}/reviews").count() == first
    assert len(storage.committed_versions(spark, f"{out}/reviews/served")) == 2


def test_browsing_reads_the_published_catalog(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs.build_catalog(spark, root)
    plan = jobs.browse_catalog(spark, root)._jdf.queryExecution().toString()
    assert "app_extracts" not in plan and "/serving/" in plan


def test_dates_do_not_depend_on_the_session(spark):
    texts = {"2025-01-01": dt.datetime(2025, 1, 1), "2025-01-01T10:00:00+02:00": dt.datetime(2025, 1, 1, 8),
             "2025-01-01T10:00:00 Europe/Paris": None, "2025-01-01T10:00:00.5": dt.datetime(2025, 1, 1, 10, 0, 0, 500000)}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_timestamp("t").alias("at"))
        assert {r.t: r["at"] for r in df.collect()} == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reasons_of_workspace_names(spark):
    names = {"Sales Analytics - EU [PROD]": None, "Sales Analytics - EU[PROD]": "format", "Sales Analytics - EU [PROD]\n": "tag",
             "Sales Analytics - EU [prod]": "tag", "Sales - EU [UAT]": "format", " ": "missing"}
    df = spark.createDataFrame([(n, "Qlik", n) for n in names], "workspace_id string, platform string, workspace_name string")
    found = {r.workspace_name: r.reason for r in naming_convention_violations(df).collect()}
    assert {n: found.get(n) for n in names} == names


def test_exports_with_different_fields_share_a_named_table(spark):
    """The records are made up for the test."""
    base = run_folder(spark, "exports")
    table = f"bronze_{base.rsplit('-', 1)[1]}"
    lines = ['{"app_id": "a", "owner_name": "2025-01-01", "batch_id": 1}', '{"app_id": "a", "owner_name": "2025-01-01", "batch_id": 1}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{base}/lines")
    array = '[{"app_id": "b",\n "tags": [], "size": 7}, {"app_name": "no id", "tags": ["x"]}]'
    spark.createDataFrame([(array,)], "value string").coalesce(1).write.text(f"{base}/array")
    exports.create_bronze(spark, table, f"{base}/bronze")
    for _ in range(2):
        exports.land_export(spark, f"{base}/lines", table, "it's lines")
        exports.land_export(spark, f"{base}/array", table, "array", multi_line=True)
    rows = exports.read_bronze(spark, table).select("app_id", "app_name", "owner_name", "tags", "batch_id").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("a", None, "2025-01-01", None, 1), ("a", None, "2025-01-01", None, 1), ("b", None, None, [], None),
        (None, "no id", None, ["x"], None)], key=repr)
    assert {r["size"] for r in spark.table(table).collect()} == {None, "7"}


def test_entity_exports_land_each_file_once(spark):
    """The records are made up for the test."""
    base = run_folder(spark, "entity-exports")
    table, landed = f"bronze_{base.rsplit('-', 1)[1]}", f"{base}/landed"

    def write(name, text):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(text.encode()))
        out.close()

    write("lines/users [1].json", '{"user_id": "1", "email": "007", "batch_id": 3}\n{"user_id": "1", "email": "007", "batch_id": 3}\n')
    write("arrays/a.json", '[{"user_id": "2", "email": {"address": "x@y"}},\n {"user_id": "3", "email": "{\\"address\\": 1}", "team": {"id": 1}}]')
    exports.create_bronze(spark, table, f"{base}/bronze", exports.ENTITIES["users"])

    def rows():
        return sorted(map(tuple, exports.read_entities(spark, {"users": table}).select("user_id", "email", "batch_id").collect()))

    assert [exports.land_entity(spark, f"{base}/lines", table, landed, "users") for _ in range(2)] == [1, 0]
    assert [exports.land_entity(spark, f"{base}/arrays", table, landed, "users", multi_line=True) for _ in range(2)] == [1, 0]
    first = [("1", "007", 3), ("1", "007", 3), ("2", "x@y", None), ("3", '{"address": 1}', None)]
    assert rows() == first
    assert {r["team"] for r in spark.table(table).collect()} == {None, '{"id": 1}'}
    # A load that stopped after its files were listed is completed by the next call.
    write("lines/b.json", '{"user_id": "4", "team": "x"}')
    listed = [(f, False) for f in exports._files(spark, f"{base}/lines") if f.endswith("b.json")]
    storage.publish(spark.createDataFrame(listed, "file string, multi_line boolean"), landed)
    write("lines/c.json", '{"user_id": "5"}')
    exports.land_entity(spark, f"{base}/lines", table, landed, "users")
    assert rows() == [*first, ("4", None, None), ("5", None, None)]


def test_review_rounds_resume_and_are_served(spark, data_dir):
    root, state = f"{data_dir}/sf0.001", run_folder(spark, "rounds")
    first = sorted(map(tuple, jobs.review_rounds(spark, root, state).collect()))
    again = sorted(map(tuple, jobs.review_rounds(spark, root, state).collect()))
    assert first == again and len({pending + reviewed for *_, pending, reviewed in first}) == 1
    assert len(storage.committed_versions(spark, f"{state}/governance")) == len(first)
    saved = storage.read_snapshot(spark, f"{state}/governance", schemas.GOVERNANCE).select("app_id", "last_updated")
    served = jobs.browse_catalog(spark, root, state_root=state).select("app_id", "last_updated")
    assert served.where(F.col("last_updated") == F.lit(schemas.DEFAULT_CLOCK).cast("timestamp_ntz")).count() > 0
    assert served.where("last_updated IS NOT NULL").exceptAll(saved).isEmpty()


def copy_tables(spark, source, target, without_rows=()):
    for name in schemas.TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name in without_rows else table).write.parquet(f"{target}/{name}.parquet")


def test_empty_landing_tables_give_empty_layers(spark, data_dir):
    root = run_folder(spark, "empty-landing")
    copy_tables(spark, f"{data_dir}/sf0.001", root, ["app_extracts", "bi_workspaces", "access_grants", "governance_records"])
    empty = [jobs.bronze_ingest_apps, jobs.bronze_ingest_workspaces, jobs.bronze_ingest_directory, jobs.medallion_refresh,
             jobs.build_catalog, jobs.browse_catalog, jobs.persona_suggestion, jobs.approval_prediction]
    for job in empty:
        assert job(spark, root).count() == 0, job.__name__


def test_reports_count_extracts_that_land_later(spark, data_dir):
    root = run_folder(spark, "later-extracts")
    copy_tables(spark, f"{data_dir}/sf0.001", root)
    before = jobs.governance_coverage(spark, root).agg(F.sum("apps")).first()[0]
    row = spark.read.schema(schemas.APP_EXTRACTS).parquet(f"{root}/app_extracts.parquet").where("app_id IS NOT NULL").limit(1)
    row.withColumn("app_id", F.lit("made-up-app")).write.mode("append").parquet(f"{root}/app_extracts.parquet")
    assert jobs.governance_coverage(spark, root).agg(F.sum("apps")).first()[0] == before + 1
    assert jobs.browse_catalog(spark, root, user_email=spark.read.parquet(f"{root}/steward_list.parquet").first().email) \
        .where("app_id = 'made-up-app'").count() == 1


def test_two_writers_at_once_lose_no_table(spark):
    path = run_folder(spark, "two-writers")
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda i: storage.publish(spark.range(i), path), range(1, 5)))
    assert sorted(versions) == [1, 2, 3, 4]
    assert sorted(spark.read.parquet(p).count() for _, p in storage.committed_versions(spark, path)) == [1, 2, 3, 4]


def test_state_tables_are_created_when_absent(spark):
    state = run_folder(spark, "no-state")
    assert {(r.table_name, r.row_count) for r in jobs.init_state_tables(spark, state).collect()} == {
        (name, 0) for name in jobs.STATE_TABLES}


def test_exports_without_a_column_or_a_platform_are_stacked(spark):
    full = spark.createDataFrame([("a", "Sales", "w", "Ann", "2025-01-01", "Qlik")], schemas.APP_ENTITY)
    bare = spark.createDataFrame([("b", "Ops", 7)], "app_id string, app_name string, created_at int")
    both = union_providers([provider_extract(full), provider_extract(bare, platform="Power BI")])
    assert sorted(map(tuple, both.collect())) == [("a", "Sales", "w", "Ann", "2025-01-01", "Qlik"),
                                                  ("b", "Ops", None, None, "7", "Power BI")]


def test_positions_count_rows_without_a_group(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, x int")
    assert {tuple(r) for r in position_in_order(rows, ["x"], ["g"]).collect()} == {(None, 1, 1), (None, 2, 2), ("a", 5, 1)}
