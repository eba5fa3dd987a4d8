"""State that is carried from run to run: home pages, refreshes of the catalog, and names with typing errors."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from dashgov import schemas
from dashgov.operators import directory
from dashgov.plans import jobs, reference_sql, refresh
from dashgov.session import run_folder
from dashgov.sources import storage
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_refreshes_equal_full_builds(spark, data_dir, table_set):
    root, state = f"{data_dir}/{table_set}", run_folder(spark, "refresh")
    con = duck(root)
    for _ in range(2):
        assert_same_rows(refresh.catalog_refresh_runs(spark, root, state), con, reference_sql.CATALOG_REFRESH_RUNS)
    catalog = refresh.catalog_table(state)
    assert_same_rows(catalog.read(spark), con, reference_sql.QUERIES["build_catalog"])


def test_a_renamed_workspace_rewrites_only_its_own_apps(spark):
    state, day = run_folder(spark, "rename"), lambda n: dt.datetime(2026, 1, n)
    app = lambda i, w: (i, f"name {i}", w, "o", None, "Qlik", None, 1, day(1), day(1))
    space = lambda w, name, n: (w, name, "Shared", "Qlik", "Sales", n, day(n))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    refresh.refresh_catalog(spark, state, frame([app("a", "v"), app("b", "w"), app("c", "w")], schemas.APP_EXTRACTS),
                            frame([space("v", "V", 1), space("w", "W [DEV]", 1)], schemas.BI_WORKSPACES), 1)
    changed = refresh.refresh_catalog(spark, state, frame([app("b", "w")], schemas.APP_EXTRACTS), frame(
        [space("w", "W [PROD]", 2), space("v", "V", 2)], schemas.BI_WORKSPACES), 2)
    assert {(r.app_id, r.environment, r._before.environment) for r in changed.collect()} == {("b", "PROD", "DEV"), ("c", "PROD", "DEV")}
    assert {r.app_id: r.environment for r in refresh.catalog_table(state).read(spark).collect()} == {
        "a": "Unknown", "b": "PROD", "c": "PROD"}


def test_home_pages_do_not_depend_on_where_runs_are_cut(spark, data_dir):
    root, con = f"{data_dir}/sf0.001", duck(f"{data_dir}/sf0.001")
    state = run_folder(spark, "requests")
    last = con.execute("SELECT max(seq) FROM favorite_toggles").fetchone()[0]
    for up_to in (0, 1, last // 5, last // 5, last - 1):
        jobs.save_requests(spark, root, state, up_to)
    pages = jobs.home_pages(spark, root, state, runs=1)
    assert_same_rows(pages, con, reference_sql.QUERIES["home_pages"])
    # Saved pins are served, and another run finds nothing to save.
    versions = storage.committed_versions(spark, f"{state}/favorites")
    jobs.save_requests(spark, root, state)
    assert storage.committed_versions(spark, f"{state}/favorites") == versions
    user = pages.where("section = 'pinned' AND user_email = trim(user_email)").first().user_email
    picked = jobs.dashboard_picker(spark, root, user, state)
    assert picked.columns == ["favorite", "app_id", "platform", "environment", "app_name", "space_name", "app_link"]
    tiles = pages.where("section = 'pinned'").where(pages.user_email == user).orderBy("position")
    assert [r.app_id for r in picked.where("favorite").collect()] == [r.app_id for r in tiles.collect()]


def one_error_apart(a: str, b: str) -> bool:
    """By trying all errors that turn ``a`` into a text of the length of ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a) + 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]]
                               and a[wrong[1]] == b[wrong[0]])


def all_pairs(con) -> set[tuple]:
    owners = con.execute(f"""WITH {reference_sql.OWNER_MATCH} SELECT lower(app_owner_name), count(*) FROM matched
                             WHERE status = 'unmatched' GROUP BY 1""").fetchall()
    people = con.execute(f"""WITH {reference_sql.DIRECTORY} SELECT DISTINCT login, {reference_sql.display('login')} FROM logins
                             WHERE login IS NOT NULL""").fetchall()
    return {(owner, login, name, n) for (owner, n), (login, name) in itertools.product(owners, people)
            if one_error_apart(owner, name.lower())}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_misspelt_owners_equal_a_comparison_of_all_pairs(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    assert {tuple(r) for r in jobs.misspelt_owners(spark, root).collect()} == all_pairs(duck(root))


def test_every_kind_of_typing_error(spark):
    # Made-up names; the last three are two errors away.
    names = ["ann lee", "anm lee", "an lee", "annn lee", "nan lee", "ann  lee", "änn lee", "ann lle", "anne le", "nna lee", "eann le"]
    apps = spark.createDataFrame([(str(i), "Qlik", None, None, n.upper(), None) for i, n in enumerate(names)], schemas.SILVER_APPS)
    users = spark.createDataFrame([("1", None, "ann.lee@x.test", "Qlik", 1, None), ("2", None, "ann.lee@x.test", "Qlik", 1, None)],
                                  schemas.DIRECTORY_USERS)
    found = directory.misspelt_owners(apps, users).collect()
    assert sorted(r.owner for r in found) == sorted(n for n in names if one_error_apart(n, "ann lee")) and len(found) == 7
