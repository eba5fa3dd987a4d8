"""Connected-component jobs against a brute-force union-find over the same rows."""

from __future__ import annotations

import re

import pytest

from dashgov.operators import graph
from dashgov.operators.graph import connected_components, identity_resolution
from dashgov.plans import jobs, reference_sql
from dashgov.session import materialize
from tests.compare import duck


class UnionFind:
    def __init__(self, items):
        self.parent = {x: x for x in items}

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def components_by_key(nodes, keyed):
    """Smallest node of each component, linking nodes that share a non-NULL key."""
    uf = UnionFind(nodes)
    first = {}
    for node, key in keyed:
        if key is None:
            continue
        if key in first:
            uf.union(first[key], node)
        else:
            first[key] = node
    return {n: uf.find(n) for n in nodes}


def brute_identity(rows):
    ids = [r[0] for r in rows]
    keyed = []
    for user_id, user_name, email in rows:
        login = re.sub(r"^\s+|\s+$", "", email).lower() if email is not None else None
        keyed.append((user_id, ("login", login) if login is not None else None))
        if login is not None and "@" in login and user_name is not None:
            keyed.append((user_id, ("name", user_name.lower(), login.split("@", 1)[1])))
    return components_by_key(ids, keyed)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_identity_resolution_matches_union_find(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    rows = duck(path).execute("SELECT user_id, user_name, email, platform FROM directory_users").fetchall()
    comp = brute_identity([r[:3] for r in rows])
    platform = {r[0]: r[3] for r in rows}
    members: dict = {}
    for u, c in comp.items():
        members.setdefault(c, []).append(u)
    got = {r.user_id: r for r in jobs.identity_resolution(spark, path).collect()}
    assert got.keys() == comp.keys()
    for u, c in comp.items():
        assert got[u].person_id == c
        assert got[u].accounts == len(members[c])
        assert got[u].platforms == len({platform[m] for m in members[c] if platform[m] is not None})


def test_identity_resolution_is_transitive(spark):
    # Made-up accounts: a-b share a login (case and blanks differ), b-c share a name on one domain,
    # d has c's name on another domain and stays alone.
    rows = [("a", "Ana Lind", "ana@x.test", "Qlik", 1), ("b", "Ana L.", " ANA@x.test", "Power BI", 1),
            ("c", "ana l.", "al@x.test", "Qlik", 1), ("d", "Ana L.", "al@y.test", "Qlik", 1),
            ("e", None, None, "Qlik", 1)]
    users = spark.createDataFrame(rows, "user_id string, user_name string, email string, platform string, "
                                        "batch_id long")
    got = {r.user_id: (r.person_id, r.accounts, r.platforms) for r in identity_resolution(users).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 1), "e": ("e", 1, 1)}


def test_components_on_a_long_chain(spark):
    # A path of 40 nodes needs several propagation rounds; one hot key joins a second group.
    links = [(f"n{i:03d}", f"k{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(39)]
    links += [(f"m{i:03d}", "hot") for i in range(300)]
    nodes = sorted({n for n, _ in links} | {"lonely"})
    df_links = spark.createDataFrame(links, "node string, key string")
    df_nodes = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in connected_components(df_links, df_nodes).collect()}
    assert got == components_by_key(nodes, links)


def test_rounds_shrink_on_a_long_chain(spark, monkeypatch):
    # All rounds together write few rows for each link, however long the chains are.
    written = []

    def counting(df, name):
        table, folder = materialize(df, name)
        written.append(table.count())
        return table, folder

    monkeypatch.setattr(graph, "materialize", counting)
    links = spark.range(2000).selectExpr("id AS node", "explode(array(id, id + 1)) AS key")
    got = connected_components(links, links.select("node"))
    assert got.where("component = 0").count() == 2000
    assert sum(written) <= 4 * links.count()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_sprawl_clusters_match_union_find(spark, data_dir, table_set):
    path = f"{data_dir}/{table_set}"
    sql = f"""WITH {reference_sql.SILVER_APPS}
        SELECT app_id, nullif(regexp_replace({reference_sql.strip('lower(app_name)')}, '{reference_sql.WS}+', ' ', 'g'), '') AS k,
               lower(app_owner_name) AS o, workspace_id FROM silver_apps"""
    rows = duck(path).execute(sql).fetchall()
    ids = [r[0] for r in rows]
    keyed = []
    for app, k, owner, ws in rows:
        if k is None:
            continue
        keyed.append((app, ("owner", k, owner) if owner is not None else None))
        keyed.append((app, ("ws", k, ws) if ws is not None else None))
    comp = components_by_key(ids, keyed)
    sizes: dict = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {a: (c, sizes[c]) for a, c in comp.items() if sizes[c] >= 2}
    got = {r.app_id: (r.cluster_id, r.size) for r in jobs.app_sprawl_clusters(spark, path).collect()}
    assert got == expected
