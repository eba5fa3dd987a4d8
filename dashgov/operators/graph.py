"""Connected components over "shares a key" relations, without emitting pairs.

Records that share a key are linked. Instead of pairing the records of a key (quadratic in a hot key), each
record is linked to one record of the key, its head. The graph of these links is then contracted: every node
joins the first of its neighbours in a random order, and only links between different groups go on to the next
round. A round leaves about half of the nodes at most, so all rounds together cost little more than the first,
whatever the size and shape of the components. Each round is written as a table in the shared folder, so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashgov.session import materialize, remove_own_folder


def _ranked(node: str, order: int) -> Column:
    """A node with its place in a random order, for ``min``; each ``order`` is another one."""
    return F.struct(F.xxhash64(F.lit(order), F.col(node)).alias("place"), F.col(node).alias("node"))


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` of every node that shares a key with another; ``root`` is some node of its component.

    ``links`` has ``node`` and ``key`` (a node may hold several keys; a NULL key links nothing) and is read twice.
    """
    spark = links.sparkSession
    links = links.where("node IS NOT NULL AND key IS NOT NULL").select("node", "key")
    # A key held by one node links nothing.
    heads = links.groupBy("key").agg(F.min(_ranked("node", 0)).alias("_h"), F.min("node").alias("_a"), F.max("node").alias("_b")) \
        .where("_a <> _b").select("key", F.col("_h.node").alias("b"))
    edges, edges_folder = materialize(links.join(heads, "key").where("node <> b").select(F.col("node").alias("a"), "b"),
                                      "components-edges")
    rounds = []
    while not edges.isEmpty():
        ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("near")))))
        nearest = ends.groupBy("node").agg(F.min(_ranked("near", len(rounds))).alias("_n"))
        joined, folder = materialize(nearest.select("node", F.least("_n", _ranked("node", len(rounds)))["node"].alias("root")),
                                     "components-round")
        rounds.append((joined, folder))
        # Without repeated rows after the first join, the centre of a large star is no hot key of the second.
        for end in ("a", "b"):
            edges = edges.join(joined.select(F.col("node").alias(end), "root"), end).drop(end).withColumnRenamed("root", end) \
                .select("a", "b")
            edges = edges.distinct() if end == "a" else edges.where("a <> b")
        edges, next_folder = materialize(edges, "components-edges")
        remove_own_folder(spark, edges_folder)
        edges_folder = next_folder
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[-1][0]
    for joined, _ in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        roots = joined.join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
    roots, _ = materialize(roots, "components-roots")
    for folder in [edges_folder] + [folder for _, folder in rounds]:
        remove_own_folder(spark, folder)
    return roots


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node.

    ``nodes`` has a ``node`` column; ``links`` is as in ``component_roots``. Returns ``node, component``.
    """
    roots = component_roots(links)
    labels = roots.join(roots.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def identity_resolution(users: DataFrame) -> DataFrame:
    """Group platform accounts of one person: same login, or same name within one e-mail domain."""
    from dashgov.functions import strip_whitespace
    u = users.select("user_id", "user_name", "platform",
                     F.lower(strip_whitespace("email")).alias("_login"))
    domain = F.regexp_extract("_login", r"@(.*)$", 1)
    by_login = u.select(F.col("user_id").alias("node"), F.concat(F.lit("l:"), "_login").alias("key"))
    by_name = u.select(F.col("user_id").alias("node"),
                       F.when(F.col("_login").contains("@") & F.col("user_name").isNotNull(),
                              F.concat(F.lit("n:"), F.lower("user_name"), F.lit("\u0000"), domain)).alias("key"))
    comp = connected_components(by_login.unionByName(by_name), u.select(F.col("user_id").alias("node")))
    j = u.join(comp.withColumnRenamed("node", "user_id"), "user_id")
    stats = j.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"),
                                       F.count_distinct("platform").alias("platforms"))
    return j.join(stats, "component").select("user_id", F.col("component").alias("person_id"), "accounts",
                                             "platforms")


def app_sprawl_clusters(apps: DataFrame) -> DataFrame:
    """Clusters of copied apps: same name key and owner key, or same name key in one workspace."""
    from dashgov.functions import name_key

    def key(kind: str, other: str) -> Column:
        """128 bits of a hash that stand for the texts; NULL if one of them is."""
        text = F.concat(F.lit(kind), "_name", F.lit("\u0000"), other)
        return F.unhex(F.substring(F.sha2(text, 256), 1, 32))

    # The rounds carry short numbers and keys instead of ids and names.
    named = apps.select("app_id", name_key("app_name").alias("_name"), F.lower("app_owner_name").alias("_owner"), "workspace_id")
    named, _ = materialize(named.where(F.col("_name").isNotNull()).select(
        "app_id", F.monotonically_increasing_id().alias("node"), F.array(key("o:", "_owner"), key("w:", "workspace_id")).alias("keys")),
        "named-apps")
    roots = component_roots(named.select("node", F.explode("keys").alias("key")))
    members = named.select("app_id", "node").join(roots, "node")
    clusters = members.groupBy("root").agg(F.min("app_id").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
    return members.join(clusters, "root").select("app_id", "cluster_id", "size")
