"""Group documents whose word n-gram sets are similar, by a join of parity sketches.

Each distinct n-gram (shingle) of a document flips one bit of a sketch. Two sketches then differ in at
most as many bits as the two sets have elements apart. A wanted similarity bounds that difference by the
sets' sizes, so with sketches cut into more blocks than the bound, two similar documents have an equal
block (pigeonhole): equal blocks, joined within a band of sizes, give all candidates. Of a block only a
64-bit fingerprint is kept: the exclusive or of a random word per set bit.

There are more blocks than the bound needs, so similar documents share several, and each document can
leave out its weakest ones: those made up of n-grams that many documents have. What is weak follows from a
block's content, so of the blocks that two documents share, the strongest is left out by neither.
Passages that are all over the corpus therefore make no candidates of the documents around them.

Candidates are verified on the n-gram sets themselves. Documents with equal sets count as one from the
start. A block that many documents share does not lead to all their pairs: its members are first compared
with a few centres. It is settled if that shows all other members to belong together. Documents in open
blocks are compared in tiles of a bounded size, and only links that join components are returned. No link
between different components can be missed by this.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.shingles import mix, shingles
from dashgov.llm.words import broadcast_if_small
from dashgov.operators.graph import connected_components
from dashgov.operators.membership import possibly_among, without_keys
from dashgov.session import materialize, remove_own_folder

# The largest size in a band over the smallest.
BAND = 1.5
# Bits of one block of a sketch; blocks are sparse, so their width costs nothing.
BLOCK_BITS = 1 << 16
# Members of a block with which the others are compared first.
CENTRES = 4
# Documents of one tile's side.
LOT = 512
# Documents from which frequent n-grams are learned.
SAMPLE = 5_000


def bands(most: int, percent: int) -> list[tuple[int, int, int]]:
    """Size bands up to ``most``: the smallest size, the blocks that a set keeps, and those it leaves out.

    A pair belongs to the band of its smaller set. Sets of sizes a and b with a similarity of at least
    ``percent`` differ in at most (a + b) * (100 - percent) / (100 + percent) elements, and so in as many
    blocks. One block more, and k to leave out, make k + 1 that are equal.
    """
    out, low = [], 1
    while low <= most:
        high = max(low + 1, int(low * BAND))
        partner = (high - 1) * 100 // percent
        apart = (high - 1 + partner) * (100 - percent) // (100 + percent)
        out.append((low, apart + 1, (apart + 3) // 2 if apart else 0))
        low = high
    return out


def signatures(sets, sizes, percent: int, common=()):
    """Fingerprints of the sketch blocks of many sets.

    ``sets`` has the sets' 64-bit elements one after another, ``sizes`` their numbers, and ``common``, in
    order, elements that many sets have. Returns the fingerprints and how many each set has.
    """
    import numpy as np
    table = bands(int(sizes.max(initial=1)), percent)
    lows = np.array([b[0] for b in table])
    blocks, spare = (np.array([b[i] for b in table]) for i in (1, 2))
    words = mix(np.arange(BLOCK_BITS, dtype=np.uint64) + np.uint64(0x5EED))
    own = np.searchsorted(lows, sizes, side="right") - 1
    rare = np.ones(len(sets), dtype=np.int64)
    if len(common):
        rare[common[np.minimum(np.searchsorted(common, sets), len(common) - 1)] == sets] = 0
    found, owners = [], []
    first = np.cumsum(sizes) - sizes
    for back in (0, 1):
        # The band below too, where a similar but smaller set may lie.
        band = own - back
        there = (sizes > 0) & (band >= 0)
        if back:
            there &= -(-sizes * percent // 100) < lows[own]
        which = np.flatnonzero(there)
        if not len(which):
            continue
        n = (blocks + spare)[band[which]]
        start = np.cumsum(n) - n
        # Positions of the chosen sets' elements, and the block of each.
        k = sizes[which]
        at = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k) + np.repeat(first[which], k)
        e = sets[at]
        block = ((e >> np.uint64(32)) % np.repeat(n, k).astype(np.uint64)).astype(np.int64) + np.repeat(start, k)
        parity = np.zeros(n.sum(), dtype=np.uint64)
        np.bitwise_xor.at(parity, block, words[e & np.uint64(BLOCK_BITS - 1)])
        strength = np.bincount(block, weights=rare[at], minlength=n.sum())
        owner, place = np.repeat(which, n), np.arange(n.sum()) - np.repeat(start, n)
        salt = mix((np.repeat(band[which], n) * (1 << 32) + place).astype(np.uint64))
        mark = mix(parity ^ salt)
        # Strongest first within each set; an empty block is the weakest.
        order = np.lexsort((mark, -strength, parity == 0, owner))
        chosen = order[place < np.repeat(blocks[band[which]], n)]
        found.append(mark[chosen])
        owners.append(owner[chosen])
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(sizes), dtype=np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(sizes))


def _common_shingles(docs: DataFrame, words: int):
    """N-grams that at least 5 of about ``SAMPLE`` documents have: at most a fifth of the sample's n-grams.

    They only rank blocks; which documents are found similar does not depend on them.
    """
    import numpy as np
    apart = max(1, docs.count() // SAMPLE)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(apart)) == 0)
    often = _shingle_sets(some, words).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count() \
        .where("count >= 5").select("shingle").toPandas()["shingle"]
    return np.sort(often.to_numpy(dtype=np.int64).view(np.uint64))


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (a hash of the whole set) and ``blocks``, the fingerprints."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))

    def sketch(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for a, b, sets, sizes in shingles(batch.column(1), words):
                marks, n = signatures(sets, sizes, percent, common.value)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(sets), dtype=np.uint64)])
                content = mix(total[ends[1:]] - total[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(content), pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), pa.array(marks.view(np.int64)))],
                    ["doc_id", "n_shingles", "content", "blocks"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, content long, blocks array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the sorted ``shingles`` of each document."""
    def gather(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for a, b, sets, sizes in shingles(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(sets.view(np.int64)))],
                    ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        gather, "doc_id long, shingles array<long>")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's set size and component under links of at least ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id, text`` and is read several times; other columns are ignored. A document's set holds
    its distinct runs of ``words`` words (ASCII letters in lower case, split at ASCII white space), or all
    its words as one element if it has fewer. Returns ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` that links reach. A null, empty or blank text has no elements and is linked with nothing.
    """
    sketches, _ = materialize(_sketches(docs, words, percent), "sketches")
    classes, _ = materialize(sketches.where("n_shingles > 0").groupBy("content", "n_shingles")
                             .agg(F.min("doc_id").alias("node")), "classes")
    marks = sketches.select("doc_id", "blocks").join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("node"), F.explode("blocks").alias("mark"))
    # Similar documents share most of their blocks: of those with the same members, one is enough.
    shared = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")) \
        .where(F.col("n") > 1)
    one_each, _ = materialize(shared.groupBy("n", "members").agg(F.min("mark").alias("mark")).select("mark"), "chosen-blocks")
    groups, groups_folder = materialize(possibly_among(marks, one_each, ["mark"]).join(one_each, "mark"), "shared-blocks")
    wanted, _ = materialize(groups.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets, sets_folder = materialize(_shingle_sets(docs.join(broadcast_if_small(wanted, 2_000_000), "doc_id", "left_semi"), words),
                                    "shingle-sets")
    links = _links(groups, sets, percent)  # tables of their own
    for folder in (groups_folder, sets_folder):
        remove_own_folder(docs.sparkSession, folder)
    ids = classes.join(connected_components(links, wanted.select(F.col("doc_id").alias("node"))), "node", "left") \
        .select("content", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "content").join(ids, ["content", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links as ``node, key``: nodes with a common key belong together.

    ``groups`` has ``mark, node``. The centres of a group are the smallest members of some hash buckets.
    """
    centres = groups.groupBy("mark", F.pmod(F.xxhash64("node"), F.lit(CENTRES)).alias("bucket")) \
        .agg(F.min("node").alias("centre")).select("mark", "centre")
    pairs = groups.join(centres, "mark").where(F.col("node") != F.col("centre")) \
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    links, _ = materialize(both.where(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent)
                           .select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key")), "links")
    left = groups.join(centres.withColumnRenamed("centre", "node"), ["mark", "node"], "left_anti")
    component = connected_components(links, left.select("node").distinct())
    labelled = left.join(component, "node")
    open_marks = labelled.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("mark")
    rest, _ = materialize(labelled.join(open_marks, "mark", "left_semi"), "open-blocks")
    return links if rest.isEmpty() else links.unionByName(_tiled_links(rest, sets, percent))


def _tiled_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components of ``groups`` (``mark, node, component``), as ``node, key``.

    Nodes that share blocks, also through others, form an area. Its nodes are dealt into lots of about
    ``LOT``, and each two lots are compared by one task.
    """
    nodes = groups.select("node", "component").distinct()
    area = connected_components(groups.select("node", F.col("mark").alias("key")), nodes.select("node")) \
        .withColumnRenamed("component", "area")
    lots = area.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / LOT).cast("int").alias("lots"))
    dealt = nodes.join(area, "node").join(lots, "area").withColumn("lot", F.pmod(F.xxhash64("node"), F.col("lots"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))) \
        .select("area", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"), "lot", "node",
                "component").join(sets.withColumnRenamed("doc_id", "node"), "node")

    def compare(rows):
        import numpy as np
        import pandas as pd
        sizes = rows["shingles"].map(len).to_numpy()
        sketches = np.zeros((len(rows), 32), dtype=np.uint64)
        elements = np.concatenate(rows["shingles"].to_list()).view(np.uint64)
        np.bitwise_xor.at(sketches, (np.repeat(np.arange(len(rows)), sizes), (elements >> np.uint64(6)) % np.uint64(32)),
                          np.uint64(1) << (elements & np.uint64(63)))
        # A component is known by its number among those here; joining two renames one.
        _, root = np.unique(rows["component"], return_inverse=True)
        lot, node, shingles = rows["lot"].to_numpy(), rows["node"].to_numpy(), rows["shingles"].to_list()
        alone, found = rows["low"].iloc[0] == rows["high"].iloc[0], []
        for i in range(len(rows)):
            apart = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1)
            near = apart * (100 + percent) <= (sizes + sizes[i]) * (100 - percent)
            for j in np.flatnonzero(near & (root != root[i]) & (alone | (lot > lot[i]))):
                if root[j] == root[i]:
                    continue
                common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                if common * 100 >= (sizes[i] + sizes[j] - common) * percent:
                    root[root == root[j]] = root[i]
                    found += [(node[i], node[i]), (node[j], node[i])]
        return pd.DataFrame(found, columns=["node", "key"], dtype="int64")

    return materialize(dealt.groupBy("area", "low", "high").applyInPandas(compare, "node long, key long"), "links")[0]


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns."""
    extra, _ = materialize(similar_components(docs, words, percent).where(F.col("doc_id") != F.col("component_id"))
                           .select("doc_id"), "near-copies")
    return without_keys(docs.withColumn("_id", F.col("doc_id").cast("long")), extra.withColumnRenamed("doc_id", "_id"), ["_id"]) \
        .select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` that share at least 90 % of their runs of three words."""
    return similar_components(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
