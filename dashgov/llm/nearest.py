"""Nearest neighbours of vectors by several shifted Hilbert curves.

Vectors are projected on a few random directions, shifted, and ordered along a Hilbert curve, which keeps
near points near in the order. One curve separates some neighbours, so there are several, each with its own
projection. Every ordering is range-partitioned; a query is compared with the ranges around its own place
in each ordering, by its distance to the original vectors, and the best of all orderings are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashgov.llm.hilbert import hilbert_keys
from dashgov.session import materialize

CURVES, DIRECTIONS, BITS = 12, 8, 7
RANGE_ROWS = 2048
# The part of each ordering that a query is compared with. In 64 dimensions without any structure, 0.1
# finds 95 % of the ten nearest; clustered vectors need far less.
WINDOW = 0.1
# Vectors from which the projections' spread is learned.
SAMPLE = 10_000


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is finite and not zero."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    return rows.where(good)


def usable_vectors(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The finite rows of both tables that have the most frequent length of ``vectors``, the larger one if two tie."""
    rows, size = finite_vectors(vectors), F.size("vector")
    lengths = rows.groupBy(size.alias("length")).count()
    usual = F.broadcast(lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length")))  # one row
    return tuple(x.join(usual, size == F.col("length")).select("vec_id", "vector") for x in (rows, finite_vectors(queries)))


def _projections(vectors: DataFrame):
    """For each curve: directions, and the mean and spread of the projected vectors with a random shift."""
    import numpy as np
    some = np.array(vectors.select("vector").limit(SAMPLE).toPandas()["vector"].to_list())
    random, out = np.random.default_rng(7), []
    for _ in range(CURVES if len(some) else 0):
        directions = np.linalg.qr(random.normal(size=(some.shape[1], max(DIRECTIONS, 1))))[0][:, :DIRECTIONS]
        shown = some @ directions
        spread = shown.std(axis=0) + 1e-12
        out.append((directions, shown.mean(axis=0) + random.uniform(-0.3, 0.3, directions.shape[1]) * spread, spread))
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, window: float = WINDOW) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``; a query's own row is no candidate of its own. ``score`` is the
    Euclidean distance; ties go to the smaller ``vec_id``. Rows whose vector is null, zero, of another
    length than most or holds a null or non-finite number take no part. Equal vectors are all found in the order of
    their ids: more than ``k + 1`` of them are not needed.
    """
    rows, asked = usable_vectors(vectors, queries)
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    both, _ = materialize(rows.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True))), "vectors")
    curves = _projections(both.where("NOT asks"))

    def place(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            x = flat.reshape(batch.num_rows, -1) if batch.num_rows else flat.reshape(0, 1)
            for c, (directions, centre, spread) in enumerate(curves if batch.num_rows else []):
                # Even cells for a bell-shaped spread: the logistic curve is near enough.
                part = 1 / (1 + np.exp(-1.7 * (x @ directions - centre) / spread))
                cells = np.minimum((part * 2 ** BITS).astype(np.int64), 2 ** BITS - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), c, dtype=np.int32)), pa.array(hilbert_keys(cells, BITS).astype(np.int64)),
                     *batch.columns], ["curve", "key", *batch.schema.names])

    schema = "curve int, key long, vec_id long, vector array<double>, asks boolean"
    ranges = max(1, -(-both.where("NOT asks").count() // RANGE_ROWS)) * CURVES
    ordered, _ = materialize(both.mapInArrow(place, schema).repartitionByRange(ranges, "curve", "key")
                             .withColumn("range", F.spark_partition_id()), "curve-ranges")
    # How many ranges to either side: half the window, counted in ranges.
    span = F.ceil(F.count_distinct("range") * window / 2).cast("int")
    width = F.broadcast(ordered.where("NOT asks").groupBy("curve").agg(span.alias("width")))  # a row per curve
    asking = ordered.where("asks").join(width, "curve").withColumn(
        "range", F.explode(F.sequence(F.col("range") - F.col("width"), F.col("range") + F.col("width")))).drop("width")

    def compare(rows):
        import numpy as np
        import pandas as pd
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there, ids = np.array(rows["vector"][~asks].to_list()), rows["vec_id"][~asks].to_numpy()
        found = []
        for query, vector in zip(rows["vec_id"][asks], rows["vector"][asks], strict=True):
            far = np.sqrt(((there - vector) ** 2).sum(axis=1))
            far[ids == query] = np.inf
            limit = np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1]
            near = np.flatnonzero((far <= limit) & (far < np.inf))
            near = near[np.lexsort((ids[near], far[near]))[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": far[near]}))
        return pd.concat(found)

    found = ordered.where("NOT asks").unionByName(asking).groupBy("curve", "range").applyInPandas(
        compare, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
