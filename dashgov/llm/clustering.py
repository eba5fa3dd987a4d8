"""K-means clusters of whole-number vectors, with most distances ruled out by a few rotated coordinates.

Vectors are turned so that their leading coordinates hold most of the variance. For each vector only those and the
length of the rest are compared with a centroid: the squared distance of the leading parts plus the squared difference
of the two lengths is never more than the true distance. Centroids that this bound does not rule out are compared
in whole numbers, so the clusters are exactly those of comparing all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.spectral import eigenvectors
from dashgov.llm.vectors import blocks, count_and_sums, covariance, matrix, summed, whole_vectors
from dashgov.session import materialize

CLUSTERS, ROUNDS, LENGTH, SCALE = 40, 5, 64, 256
LEADING = 16
# Beyond this size of a component, squared distances might not fit in 64 bits.
LARGEST = 1 << 27


@dataclass
class Rotation:
    """Where the vectors are turned about, and the leading directions as columns."""

    centre: np.ndarray
    leading: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each row, and the length of what they leave out."""
        moved = x - self.centre
        lead = moved @ self.leading
        return lead, np.linalg.norm(moved - lead @ self.leading.T, axis=1)


def nearest_centroids(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      rotation: Rotation) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid, its squared distance, and how many distances were computed in all.

    Of equally near centroids the first one counts.
    """
    c_lead, c_rest = rotation.apply(centroids)
    sizes = (lead ** 2).sum(axis=1)[:, None] + (c_lead ** 2).sum(axis=1)
    bound = sizes - 2 * lead @ c_lead.T + (rest[:, None] - c_rest) ** 2
    bound -= 1e-9 * (sizes + rest[:, None] ** 2 + c_rest ** 2 + 1)  # more than rounding can add
    first = bound.argmin(axis=1)
    best = ((x - centroids[first]) ** 2).sum(axis=1)
    row, column = np.nonzero(bound <= best[:, None])
    far = np.full(bound.shape, np.iinfo(np.int64).max)
    far[row, column] = ((x[row] - centroids[column]) ** 2).sum(axis=1)
    nearest = far.argmin(axis=1)
    return nearest, far[np.arange(len(x)), nearest], len(row)


def _first_centroids(points: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    key = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = points.select(key.alias("key"), "point").orderBy(F.col("key").asc_nulls_last(), "point").limit(k).collect()
    return np.array([r.point for r in rows], dtype=np.int64)


def cluster_vectors(points: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS,
                    leading: int = LEADING) -> tuple[DataFrame, np.ndarray] | None:
    """``vec_id, cluster, distance`` for each row of ``points`` (``vec_id, point``), and the centroids.

    ``distance`` is squared. A round replaces each centroid by the floor of its vectors' mean; one without vectors stays.
    With fewer than ``k`` rows, each is a centroid. None for no rows.
    """
    n, sums = count_and_sums(points)
    if not n:
        return None
    directions = eigenvectors(covariance(points, n, sums))[1][:, :leading]
    rotation = Rotation(sums / n, directions)

    def turn(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for block in blocks(batches):
            lead, rest = rotation.apply(matrix(block, "point"))
            yield pa.RecordBatch.from_pydict({"vec_id": block.column("vec_id"), "point": block.column("point"),
                                              "lead": pa.array(list(lead), type=pa.list_(pa.float64())), "rest": rest})

    turned, _ = materialize(points.mapInArrow(turn, "vec_id long, point array<long>, lead array<double>, rest double"),
                            "turned-vectors")
    centroids = _first_centroids(points, k)

    def nearest(block, centroids: np.ndarray):
        x = matrix(block, "point")
        rest = block.column("rest").to_numpy()
        return x, *nearest_centroids(x, matrix(block, "lead"), rest, centroids, rotation)[:2]

    for _ in range(rounds):
        def share(block, centroids=centroids):
            x, cluster, _ = nearest(block, centroids)
            out = np.zeros((len(centroids), x.shape[1] + 1), dtype=np.int64)
            for c in np.unique(cluster):
                own = x[cluster == c]
                out[c] = np.append(own.sum(axis=0), len(own))
            return out

        totals = summed(turned, share, whole=True).reshape(len(centroids), -1)
        counts = totals[:, -1:]
        centroids = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for block in blocks(batches):
            _, cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": block.column("vec_id"), "cluster": cluster.astype(np.int32),
                                              "distance": distance})

    return turned.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each of the ``embeddings`` with its cluster, and the inertia and centroid of that cluster.

    Left out are vectors that are null, have another length than 64 components, hold a null or non-finite number
    or one beyond 2**19 in size. Repeated rows count and return as often as they occur. An empty table gives no rows.
    """
    points = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), SCALE, length=LENGTH) \
        .where(F.forall("point", lambda x: F.abs(x) < LARGEST))
    found = cluster_vectors(points)
    if found is None:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    assigned, _ = materialize(found[0], "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    rows = [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, found[1][c].tolist())).encode()).hexdigest())
            for c, own in inertia.items()]
    measures = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(measures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
