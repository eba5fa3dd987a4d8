"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance of all vectors is summed up by Spark. Its eigenvectors come from spectral divide and conquer, and
one small matrix, sent to every task, then turns and scales each vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashgov.llm.spectral import eigenvectors
from dashgov.llm.vectors import blocks, count_and_sums, covariance, matrix, summed, whole_vectors

COMPONENTS = 32
# The components are taken as whole 64ths, raised so that none is negative.
SCALE, OFFSET = 64, 1_000_000


@dataclass
class Whitening:
    """What whitening needs of the vectors it was fitted to; its size depends on their length only."""

    n: int
    sums: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    turn: np.ndarray  # a column for each component

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each component from the mean, exactly."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.turn


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of ``points`` (``point``); None for no rows.

    There are as many components as asked for, but none of zero variance: equal vectors have none at all.
    """
    n, sums = count_and_sums(points)
    if not n:
        return None
    spread = covariance(points, n, sums)
    values, vectors = eigenvectors(spread)
    rank = int((values > len(values) * np.finfo(float).eps * max(values[0], 0) * 16).sum())
    k = min(components, rank)
    return Whitening(n, sums, values[:k] / (np.trace(spread) or 1), vectors[:, :k] / np.sqrt(values[:k]))


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for each row of ``points`` (``vec_id, point``).

    ``deviation`` is the exact sum of ``(n * x - sum) ** 2`` over the dimensions, null where a long can't hold it.
    """
    def turn(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for block in blocks(batches):
            x = matrix(block, "point")
            centred = model.centred(x)
            too_large = (centred.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            yield pa.RecordBatch.from_pydict({
                "vec_id": block.column("vec_id"), "deviation": pa.array((centred ** 2).sum(axis=1), mask=too_large),
                "whitened": pa.array(list(model.apply(x)), type=pa.list_(pa.float64()))})

    return points.mapInArrow(turn, "vec_id long, deviation long, whitened array<double>")


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``points`` is from the identity: the largest absolute difference."""
    k = model.turn.shape[1]

    def share(block):
        white = model.apply(matrix(block, "point"))
        white = np.hstack([white, np.ones((len(white), 1))])
        return white.T @ white

    sums = summed(points, share, whole=False).reshape(k + 1, k + 1) / model.n
    return float(np.abs(sums[:k, :k] - np.outer(sums[:k, k], sums[:k, k]) - np.eye(k)).max(initial=0))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings`` whitened, a row for each vector and component, with measures of the fit.

    Left out are vectors that are null or empty, hold a null or non-finite number or differ in length from most.
    Repeated rows count and return as often as they occur. An empty table gives no rows.
    """
    points = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), SCALE, OFFSET)
    model = fit_whitening(points)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.explained):
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(points, model)).alias("identity_error"))
