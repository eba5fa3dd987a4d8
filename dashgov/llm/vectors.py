"""Tables of vectors with whole-number components, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task computes with at once.
BLOCK_ROWS = 2048


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0, length: int | None = None) -> DataFrame:
    """``vec_id, point`` with ``floor(scale * x) + offset`` for each component x of ``vectors.embedding``.

    Vectors that are null or empty, or hold a null or a non-finite number, are left out, as are those of
    another length than ``length``: by default the most frequent one, the larger one if two tie.
    """
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), x.alias("vector"), F.size(x).alias("length"))
    rows = rows.where((F.col("length") > 0) & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    if length is None:
        usual = rows.groupBy("length").count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
        rows = rows.join(F.broadcast(usual), "length")  # one row
    else:
        rows = rows.where(F.col("length") == length)
    return rows.select("vec_id", F.transform("vector", lambda v: F.floor(v * scale) + offset).alias("point"))


def blocks(batches: Iterator) -> Iterator:
    """The record batches in slices of at most ``BLOCK_ROWS`` rows."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(i, BLOCK_ROWS)


def matrix(batch, name: str) -> np.ndarray:
    """A list column of equally long lists as a matrix with a row for each list."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, share: Callable, whole: bool) -> np.ndarray | None:
    """The sum of ``share(block)`` over all blocks of ``rows``, as a flat array; None if there are no rows.

    Every task adds up its own blocks, and Spark adds the tasks' cells, so only one array reaches the driver.
    Its size must not depend on the number of rows. ``whole`` sums are exact 64-bit integers.
    """
    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa
        total = None
        for block in blocks(batches):
            part = np.asarray(share(block)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = rows.mapInArrow(add, f"cell long, value {'long' if whole else 'double'}") \
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy() if len(cells) else None


def count_and_sums(points: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each component."""
    totals = summed(points, lambda b: np.append(b.num_rows, matrix(b, "point").sum(axis=0)), whole=True)
    return (0, np.zeros(0, dtype=np.int64)) if totals is None else (int(totals[0]), totals[1:])


def covariance(points: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix with divisor ``n``; vectors are centred before they are multiplied."""
    def share(block):
        # n * x - sum is exact, so the offset of the components costs no digits.
        centred = (n * matrix(block, "point") - sums) / n
        return centred.T @ centred

    return summed(points, share, whole=False).reshape(len(sums), -1) / n
