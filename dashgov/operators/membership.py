"""Tell which rows may have a key of a set, without a shuffle of the rows.

The keys' hashes set bits in a table of bounded size that every task gets. A row whose bits are not all set has
none of the keys. Some other rows pass too, more of them the larger the set is, so an exact join follows; it
then shuffles few rows besides those that it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit blocks of the table, as a power of two; each key sets two bits of its block.
BLOCKS = 20


def _bits(columns: Sequence[str]) -> tuple[Column, Column]:
    """The block of a key and its bits there."""
    key = F.xxhash64(*columns)
    bit = lambda by: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, by).bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftrightunsigned(key, 64 - BLOCKS), bit(0).bitwiseOR(bit(6))


def _flagged(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``_maybe``: false or null where no row of ``keys`` has the same ``columns``."""
    block, bits = _bits(columns)
    table = keys.select(block.alias("_block"), bits.alias("_bits")).groupBy("_block").agg(F.bit_or("_bits").alias("_set"))
    return rows.withColumns({"_block": block, "_bits": bits}).join(F.broadcast(table), "_block", "left") \
        .withColumn("_maybe", F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"))


def possibly_among(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ``rows`` whose ``columns`` equal those of a row of ``keys``, and a few others."""
    return _flagged(rows, keys, columns).where("_maybe").select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``columns`` no row of ``keys`` has; only those that may go are shuffled.

    ``rows`` and ``keys`` are read twice. A null equals nothing.
    """
    flagged = _flagged(rows, keys, columns)
    return flagged.where("NOT coalesce(_maybe, false)").select(*rows.columns).unionByName(
        flagged.where("_maybe").select(*rows.columns).join(keys.select(*columns), list(columns), "left_anti").select(*rows.columns))
