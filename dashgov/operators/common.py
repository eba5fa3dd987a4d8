"""Helpers shared by operators: literals, ordering keys and one-row-per-key selection."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def ntz_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Ordering key for ``min``: ascending, NULLs after every value."""
    c = _col(c)
    return [c.isNull(), c]


def desc_nulls_last(ts: Column | str) -> list[Column]:
    """Ordering key for ``min``: a timestamp descending, NULLs last."""
    c = _col(ts)
    return [c.isNull(), -F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), c)]


def desc_number(c: Column | str) -> list[Column]:
    """Ordering key for ``min``: a number descending, NULLs last."""
    c = _col(c)
    return [c.isNull(), -c]


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               values: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row first in ``order``, carrying ``values``.

    Rows equal in ``order`` are told apart by the columns ``ties``, ascending with NULLs last; those among
    ``values`` are carried once.

    Expressed as ``min`` over a struct of the ordering keys followed by the
    values, so Spark combines partial minima on the map side before the
    shuffle: a key holding a large share of the rows is reduced locally rather
    than sent whole to one task, unlike ``row_number`` over a window.
    """
    carried = [*ties, *[v for v in values if v not in ties]]
    parts = [c.alias(f"o{i}") for i, c in enumerate(order)]
    for j, v in enumerate(carried):
        if v in ties:
            parts.append(F.col(v).isNull().alias(f"n{j}"))
        parts.append(F.col(v).alias(f"v{j}"))
    return (df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_first"))
            .select(*keys, *[F.col(f"_first.v{carried.index(v)}").alias(v) for v in values]))


def better_rows(stored: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                values: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """For each key the first of ``rows``, as in ``pick_first``, where it comes before the one in ``stored``.

    Both have ``keys`` and ``values``; a row equal to the stored one is not better.
    """
    both = stored.select(*keys, *values, F.lit(0).alias("_new")).unionByName(rows.select(*keys, *values, F.lit(1).alias("_new")))
    return pick_first(both, keys, order, [*values, "_new"], [*ties, "_new"]).where("_new = 1").select(*keys, *values)
