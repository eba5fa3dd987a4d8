"""Global positions in a total order without funnelling rows through one task.

A window with no partition (or a few large partitions) sorts everything in a
single task. Here rows are range-partitioned and sorted, each row takes its
position inside its partition from ``monotonically_increasing_id`` (partition
index in the upper bits, row index in the lower 33), and per-partition counts,
one small row per partition, give the offsets. The tagged rows are written
as a table in the shared work folder first, so that the counts and the rows
come from the same materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashgov.session import materialize

_LOW = (1 << 33) - 1


def position_in_order(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
                      name: str = "position") -> DataFrame:
    """Add a 1-based position of each row within ``group`` in the total ``order``.

    Rows equal in the whole order take consecutive positions in an unspecified
    but fixed order. The result carries every input column plus ``name``.
    """
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged, _ = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    tagged = tagged.withColumns({"_pid": F.shiftright("_mid", 33),
                                 "_local": F.col("_mid").bitwiseAND(F.lit(_LOW)) + 1})
    # One row per (partition, group): the only rows the offset window sees.
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # NULL is a group like any other.
    same = F.col("t._pid") == F.col("o._pid")
    for g in group:
        same = same & F.col(f"t.`{g}`").eqNullSafe(F.col(f"o.`{g}`"))
    j = tagged.alias("t").join(offsets.alias("o"), same).select("t.*", "_first", "_before")
    return j.withColumn(name, (F.col("_local") - F.col("_first") + 1 + F.col("_before")).cast("int")) \
        .drop("_mid", "_pid", "_local", "_first", "_before")
