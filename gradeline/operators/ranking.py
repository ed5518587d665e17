"""Positions of rows within a group that may be very large.

A window partitioned by the group key sends every row of a group to one
task. Here a group is cut into ranges of its ordering column: rows are
counted per (group, range) with map-side partial aggregation, the small
table of counts is prefix-summed per group, and rows are numbered within
their range plus the range's offset. A group holding a third of all rows is
thereby spread over as many tasks as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, key: str, order: str, out: str = "position", range_width: int = 1 << 16) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its ``key`` group by ``order``
    (a unique, integral ordering column within the group)."""
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(range_width)))
    counts = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_range").orderBy(order)
    return (
        ranged.join(offsets, [key, "_range"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_range", "_offset")
    )
