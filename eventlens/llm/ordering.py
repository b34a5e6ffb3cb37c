"""Consecutive positions in a global order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the partition above this bit and counts rows below it.
ROW_BITS = 33


def numbered(df: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2 ... within each value of ``group``, by ``order``.

    The rows are range-partitioned and sorted, so a group of any size spreads over
    many tasks.  Each task counts its own rows; only one count for each task and
    group is then summed up.  The sorted rows are checkpointed, because their split
    into tasks must not change between the two readings.  A null group is a group.
    """
    task = F.shiftright("_row", ROW_BITS)
    rows = df.orderBy(F.col(group), *order).withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_task", task).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
        .select(F.col(group).alias("_group"), F.col("_task").alias("_of"), "_first", "_before")
    return rows.join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of"))) \
        .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before")) \
        .drop("_row", "_task", "_group", "_of", "_first", "_before")
