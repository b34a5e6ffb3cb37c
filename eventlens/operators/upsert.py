"""Last-write-wins per key, where null values never overwrite stored ones.

Each value column is taken from the latest row (by an ordering column) in
which that value is set.  The merge is one hash aggregation with
``max_by``: it is associative, so partial results of micro-batches merge with
the same function, and duplicate rows cannot change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_non_null(value: Column | str, order: Column | str) -> Column:
    """``max_by`` that ignores rows where ``value`` is null."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.max_by(v, F.when(v.isNotNull(), o))


def merge_latest(df: DataFrame, keys: list[str], values: list[str], order: Column | str,
                 keep_order: str | None = None) -> DataFrame:
    """One row per key with each value from its latest non-null row.

    ``keep_order`` names an output column holding the greatest order seen for
    the key, so that merged results can be merged again.
    """
    aggs = [latest_non_null(c, order).alias(c) for c in values]
    if keep_order:
        o = F.col(order) if isinstance(order, str) else order
        aggs.append(F.max(o).alias(keep_order))
    return df.groupBy(*keys).agg(*aggs)
