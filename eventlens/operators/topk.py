"""Rankings: top-k per group, full rankings within a group, global top-k.

Per-group top-k is ``row_number`` over a partitioned window followed by a
filter on the rank; Spark plans this with a partial group limit before the
shuffle, so each task ships at most k rows per group instead of the whole
group.  Tie orders are part of each ranking's definition and are passed in
explicitly; string order is binary (UTF-8 bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def rank_within_group(df: DataFrame, group: list[str], order: list[Column | str],
                      rank_col: str = "rank") -> DataFrame:
    """Every row of each group numbered 1.. without gaps in ``order``.

    The rows ranked here are already aggregated (one per group member), so a
    group holds its distinct members, not its raw events.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_top_k(df: DataFrame, order: list[Column | str], k: int, rank_col: str = "rank"
                 ) -> DataFrame:
    """The first ``k`` rows overall in ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a partial top-k in every task and a final
    merge of at most k rows per task; the numbering then runs on those k rows.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
