"""Keeping each event once.

Archive lines with equal ``id`` are identical copies, so any copy may stand for
the event; live messages delivered twice carry the same text.  Filters and
projections that only read the line itself can therefore run before the
deduplication, which keeps the shuffle on ``id`` narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_id(df: DataFrame, key: str = "id", tasks: int | None = None) -> DataFrame:
    """One row per ``key``, with one shuffle on the key, to a number of ``tasks`` if the caller knows how many rows there are.

    Few rows are copies, so there is nothing to gain from looking for them before the shuffle as well.  That would
    sort every input split whole, however much it unpacks to, while the sizes of tasks after the shuffle are bounded.
    """
    return (df.repartition(tasks, key) if tasks else df.repartition(key)).dropDuplicates([key])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as one aggregation (no window sort)."""
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.min_by(F.struct(*others), order_struct).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def numeric_id(id_col: Column | str) -> Column:
    """An event id compared as a number (ids are decimal digits)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return c.try_cast("decimal(38,0)")
