"""Histograms of closing times: fixed human-scale edges and ten logarithmic bins.

Both histograms need one scalar from the data (the maximum, or the minimum and
maximum) before the edges are known.  That scalar comes from one global
aggregation (partial per task, a single row at the end); the edges then enter
the counting plan as a literal array, so bucketing is a per-row expression
followed by a ``groupBy(bin)`` whose map-side partial aggregation leaves at
most a handful of rows per task to shuffle.  No join with the data is needed.

A value ``x`` belongs to bin ``[edge i, edge i+1)``; the last bin also holds
its upper edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.text import range_label

# Human-scale edges in seconds: 0, a minute, an hour, a day, 30 days, 365 days, 3650 days.
CLOSING_TIME_EDGES = (0.0, 60.0, 3600.0, 86400.0, 2592000.0, 31536000.0, 315360000.0)
LOG_BINS = 10


@dataclass(frozen=True)
class Edges:
    """Bin edges, ascending; ``first_bin`` is the number of the first bin."""

    values: tuple[float, ...]
    first_bin: int

    @property
    def bins(self) -> int:
        return len(self.values) - 1

    def bin_of(self, x: Column) -> Column:
        """Bin number of ``x``; null outside ``[first edge, last edge]``."""
        inner = F.array(*[F.lit(float(e)) for e in self.values[1:-1]])
        index = F.size(F.filter(inner, lambda e: x >= e))
        inside = (x >= F.lit(self.values[0])) & (x <= F.lit(self.values[-1]))
        return F.when(inside, (index + F.lit(self.first_bin)).cast("int"))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per bin: ``bin, lower_edge, upper_edge``."""
        rows = [(i + self.first_bin, float(self.values[i]), float(self.values[i + 1]))
                for i in range(self.bins)]
        schema = T.StructType([T.StructField("bin", T.IntegerType()),
                               T.StructField("lower_edge", T.DoubleType()),
                               T.StructField("upper_edge", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def fixed_edges(max_value: float | None) -> Edges:
    """The human-scale edges, with the largest value appended when it is beyond them."""
    values = list(CLOSING_TIME_EDGES)
    if max_value is not None and max_value > values[-1]:
        values.append(float(max_value))
    return Edges(tuple(values), first_bin=0)


def log_edges(lo: float, hi: float, bins: int = LOG_BINS) -> Edges:
    """``bins`` equal-width edges from lo to hi, widened by 0.5 each way when lo equals hi."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    # The outer edges are lo and hi themselves: computed ones may round to just inside them.
    values = [lo, *[lo + i * (hi - lo) / bins for i in range(1, bins)], hi]
    return Edges(tuple(values), first_bin=1)


def log_seconds(seconds: Column) -> Column:
    """``log10(seconds + 1)``."""
    return F.log10(seconds + F.lit(1.0))


def duration_bounds(durations: DataFrame, column: str = "seconds") -> dict[str, float | None]:
    """Minimum and maximum of a duration column and of its log (one global aggregation).

    The log bounds are computed by the same expression that buckets the rows,
    so the smallest and largest values sit exactly on the outer edges.
    """
    x = log_seconds(F.col(column))
    row = durations.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                        F.min(x).alias("log_lo"), F.max(x).alias("log_hi")).first()
    return row.asDict()


def _counts(values: DataFrame, edges: Edges, x: Column) -> DataFrame:
    return values.select(edges.bin_of(x).alias("bin")).where(F.col("bin").isNotNull()) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))


def fixed_histogram(durations: DataFrame, column: str = "seconds",
                    max_value: float | None = None) -> tuple[Edges, DataFrame]:
    """Histogram of non-negative durations on the human-scale edges.

    Returns the edges and one row per bin, also when empty:
    ``bin, lower_edge, upper_edge, center, label, frequency``.
    """
    spark = durations.sparkSession
    if max_value is None:
        max_value = duration_bounds(durations, column)["hi"]
    edges = fixed_edges(max_value)
    counts = _counts(durations, edges, F.col(column))
    table = (edges.frame(spark).join(counts, "bin", "left")
             .select("bin", "lower_edge", "upper_edge",
                     ((F.col("lower_edge") + F.col("upper_edge")) / 2).alias("center"),
                     range_label(F.col("lower_edge"), F.col("upper_edge")).alias("label"),
                     F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency")))
    return edges, table


LOG_HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()),
    T.StructField("lower_edge", T.DoubleType()),
    T.StructField("upper_edge", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("center_seconds", T.DoubleType()),
    T.StructField("frequency", T.LongType()),
])


def log_histogram(durations: DataFrame, column: str = "seconds",
                  bounds: dict[str, float | None] | None = None
                  ) -> tuple[Edges | None, DataFrame]:
    """Ten equal-width bins of ``log10(d + 1)`` between the smallest and largest value.

    Returns the edges (None without durations) and one row per bin 1..10:
    ``bin, lower_edge, upper_edge, center, center_seconds, frequency``.
    """
    spark = durations.sparkSession
    bounds = bounds if bounds is not None else duration_bounds(durations, column)
    if bounds["log_lo"] is None:
        return None, spark.createDataFrame([], LOG_HISTOGRAM_SCHEMA)
    edges = log_edges(bounds["log_lo"], bounds["log_hi"])
    counts = _counts(durations, edges, log_seconds(F.col(column)))
    center = (F.col("lower_edge") + F.col("upper_edge")) / 2
    table = (edges.frame(spark).join(counts, "bin", "left")
             .select("bin", "lower_edge", "upper_edge", center.alias("center"),
                     (F.pow(F.lit(10.0), center) - F.lit(1.0)).alias("center_seconds"),
                     F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency")))
    return edges, table
