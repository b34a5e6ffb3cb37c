"""Mix the documents of several sources to target weights, by systematic sampling.

Each source gets a share of all words.  Within a source every document is due
the same expected number of copies; the running sum of these expectations, moved
by one random offset, gives a document one copy for every whole number it passes.
Documents stand in order of size, so the copies of a source add up to its target
within about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.ordering import numbered

WORD = r"[^\x20\x09-\x0D]+"
#: Random offsets drawn for each source; the one whose words come nearest to the target is used,
#: which matters where a source has few documents or a very long one.
OFFSETS = 16


def source_targets(totals: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """``totals`` (source, source_size) with ``target``, the words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    sum of all sizes.  No target exceeds ``ceiling`` times its source's size; what is
    cut off goes to the other sources by weight.  With the sources ordered by the
    level (words for each unit of weight) at which they reach their ceiling, sums over
    the sources before and after give the level that remains if just those before are
    full.  The highest one that its own source can still take is the level of all.  One row stands for each source, so these windows
    over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(float(ceiling))
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) \
        / F.sum("_weight").over(rest)
    return totals.withColumn("_weight", weight).withColumn("_full_at", most / F.col("_weight")) \
        .withColumn("_level", level) \
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(every)) \
        .select("source", "source_size", F.least(most, F.col("_level") * F.col("_weight")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), ceiling: int = 3,
             seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, n_rows, source_size, target, copies.

    ``size`` counts words; a null text has none and is never worth anything to the mix.
    Rows that agree in doc_id, source and size are one unit of ``n_rows`` rows, each of
    which gets ``copies``.  The same input and seed give the same plan.  An empty table
    gives an empty plan.
    """
    units = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")) \
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
    units = numbered(units, "source", "size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"))
    targets = source_targets(totals, weights, ceiling).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(ceiling)))) \
        .otherwise(0.0)
    due = units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rate", rate)
    drawn = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(1 << 30)) / F.lit(float(1 << 30))
             for i in range(OFFSETS)]
    missed = [F.abs(F.sum(copies(offset, ceiling) * F.col("size") * F.col("n_rows")) - F.first("target"))
              for offset in drawn]
    offsets = due.groupBy("source").agg(F.array(*missed).alias("_missed")) \
        .select(F.col("source").alias("_of"), F.element_at(
            F.array(*drawn), F.array_position("_missed", F.array_min("_missed")).cast("int")).alias("_offset"))
    return due.join(offsets, F.col("source").eqNullSafe(F.col("_of"))) \
        .withColumn("copies", copies(F.col("_offset"), ceiling)) \
        .select("doc_id", "source", "size", "n_rows", "source_size", "target", "copies")


def copies(offset: Column, ceiling: int) -> Column:
    """Whole numbers that the running sum of expected copies, moved by ``offset``, passes at a document."""
    passed = F.floor((F.col("position") + 1) * F.col("_rate") + offset) - F.floor(F.col("position") * F.col("_rate") + offset)
    return F.least(passed, F.lit(ceiling)).cast("int")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), ceiling: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as ``plan_mix`` takes it, numbered by ``copy`` from 1."""
    plan = plan_mix(docs, weights, ceiling, seed).filter("copies > 0") \
        .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.drop("copy", "copies").join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))
                                            & F.col("source").eqNullSafe(F.col("_source")) & (size == F.col("_size"))) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_id", "_source", "_size", "copies")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: words taken, repeats counted, beside its source's target."""
    return plan_mix(spark.read.parquet(f"{folder}/documents.parquet")) \
        .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
