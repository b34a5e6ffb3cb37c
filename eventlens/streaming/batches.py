"""How the streaming jobs store what they read: appended by period, with repeats dropped on reading.

A period is the day or month at the start of an event's time.  Copies of a row share it, wherever
and however late they arrive, so a reader that needs a period finds all copies in one folder and
keeps one of each.  A micro-batch that Spark runs again after a failure just appends its rows
again.  So nothing is ever replaced or removed, and no state or record of batches is kept; Spark's
checkpoint says where to go on, and restarting a job is left to the cluster manager.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens import storage

DAY, MONTH = 10, 7
#: The period of rows whose time does not start with a date.
NO_PERIOD = "-"


def period_of(time: str, length: int = DAY) -> Column:
    """The first ``length`` characters of a text time that starts with a date."""
    return F.when(F.col(time).rlike("^[0-9]{4}-[0-9]{2}(-[0-9]{2}|$)"), F.substring(time, 1, length)).otherwise(NO_PERIOD)


def append(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Add rows to a table, large partitions in several files and small ones in few."""
    storage.balanced(rows, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def catch_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Run ``process`` on what is new in the input since the last call, then stop."""
    stream.writeStream.foreachBatch(process).outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


class PeriodTables:
    """Result tables of a stream that are computed anew for just the periods that a micro-batch touches.

    ``outputs`` names the function for each table, from all lines of whole periods to rows, which must carry their
    period at the start of the column ``period_columns`` names.  Each result is appended with its batch id, and
    the latest one counts.
    """

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]], period_columns: dict[str, str],
                 length: int = DAY):
        self.root, self.outputs, self.period_columns, self.length = root, outputs, period_columns, length

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the lines of a micro-batch and compute the periods that it touches."""
        if batch.isEmpty():
            return
        spark, path = batch.sparkSession, f"{self.root}/lines"
        lines = batch.withColumn("period", period_of("created_at", self.length))
        # The periods are noted while the lines are written: a batch may be too large to be held in memory.
        written = Observation()
        append(lines.observe(written, F.collect_set("period").alias("periods")), path, "period")
        # Only the folders of these periods are listed and read.
        stored = spark.read.schema(lines.schema).option("basePath", path) \
            .parquet(*[f"{path}/period={p}" for p in written.get["periods"]])
        for name, build in self.outputs.items():
            storage.balanced(build(stored.drop("period")).withColumn("batch_id", F.lit(batch_id).cast("long"))) \
                .write.mode("append").parquet(f"{self.root}/{name}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The current rows of a table: for each period those of the last batch that touched it."""
        rows = storage.if_exists(lambda: spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.root}/{name}"))
        if rows is None:
            return spark.createDataFrame([], schema)
        rows = rows.withColumn("_period", period_of(self.period_columns[name], self.length))
        last = rows.groupBy("_period").agg(F.max("batch_id").alias("batch_id"))
        # A batch that ran twice wrote the same rows twice.
        return rows.join(last, ["_period", "batch_id"], "left_semi").drop("_period", "batch_id").distinct()
