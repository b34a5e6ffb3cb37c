"""Resumable ingest of archive hour files, in hour order, with a durable progress record.

Each step takes the next hour files in order, normalises their lines, drops
events whose id is already in the event table (a line may be repeated in a
later file), writes the new events as one attempt of that step, and finally
writes the progress rows of the step's files.  The progress rows are the
commit: the event table is read through them, so a step that stopped before
its progress was written is invisible and is simply done again on restart.
Any number of stops and restarts therefore gives the same progress rows and
the same event table as one run.

The loop on the driver only schedules steps; every step is a distributed job
and only the list of hour files (one row per hour) comes to the driver.  A
step's filter on ``source_file`` is pushed into the parquet scan, so an
archive table stored in hour order (or partitioned by file) is read only in
the row groups that hold the step's files, not once per step in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import storage
from eventlens.plans.normalise import NORMALISED_COLUMNS, normalise_events, typed_events
from eventlens.schema import EVENTS_NORM
from eventlens.sources.archive import hour_of_file_name, read_raw_events

#: How many lines one task sorts, so that busier hours make more tasks and not larger ones.
LINES_PER_TASK = 200_000

PROGRESS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("lines_done", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("step", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


class ProgressError(RuntimeError):
    """The stored progress does not fit the archive (it would have to move backwards)."""


def _progress(spark: SparkSession, root: str) -> DataFrame | None:
    return storage.if_exists(lambda: spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", "true")
                             .parquet(f"{root}/progress"))


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table of an ingest: only steps whose progress was recorded."""
    progress = _progress(spark, root)
    if progress is None:
        return spark.createDataFrame([], EVENTS_NORM)
    steps = progress.select("step", "attempt").distinct().collect()
    if not steps:
        return spark.createDataFrame([], EVENTS_NORM)
    folders = [f"{root}/events/step={r['step']}/attempt={r['attempt']}" for r in steps]
    return spark.read.schema(EVENTS_NORM).option("basePath", f"{root}/events").parquet(*folders) \
        .select(*NORMALISED_COLUMNS)


def _hour_files(raw: DataFrame) -> list[tuple[str, int]]:
    """(file, lines) of every hour file, in hour order (one row per hour reaches the driver)."""
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"),
                                          F.first(hour_of_file_name(F.col("source_file"))).alias("hour")) \
        .orderBy(F.asc_nulls_last("hour"), "source_file").collect()
    return [(r["source_file"], r["lines"]) for r in rows]


def _check(done: dict[str, tuple[int, bool]], files: list[tuple[str, int]]) -> int:
    """Index of the first file still to do; raises when progress would move backwards."""
    position = 0
    for name, lines in files:
        if name not in done:
            break
        lines_done, complete = done[name]
        if lines_done > lines or (complete and lines_done != lines):
            raise ProgressError(f"{name}: progress says {lines_done} lines, the file holds {lines}")
        position += 1
    later = [name for name, _ in files[position:] if name in done]
    if later:
        raise ProgressError(f"progress skips ahead: {later[0]} is recorded before earlier hour files")
    return position


def resume_archive_ingest(spark: SparkSession, folder: str, out_root: str | None = None,
                          files_per_step: int = 168, max_steps: int | None = None) -> DataFrame:
    """Ingest the archive of ``folder`` from where the progress record stops; return the progress.

    ``max_steps`` bounds the work of one call (to stop early on purpose); a
    later call continues with the next hour file.
    """
    root = f"{storage.shared_root(spark, out_root)}/ingest/{storage.input_key(folder)}"
    raw = read_raw_events(spark, folder)
    files = _hour_files(raw)
    progress = _progress(spark, root)
    done = {} if progress is None else {
        r["source_file"]: (r["lines_done"], r["complete"])
        for r in progress.select("source_file", "lines_done", "complete").collect()}
    position = _check(done, files)
    step = 0 if progress is None else (progress.agg(F.max("step")).first()[0] or 0) + 1
    steps_run = 0
    while position < len(files) and (max_steps is None or steps_run < max_steps):
        chunk = files[position:position + files_per_step]
        names = [name for name, _ in chunk]
        attempt = uuid.uuid4().hex
        todo = raw.where(F.col("source_file").isin(names))
        fresh = normalise_events(todo, tasks=sum(n for _, n in chunk) // LINES_PER_TASK + 1)
        # Copies share their event time, so only the days of this step can hold earlier copies;
        # naming them lets the read of the event table prune every other day partition.
        days = [r["day"] for r in typed_events(todo).select("day").distinct().collect()]
        # An event whose time does not parse has no day; those are compared with each other.
        written = ingested_events(spark, root).where(F.col("day").isin(days) | F.col("day").isNull()).select("id")
        # Events lie by id already, so joining on it alone leaves them in their tasks and in order.
        new_events = fresh.join(written, "id", "left_anti").select(*NORMALISED_COLUMNS)
        new_events.sortWithinPartitions("day").write.mode("errorifexists").partitionBy("day") \
            .parquet(f"{root}/events/step={step}/attempt={attempt}")
        spark.createDataFrame([(name, lines, True, step, attempt) for name, lines in chunk],
                              PROGRESS_SCHEMA).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{root}/progress/step-{step:08d}")
        position += len(chunk)
        step += 1
        steps_run += 1
    final = _progress(spark, root)
    if final is None:
        return spark.createDataFrame([], PROGRESS_SCHEMA).select("source_file", "lines_done", "complete")
    return final.select("source_file", "lines_done", "complete")


# Reference SQL (DuckDB) of the final progress record, over the table raw_events.
INGEST_PROGRESS_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS lines_done, true AS complete
FROM raw_events GROUP BY source_file
"""
