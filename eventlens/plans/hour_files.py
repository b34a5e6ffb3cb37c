"""Load compressed hour files of the archive into the thinned event table, and account for each file.

An hour file is read once: the next load skips it, unless it is to be redone.  Gzip files
cannot be split, so each is read by one task, which also writes its lines; nothing is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.predicates import is_merged_close
from eventlens.plans.normalise import read_thinned, thin_events
from eventlens.sources.archive import HOUR_FILE_SUFFIX, hour_range, read_hour_files

REPORT_COLUMNS = ["file_name", "lines", "events", "commits", "merged_pull_requests", "closed_issues"]


def hour_files(spark: SparkSession, archive: str, start_hour: datetime | str, end_hour: datetime | str) -> DataFrame:
    """``file_name`` and ``path`` of the files in the folder ``archive`` that belong to the inclusive hour range.

    Files with other names are ignored.  A start after the end, or a part of an hour, raises ``ValueError``.
    """
    hours = hour_range(spark, start_hour, end_hour).select("file_name")
    # Only the names are asked for, so no file is opened.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", f"*{HOUR_FILE_SUFFIX}").load(archive)
    return listed.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path").join(hours, "file_name", "left_semi")


def file_report(files: DataFrame, thinned: DataFrame) -> DataFrame:
    """What each of ``files`` holds: all its lines, and figures that count each event once per file.

    A line that is no event has no id; it counts as a line only.  An empty file has a row of zeros.
    """
    commits = F.when(F.col("type") == "PushEvent", F.col("distinct_size"))
    merged = (F.col("type") == "PullRequestEvent") & is_merged_close("action", "pr_merged_at")
    closed = (F.col("type") == "IssuesEvent") & (F.col("action") == "closed")
    lines = thinned.select(F.col("source_file").alias("file_name"), "id", commits.alias("commits"),
                           merged.cast("long").alias("merged_pull_requests"), closed.cast("long").alias("closed_issues"))
    # With a set number of tasks, adaptive execution does not merge them into few that remember very many events each.
    tasks = int(thinned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_event = lines.repartition(tasks, "file_name", "id").groupBy("file_name", "id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.max(c).alias(c) for c in REPORT_COLUMNS[3:]])
    figures = per_event.groupBy("file_name").agg(F.sum("lines").alias("lines"), F.count("id").alias("events"), *[
        F.sum(F.when(F.col("id").isNotNull(), F.col(c))).alias(c) for c in REPORT_COLUMNS[3:]])
    return files.select("file_name").join(figures, "file_name", "left").fillna(0).select(*REPORT_COLUMNS)


def load_hour_files(spark: SparkSession, archive: str, table: str, start_hour: datetime | str, end_hour: datetime | str,
                    redo: bool = False) -> DataFrame:
    """Add the hour files of the range to the thinned table at ``table``; return the report of every one of them.

    Files that the table already has are not read again, unless ``redo`` is set; their figures then come from
    the table.  So a second load changes neither the table nor the report.
    """
    files = hour_files(spark, archive, start_hour, end_hour)
    stored = read_thinned(spark, table)
    pending = files
    if stored is not None and not redo:
        pending = files.join(stored.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_anti")
    paths = [row["path"] for row in pending.select("path").collect()]
    if paths:
        storage.write_run(thin_events(read_hour_files(spark, paths)), table, partition_by=("source_file",), rebalance=False)
        stored = read_thinned(spark, table)
    if stored is None:
        stored = thin_events(read_hour_files(spark, archive)).limit(0)
    in_range = stored.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    return file_report(files, in_range)
