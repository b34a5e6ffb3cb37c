"""Checks of the archive itself: which hour files exist and how clean they are."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import storage
from eventlens.functions.time import is_iso_utc, parse_utc
from eventlens.sources.archive import hour_of_file_name, hour_range, read_raw_events

log = logging.getLogger(__name__)

RANGE_START = "2025-03-01T00:00:00Z"
RANGE_END = "2025-03-31T23:00:00Z"

HOUR_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("missing", T.BooleanType()),
])


def archive_hour_files(raw: DataFrame, start_hour: datetime | str, end_hour: datetime | str
                       ) -> DataFrame:
    """Every hour file of the inclusive range with its line count; ``missing`` when it has none.

    An invalid range (start after end, or not whole hours) raises ``ValueError``.
    """
    spark = raw.sparkSession
    hours = hour_range(spark, start_hour, end_hour)
    lines = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("lines"))
    return hours.join(lines, "file_name", "left").select(
        "file_name", "hour_start", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("lines") == 0, F.lit(True)).alias("missing"))


def archive_quality_by_file(raw: DataFrame) -> DataFrame:
    """Per hour file: lines, distinct ids, repeated, late lines, malformed and reversed PR/issue times."""
    opened = F.coalesce(F.col("payload.pull_request.created_at"), F.col("payload.issue.created_at"))
    closed = F.when(F.col("payload.pull_request.created_at").isNotNull(),
                    F.col("payload.pull_request.closed_at")).otherwise(F.col("payload.issue.closed_at"))
    late = parse_utc("created_at") < hour_of_file_name(F.col("source_file"))
    bad = opened.isNotNull() & ~F.coalesce(is_iso_utc(opened), F.lit(False))
    reversed_times = parse_utc(closed) < parse_utc(opened)
    flag = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("long")
    agg = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("distinct_ids"),
        flag(late).alias("late_lines"), flag(bad).alias("bad_times"),
        flag(reversed_times).alias("reversed_times"))
    return agg.select("source_file", "lines", "distinct_ids",
                      (F.col("lines") - F.col("distinct_ids")).alias("repeated_lines"),
                      "late_lines", "bad_times", "reversed_times")


def run_archive_hour_files(spark: SparkSession, folder: str, start_hour: str = RANGE_START,
                           end_hour: str = RANGE_END) -> DataFrame:
    """Hour files of a range; a start after the end is reported as an error and gives no rows."""
    raw = read_raw_events(spark, folder)
    try:
        return archive_hour_files(raw, start_hour, end_hour)
    except ValueError as err:
        log.error("archive_hour_files: %s", err)
        return spark.createDataFrame([], HOUR_FILES_SCHEMA)


def run_archive_quality_by_file(spark: SparkSession, folder: str, out_root: str | None = None
                                ) -> DataFrame:
    """Validation report of the archive of ``folder``, written as a table."""
    root = storage.shared_root(spark, out_root)
    return storage.save_and_reload(archive_quality_by_file(read_raw_events(spark, folder)),
                                   f"{root}/archive_quality/{storage.input_key(folder)}")


# Reference SQL (DuckDB) over the table raw_events.
ARCHIVE_HOUR_FILES_SQL = """
SELECT h.file_name, h.hour_start, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       coalesce(c.lines, 0) = 0 AS missing
FROM (SELECT hour_start, strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%d-') ||
             CAST(hour(hour_start AT TIME ZONE 'UTC') AS VARCHAR) || '.json.gz' AS file_name
      FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00',
                                          TIMESTAMPTZ '2025-03-31 23:00:00+00', INTERVAL 1 HOUR))
                   AS hour_start)) h
LEFT JOIN (SELECT source_file, count(*) AS lines FROM raw_events GROUP BY 1) c
  ON c.source_file = h.file_name
"""

_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'"


def _ts(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_ISO}) THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END"


ARCHIVE_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT id) AS BIGINT) AS repeated_lines,
       CAST(count(*) FILTER (WHERE {_ts('created_at')} <
            strptime(regexp_extract(source_file, '^(.*)-([0-9]+)\\.json\\.gz$', 1) || ' ' ||
                     regexp_extract(source_file, '^(.*)-([0-9]+)\\.json\\.gz$', 2), '%Y-%m-%d %H'))
            AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE opened IS NOT NULL AND NOT regexp_matches(opened, {_ISO})) AS BIGINT)
            AS bad_times,
       CAST(count(*) FILTER (WHERE {_ts('closed')} < {_ts('opened')}) AS BIGINT) AS reversed_times
FROM (SELECT *, coalesce(payload.pull_request.created_at, payload.issue.created_at) AS opened,
             CASE WHEN payload.pull_request.created_at IS NOT NULL THEN payload.pull_request.closed_at
                  ELSE payload.issue.closed_at END AS closed
      FROM raw_events)
GROUP BY source_file
"""
