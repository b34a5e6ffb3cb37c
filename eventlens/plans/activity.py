"""Daily activity totals: commits, stars, forks and opened pull requests per day.

The same aggregation serves the live feed (``daily_stats``) and the archive
(``daily_stats_from_archive``); the measures are sums, so partial totals of
micro-batches or of hour files add up to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.predicates import counts_for_daily_stats, daily_stat_measures
from eventlens.functions.time import day_of_text
from eventlens.operators.dedup import one_per_id
from eventlens.sources.archive import read_raw_events

DAILY_STATS_COLUMNS = ["day", "commits", "stars", "forks", "pull_requests"]


def daily_stats(events: DataFrame) -> DataFrame:
    """Daily totals of events with ``type, day, action, push_size, push_distinct_size``.

    Rows of events that do not count are dropped before the aggregation; one
    row per day with at least one counted event.
    """
    measures = daily_stat_measures("type", "action", "push_size", "push_distinct_size")
    counted = events.where(counts_for_daily_stats("type", "action", "push_size", "push_distinct_size"))
    return counted.groupBy("day").agg(
        *[F.sum(expr).cast("long").alias(name) for name, expr in measures.items()])


def archive_stat_events(raw: DataFrame) -> DataFrame:
    """Archive lines that count for the daily totals, typed and once per id."""
    projected = raw.select(
        "id", "type", day_of_text("created_at").alias("day"),
        F.col("payload.action").alias("action"),
        F.col("payload.size").alias("push_size"),
        F.col("payload.distinct_size").alias("push_distinct_size"))
    counted = projected.where(counts_for_daily_stats("type", "action", "push_size", "push_distinct_size"))
    return one_per_id(counted)


def daily_stats_from_archive(raw: DataFrame) -> DataFrame:
    """Daily totals computed in batch from archive lines."""
    return daily_stats(archive_stat_events(raw)).select(*DAILY_STATS_COLUMNS)


def run_daily_stats_from_archive(spark: SparkSession, folder: str, out_root: str | None = None
                                 ) -> DataFrame:
    """Backfill job: daily totals of the archive of ``folder``, written as a table keyed by day."""
    result = daily_stats_from_archive(read_raw_events(spark, folder))
    return storage.save_and_reload(result.coalesce(1), storage.table_path(spark, "daily_stats_from_archive", folder, out_root),
                                   columns=DAILY_STATS_COLUMNS)


# Reference SQL (DuckDB) of the archive daily totals, over the table raw_events.
DAILY_STATS_FROM_ARCHIVE_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (id) id, type, substr(created_at, 1, 10) AS day,
         payload.action AS action, payload.size AS size, payload.distinct_size AS dsize
  FROM raw_events
), counted AS (
  SELECT * FROM ev
  WHERE (type = 'PushEvent' AND (dsize <= 100 OR (dsize <= 200 AND size = dsize)))
     OR type IN ('WatchEvent', 'ForkEvent')
     OR (type = 'PullRequestEvent' AND action IN ('opened', 'reopened'))
)
SELECT day,
       CAST(SUM(CASE WHEN type = 'PushEvent' THEN dsize ELSE 0 END) AS BIGINT) AS commits,
       CAST(COUNT(*) FILTER (WHERE type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(COUNT(*) FILTER (WHERE type = 'ForkEvent') AS BIGINT) AS forks,
       CAST(COUNT(*) FILTER (WHERE type = 'PullRequestEvent') AS BIGINT) AS pull_requests
FROM counted GROUP BY day
"""
