"""The watched repositories: star histories and contributors.

The watch list is a small, fixed dimension.  Events are restricted to it with
a left-semi join against the broadcast list (checked to be small), so the
event table is never shuffled for the restriction and only watched events
reach the deduplication and aggregation shuffles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.predicates import is_merged_close
from eventlens.functions.time import day_of_text, format_utc, month_of_text, parse_utc
from eventlens.operators.dedup import one_per_id
from eventlens.operators.topk import rank_within_group
from eventlens.sources.archive import read_raw_events
from eventlens.sources.watch_list import read_watch_list

MONTH_START = "2025-03-01"
MONTH_END = "2025-03-31"


def _watched(raw: DataFrame, watch: DataFrame) -> DataFrame:
    names = watch.select("repo_name").distinct()
    return raw.withColumn("repo_name", F.col("repo.name")).join(names, "repo_name", "left_semi")


def watched_repo_stars_by_day(raw: DataFrame, watch: DataFrame) -> DataFrame:
    """Stars (WatchEvents once per id) per watched repository and day."""
    stars = _watched(raw.where(F.col("type") == "WatchEvent"), watch) \
        .select("id", "repo_name", day_of_text("created_at").alias("day"))
    return one_per_id(stars).groupBy("repo_name", "day").agg(F.count(F.lit(1)).alias("stars"))


def star_history_calendar(stars_by_day: DataFrame, watch: DataFrame, start_day: date | str,
                          end_day: date | str) -> DataFrame:
    """Every watched repository on every day of the range, with its stars (0 when none).

    The grid is generated per watch-list row with ``sequence`` (no cross
    join), then left-joined to the daily star counts restricted to the range.
    """
    start, end = (date.fromisoformat(d) if isinstance(d, str) else d for d in (start_day, end_day))
    if start > end:
        raise ValueError(f"calendar starts after it ends: {start} > {end}")
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    grid = watch.select("position", "repo_name", F.explode(days).alias("d")) \
        .select("position", "repo_name", F.date_format("d", "yyyy-MM-dd").alias("day"))
    in_range = stars_by_day.where((F.col("day") >= start.isoformat()) & (F.col("day") <= end.isoformat()))
    return grid.join(in_range, ["repo_name", "day"], "left").select(
        "position", "repo_name", "day", F.coalesce("stars", F.lit(0)).cast("long").alias("stars"))


def watched_repo_star_totals(stars_by_day: DataFrame, watch: DataFrame) -> DataFrame:
    """Watched repositories ranked by all stars; ties by watch-list position."""
    totals = stars_by_day.groupBy("repo_name").agg(F.sum("stars").alias("total_stars"))
    rows = watch.join(totals, "repo_name", "left").select(
        "position", "repo_name", "display_name",
        F.coalesce("total_stars", F.lit(0)).cast("long").alias("total_stars"))
    # The watch list is a fixed dimension of a few dozen rows, so one ranking task suffices.
    ranked = rank_within_group(rows.withColumn("_all", F.lit(1)), ["_all"],
                               [F.desc("total_stars"), F.asc("position")])
    return ranked.select("rank", "position", "repo_name", "display_name", "total_stars")


def watched_credits(raw: DataFrame, watch: DataFrame) -> DataFrame:
    """``id, repo_name, month, username, credit``: every push and merged pull request of a watched repo, from one scan."""
    pr = F.col("payload.pull_request")
    pushed = F.col("type") == "PushEvent"
    merged = (F.col("type") == "PullRequestEvent") & is_merged_close("payload.action", pr["merged_at"])
    return one_per_id(_watched(raw.where(pushed | merged), watch).select(
        "id", "repo_name", month_of_text("created_at").alias("month"),
        F.when(pushed, F.col("actor.login")).otherwise(pr["user"]["login"]).alias("username"),
        F.when(pushed, F.col("payload.distinct_size")).otherwise(pr["commits"]).alias("credit")))


def repo_contributions_by_month(raw: DataFrame, watch: DataFrame) -> DataFrame:
    """Commits per watched repository, month and user (no size limits, bots included)."""
    return watched_credits(raw, watch).groupBy("repo_name", "month", "username") \
        .agg(F.sum("credit").cast("long").alias("contributions"))


def repo_contributors_total(by_month: DataFrame) -> DataFrame:
    """Contributors of each watched repository ranked by all their commits (sum > 0)."""
    totals = by_month.groupBy("repo_name", "username") \
        .agg(F.sum("contributions").cast("long").alias("contributions")).where(F.col("contributions") > 0)
    ranked = rank_within_group(totals, ["repo_name"], [F.desc("contributions"), F.asc("username")])
    return ranked.select("repo_name", "rank", "username", "contributions")


def repo_activity_by_hour(raw: DataFrame, watch: DataFrame) -> DataFrame:
    """Events of each watched repository per UTC hour of the day, all 24 hours listed (0 when none).

    Each event counts once (one row per ``id``); events whose time is not a
    valid UTC timestamp have no hour and are left out.  The restriction to the
    watch list is a broadcast semi join, the deduplication shuffles on ``id``
    (so one very busy repository does not land in one task) and the count per
    (repository, hour) is combined map-side before its shuffle.  The 24-hour
    grid is generated per watch-list row with ``sequence``.
    """
    events = _watched(raw, watch).select(
        "id", "repo_name", format_utc(parse_utc("created_at"), "H").cast("int").alias("hour"))
    counts = one_per_id(events).where(F.col("hour").isNotNull()) \
        .groupBy("repo_name", "hour").agg(F.count(F.lit(1)).alias("events"))
    grid = watch.select("position", "repo_name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["repo_name", "hour"], "left").select(
        "position", "repo_name", "hour", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


# ---------------------------------------------------------------- jobs over a table folder

def run_watched_repo_stars_by_day(spark: SparkSession, folder: str, out_root: str | None = None
                                  ) -> DataFrame:
    """Daily stars of watched repositories, written as a table partitioned by day."""
    result = watched_repo_stars_by_day(read_raw_events(spark, folder), read_watch_list(spark, folder))
    return storage.save_and_reload(result, storage.table_path(spark, "watched_repo_stars_by_day", folder, out_root), partition_by=("day",),
                                   columns=["repo_name", "day", "stars"])


def run_star_history_calendar(spark: SparkSession, folder: str, start_day: str = MONTH_START,
                              end_day: str = MONTH_END) -> DataFrame:
    watch = read_watch_list(spark, folder)
    stars = watched_repo_stars_by_day(read_raw_events(spark, folder), watch)
    return star_history_calendar(stars, watch, start_day, end_day)


def run_watched_repo_star_totals(spark: SparkSession, folder: str) -> DataFrame:
    watch = read_watch_list(spark, folder)
    return watched_repo_star_totals(watched_repo_stars_by_day(read_raw_events(spark, folder), watch), watch)


def run_repo_contributions_by_month(spark: SparkSession, folder: str, out_root: str | None = None
                                    ) -> DataFrame:
    """Monthly contributions to watched repositories, written partitioned by repository and month."""
    result = repo_contributions_by_month(read_raw_events(spark, folder), read_watch_list(spark, folder))
    return storage.save_and_reload(result, storage.table_path(spark, "repo_contributions_by_month", folder, out_root),
                                   partition_by=("month",),
                                   columns=["repo_name", "month", "username", "contributions"])


def run_repo_contributors_total(spark: SparkSession, folder: str) -> DataFrame:
    return repo_contributors_total(
        repo_contributions_by_month(read_raw_events(spark, folder), read_watch_list(spark, folder)))


def run_repo_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return repo_activity_by_hour(read_raw_events(spark, folder), read_watch_list(spark, folder))


# Reference SQL (DuckDB) over the tables raw_events and watch_list.
WATCHED_REPO_STARS_BY_DAY_SQL = """
SELECT repo_name, day, CAST(count(*) AS BIGINT) AS stars FROM (
  SELECT DISTINCT ON (id) id, repo.name AS repo_name, substr(created_at, 1, 10) AS day
  FROM raw_events WHERE type = 'WatchEvent' AND repo.name IN (SELECT repo_name FROM watch_list))
GROUP BY repo_name, day
"""

STAR_HISTORY_CALENDAR_SQL = f"""
SELECT w.position, w.repo_name, strftime(d.day, '%Y-%m-%d') AS day, CAST(coalesce(s.stars, 0) AS BIGINT) AS stars
FROM watch_list w
CROSS JOIN (SELECT unnest(generate_series(DATE '{MONTH_START}', DATE '{MONTH_END}', INTERVAL 1 DAY)) AS day) d
LEFT JOIN ({WATCHED_REPO_STARS_BY_DAY_SQL}) s
  ON s.repo_name = w.repo_name AND s.day = strftime(d.day, '%Y-%m-%d')
"""

WATCHED_REPO_STAR_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_stars DESC, position) AS INTEGER) AS rank,
       position, repo_name, display_name, total_stars
FROM (SELECT w.position, w.repo_name, w.display_name,
             CAST(coalesce((SELECT sum(stars) FROM ({WATCHED_REPO_STARS_BY_DAY_SQL}) s
                            WHERE s.repo_name = w.repo_name), 0) AS BIGINT) AS total_stars
      FROM watch_list w)
"""

REPO_CONTRIBUTIONS_BY_MONTH_SQL = """
SELECT repo_name, month, username, CAST(sum(credit) AS BIGINT) AS contributions FROM (
  SELECT DISTINCT ON (id) * FROM (
    SELECT id, repo.name AS repo_name, substr(created_at, 1, 7) AS month, actor.login AS username,
           payload.distinct_size AS credit
    FROM raw_events WHERE type = 'PushEvent'
    UNION ALL
    SELECT id, repo.name, substr(created_at, 1, 7), payload.pull_request.user.login,
           payload.pull_request.commits
    FROM raw_events WHERE type = 'PullRequestEvent' AND payload.action = 'closed'
      AND payload.pull_request.merged_at IS NOT NULL)
  WHERE repo_name IN (SELECT repo_name FROM watch_list))
GROUP BY repo_name, month, username
"""

REPO_CONTRIBUTORS_TOTAL_SQL = f"""
SELECT repo_name,
       CAST(row_number() OVER (PARTITION BY repo_name ORDER BY contributions DESC, username COLLATE "binary")
            AS INTEGER) AS rank,
       username, contributions
FROM (SELECT repo_name, username, CAST(sum(contributions) AS BIGINT) AS contributions
      FROM ({REPO_CONTRIBUTIONS_BY_MONTH_SQL}) GROUP BY repo_name, username)
WHERE contributions > 0
"""

REPO_ACTIVITY_BY_HOUR_SQL = """
SELECT w.position, w.repo_name, h.hour, CAST(coalesce(c.events, 0) AS BIGINT) AS events
FROM watch_list w
CROSS JOIN (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour) h
LEFT JOIN (
  SELECT repo_name, hour, count(*) AS events FROM (
    SELECT DISTINCT ON (id) id, repo.name AS repo_name,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN hour(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) END AS hour
    FROM raw_events WHERE repo.name IN (SELECT repo_name FROM watch_list))
  WHERE hour IS NOT NULL GROUP BY repo_name, hour) c
  ON c.repo_name = w.repo_name AND c.hour = h.hour
"""
