"""The people behind the commits: whether newcomers return, and how few of them carry a repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_bot, is_merged_close
from eventlens.operators.dedup import one_per_id
from eventlens.plans.contributors import CONTRIBUTIONS_BY_DAY_SQL, contributions_by_day
from eventlens.sources.archive import read_raw_events


def newcomer_retention(contributions: DataFrame) -> DataFrame:
    """Of the people who first contributed in a week, how many do so in each week up to the last with anyone active.

    ``contributions`` is the daily table.  A week starts on Monday.  Every cohort has a row for every such week, also
    when nobody returned; ``retention`` is in percent.
    """
    week = F.date_trunc("week", F.try_to_timestamp("day", F.lit("yyyy-MM-dd"))).cast("date")
    # A person has at most one entry for each week, however much they contribute.
    people = contributions.where((~F.col("is_bot")) & (F.col("contributions") > 0)).select("username", week.alias("week")) \
        .where("week is not null").groupBy("username").agg(F.collect_set("week").alias("weeks"))
    counts = people.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")) \
        .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there is one row for each pair of weeks.
    last = F.max("week").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("last", last).where("cohort = week").select(
        "cohort", F.col("active_users").alias("cohort_size"),
        F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 7 DAY"))).alias("week"))
    active = F.coalesce("active_users", F.lit(0))
    return cohorts.join(counts, ["cohort", "week"], "left").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
        (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later"), "cohort_size", active.alias("active_users"),
        F.round(active * 100 / F.col("cohort_size"), 2).alias("retention"))


def repo_commits(raw: DataFrame, with_bots: bool = False) -> DataFrame:
    """Commits of each known user to each repository, pushed or in merged pull requests, above 0; bots only if asked for."""
    pr = F.col("payload.pull_request")
    pushed = F.col("type") == "PushEvent"
    merged = (F.col("type") == "PullRequestEvent") & is_merged_close("payload.action", pr["merged_at"])
    credits = one_per_id(raw.where(pushed | merged).select(
        "id", F.col("repo.name").alias("repo_name"),
        F.when(pushed, F.col("actor.login")).otherwise(pr["user"]["login"]).alias("username"),
        F.when(pushed, F.col("payload.distinct_size")).otherwise(pr["commits"]).alias("commits")))
    counted = F.col("username").isNotNull() if with_bots else ~is_bot("username")
    return credits.where(counted).groupBy("repo_name", "username").agg(F.sum("commits").alias("commits")) \
        .where("commits > 0")


def bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository the smallest number of people who together made more than half of its commits.

    ``commits`` has repo_name, username and commits.  People with equally many commits are one row of the running
    sum, so a repository with n commits has fewer than sqrt(2 n) of them to sort, however many people it has.
    """
    top = F.min(F.struct((-F.col("commits")).alias("n"), "username"))
    levels = commits.groupBy("repo_name", F.col("commits").alias("level")).agg(F.count(F.lit(1)).alias("people"), top.alias("top"))
    total = F.sum(F.col("level") * F.col("people"))
    repo = Window.partitionBy("repo_name")
    above = repo.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    running = levels.withColumn("commits", total.over(repo)) \
        .withColumn("made", F.coalesce(total.over(above), F.lit(0))) \
        .withColumn("before", F.coalesce(F.sum("people").over(above), F.lit(0)))
    # How many people of this level are needed, once all above it are in.
    needed = F.floor((F.col("commits") - 2 * F.col("made")) / (2 * F.col("level"))) + 1
    enough = (2 * F.col("made") <= F.col("commits")) & (needed <= F.col("people"))
    return running.groupBy("repo_name").agg(
        F.sum("people").alias("contributors"), F.max("commits").alias("commits"),
        F.min(F.when(enough, F.col("before") + needed)).cast("long").alias("bus_factor"), F.min("top").alias("top")) \
        .select("repo_name", "contributors", "commits", "bus_factor", F.col("top.username").alias("top_contributor"),
                (-F.col("top.n") / F.col("commits")).alias("top_share"))


def run_newcomer_retention_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of newcomers in the archive of ``folder`` (see ``newcomer_retention``)."""
    return newcomer_retention(contributions_by_day(read_raw_events(spark, folder)))


def run_repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Bus factor of the repositories in the archive of ``folder`` (see ``bus_factor``)."""
    return bus_factor(repo_commits(read_raw_events(spark, folder)))


# Reference SQL (DuckDB) over the table raw_events.
NEWCOMER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT username, date_trunc('week', day::DATE)::DATE AS week
  FROM ({CONTRIBUTIONS_BY_DAY_SQL}) WHERE NOT is_bot AND contributions > 0),
first AS (SELECT username, min(week) AS cohort FROM active GROUP BY username),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
weeks AS (SELECT cohort, cohort_size, unnest(range(0, 1 + ((SELECT max(week) FROM active) - cohort) // 7)) AS later FROM sizes)
SELECT strftime(w.cohort, '%Y-%m-%d') AS cohort_week, CAST(later AS INTEGER) AS weeks_later, cohort_size,
  count(a.username) AS active_users, round(100.0 * count(a.username) / cohort_size, 2) AS retention
FROM weeks w LEFT JOIN (active a JOIN first f USING (username)) ON f.cohort = w.cohort AND a.week = w.cohort + 7 * CAST(later AS INTEGER)
GROUP BY w.cohort, later, cohort_size
"""

BUS_FACTOR_SQL = """
WITH credits AS (
  SELECT DISTINCT ON (id) id, repo.name AS repo_name,
    CASE WHEN type = 'PushEvent' THEN actor.login ELSE payload.pull_request.user.login END AS username,
    CASE WHEN type = 'PushEvent' THEN payload.distinct_size ELSE payload.pull_request.commits END AS c
  FROM raw_events WHERE type = 'PushEvent'
     OR (type = 'PullRequestEvent' AND payload.action = 'closed' AND payload.pull_request.merged_at IS NOT NULL)),
people AS (SELECT repo_name, username, sum(c) AS c FROM credits
  WHERE username IS NOT NULL AND NOT suffix(username, '[bot]') GROUP BY repo_name, username HAVING sum(c) > 0),
ranked AS (SELECT *, sum(c) OVER (PARTITION BY repo_name) AS total,
    row_number() OVER w AS n, sum(c) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far
  FROM people WINDOW w AS (PARTITION BY repo_name ORDER BY c DESC, username COLLATE "binary"))
SELECT repo_name, count(*) AS contributors, CAST(any_value(total) AS BIGINT) AS commits,
  min(n) FILTER (WHERE 2 * so_far > total) AS bus_factor, arg_min(username, n) AS top_contributor,
  CAST(max(c) AS DOUBLE) / any_value(total) AS top_share
FROM ranked GROUP BY repo_name
"""
