"""Open issues of each repository at the end of every day, rebuilt from what happened to each issue.

An issue's events of a day are first reduced to the last one.  What changes from one such day to
the next adds or removes one open issue; summing these changes over the days of a repository gives
its backlog.  Changes before the asked range are summed up as its start, so the range never
matters for a day's figures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import day_of_text, is_iso_utc
from eventlens.operators.dedup import numeric_id, one_per_id
from eventlens.plans.watched import MONTH_END, MONTH_START
from eventlens.sources.archive import read_raw_events


def issue_days(raw: DataFrame) -> DataFrame:
    """One row per issue and day with events: how many opened and closed it, and whether it ends the day open.

    ``created`` is the day that the first event of the day names as the issue's creation, if that event closed it.
    """
    issue = F.col("payload.issue")
    events = one_per_id(raw.where(
        (F.col("type") == "IssuesEvent") & F.col("payload.action").isin("opened", "reopened", "closed")
        & is_iso_utc("created_at") & F.col("repo.name").isNotNull() & issue["number"].isNotNull()).select(
            "id", F.col("repo.name").alias("repo_name"), issue["number"].alias("number"), "created_at",
            (F.col("payload.action") != "closed").alias("is_open"),
            F.when(is_iso_utc(issue["created_at"]), day_of_text(issue["created_at"])).alias("created")))
    order = F.struct("created_at", numeric_id("id"))
    return events.groupBy("repo_name", "number", day_of_text("created_at").alias("day")).agg(
        F.count_if("is_open").alias("opened"), F.count_if(~F.col("is_open")).alias("closed"),
        F.max_by("is_open", order).alias("is_open"),
        F.min_by(F.struct(F.when(~F.col("is_open"), F.col("created")).alias("day")), order)["day"].alias("created"))


def issue_backlog(raw: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """Per repository with issue events and day of the inclusive range: issues opened, closed, and open at its end.

    An issue whose first known event closed it was open since the day of its creation.
    """
    start, end = (date.fromisoformat(d) if isinstance(d, str) else d for d in (start_day, end_day))
    if start > end:
        raise ValueError(f"backlog starts after it ends: {start} > {end}")
    before = Window.partitionBy("repo_name", "number").orderBy("day")
    days = issue_days(raw).withColumn("was_open", F.lag("is_open").over(before))
    known = F.col("was_open").isNotNull()
    since_creation = ~known & (F.col("created") < F.col("day"))
    change = F.col("is_open").cast("int") - F.coalesce(F.col("was_open"), since_creation, F.lit(False)).cast("int")
    none = F.lit(0).cast("long")
    rows = days.select("repo_name", F.explode(F.array(
        F.struct("day", "opened", "closed", change.cast("long").alias("change")),
        # The day on which an issue began that is first seen when it closes.
        F.struct(F.when(since_creation, F.col("created")).alias("day"), none.alias("opened"), none.alias("closed"),
                 F.lit(1).cast("long").alias("change")))).alias("row")).select("repo_name", "row.*").where("day is not null")

    # Days before the range leave only their changes, on its first day; later ones leave nothing but their repository.
    first, last = F.lit(start.isoformat()), F.lit(end.isoformat())
    inside = F.col("day").between(first, last)
    per_day = rows.groupBy("repo_name", F.greatest(F.least("day", last), first).alias("day")).agg(
        *[F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(c) for c in ("opened", "closed")],
        F.sum(F.when(F.col("day") <= last, F.col("change")).otherwise(0)).alias("change"))
    calendar = F.transform(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")), lambda d: F.date_format(d, "yyyy-MM-dd"))
    grid = per_day.select("repo_name").distinct().select("repo_name", F.explode(calendar).alias("day"))
    so_far = Window.partitionBy("repo_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(per_day, ["repo_name", "day"], "left").fillna(0, ["opened", "closed", "change"]) \
        .select("repo_name", "day", "opened", "closed", F.sum("change").over(so_far).alias("open_at_end"))


def run_issue_backlog_by_day(spark: SparkSession, folder: str, start_day: date | str = MONTH_START,
                             end_day: date | str = MONTH_END) -> DataFrame:
    """The issue backlog of every repository in the archive of ``folder`` (see ``issue_backlog``)."""
    return issue_backlog(read_raw_events(spark, folder), start_day, end_day)


# Reference SQL (DuckDB): looks at every issue at the end of every day instead of summing changes.
ISSUE_BACKLOG_SQL = """
WITH events AS (
  SELECT DISTINCT ON (id) repo.name AS repo_name, payload.issue.number AS number, created_at AS t, TRY_CAST(id AS HUGEINT) AS n,
         payload.action = 'closed' AS is_closed,
         CASE WHEN regexp_full_match(payload.issue.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN payload.issue.created_at END AS created
  FROM raw_events
  WHERE type = 'IssuesEvent' AND payload.action IN ('opened', 'reopened', 'closed')
    AND repo.name IS NOT NULL AND payload.issue.number IS NOT NULL
    AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')),
days AS (SELECT strftime(d, '%Y-%m-%d') AS day FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
states AS (
  SELECT repo_name, number, day, arg_max(is_closed, (t, n)) FILTER (WHERE substr(t, 1, 10) <= day) AS closed_before,
         arg_min({'c': is_closed, 'since': created}, (t, n)) FILTER (WHERE substr(t, 1, 10) > day) AS later
  FROM events, days GROUP BY repo_name, number, day),
open AS (
  SELECT repo_name, day, count(*) FILTER (WHERE CASE WHEN closed_before IS NOT NULL THEN NOT closed_before
    ELSE later.c AND substr(later.since, 1, 10) <= day END) AS open_at_end
  FROM states GROUP BY repo_name, day)
SELECT o.repo_name, o.day, count(e.t) FILTER (WHERE NOT e.is_closed) AS opened,
       count(e.t) FILTER (WHERE e.is_closed) AS closed, any_value(o.open_at_end) AS open_at_end
FROM open o LEFT JOIN events e ON e.repo_name = o.repo_name AND substr(e.t, 1, 10) = o.day GROUP BY o.repo_name, o.day
"""
