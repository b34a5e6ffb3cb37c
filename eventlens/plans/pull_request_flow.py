"""How pull requests move: the steps they go through, and how soon somebody reviews them.

A pull request is a repository and a number.  Its events are sorted and compared within windows,
which spill to disk, so one with very many events needs no more memory than others; what is
gathered for it at the end is its path without repeated steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_bot, is_pull_request_type
from eventlens.functions.time import is_iso_utc, parse_utc
from eventlens.operators.dedup import numeric_id, one_per_id
from eventlens.sources.archive import read_raw_events

PULL_REQUEST = ["repo_name", "number"]
#: Steps that a PullRequestEvent names by its action.
STEPS = ("opened", "reopened", "synchronize")


def pull_request_events(raw: DataFrame) -> DataFrame:
    """Every event of a pull request once, with its repository, number, time, actor, author, action and merge."""
    pr = F.col("payload.pull_request")
    events = raw.where(is_pull_request_type("type") & is_iso_utc("created_at")
                       & F.col("repo.name").isNotNull() & pr["number"].isNotNull())
    return one_per_id(events.select(
        "id", F.col("repo.name").alias("repo_name"), pr["number"].alias("number"), parse_utc("created_at").alias("time"),
        numeric_id("id").alias("order"), (F.col("type") != "PullRequestEvent").alias("is_review"),
        F.col("payload.action").alias("action"), pr["merged_at"].isNotNull().alias("is_merged"),
        F.col("actor.login").alias("actor"), pr["user"]["login"].alias("author")))


def process_paths(raw: DataFrame) -> DataFrame:
    """The sequences of steps of all pull requests that were opened in the data: how many follow each, and for how long.

    A step is opened, reopened, synchronize, merged, rejected (closed without a merge) or reviewed; the same step
    several times in a row is one.  ``mean_seconds`` runs from the first to the last event that gives a step.
    """
    step = F.when(F.col("is_review"), "reviewed").when(F.col("action").isin(*STEPS), F.col("action")) \
        .when(F.col("action") == "closed", F.when(F.col("is_merged"), "merged").otherwise("rejected"))
    steps = pull_request_events(raw).withColumn("step", step).where("step is not null")
    earlier = F.lag("step").over(Window.partitionBy(*PULL_REQUEST).orderBy("time", "order"))
    changed = F.when(~F.col("step").eqNullSafe(F.col("earlier")), F.struct("time", "order", "step"))
    paths = steps.withColumn("earlier", earlier).groupBy(*PULL_REQUEST).agg(
        F.sort_array(F.collect_list(changed)).alias("steps"), F.max(F.col("step") == "opened").alias("was_opened"),
        (F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))).alias("seconds"))
    return paths.where("was_opened").groupBy(F.array_join(F.transform("steps", lambda s: s["step"]), " > ").alias("path")) \
        .agg(F.count(F.lit(1)).alias("pull_requests"), F.avg("seconds").alias("mean_seconds"))


def review_turnaround(raw: DataFrame) -> DataFrame:
    """Per repository: pull requests opened, how many another person reviewed, and the median seconds until the first review.

    A review counts from the first opening on, if its actor is known, no bot, and not the author.  The median is
    exact: the mean of the middle two if the number is even, and null without reviews.
    """
    events = pull_request_events(raw)
    opening = F.when(~F.col("is_review") & (F.col("action") == "opened"), F.col("time"))
    opened = F.min(opening).over(Window.partitionBy(*PULL_REQUEST))
    by_another = F.col("is_review") & ~is_bot("actor") & ~F.col("actor").eqNullSafe(F.col("author"))
    waited = F.unix_seconds("time") - F.unix_seconds("opened")
    first = events.withColumn("opened", opened).where("opened is not null").groupBy(*PULL_REQUEST) \
        .agg(F.min(F.when(by_another & (F.col("time") >= F.col("opened")), waited)).alias("seconds"))
    return first.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("opened_prs"), F.count("seconds").alias("reviewed_prs"),
        F.percentile("seconds", 0.5).alias("median_seconds"))


def run_pull_request_process_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the pull requests in the archive of ``folder`` (see ``process_paths``)."""
    return process_paths(read_raw_events(spark, folder))


def run_review_turnaround_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Review times of the repositories in the archive of ``folder`` (see ``review_turnaround``)."""
    return review_turnaround(read_raw_events(spark, folder))


# Reference SQL (DuckDB) over the table raw_events.
_EVENTS_SQL = """
  SELECT DISTINCT ON (id) repo.name AS repo_name, payload.pull_request.number AS number, type, created_at AS t,
         TRY_CAST(id AS HUGEINT) AS n, payload.action AS action, payload.pull_request.merged_at AS merged_at,
         actor.login AS actor, payload.pull_request.user.login AS author
  FROM raw_events
  WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', 'PullRequestReviewThreadEvent')
    AND repo.name IS NOT NULL AND payload.pull_request.number IS NOT NULL
    AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
"""

PROCESS_PATHS_SQL = f"""
WITH events AS ({_EVENTS_SQL}),
steps AS (SELECT *, CASE WHEN type <> 'PullRequestEvent' THEN 'reviewed'
    WHEN action IN ('opened', 'reopened', 'synchronize') THEN action
    WHEN action = 'closed' AND merged_at IS NOT NULL THEN 'merged' WHEN action = 'closed' THEN 'rejected' END AS step
  FROM events),
kept AS (SELECT *, lag(step) OVER (PARTITION BY repo_name, number ORDER BY t, n) AS earlier FROM steps WHERE step IS NOT NULL),
paths AS (SELECT repo_name, number,
    string_agg(step, ' > ' ORDER BY t, n) FILTER (WHERE earlier IS DISTINCT FROM step) AS path,
    epoch(max(t)::TIMESTAMP) - epoch(min(t)::TIMESTAMP) AS seconds
  FROM kept GROUP BY repo_name, number HAVING bool_or(step = 'opened'))
SELECT path, count(*) AS pull_requests, avg(seconds) AS mean_seconds FROM paths GROUP BY path
"""

REVIEW_TURNAROUND_SQL = f"""
WITH events AS ({_EVENTS_SQL}),
opened AS (SELECT repo_name, number, min(t) AS t FROM events WHERE type = 'PullRequestEvent' AND action = 'opened'
  GROUP BY repo_name, number),
waited AS (SELECT o.repo_name, o.number, min(epoch(e.t::TIMESTAMP) - epoch(o.t::TIMESTAMP)) AS seconds
  FROM opened o LEFT JOIN events e ON e.repo_name = o.repo_name AND e.number = o.number AND e.type <> 'PullRequestEvent'
    AND e.t >= o.t AND e.actor IS NOT NULL AND e.actor IS DISTINCT FROM e.author AND NOT suffix(e.actor, '[bot]')
  GROUP BY o.repo_name, o.number)
SELECT repo_name, count(*) AS opened_prs, count(seconds) AS reviewed_prs, median(seconds) AS median_seconds
FROM waited GROUP BY repo_name
"""
