"""From raw archive lines to typed event tables.

``thin_events`` keeps only the fields the analyses use (texts untouched),
``normalise_events`` types and deduplicates them into the table every
historical analysis reads, and the four views are the typed fan-out of that
table (all events, pushes, pull requests, issues).  All of it is projection
and one deduplication shuffle on ``id``; filters on the event type are put
below the deduplication so the shuffle carries only the rows a view needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.time import day_of_text, parse_utc
from eventlens.operators.dedup import one_per_id
from eventlens.schema import RAW_EVENTS
from eventlens.sources.archive import read_hour_files, read_raw_events

THIN_COLUMNS = ["id", "type", "actor", "repo", "created_at", "action", "size", "distinct_size",
                "pr_number", "pr_user", "pr_commits", "pr_created_at", "pr_merged_at", "pr_closed_at",
                "issue_number", "issue_created_at", "issue_closed_at", "issue_labels", "source_file"]

NORMALISED_COLUMNS = ["id", "type", "actor", "repo", "created_at", "day", "month", "action",
                      "push_size", "push_distinct_size", "pr_number", "pr_user", "pr_commits",
                      "pr_created_at", "pr_merged_at", "pr_closed_at", "pr_language", "pr_topics",
                      "issue_number", "issue_created_at", "issue_closed_at", "issue_labels"]


def label_names(labels: Column) -> Column:
    """Label objects to their names, in order, text unchanged."""
    return F.transform(labels, lambda label: label["name"])


def _only(event_type: str, value: Column) -> Column:
    return F.when(F.col("type") == event_type, value)


def thin_events(raw: DataFrame) -> DataFrame:
    """One row per archive line with the fields the analyses use, texts as given.

    Pushes keep their sizes, pull-request events their action and pull
    request (author, commits, times), issue events their action and issue
    (times, label names); every other column is null for other types.
    """
    pr = F.col("payload.pull_request")
    issue = F.col("payload.issue")
    is_pr = F.col("type") == "PullRequestEvent"
    is_issue = F.col("type") == "IssuesEvent"
    return raw.select(
        "id", "type",
        F.col("actor.login").alias("actor"),
        F.col("repo.name").alias("repo"),
        "created_at",
        F.when(is_pr | is_issue, F.col("payload.action")).alias("action"),
        _only("PushEvent", F.col("payload.size")).alias("size"),
        _only("PushEvent", F.col("payload.distinct_size")).alias("distinct_size"),
        F.when(is_pr, pr["number"]).alias("pr_number"),
        F.when(is_pr, pr["user"]["login"]).alias("pr_user"),
        F.when(is_pr, pr["commits"]).alias("pr_commits"),
        F.when(is_pr, pr["created_at"]).alias("pr_created_at"),
        F.when(is_pr, pr["merged_at"]).alias("pr_merged_at"),
        F.when(is_pr, pr["closed_at"]).alias("pr_closed_at"),
        F.when(is_issue, issue["number"]).alias("issue_number"),
        F.when(is_issue, issue["created_at"]).alias("issue_created_at"),
        F.when(is_issue, issue["closed_at"]).alias("issue_closed_at"),
        F.when(is_issue, label_names(issue["labels"])).alias("issue_labels"),
        "source_file",
    )


def typed_events(raw: DataFrame) -> DataFrame:
    """Archive lines typed to the normalised columns (no deduplication)."""
    pr = F.col("payload.pull_request")
    issue = F.col("payload.issue")
    created = parse_utc("created_at")
    is_push = F.col("type") == "PushEvent"
    return raw.select(
        "id", "type",
        F.col("actor.login").alias("actor"),
        F.col("repo.name").alias("repo"),
        created.alias("created_at"),
        F.when(created.isNotNull(), day_of_text("created_at")).alias("day"),
        F.when(created.isNotNull(), F.substring("created_at", 1, 7)).alias("month"),
        F.col("payload.action").alias("action"),
        F.when(is_push, F.col("payload.size")).alias("push_size"),
        F.when(is_push, F.col("payload.distinct_size")).alias("push_distinct_size"),
        pr["number"].alias("pr_number"),
        pr["user"]["login"].alias("pr_user"),
        pr["commits"].alias("pr_commits"),
        parse_utc(pr["created_at"]).alias("pr_created_at"),
        parse_utc(pr["merged_at"]).alias("pr_merged_at"),
        parse_utc(pr["closed_at"]).alias("pr_closed_at"),
        pr["base"]["repo"]["language"].alias("pr_language"),
        pr["base"]["repo"]["topics"].alias("pr_topics"),
        issue["number"].alias("issue_number"),
        parse_utc(issue["created_at"]).alias("issue_created_at"),
        parse_utc(issue["closed_at"]).alias("issue_closed_at"),
        label_names(issue["labels"]).alias("issue_labels"),
    )


def normalise_events(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """The typed event table: one row per distinct id."""
    return one_per_id(typed_events(raw), tasks=tasks)


def all_events_view(raw: DataFrame) -> DataFrame:
    """Every event once: its day, repository, acting user and type."""
    return one_per_id(raw.select(
        "id", day_of_text("created_at").alias("day"), F.col("repo.name").alias("repo"),
        F.col("actor.login").alias("username"), "type"))


def push_events_view(raw: DataFrame) -> DataFrame:
    """Push events once, credited to the pusher with their commit counts (no size limit)."""
    return one_per_id(raw.where(F.col("type") == "PushEvent").select(
        "id", day_of_text("created_at").alias("day"), F.col("repo.name").alias("repo"),
        F.col("actor.login").alias("username"),
        F.col("payload.distinct_size").alias("number_of_contributions"),
        F.col("payload.size").alias("size"), F.col("payload.distinct_size").alias("distinct_size")))


def pull_request_events_view(raw: DataFrame) -> DataFrame:
    """PullRequestEvents once, credited to the pull request's author, with its times."""
    pr = F.col("payload.pull_request")
    return one_per_id(raw.where(F.col("type") == "PullRequestEvent").select(
        "id", day_of_text("created_at").alias("day"), F.col("repo.name").alias("repo"),
        pr["user"]["login"].alias("username"),
        pr["commits"].alias("number_of_contributions"),
        pr["number"].alias("pull_request_number"),
        parse_utc(pr["created_at"]).alias("opening_time"),
        parse_utc(pr["closed_at"]).alias("closing_time"),
        F.col("payload.action").alias("action"),
        parse_utc(pr["merged_at"]).alias("merged_at")))


def issue_events_view(raw: DataFrame) -> DataFrame:
    """IssuesEvents once with number, times, action and label names (empty list when none)."""
    issue = F.col("payload.issue")
    return one_per_id(raw.where(F.col("type") == "IssuesEvent").select(
        "id", F.col("repo.name").alias("repo"),
        issue["number"].alias("issue_number"),
        parse_utc(issue["created_at"]).alias("opening_time"),
        parse_utc(issue["closed_at"]).alias("closing_time"),
        F.col("payload.action").alias("action"),
        F.coalesce(label_names(issue["labels"]), F.array().cast("array<string>")).alias("labels")))


# ---------------------------------------------------------------- jobs over a table folder

def run_normalise_events(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Normalise the archive of ``folder`` and write the event table partitioned by day.

    Returns the written table.  Partitioning by ``day`` lets every later
    read of a day range prune the rest of the month.
    """
    events = normalise_events(read_raw_events(spark, folder))
    return storage.save_and_reload(events, storage.table_path(spark, "events_norm", folder, out_root), partition_by=("day",),
                                   columns=NORMALISED_COLUMNS)


def run_all_events_view(spark: SparkSession, folder: str) -> DataFrame:
    return all_events_view(read_raw_events(spark, folder))


def run_push_events_view(spark: SparkSession, folder: str) -> DataFrame:
    return push_events_view(read_raw_events(spark, folder))


def run_pull_request_events_view(spark: SparkSession, folder: str) -> DataFrame:
    return pull_request_events_view(read_raw_events(spark, folder))


def run_issue_events_view(spark: SparkSession, folder: str) -> DataFrame:
    return issue_events_view(read_raw_events(spark, folder))


def thin_hour_files(spark: SparkSession, raw: DataFrame, out_root: str, redo: bool = False
                    ) -> DataFrame:
    """Write the thinned lines of every hour file to ``out_root/source_file=<file>``.

    Hour files whose output already exists are skipped unless ``redo`` is set;
    a redone file is written as a newer run and readers (``read_thinned``)
    take each file's newest run, so nothing already written is removed.
    """
    thinned = thin_events(raw)
    done = read_thinned(spark, out_root)
    if done is not None and not redo:
        finished = done.select("source_file").distinct()
        thinned = thinned.join(finished, "source_file", "left_anti")
    storage.write_run(thinned, out_root, partition_by=("source_file",))
    return read_thinned(spark, out_root)


def read_thinned(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Thinned lines, each hour file from its newest completed run; None before the first one.

    A run that died half-way has no completion record, so its files do not count as done.
    """
    completed = storage.if_exists(lambda: spark.read.schema("run_id string").parquet(f"{out_root}/_runs"))
    if completed is None:
        return None
    lines = thin_events(spark.createDataFrame([], RAW_EVENTS)).schema.add("run", "string")
    df = spark.read.schema(lines).option("basePath", out_root).parquet(f"{out_root}/run=*") \
        .join(completed.select(F.col("run_id").alias("run")), "run", "left_semi")
    newest = df.groupBy("source_file").agg(F.max("run").alias("run"))
    return df.join(newest, ["source_file", "run"], "left_semi").select(*THIN_COLUMNS)


def run_thin_archive_events(spark: SparkSession, folder: str, out_root: str | None = None,
                            redo: bool = False) -> DataFrame:
    """Thin the archive of ``folder`` into one output per hour file (see ``thin_hour_files``)."""
    root = storage.shared_root(spark, out_root)
    target = f"{root}/thinned/{storage.input_key(folder)}"
    return thin_hour_files(spark, read_raw_events(spark, folder), target, redo=redo)


def run_thin_hour_files(spark: SparkSession, paths: list[str], out_root: str,
                        redo: bool = False) -> DataFrame:
    """Thin NDJSON hour files straight from disk (gzip is read one task per file)."""
    return thin_hour_files(spark, read_hour_files(spark, paths), out_root, redo=redo)


# Reference SQL (DuckDB) over the table raw_events.  A text time parses only in the exact ISO form:
_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'"


def _parsed_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_ISO}) "
            f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' END")


NORMALISE_EVENTS_SQL = f"""
SELECT DISTINCT ON (id) id, type, actor.login AS actor, repo.name AS repo,
  {_parsed_sql('created_at')} AS created_at,
  CASE WHEN {_parsed_sql('created_at')} IS NOT NULL THEN substr(created_at, 1, 10) END AS day,
  CASE WHEN {_parsed_sql('created_at')} IS NOT NULL THEN substr(created_at, 1, 7) END AS month,
  payload.action AS action,
  CASE WHEN type = 'PushEvent' THEN payload.size END AS push_size,
  CASE WHEN type = 'PushEvent' THEN payload.distinct_size END AS push_distinct_size,
  payload.pull_request.number AS pr_number, payload.pull_request.user.login AS pr_user,
  payload.pull_request.commits AS pr_commits,
  {_parsed_sql('payload.pull_request.created_at')} AS pr_created_at,
  {_parsed_sql('payload.pull_request.merged_at')} AS pr_merged_at,
  {_parsed_sql('payload.pull_request.closed_at')} AS pr_closed_at,
  payload.pull_request.base.repo.language AS pr_language,
  payload.pull_request.base.repo.topics AS pr_topics,
  payload.issue.number AS issue_number,
  {_parsed_sql('payload.issue.created_at')} AS issue_created_at,
  {_parsed_sql('payload.issue.closed_at')} AS issue_closed_at,
  list_transform(payload.issue.labels, lambda l: l.name) AS issue_labels
FROM raw_events
"""

THIN_ARCHIVE_EVENTS_SQL = """
SELECT id, type, actor.login AS actor, repo.name AS repo, created_at,
  CASE WHEN type IN ('PullRequestEvent', 'IssuesEvent') THEN payload.action END AS action,
  CASE WHEN type = 'PushEvent' THEN payload.size END AS size,
  CASE WHEN type = 'PushEvent' THEN payload.distinct_size END AS distinct_size,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.number END AS pr_number,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.user.login END AS pr_user,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.commits END AS pr_commits,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.created_at END AS pr_created_at,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.merged_at END AS pr_merged_at,
  CASE WHEN type = 'PullRequestEvent' THEN payload.pull_request.closed_at END AS pr_closed_at,
  CASE WHEN type = 'IssuesEvent' THEN payload.issue.number END AS issue_number,
  CASE WHEN type = 'IssuesEvent' THEN payload.issue.created_at END AS issue_created_at,
  CASE WHEN type = 'IssuesEvent' THEN payload.issue.closed_at END AS issue_closed_at,
  CASE WHEN type = 'IssuesEvent' THEN list_transform(payload.issue.labels, lambda l: l.name) END
    AS issue_labels,
  source_file
FROM raw_events
"""

ALL_EVENTS_VIEW_SQL = """
SELECT DISTINCT ON (id) id, substr(created_at, 1, 10) AS day, repo.name AS repo,
       actor.login AS username, type
FROM raw_events
"""

PUSH_EVENTS_VIEW_SQL = """
SELECT DISTINCT ON (id) id, substr(created_at, 1, 10) AS day, repo.name AS repo,
       actor.login AS username, payload.distinct_size AS number_of_contributions,
       payload.size AS size, payload.distinct_size AS distinct_size
FROM raw_events WHERE type = 'PushEvent'
"""

PULL_REQUEST_EVENTS_VIEW_SQL = f"""
SELECT DISTINCT ON (id) id, substr(created_at, 1, 10) AS day, repo.name AS repo,
       payload.pull_request.user.login AS username,
       payload.pull_request.commits AS number_of_contributions,
       payload.pull_request.number AS pull_request_number,
       {_parsed_sql('payload.pull_request.created_at')} AS opening_time,
       {_parsed_sql('payload.pull_request.closed_at')} AS closing_time,
       payload.action AS action,
       {_parsed_sql('payload.pull_request.merged_at')} AS merged_at
FROM raw_events WHERE type = 'PullRequestEvent'
"""

ISSUE_EVENTS_VIEW_SQL = f"""
SELECT DISTINCT ON (id) id, repo.name AS repo, payload.issue.number AS issue_number,
       {_parsed_sql('payload.issue.created_at')} AS opening_time,
       {_parsed_sql('payload.issue.closed_at')} AS closing_time,
       payload.action AS action,
       coalesce(list_transform(payload.issue.labels, lambda l: l.name), []::VARCHAR[]) AS labels
FROM raw_events WHERE type = 'IssuesEvent'
"""
