"""Historical result tables kept current from the archive read as a stream.

The archive is read as a file stream in arrival order.  Each micro-batch adds its lines to the days
they belong to, and the results of just these days are computed anew, by the same functions that
the backfill jobs use (they count repeated lines once).  So lines may arrive late, repeated or out
of order, and a batch may run twice, without a trace in the results.

Closing times need no such days: the last write wins by event time, whatever the order of arrival,
so each batch adds what it knows, and readers merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.plans import closing, contributors, watched
from eventlens.plans.activity import daily_stats_from_archive
from eventlens.sources.archive import stream_raw_events
from eventlens.sources.watch_list import read_watch_list
from eventlens.streaming.batches import MONTH, PeriodTables, append, catch_up

SCHEMAS = {
    "daily_stats": "day string, commits long, stars long, forks long, pull_requests long",
    "contributions_by_day": "day string, username string, is_bot boolean, contributions long",
    "pull_requests_by_acceptance": "day string, is_bot boolean, were_accepted boolean, pull_requests long",
    "events_per_type_by_day": "day string, is_bot boolean, event_type string, events long",
    "watched_repo_stars_by_day": "repo_name string, day string, stars long",
    "repo_contributions_by_month": "repo_name string, month string, username string, contributions long",
    "closing_times": "kind string, repo_name string, number int, opening_time timestamp, "
                     "opening_time__order struct<ts: timestamp, nid: decimal(38, 0)>, closing_time timestamp, "
                     "closing_time__order struct<ts: timestamp, nid: decimal(38, 0)>"}
CLOSING_KEYS = ["kind", "repo_name", "number"]


def _root(spark: SparkSession, folder: str, job: str, out_root: str | None) -> str:
    return f"{storage.shared_root(spark, out_root)}/streams/{job}/{storage.input_key(folder)}"


def _update(spark: SparkSession, folder: str, lines: DataFrame | None, tables: PeriodTables) -> dict[str, DataFrame]:
    """Take in the new lines of the archive and return all tables."""
    catch_up(lines if lines is not None else stream_raw_events(spark, folder), tables.process, f"{tables.root}/checkpoint")
    return {name: tables.read(spark, name, SCHEMAS[name]) for name in tables.outputs}


def run_incremental_daily_counters(spark: SparkSession, folder: str, out_root: str | None = None,
                                   lines: DataFrame | None = None) -> DataFrame:
    """Bring the daily totals up to date from the streamed archive; return the table."""
    tables = PeriodTables(_root(spark, folder, "daily_counters", out_root), {"daily_stats": daily_stats_from_archive},
                          {"daily_stats": "day"})
    return _update(spark, folder, lines, tables)["daily_stats"]


def bot_human_tables(spark: SparkSession, folder: str, out_root: str | None = None,
                     lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """The contribution, pull-request and event-type tables, all from one streamed read of the archive."""
    outputs = {"contributions_by_day": contributors.contributions_by_day,
               "pull_requests_by_acceptance": contributors.pull_requests_by_acceptance,
               "events_per_type_by_day": contributors.events_per_type_by_day}
    tables = PeriodTables(_root(spark, folder, "bot_human_counters", out_root), outputs, dict.fromkeys(outputs, "day"))
    return _update(spark, folder, lines, tables)


def run_bot_human_counters_stream(spark: SparkSession, folder: str, out_root: str | None = None,
                                  lines: DataFrame | None = None) -> DataFrame:
    """Bring the tables of ``bot_human_tables`` up to date; return the contributions."""
    return bot_human_tables(spark, folder, out_root, lines)["contributions_by_day"]


def watch_list_tables(spark: SparkSession, folder: str, out_root: str | None = None,
                      lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Daily stars and monthly contributions of the watched repositories, from one streamed read of the archive.

    Only lines of watched repositories are kept, by month.
    """
    watch = read_watch_list(spark, folder)
    names = watch.select(F.col("repo_name").alias("_watched")).distinct()
    stream = lines if lines is not None else stream_raw_events(spark, folder)
    outputs = {"watched_repo_stars_by_day": lambda b: watched.watched_repo_stars_by_day(b, watch),
               "repo_contributions_by_month": lambda b: watched.repo_contributions_by_month(b, watch)}
    tables = PeriodTables(_root(spark, folder, "watch_list_counters", out_root), outputs,
                          {"watched_repo_stars_by_day": "day", "repo_contributions_by_month": "month"}, MONTH)
    return _update(spark, folder, stream.join(names, F.col("repo.name") == F.col("_watched"), "left_semi"), tables)


def run_watch_list_counters_stream(spark: SparkSession, folder: str, out_root: str | None = None,
                                   lines: DataFrame | None = None) -> DataFrame:
    """Bring the tables of ``watch_list_tables`` up to date; return the daily stars."""
    return watch_list_tables(spark, folder, out_root, lines)["watched_repo_stars_by_day"]


def closing_times(batch: DataFrame) -> DataFrame:
    """Closing times of pull requests and issues of some lines, with the order of their events."""
    prs = closing.merge_latest(closing.closed_pull_request_times(batch), closing.PR_KEYS) \
        .withColumnRenamed("pull_request_number", "number").withColumn("kind", F.lit("pull_request"))
    issues = closing.merge_latest(closing.closed_issue_times(batch), closing.ISSUE_KEYS) \
        .withColumnRenamed("issue_number", "number").withColumn("kind", F.lit("issue"))
    return prs.unionByName(issues)


def run_closing_times_merge_stream(spark: SparkSession, folder: str, out_root: str | None = None,
                                   lines: DataFrame | None = None) -> DataFrame:
    """Closing times of pull requests and issues merged from the streamed archive.

    The later event wins by event time (then numeric id), so neither the order in which lines arrive
    nor a batch that ran twice matters.
    """
    root = _root(spark, folder, "closing_times", out_root)
    catch_up(lines if lines is not None else stream_raw_events(spark, folder),
             lambda batch, _: append(closing_times(batch), f"{root}/closing_times", "kind"), f"{root}/checkpoint")
    known = spark.read.schema(SCHEMAS["closing_times"]).parquet(f"{root}/closing_times")
    return closing.merge_latest(known, CLOSING_KEYS).select(*CLOSING_KEYS, "opening_time", "closing_time")
