"""Historical replay: run an hour range of the archive through every historical analysis.

The lines of the range's hour files (a left-semi join with the generated hour
list) are copied once, go through each backfill plan, and every result table is
written below one replay folder; tables that follow from others are built on those.  The returned rows list the tables written with their row
counts, read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.time import format_utc
from eventlens.operators.histogram import duration_bounds, fixed_histogram, log_histogram
from eventlens.plans import activity, archive_checks, closing, contributors, normalise, watched
from eventlens.sources.archive import hour_range, read_raw_events
from eventlens.sources.watch_list import read_watch_list


def archive_lines_in_range(raw: DataFrame, start_hour: datetime | str, end_hour: datetime | str
                           ) -> DataFrame:
    """Lines archived in the hour files of the inclusive range."""
    hours = hour_range(raw.sparkSession, start_hour, end_hour).select(F.col("file_name").alias("source_file"))
    return raw.join(hours, "source_file", "left_semi")


def tables_of_lines(lines: DataFrame, watch: DataFrame) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The result tables that need the archived lines themselves, with their partition columns."""
    return {
        "events_norm": (normalise.normalise_events(lines), ("day",)),
        "daily_stats_from_archive": (activity.daily_stats_from_archive(lines), ()),
        "contributions_by_day": (contributors.contributions_by_day(lines), ("day",)),
        "pull_requests_by_acceptance": (contributors.pull_requests_by_acceptance(lines), ()),
        "events_per_type_by_day": (contributors.events_per_type_by_day(lines), ()),
        "pull_request_closing_times": (closing.public(closing.pull_request_closing_times(lines)), ()),
        "issue_closing_times": (closing.public(closing.issue_closing_times(lines)), ()),
        "issue_closing_times_by_label": (closing.public(closing.issue_closing_times_by_label(lines)), ()),
        "watched_repo_stars_by_day": (watched.watched_repo_stars_by_day(lines, watch), ("day",)),
        "repo_contributions_by_month": (watched.repo_contributions_by_month(lines, watch), ("month",)),
        "repo_activity_by_hour": (watched.repo_activity_by_hour(lines, watch), ()),
        "archive_quality_by_file": (archive_checks.archive_quality_by_file(lines), ()),
    }


def tables_of_tables(stored: dict[str, DataFrame], watch: DataFrame) -> dict[str, DataFrame]:
    """The result tables that follow from those of ``tables_of_lines``."""
    contributions, by_label = stored["contributions_by_day"], stored["issue_closing_times_by_label"]
    return {
        "top_human_contributors_by_day": contributors.top_human_contributors(contributions),
        "top_clean_human_contributors_by_day": contributors.top_clean_human_contributors(contributions),
        "top_bot_contributors_by_day": contributors.top_bot_contributors(contributions),
        "merge_rate_by_day": contributors.merge_rate_by_day(stored["pull_requests_by_acceptance"]),
        "bot_human_event_shares": contributors.bot_human_event_shares(stored["events_per_type_by_day"]),
        "label_closing_time_stats": closing.label_closing_time_stats(by_label),
        "repo_label_overall_stats": closing.repo_label_overall_stats(by_label),
        "watched_repo_star_totals": watched.watched_repo_star_totals(stored["watched_repo_stars_by_day"], watch),
        "repo_contributors_total": watched.repo_contributors_total(stored["repo_contributions_by_month"]),
    }


def run_historical_replay(spark: SparkSession, folder: str, start_hour: str = archive_checks.RANGE_START,
                          end_hour: str = archive_checks.RANGE_END, out_root: str | None = None
                          ) -> DataFrame:
    """Replay the hour range through every historical analysis; one row per table written."""
    watch = read_watch_list(spark, folder)
    root = f"{storage.table_path(spark, 'replay', folder, out_root)}/{storage.new_run_id()}"
    # The archive is scanned once, for the lines of the range; the analyses read their columns of this copy.
    # Each task writes the lines it reads, as shuffling them whole would only even out the files.
    lines = storage.save_and_reload(archive_lines_in_range(read_raw_events(spark, folder), start_hour, end_hour), f"{root}/lines",
                                    rebalance=False)
    counts = []

    def store(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        stored = storage.save_and_reload(df, f"{root}/{name}", partition_by)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
        return stored

    stored = {name: store(name, df, partition_by) for name, (df, partition_by) in tables_of_lines(lines, watch).items()}
    for name, df in tables_of_tables(stored, watch).items():
        store(name, df)
    day = format_utc("hour_start", "yyyy-MM-dd")
    first_day, last_day = hour_range(spark, start_hour, end_hour).agg(F.min(day), F.max(day)).first()
    store("star_history_calendar",
          watched.star_history_calendar(stored["watched_repo_stars_by_day"], watch, first_day, last_day))
    for kind, times, summary, count_name in (
            ("pull_requests", "pull_request_closing_times", "repo_pr_closing_summary", "closed_prs"),
            ("issues", "issue_closing_times", "repo_issue_closing_summary", "closed_issues")):
        durs = closing.durations(stored[times], ["repo_name"])
        bounds = duration_bounds(durs)
        fixed, fixed_table = fixed_histogram(durs, max_value=bounds["hi"])
        log, log_table = log_histogram(durs, bounds=bounds)
        for form, table in (("bar", fixed_table), ("log", log_table)):
            store(f"histograms/{kind}_{form}", closing.histogram_record(f"{kind}_{form}", table, form == "log"))
        store(summary, closing.closing_summary(durs, fixed, fixed_table, log, count_name))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("rows").cast("long").alias("rows"),
                      F.lit(root).alias("location"))
