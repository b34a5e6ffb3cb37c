"""Queries without reference SQL, checked against brute-force recomputation from other queries."""

import json

import pytest
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.plans import closing, replay, watched
from eventlens.streaming import live_job
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_compare_markers_mark_the_bins_of_both_means(spark, folder):
    summary = {r["repo_name"]: r for r in closing.run_repo_pr_closing_summary(spark, folder).collect()}
    log_rows = closing.run_pr_closing_time_log_histogram(spark, folder).orderBy("bin").collect()
    busiest = sorted(summary.values(), key=lambda r: (-r["closed_prs"], r["repo_name"]))[:2]
    a, b = busiest[0]["repo_name"], busiest[1]["repo_name"]
    markers = closing.compare_repos_closing_markers(spark, folder, a, b).orderBy("bin").collect()
    top = max(r["frequency"] for r in log_rows)
    assert [r["frequency"] for r in markers] == [r["frequency"] for r in log_rows]
    assert [r["marker_a"] for r in markers] == [top if r["bin"] == summary[a]["log_bin"] else 0 for r in log_rows]
    assert [r["marker_b"] for r in markers] == [top if r["bin"] == summary[b]["log_bin"] else 0 for r in log_rows]
    unknown = closing.compare_repos_closing_markers(spark, folder, "no/such-repo", b).collect()
    assert all(r["marker_a"] == 0 for r in unknown)
    registered = closing.run_compare_repos_closing_markers(spark, folder).orderBy("bin").collect()
    assert [tuple(r) for r in registered] == [tuple(r) for r in markers]


def test_issue_markers_mark_the_bins_of_the_two_busiest_repositories(spark, folder):
    summary = {r["repo_name"]: r for r in closing.run_repo_issue_closing_summary(spark, folder).collect()}
    log_rows = closing.run_issue_closing_time_log_histogram(spark, folder).orderBy("bin").collect()
    busiest = sorted(summary.values(), key=lambda r: (-r["closed_issues"], r["repo_name"]))[:2]
    a, b = busiest[0]["repo_name"], busiest[1]["repo_name"]
    markers = closing.run_compare_repos_issue_closing_markers(spark, folder).orderBy("bin").collect()
    top = max(r["frequency"] for r in log_rows)
    assert [r["frequency"] for r in markers] == [r["frequency"] for r in log_rows]
    assert [r["marker_a"] for r in markers] == [top if r["bin"] == summary[a]["log_bin"] else 0 for r in log_rows]
    assert [r["marker_b"] for r in markers] == [top if r["bin"] == summary[b]["log_bin"] else 0 for r in log_rows]


def test_stored_histograms_hold_the_four_histograms(spark, folder):
    stored = {r["histogram_name"]: r for r in closing.run_stored_histograms(spark, folder).collect()}
    assert set(stored) == {"pull_requests_bar", "issues_bar", "pull_requests_log", "issues_log"}
    sources = {
        "pull_requests_bar": closing.run_pr_closing_time_histogram,
        "issues_bar": closing.run_issue_closing_time_histogram,
        "pull_requests_log": closing.run_pr_closing_time_log_histogram,
        "issues_log": closing.run_issue_closing_time_log_histogram,
    }
    for name, job in sources.items():
        rows = job(spark, folder).orderBy("bin").collect()
        record = stored[name]
        assert list(record["abs_frequencies"]) == [float(r["frequency"]) for r in rows]
        assert list(record["bin_centers"]) == pytest.approx([r["center"] for r in rows])
        edges = [r["lower_edge"] for r in rows] + [rows[-1]["upper_edge"]]
        assert list(record["bin_edges"]) == pytest.approx(edges)
    again = closing.run_stored_histograms(spark, folder, refresh=False).count()
    assert again == 4


def test_dashboard_snapshot_is_built_from_the_live_tables(spark, folder):
    snapshot = live_job.run_live_dashboard_snapshot(spark, folder).collect()
    day = live_job.run_latest_active_day(spark, folder).first()["latest_day"]
    assert snapshot and {r["day"] for r in snapshot} == {day}
    stats = live_job.run_daily_stats(spark, folder).where(F.col("day") == day).first()
    by_section = {}
    for r in snapshot:
        by_section.setdefault(r["section"], []).append(r)
    assert [(r["rank"], r["name"], r["value"]) for r in sorted(by_section["stats"], key=lambda r: r["rank"])] == [
        (1, "commits", stats["commits"]), (2, "stars", stats["stars"]), (3, "forks", stats["forks"]),
        (4, "pull_requests", stats["pull_requests"])]
    top_stars = live_job.run_top_starred_repos_by_day(spark, folder).where(F.col("day") == day).collect()
    assert sorted((r["rank"], r["name"], r["value"]) for r in by_section.get("stars", [])) == sorted(
        (r["rank"], r["repo"], r["stars"]) for r in top_stars)
    none = live_job.run_live_dashboard_snapshot(spark, folder, as_of="2000-01-01").count()
    assert none == 0


def test_historical_replay_writes_every_table(spark, folder):
    out = {r["table_name"]: r["rows"] for r in replay.run_historical_replay(spark, folder).collect()}
    assert out["daily_stats_from_archive"] > 0
    assert out["events_norm"] == spark.read.parquet(f"{folder}/raw_events.parquet").select("id").distinct().count()
    assert {"histograms/pull_requests_bar", "histograms/issues_log", "repo_contributors_total"} <= set(out)
    first_day_only = replay.run_historical_replay(spark, folder, "2025-03-01T00:00:00Z", "2025-03-01T23:00:00Z")
    rows = {r["table_name"]: r["rows"] for r in first_day_only.collect()}
    assert rows["events_norm"] < out["events_norm"]


def test_historical_replay_stores_summaries_calendar_and_hours(spark, folder):
    written = {r["table_name"]: r["location"] for r in replay.run_historical_replay(spark, folder).collect()}
    for name, job in (("repo_pr_closing_summary", closing.run_repo_pr_closing_summary),
                      ("repo_issue_closing_summary", closing.run_repo_issue_closing_summary),
                      ("star_history_calendar", watched.run_star_history_calendar),
                      ("repo_activity_by_hour", watched.run_repo_activity_by_hour)):
        stored = storage.latest_run(spark, f"{written[name]}/{name}")
        expected = job(spark, folder)
        assert sorted(map(str, stored.select(*expected.columns).collect())) == sorted(map(str, expected.collect())), name


def test_star_fork_messages_cover_every_star_and_fork(spark, folder):
    decoded = live_job.run_decode_live_feed(spark, folder)
    expected = decoded.where(F.col("type").isin("WatchEvent", "ForkEvent")).select("id").collect()
    messages = live_job.run_star_fork_messages(spark, folder).collect()
    assert sorted(r["id"] for r in messages) == sorted(r["id"] for r in expected)
    assert all(json.loads(r["value"])["event_type"] in ("WatchEvent", "ForkEvent") for r in messages)
