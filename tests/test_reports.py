"""Stored reports and the likeness of accounts to bots."""

import os
import re

import pytest

from eventlens.plans import bot_likeness
from eventlens.sources.archive import read_raw_events
from tests.archive_lines import line, rows, table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def push(user, commits, time="01T01", repo="a/b"):
    return line(time, "PushEvent", repo, user, size=commits, distinct_size=commits)


def closed(number, author="ann", merged=None, repo="a/b", opened="2025-03-01T00:00:00Z"):
    pr = {"number": number, "user": {"login": author}, "commits": 2, "created_at": opened, "closed_at": "2025-03-01T01:00:00Z", "merged_at": merged}
    return line("01T01", "PullRequestEvent", repo, "ben", action="closed", pull_request=pr)


@pytest.fixture
def folder(spark, tmp_path):
    issue = {"number": 9, "created_at": "2025-03-01T00:00:00Z", "closed_at": "2025-03-01T00:00:10Z", "labels": [{"name": "bug"}]}
    lines = [push("ann", 3), push("eve", 90), push("eve", 90), push("eve", 90), push("ci[bot]", 5), closed(1, merged="2025-03-01T01:00:00Z"),
             closed(2, "ci[bot]"), line("01T02", "WatchEvent"), line("02T02", "WatchEvent"), line("02T03", "WatchEvent"),
             line("01T02", "IssuesEvent", action="closed", issue=issue), push("ann", 1, "02T01", "c/d")]
    table(spark, [*lines, lines[0]]).write.parquet(f"{tmp_path}/raw_events.parquet")
    spark.createDataFrame([(1, "a/b", "A", None)], "position int, repo_name string, display_name string, added_on date") \
        .write.parquet(f"{tmp_path}/watch_list.parquet")
    return str(tmp_path)


def test_held_out_bots_score_higher_than_other_accounts(spark):
    # Many declared bots of these tables act like people, so no model tells all of them apart.
    raw = read_raw_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    scores = bot_likeness.bot_likeness(bot_likeness.account_behaviour(raw)).where("events >= 20").collect()
    bots, others = ([r.score for r in scores if r.is_bot == kind] for kind in (True, False))
    assert len(bots) > 20 and len(others) > 100
    assert sum(b > o for b in bots for o in others) / len(bots) / len(others) > 0.7


def test_an_account_that_acts_like_the_bots_is_found(spark):
    lines = []
    for i in range(40):
        is_bot = i % 4 == 0
        name = f"user{i}" if not is_bot or i == 8 else f"worker{i}[bot]"  # the ninth is a bot that does not say so
        kinds = ["PullRequestEvent"] * 8 + ["PushEvent"] if is_bot else ["WatchEvent"] * (i % 3 + 1) + ["PushEvent"] * 4 + ["IssuesEvent"]
        lines += [line("01T01", kind, actor=name) for kind in kinds]
    found = {r.username: r for r in bot_likeness.bot_likeness(bot_likeness.account_behaviour(table(spark, lines))).collect()}
    assert len(found) == 40
    assert {name for name, r in found.items() if r.score >= 0.5} == {name for name, r in found.items() if r.is_bot} | {"user8"}


def test_accounts_of_one_sort_teach_nothing(spark):
    lines = [push(user, 1) for user in "abcdefgh"] + [push(None, 1)]
    found = bot_likeness.bot_likeness(bot_likeness.account_behaviour(table(spark, lines))).collect()
    assert len(found) == 8 and {r.score for r in found} == {None}
