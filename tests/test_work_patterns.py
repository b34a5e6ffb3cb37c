"""Pull request paths, reviews, issue backlog, related repositories, newcomers and bus factor: results written by hand."""

import pytest

from eventlens.plans import community, issue_backlog, pull_request_flow, stargazers
from tests.archive_lines import line, rows, table


def pull_request(time, kind, number, action=None, merged=None, **who):
    author = who.pop("author", "ann")
    return line(time, kind, action=action, pull_request={"number": number, "user": {"login": author}, "merged_at": merged}, **who)


def pr(time, number, action, merged=None, **who):
    return pull_request(time, "PullRequestEvent", number, action, merged, **who)


def review(time, number, **who):
    return pull_request(time, "PullRequestReviewEvent", number, "created", **who)


def test_process_paths(spark):
    merged = "2025-03-01T05:00:00Z"
    twice = review("01T03", 1, actor="ben")
    lines = [pr("01T01", 1, "opened"), review("01T02", 1, actor="ben"), twice, twice, pr("01T05", 1, "closed", merged),
             pr("01T02", 2, "opened"), pr("01T03", 2, "labeled"), review("01T04", 2), pr("01T04", 2, "closed", merged),
             # Opened before the data begins, or without a number: not counted.
             pr("01T01", 3, "closed"), pr("01T01", None, "opened"),
             pr("01T01", 4, "opened"), pr("01T02", 4, "closed"), pr("01T03", 4, "reopened"), pr("01T04", 4, "synchronize"),
             pr("01T05", 4, "synchronize"), pr("01T01", 4, "opened", repo="c/d")]
    assert rows(pull_request_flow.process_paths(table(spark, lines))) == [
        ("opened > rejected > reopened > synchronize", 1, 4 * 3600.0), ("opened > reviewed > merged", 2, 3 * 3600.0),
        ("opened", 1, 0.0)]


def test_review_turnaround(spark):
    lines = [pr("01T05", 1, "opened"), review("01T04", 1, actor="ben"),  # before it was opened
             review("01T06", 1, actor="ann"), review("01T06", 1, actor="ci[bot]"), review("01T06", 1, actor=None),
             review("01T09", 1, actor="ben"), review("01T08", 1, actor="eve"),
             pr("01T05", 2, "opened", author=None), review("01T05", 2, actor="ann", author=None), pr("01T05", 3, "opened"),
             pr("01T05", 1, "opened", repo="c/d"), review("01T05", 9, actor="ben", repo="e/f")]
    assert rows(pull_request_flow.review_turnaround(table(spark, lines))) == [
        ("a/b", 3, 2, 1.5 * 3600), ("c/d", 1, 0, None)]


def issue(time, number, action, created=None, repo="a/b"):
    return line(time, "IssuesEvent", repo, action=action, issue={"number": number, "created_at": created})


BACKLOG = [issue("02T01", 1, "opened"), issue("04T01", 1, "closed"), issue("04T02", 1, "reopened"),
           issue("04T03", 2, "closed", "2025-02-01T00:00:00Z"), issue("03T03", 3, "closed", "2025-03-02 00:00:00"),
           issue("03T05", 4, "closed", "2025-03-02T00:00:00Z"), issue("05T05", 4, "reopened"), issue("05T01", 5, "opened", repo="late/r")]


def test_issue_backlog(spark):
    found = rows(issue_backlog.issue_backlog(table(spark, BACKLOG), "2025-03-01", "2025-03-04"))
    assert found == [("a/b", "2025-03-01", 0, 0, 1), ("a/b", "2025-03-02", 1, 0, 3), ("a/b", "2025-03-03", 0, 2, 2),
                     ("a/b", "2025-03-04", 1, 2, 1)] + [("late/r", f"2025-03-0{day}", 0, 0, 0) for day in range(1, 5)]
    # The range never changes a day's figures.
    assert rows(issue_backlog.issue_backlog(table(spark, BACKLOG), "2025-03-03", "2025-03-03")) == [found[2], found[6]]
    with pytest.raises(ValueError):
        issue_backlog.issue_backlog(table(spark, BACKLOG), "2025-03-04", "2025-03-03")


def test_related_repos(spark):
    stars = {"w/1": "abcd", "w/2": "ab", "x/1": "abz", "x/2": "dz", "x/3": "abyz", "w/none": "", "x/4": "z"}
    lines = [line("01T01", "WatchEvent", repo, user) for repo, users in stars.items() for user in users]
    lines += [line("02T01", "WatchEvent", "x/2", "d"), line("01T01", "WatchEvent", "x/2", None), line("01T01", "ForkEvent", "x/4", "a")]
    watch = spark.createDataFrame([("w/1",), ("w/2",), ("w/none",)], "repo_name string")
    found = stargazers.related_repos(stargazers.stargazers(table(spark, lines)), watch, k=3)
    assert rows(found) == [("w/1", 1, "w/2", 2, 0.5), ("w/1", 2, "x/1", 2, 0.4), ("w/1", 3, "x/3", 2, 2 / 6),
                           ("w/2", 1, "x/1", 2, 2 / 3), ("w/2", 2, "w/1", 2, 0.5), ("w/2", 3, "x/3", 2, 0.5)]


def push(time, user, commits, repo="a/b"):
    return line(time, "PushEvent", repo, user, size=commits, distinct_size=commits)


def test_bus_factor(spark):
    lines = [push("01T01", user, n) for user, n in {"a": 3, "b": 3, "c": 3, "d": 2, "e": 1, "f": 0, "g[bot]": 90}.items()]
    lines += [push("01T01", None, 9), push("01T01", "solo", 300, "c/d"), push("01T01", "x", 2, "e/f"), push("01T01", "y", 2, "e/f"),
              line("01T01", "PullRequestEvent", "e/f", "x", action="closed",
                   pull_request={"number": 1, "user": {"login": "z"}, "commits": 4, "merged_at": "2025-03-01T01:00:00Z"})]
    lines.append(lines[0])
    # Half of the commits is not enough: in e/f, z has four of eight.
    assert rows(community.bus_factor(community.repo_commits(table(spark, lines)))) == [
        ("a/b", 5, 12, 3, "a", 0.25), ("c/d", 1, 300, 1, "solo", 1.0), ("e/f", 3, 8, 2, "z", 0.5)]
