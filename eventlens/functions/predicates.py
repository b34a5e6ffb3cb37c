"""Named boolean columns for the event filters the analyses share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.schema import PULL_REQUEST_TYPES

BOT_SUFFIX = "[bot]"
# Pushes with more distinct commits than this are irregular unless every commit is distinct.
REGULAR_PUSH_LIMIT = 100
# Above this many distinct commits a push is irregular in any case.
REGULAR_PUSH_HARD_LIMIT = 200
# Merged pull requests with more commits than this do not count as contributions.
PR_COMMIT_LIMIT = 200
# A human with more commits than this in a day (ten per hour) is bot-like.
BOT_LIKE_DAILY_COMMITS = 10 * 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bot(login: Column | str) -> Column:
    """Case-sensitive ``[bot]`` suffix of a login."""
    return _col(login).endswith(BOT_SUFFIX)


def is_regular_push(size: Column | str, distinct_size: Column | str) -> Column:
    """At most 100 distinct commits, or at most 200 when all pushed commits are distinct."""
    s, d = _col(size), _col(distinct_size)
    return (d <= REGULAR_PUSH_LIMIT) | ((d <= REGULAR_PUSH_HARD_LIMIT) & (s == d))


def is_merged_close(action: Column | str, merged_at: Column | str) -> Column:
    return (_col(action) == "closed") & _col(merged_at).isNotNull()


def is_pull_request_type(event_type: Column | str) -> Column:
    return _col(event_type).isin(*PULL_REQUEST_TYPES)


def is_known_language(language: Column | str) -> Column:
    """A language that is set and not the text ``None``."""
    lang = _col(language)
    return lang.isNotNull() & (lang != "None")


def daily_stat_measures(event_type: Column | str, action: Column | str,
                        size: Column | str, distinct_size: Column | str) -> dict[str, Column]:
    """Per-event contributions to the daily totals (0 for events that do not count).

    commits: distinct commits of a regular push; stars: a WatchEvent; forks: a
    ForkEvent; pull_requests: a PullRequestEvent opened or reopened.
    """
    t = _col(event_type)
    push_counts = (t == "PushEvent") & is_regular_push(size, distinct_size)
    return {
        "commits": F.when(push_counts, _col(distinct_size)).otherwise(F.lit(0)).cast("long"),
        "stars": F.when(t == "WatchEvent", 1).otherwise(0).cast("long"),
        "forks": F.when(t == "ForkEvent", 1).otherwise(0).cast("long"),
        "pull_requests": F.when((t == "PullRequestEvent") & _col(action).isin("opened", "reopened"), 1)
        .otherwise(0).cast("long"),
    }


def counts_for_daily_stats(event_type: Column | str, action: Column | str,
                           size: Column | str, distinct_size: Column | str) -> Column:
    """True for the events the daily totals count (see ``daily_stat_measures``)."""
    t = _col(event_type)
    return F.coalesce(
        ((t == "PushEvent") & is_regular_push(size, distinct_size))
        | t.isin("WatchEvent", "ForkEvent")
        | ((t == "PullRequestEvent") & _col(action).isin("opened", "reopened")),
        F.lit(False))
