"""Reference SQL (DuckDB) of the reports for their default day and repository, over raw_events and watch_list."""

from __future__ import annotations

from eventlens.plans import closing_sql
from eventlens.plans.contributors import (EVENTS_PER_TYPE_BY_DAY_SQL, PULL_REQUESTS_BY_ACCEPTANCE_SQL, TOP_BOT_CONTRIBUTORS_SQL,
                                          TOP_CLEAN_HUMAN_CONTRIBUTORS_SQL, TOP_HUMAN_CONTRIBUTORS_SQL)


def _outcomes(kind: str, is_bot: bool) -> str:
    return f"""
  SELECT day, '{kind}_pull_requests' AS section, unnest([1, 2]) AS rank, unnest(['accepted', 'rejected']) AS name,
    unnest([coalesce(sum(pull_requests) FILTER (WHERE were_accepted), 0),
            coalesce(sum(pull_requests) FILTER (WHERE NOT were_accepted), 0)]) AS value
  FROM ({PULL_REQUESTS_BY_ACCEPTANCE_SQL}) WHERE is_bot = {is_bot} GROUP BY day
  UNION ALL
  SELECT day, '{kind}_events', row_number() OVER (PARTITION BY day ORDER BY events DESC, event_type COLLATE "binary"), event_type, events
  FROM ({EVENTS_PER_TYPE_BY_DAY_SQL}) WHERE is_bot = {is_bot}"""


DAY_REPORT_SQL = f"""
SELECT day, section, CAST(rank AS INTEGER) AS rank, name, CAST(value AS BIGINT) AS value FROM (
  SELECT day, 'humans' AS section, rank, username AS name, contributions AS value FROM ({TOP_HUMAN_CONTRIBUTORS_SQL})
  UNION ALL SELECT day, 'humans_clean', rank, username, contributions FROM ({TOP_CLEAN_HUMAN_CONTRIBUTORS_SQL})
  UNION ALL SELECT day, 'bots', rank, username, contributions FROM ({TOP_BOT_CONTRIBUTORS_SQL})
  UNION ALL {_outcomes('human', False)} UNION ALL {_outcomes('bot', True)})
WHERE day = '2025-03-31'
"""

REPOSITORY_PROFILE_SQL = f"""
WITH asked AS (SELECT arg_min(repo_name, position) AS r FROM watch_list),
events AS (SELECT DISTINCT ON (id) * FROM raw_events WHERE repo.name = (SELECT r FROM asked)),
stars AS (SELECT substr(created_at, 1, 10) AS name, count(*) AS value FROM events WHERE type = 'WatchEvent' GROUP BY 1),
people AS (
  SELECT name, sum(c) AS value FROM (
    SELECT actor.login AS name, payload.distinct_size AS c FROM events WHERE type = 'PushEvent'
    UNION ALL SELECT payload.pull_request.user.login, payload.pull_request.commits FROM events
    WHERE type = 'PullRequestEvent' AND payload.action = 'closed' AND payload.pull_request.merged_at IS NOT NULL)
  WHERE name IS NOT NULL GROUP BY name HAVING sum(c) > 0),
closed AS (
  SELECT 1 AS place, 'pull_requests' AS name, closed_prs AS value, mean_seconds FROM ({closing_sql.REPO_PR_CLOSING_SUMMARY_SQL})
  WHERE repo_name = (SELECT r FROM asked)
  UNION ALL SELECT 2, 'issues', closed_issues, mean_seconds FROM ({closing_sql.REPO_ISSUE_CLOSING_SUMMARY_SQL})
  WHERE repo_name = (SELECT r FROM asked))
SELECT (SELECT r FROM asked) AS repo_name, section, CAST(rank AS INTEGER) AS rank, name, CAST(value AS BIGINT) AS value, mean_seconds FROM (
  SELECT 'stars' AS section, row_number() OVER (ORDER BY name) AS rank, name, value, CAST(NULL AS DOUBLE) AS mean_seconds FROM stars
  UNION ALL SELECT 'contributors', row_number() OVER (ORDER BY value DESC, name COLLATE "binary"), name, value, NULL FROM people
  UNION ALL SELECT 'closing_times', row_number() OVER (ORDER BY place), name, value, mean_seconds FROM closed
  UNION ALL SELECT 'labels', row_number() OVER (ORDER BY issues DESC, label COLLATE "binary"), label, issues, mean_seconds
  FROM ({closing_sql.LABEL_CLOSING_TIME_STATS_SQL}) WHERE repo_name = (SELECT r FROM asked))
"""
