"""Reference SQL (DuckDB) of the live-screen queries, over the table feed_messages.

Written independently of the Spark plans and used by the tests to check them.
"""

from __future__ import annotations

_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'"


def _valid(value: str = "value", needs_type: bool = True) -> str:
    type_check = f"AND json_type({value}, '$.type') = 'VARCHAR' " if needs_type else ""
    return (f"CASE WHEN {value} IS NOT NULL AND json_valid({value}) THEN "
            f"json_type({value}) = 'OBJECT' AND json_type({value}, '$.id') = 'VARCHAR' {type_check}"
            f"AND json_type({value}, '$.created_at') = 'VARCHAR' "
            f"AND regexp_matches(json_extract_string({value}, '$.created_at'), {_ISO}) ELSE false END")


FEED_EVENTS_SQL = f"""
SELECT DISTINCT ON (id) * FROM (
  SELECT json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.type') AS type,
         json_extract_string(value, '$.repo.full_name') AS repo,
         CASE WHEN json_type(value, '$.actor') = 'VARCHAR' THEN json_extract_string(value, '$.actor') END
           AS actor,
         strptime(json_extract_string(value, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP
           AT TIME ZONE 'UTC' AS created_at,
         json_extract_string(value, '$.created_at') AS created_at_text,
         substr(json_extract_string(value, '$.created_at'), 1, 10) AS day,
         json_extract_string(value, '$.payload.action') AS action,
         CAST(json_extract(value, '$.payload.size') AS BIGINT) AS push_size,
         CAST(json_extract(value, '$.payload.distinct_size') AS BIGINT) AS push_distinct_size,
         json_extract_string(value, '$.payload.pull_request.base.repo.language') AS pr_language,
         CAST(json_extract(value, '$.payload.pull_request.base.repo.topics') AS VARCHAR[]) AS pr_topics
  FROM (SELECT CASE WHEN {_valid()} THEN value END AS value
        FROM feed_messages WHERE topic = 'live-events')
  WHERE value IS NOT NULL)
"""

DECODE_LIVE_FEED_SQL = f"""
SELECT id, type, repo, actor, created_at, day, action, push_size, push_distinct_size, pr_language,
       pr_topics FROM ({FEED_EVENTS_SQL})
"""

LIVE_FEED_QUARANTINE_SQL = f"""
SELECT DISTINCT topic, partition, "offset", broker_ts, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'unparsable' END AS reason
FROM feed_messages WHERE topic = 'live-events' AND NOT ({_valid()})
"""

DAILY_STATS_SQL = f"""
SELECT day,
       CAST(SUM(CASE WHEN type = 'PushEvent' THEN push_distinct_size ELSE 0 END) AS BIGINT) AS commits,
       CAST(COUNT(*) FILTER (WHERE type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(COUNT(*) FILTER (WHERE type = 'ForkEvent') AS BIGINT) AS forks,
       CAST(COUNT(*) FILTER (WHERE type = 'PullRequestEvent') AS BIGINT) AS pull_requests
FROM ({FEED_EVENTS_SQL})
WHERE (type = 'PushEvent' AND (push_distinct_size <= 100
       OR (push_distinct_size <= 200 AND push_size = push_distinct_size)))
   OR type IN ('WatchEvent', 'ForkEvent')
   OR (type = 'PullRequestEvent' AND action IN ('opened', 'reopened'))
GROUP BY day
"""

REPO_POPULARITY_BY_DAY_SQL = f"""
SELECT day, repo, CAST(COUNT(*) FILTER (WHERE type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(COUNT(*) FILTER (WHERE type = 'ForkEvent') AS BIGINT) AS forks
FROM ({FEED_EVENTS_SQL}) WHERE type IN ('WatchEvent', 'ForkEvent') GROUP BY day, repo
"""

_PR_TYPES = ("('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', "
             "'PullRequestReviewThreadEvent')")

LANGUAGE_POPULARITY_BY_DAY_SQL = f"""
SELECT day, pr_language AS language, CAST(count(*) AS BIGINT) AS num_of_occurrences
FROM ({FEED_EVENTS_SQL})
WHERE type IN {_PR_TYPES} AND pr_language IS NOT NULL AND pr_language <> 'None'
GROUP BY day, pr_language
"""

TOPIC_POPULARITY_BY_DAY_SQL = f"""
SELECT day, topic, CAST(count(*) AS BIGINT) AS num_of_occurrences FROM (
  SELECT day, unnest(pr_topics) AS topic FROM ({FEED_EVENTS_SQL})
  WHERE type IN {_PR_TYPES} AND pr_topics IS NOT NULL)
GROUP BY day, topic
"""


def _top_by_day(source: str, measure: str, name: str, out_name: str, k: int = 5) -> str:
    return f"""
SELECT day, rank, {name} AS {out_name}, {measure} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY {measure} DESC, {name} DESC) AS INTEGER)
              AS rank FROM ({source}))
WHERE rank <= {k}
"""


TOP_STARRED_REPOS_BY_DAY_SQL = _top_by_day(REPO_POPULARITY_BY_DAY_SQL, "stars", "repo", "repo")
TOP_FORKED_REPOS_BY_DAY_SQL = _top_by_day(REPO_POPULARITY_BY_DAY_SQL, "forks", "repo", "repo")
TOP_LANGUAGES_BY_DAY_SQL = _top_by_day(LANGUAGE_POPULARITY_BY_DAY_SQL, "num_of_occurrences", "language",
                                       "language")
TOP_TOPICS_BY_DAY_SQL = _top_by_day(TOPIC_POPULARITY_BY_DAY_SQL, "num_of_occurrences", "topic", "topic")


def _distinct_top(source: str, name: str, measure: str, best: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {best} DESC, {name}) AS INTEGER) AS rank, {name}, {best}, best_day
FROM (SELECT {name}, max({measure}) AS {best}, arg_min(day, (-{measure}, day)) AS best_day
      FROM ({source}) GROUP BY {name})
ORDER BY {best} DESC, {name} LIMIT 10
"""


DISTINCT_TOP_STARRED_REPOS_SQL = _distinct_top(REPO_POPULARITY_BY_DAY_SQL, "repo", "stars", "best_day_stars")
DISTINCT_TOP_LANGUAGES_SQL = _distinct_top(LANGUAGE_POPULARITY_BY_DAY_SQL, "language", "num_of_occurrences",
                                           "best_day_count")
DISTINCT_TOP_TOPICS_SQL = _distinct_top(TOPIC_POPULARITY_BY_DAY_SQL, "topic", "num_of_occurrences",
                                        "best_day_count")

STAR_FORK_MESSAGES_SQL = f"""
SELECT id, to_json({{'username': actor, 'event_type': type, 'repo_name': repo,
                     'timestamp': created_at_text}})::VARCHAR AS value
FROM ({FEED_EVENTS_SQL}) WHERE type IN ('WatchEvent', 'ForkEvent')
"""

LATEST_STAR_FORK_FEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at, CAST(id AS DECIMAL(38, 0))) AS INTEGER) AS position,
       id, actor AS username, type AS event_type, repo AS repo_name, created_at_text AS timestamp,
       actor || CASE WHEN type = 'WatchEvent' THEN ' starred ' ELSE ' forked ' END || repo AS message
FROM (SELECT * FROM ({FEED_EVENTS_SQL}) WHERE type IN ('WatchEvent', 'ForkEvent')
      ORDER BY created_at DESC, CAST(id AS DECIMAL(38, 0)) DESC LIMIT 20)
"""

ORDERED_FEED_EVENTS_SQL = f"""
SELECT id, arg_min(created_at, (partition, "offset")) AS created_at,
       arg_min(partition, (partition, "offset")) AS partition,
       arg_min("offset", (partition, "offset")) AS "offset"
FROM (SELECT json_extract_string(value, '$.id') AS id,
             strptime(json_extract_string(value, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP
               AT TIME ZONE 'UTC' AS created_at, partition, "offset"
      FROM (SELECT CASE WHEN {_valid(needs_type=False)} THEN value END AS value, partition, "offset"
            FROM feed_messages WHERE topic = 'live-events-ordered')
      WHERE value IS NOT NULL)
GROUP BY id
"""

_PER_SECOND_SQL = f"""
SELECT date_trunc('second', created_at) AS second_start,
       strftime(created_at AT TIME ZONE 'UTC', '%H:%M:%S') AS time_of_day,
       CAST(count(*) AS BIGINT) AS events
FROM ({ORDERED_FEED_EVENTS_SQL}) GROUP BY 1, 2
"""

LATEST_EVENT_SECONDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY second_start) AS INTEGER) AS position, second_start, time_of_day,
       events
FROM (SELECT * FROM ({_PER_SECOND_SQL}) ORDER BY second_start DESC LIMIT 7)
"""

LATEST_ACTIVE_DAY_SQL = f"""
SELECT '2025-03-31' AS as_of_day, max(day) AS latest_day FROM ({DAILY_STATS_SQL}) WHERE day <= '2025-03-31'
"""

LIVE_TRENDING_REPOS_SQL = f"""
WITH stars AS (SELECT repo, created_at AS t FROM ({FEED_EVENTS_SQL}) WHERE type = 'WatchEvent' AND repo IS NOT NULL),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(t)) + INTERVAL 1 HOUR,
  date_trunc('hour', max(t)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS as_of FROM stars),
counted AS (SELECT as_of, repo, count(*) FILTER (WHERE t >= as_of - INTERVAL 24 HOUR) AS stars_24h,
    count(*) FILTER (WHERE t < as_of - INTERVAL 24 HOUR) AS stars_week_before
  FROM hours JOIN stars ON t < as_of AND t >= as_of - INTERVAL 192 HOUR GROUP BY as_of, repo)
SELECT * FROM (
  SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of
    ORDER BY 7 * stars_24h - stars_week_before DESC, repo COLLATE "binary" DESC) AS INTEGER) AS rank, repo, stars_24h, stars_week_before
  FROM counted WHERE stars_24h > 0)
WHERE rank <= 5
"""
