"""Reference SQL (DuckDB) of the closing-time queries, over the table raw_events.

Written independently of the Spark plans in ``closing.py`` and used by the
tests to check them.
"""

from __future__ import annotations

from eventlens.functions.text import PERIOD_UNITS
from eventlens.operators.histogram import CLOSING_TIME_EDGES
from eventlens.plans.normalise import _parsed_sql


def period_text_sql(x: str, zero: str = "0 sec") -> str:
    """SQL text of the two-largest-units period text of the number ``x``."""
    s = f"CAST(trunc({x}) AS BIGINT)"
    parts, rest = [], s
    for name, size in PERIOD_UNITS:
        parts.append(f"{{'n': ({rest}) // {size}, 'u': '{name}'}}")
        rest = f"(({rest}) % {size})"
    words = (f"list_transform(list_filter([{', '.join(parts)}], lambda p: p.n <> 0)[1:2], "
             f"lambda p: CAST(p.n AS VARCHAR) || ' ' || p.u)")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {s} = 0 THEN '{zero}' "
            f"ELSE array_to_string({words}, ', ') END")


def _closing_sql(event_type: str, obj: str, number_name: str) -> str:
    return f"""
SELECT repo_name, number AS {number_name},
       arg_max(opening_time, ord) FILTER (WHERE opening_time IS NOT NULL) AS opening_time,
       arg_max(closing_time, ord) FILTER (WHERE closing_time IS NOT NULL) AS closing_time
FROM (SELECT repo.name AS repo_name, payload.{obj}.number AS number,
             {_parsed_sql(f'payload.{obj}.created_at')} AS opening_time,
             {_parsed_sql(f'payload.{obj}.closed_at')} AS closing_time,
             ({_parsed_sql('created_at')}, CAST(id AS DECIMAL(38, 0))) AS ord
      FROM raw_events WHERE type = '{event_type}' AND payload.action = 'closed')
GROUP BY repo_name, number
"""


PULL_REQUEST_CLOSING_TIMES_SQL = _closing_sql("PullRequestEvent", "pull_request", "pull_request_number")
ISSUE_CLOSING_TIMES_SQL = _closing_sql("IssuesEvent", "issue", "issue_number")

ISSUE_CLOSING_TIMES_BY_LABEL_SQL = f"""
SELECT repo_name, label, issue_number,
       arg_max(opening_time, ord) FILTER (WHERE opening_time IS NOT NULL) AS opening_time,
       arg_max(closing_time, ord) FILTER (WHERE closing_time IS NOT NULL) AS closing_time
FROM (SELECT repo.name AS repo_name,
             unnest(list_distinct(list_transform(payload.issue.labels, lambda l: l.name))) AS label,
             payload.issue.number AS issue_number,
             {_parsed_sql('payload.issue.created_at')} AS opening_time,
             {_parsed_sql('payload.issue.closed_at')} AS closing_time,
             ({_parsed_sql('created_at')}, CAST(id AS DECIMAL(38, 0))) AS ord
      FROM raw_events WHERE type = 'IssuesEvent' AND payload.action = 'closed')
GROUP BY repo_name, label, issue_number
"""


def _durations_sql(times_sql: str, group: str = "") -> str:
    sel = f"{group}, " if group else ""
    return f"""
SELECT {sel}s FROM (
  SELECT {sel}CAST(epoch(closing_time) - epoch(opening_time) AS DOUBLE) AS s
  FROM ({times_sql}) t WHERE opening_time IS NOT NULL AND closing_time IS NOT NULL)
WHERE s >= 0
"""


_EDGES = "[" + ", ".join(f"{e:.1f}" for e in CLOSING_TIME_EDGES) + "]"


def _fixed_edges_cte(durations_sql: str) -> str:
    return f"""
dd AS ({durations_sql}),
fe AS (SELECT list_concat({_EDGES}::DOUBLE[],
                          CASE WHEN max(s) > {CLOSING_TIME_EDGES[-1]} THEN [max(s)] ELSE [] END::DOUBLE[])
              AS edges FROM dd),
le AS (SELECT list_transform(range(11), lambda i: lo + i * (hi - lo) / 10) AS edges
       FROM (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                    CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
             FROM (SELECT min(log10(s + 1)) AS lo0, max(log10(s + 1)) AS hi0 FROM dd)
             WHERE lo0 IS NOT NULL))
"""


def _fixed_bin(x: str) -> str:
    return (f"CASE WHEN {x} >= edges[1] AND {x} <= edges[len(edges)] THEN "
            f"len(list_filter(edges[2:len(edges) - 1], lambda e: {x} >= e)) END")


def _log_bin(x: str) -> str:
    return (f"CASE WHEN {x} >= edges[1] AND {x} <= edges[11] THEN "
            f"1 + len(list_filter(edges[2:10], lambda e: {x} >= e)) END")


def _fixed_histogram_sql(times_sql: str) -> str:
    return f"""
WITH {_fixed_edges_cte(_durations_sql(times_sql))},
bins AS (SELECT i AS bin, edges[i + 1] AS lower_edge, edges[i + 2] AS upper_edge
         FROM (SELECT unnest(range(len(edges) - 1)) AS i, edges FROM fe)),
cnt AS (SELECT {_fixed_bin('s')} AS bin, count(*) AS frequency FROM dd, fe GROUP BY 1)
SELECT CAST(bin AS INTEGER) AS bin, lower_edge, upper_edge, (lower_edge + upper_edge) / 2 AS center,
       {period_text_sql('lower_edge')} || ' - ' || {period_text_sql('upper_edge')} AS label,
       CAST(coalesce(frequency, 0) AS BIGINT) AS frequency
FROM bins LEFT JOIN cnt USING (bin)
"""


def _log_histogram_sql(times_sql: str) -> str:
    return f"""
WITH {_fixed_edges_cte(_durations_sql(times_sql))},
bins AS (SELECT i + 1 AS bin, edges[i + 1] AS lower_edge, edges[i + 2] AS upper_edge
         FROM (SELECT unnest(range(10)) AS i, edges FROM le)),
cnt AS (SELECT {_log_bin('log10(s + 1)')} AS bin, count(*) AS frequency FROM dd, le GROUP BY 1)
SELECT CAST(bin AS INTEGER) AS bin, lower_edge, upper_edge, (lower_edge + upper_edge) / 2 AS center,
       pow(10, (lower_edge + upper_edge) / 2) - 1 AS center_seconds,
       CAST(coalesce(frequency, 0) AS BIGINT) AS frequency
FROM bins LEFT JOIN cnt USING (bin)
"""


def _summary_sql(times_sql: str, count_name: str) -> str:
    return f"""
WITH {_fixed_edges_cte(_durations_sql(times_sql, 'repo_name'))},
per_repo AS (SELECT repo_name, count(*) AS {count_name}, avg(s) AS mean_seconds FROM dd GROUP BY 1),
fixed AS (SELECT repo_name, {count_name}, mean_seconds, {_fixed_bin('mean_seconds')} AS b, edges
          FROM per_repo, fe)
SELECT f.repo_name, CAST(f.{count_name} AS BIGINT) AS {count_name}, f.mean_seconds,
       {period_text_sql('f.mean_seconds')} AS mean_text,
       {period_text_sql('f.edges[f.b + 1]')} || ' - ' || {period_text_sql('f.edges[f.b + 2]')} AS bin_label,
       CAST((SELECT {_log_bin('log10(f.mean_seconds + 1)')} FROM le) AS INTEGER) AS log_bin
FROM fixed f
"""


PR_CLOSING_TIME_HISTOGRAM_SQL = _fixed_histogram_sql(PULL_REQUEST_CLOSING_TIMES_SQL)
ISSUE_CLOSING_TIME_HISTOGRAM_SQL = _fixed_histogram_sql(ISSUE_CLOSING_TIMES_SQL)
PR_CLOSING_TIME_LOG_HISTOGRAM_SQL = _log_histogram_sql(PULL_REQUEST_CLOSING_TIMES_SQL)
ISSUE_CLOSING_TIME_LOG_HISTOGRAM_SQL = _log_histogram_sql(ISSUE_CLOSING_TIMES_SQL)
REPO_PR_CLOSING_SUMMARY_SQL = _summary_sql(PULL_REQUEST_CLOSING_TIMES_SQL, "closed_prs")
REPO_ISSUE_CLOSING_SUMMARY_SQL = _summary_sql(ISSUE_CLOSING_TIMES_SQL, "closed_issues")

LABEL_CLOSING_TIME_STATS_SQL = f"""
SELECT repo_name, CAST(row_number() OVER (PARTITION BY repo_name ORDER BY issues DESC, label COLLATE "binary")
                       AS INTEGER) AS rank,
       label, issues, mean_seconds, {period_text_sql('mean_seconds', '')} AS mean_text
FROM (SELECT repo_name, label, CAST(count(*) AS BIGINT) AS issues,
             round_even(avg(CASE WHEN epoch(closing_time) - epoch(opening_time) >= 0
                                 THEN CAST(epoch(closing_time) - epoch(opening_time) AS DOUBLE) END), 0)
               AS mean_seconds
      FROM ({ISSUE_CLOSING_TIMES_BY_LABEL_SQL}) GROUP BY repo_name, label)
"""

REPO_LABEL_OVERALL_STATS_SQL = f"""
SELECT repo_name, CAST(count(*) AS BIGINT) AS label_rows, round_even(avg(s), 0) AS mean_seconds,
       stddev_pop(s) AS std_seconds
FROM ({_durations_sql(ISSUE_CLOSING_TIMES_BY_LABEL_SQL, 'repo_name')}) GROUP BY repo_name
"""

CLOSING_TIMES_MERGED_SQL = f"""
SELECT 'pull_request' AS kind, repo_name, pull_request_number AS number, opening_time, closing_time
FROM ({PULL_REQUEST_CLOSING_TIMES_SQL})
UNION ALL
SELECT 'issue' AS kind, repo_name, issue_number AS number, opening_time, closing_time
FROM ({ISSUE_CLOSING_TIMES_SQL})
"""
