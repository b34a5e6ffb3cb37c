"""Explicit schemas: raw archive lines, feed messages, watch list, normalised events.

Every read passes one of these schemas; nothing is inferred, so an hour file
with an unusual shape cannot change the column types of a run.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

PULL_REQUEST = T.StructType([
    T.StructField("number", _I),
    T.StructField("user", T.StructType([T.StructField("login", _S)])),
    T.StructField("commits", _L),
    T.StructField("created_at", _S),
    T.StructField("merged_at", _S),
    T.StructField("closed_at", _S),
    T.StructField("base", T.StructType([
        T.StructField("repo", T.StructType([
            T.StructField("language", _S),
            T.StructField("topics", T.ArrayType(_S)),
        ])),
    ])),
])

ISSUE = T.StructType([
    T.StructField("number", _I),
    T.StructField("created_at", _S),
    T.StructField("closed_at", _S),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", _S)]))),
])

PAYLOAD = T.StructType([
    T.StructField("action", _S),
    T.StructField("size", _L),
    T.StructField("distinct_size", _L),
    T.StructField("pull_request", PULL_REQUEST),
    T.StructField("issue", ISSUE),
])

# One archived event line (NDJSON line of an hour file, or a row of the archive table).
RAW_EVENT_LINE = T.StructType([
    T.StructField("id", _S),
    T.StructField("type", _S),
    T.StructField("actor", T.StructType([T.StructField("id", _L), T.StructField("login", _S)])),
    T.StructField("repo", T.StructType([T.StructField("id", _L), T.StructField("name", _S)])),
    T.StructField("created_at", _S),
    T.StructField("payload", PAYLOAD),
])

# The archive table: a line plus the hour file it was archived in.
RAW_EVENTS = T.StructType(RAW_EVENT_LINE.fields + [T.StructField("source_file", _S)])

# A message log shaped like a Kafka topic read (value already decoded to text).
FEED_MESSAGES = T.StructType([
    T.StructField("topic", _S),
    T.StructField("partition", _I),
    T.StructField("offset", _L),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", _S),
])

WATCH_LIST = T.StructType([
    T.StructField("position", _I),
    T.StructField("repo_name", _S),
    T.StructField("display_name", _S),
    T.StructField("added_on", T.DateType()),
])

# The typed, deduplicated event table every historical analysis reads.
EVENTS_NORM = T.StructType([
    T.StructField("id", _S),
    T.StructField("type", _S),
    T.StructField("actor", _S),
    T.StructField("repo", _S),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("day", _S),
    T.StructField("month", _S),
    T.StructField("action", _S),
    T.StructField("push_size", _L),
    T.StructField("push_distinct_size", _L),
    T.StructField("pr_number", _I),
    T.StructField("pr_user", _S),
    T.StructField("pr_commits", _L),
    T.StructField("pr_created_at", T.TimestampType()),
    T.StructField("pr_merged_at", T.TimestampType()),
    T.StructField("pr_closed_at", T.TimestampType()),
    T.StructField("pr_language", _S),
    T.StructField("pr_topics", T.ArrayType(_S)),
    T.StructField("issue_number", _I),
    T.StructField("issue_created_at", T.TimestampType()),
    T.StructField("issue_closed_at", T.TimestampType()),
    T.StructField("issue_labels", T.ArrayType(_S)),
])

# The four event types that carry a pull request (and its base repository).
PULL_REQUEST_TYPES = (
    "PullRequestEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewCommentEvent",
    "PullRequestReviewThreadEvent",
)
