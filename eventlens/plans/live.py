"""The live screen: decoded feed events and the tables and rankings built on them.

Every function here takes DataFrames and works the same on a batch read of
the message log and inside a streaming micro-batch.  The counters
(``daily_stats``, ``repo_popularity_by_day``, ``language_popularity_by_day``,
``topic_popularity_by_day``) are sums, so partial counters of micro-batches
add up to the whole; the rankings read those counters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_known_language, is_pull_request_type
from eventlens.functions.time import second_start, time_of_day
from eventlens.operators.dedup import first_per_key, numeric_id, one_per_id
from eventlens.operators.topk import global_top_k, top_k_per_group
from eventlens.plans.activity import DAILY_STATS_COLUMNS, daily_stats
from eventlens.sources.feed import (LIVE_TOPIC, ORDERED_TOPIC, decode_events, decode_ordered,
                                    quarantine_rows, with_parsed)

TOP_LIVE = 5
TOP_DISTINCT = 10
LATEST_FEED = 20
LATEST_SECONDS = 7
EVENT_COLUMNS = ["id", "type", "repo", "actor", "created_at", "day", "action", "push_size",
                 "push_distinct_size", "pr_language", "pr_topics"]
AS_OF = "2025-03-31"


def live_messages(messages: DataFrame) -> DataFrame:
    """Messages of the live-events topic, parsed, with the validity flag."""
    return with_parsed(messages.where(F.col("topic") == LIVE_TOPIC))


def feed_events(messages: DataFrame) -> DataFrame:
    """Valid live events, one per id (redeliveries count once)."""
    return one_per_id(decode_events(live_messages(messages)))


def quarantine(messages: DataFrame) -> DataFrame:
    """Live-events messages that do not decode, once per message position, with the reason."""
    return quarantine_rows(live_messages(messages)).dropDuplicates(["topic", "partition", "offset"])


def repo_popularity_by_day(events: DataFrame) -> DataFrame:
    """Stars and forks per day and repository."""
    kinds = events.where(F.col("type").isin("WatchEvent", "ForkEvent"))
    return kinds.groupBy("day", "repo").agg(
        F.sum(F.when(F.col("type") == "WatchEvent", 1).otherwise(0)).cast("long").alias("stars"),
        F.sum(F.when(F.col("type") == "ForkEvent", 1).otherwise(0)).cast("long").alias("forks"))


def language_popularity_by_day(events: DataFrame) -> DataFrame:
    """Pull-request events per day and base-repository language (set and not ``None``)."""
    counted = events.where(is_pull_request_type("type") & is_known_language("pr_language"))
    return counted.groupBy("day", F.col("pr_language").alias("language")) \
        .agg(F.count(F.lit(1)).alias("num_of_occurrences"))


def topic_popularity_by_day(events: DataFrame) -> DataFrame:
    """Topic occurrences of pull-request events per day (``explode``: an empty list adds nothing)."""
    counted = events.where(is_pull_request_type("type") & F.col("pr_topics").isNotNull())
    return counted.select("day", F.explode("pr_topics").alias("topic")).groupBy("day", "topic") \
        .agg(F.count(F.lit(1)).alias("num_of_occurrences"))


def top_repos_by_day(popularity: DataFrame, measure: str) -> DataFrame:
    """The five repositories of each day with most ``measure``; ties by repo descending."""
    return top_k_per_group(popularity, ["day"], [F.desc(measure), F.desc("repo")], TOP_LIVE) \
        .select("day", "rank", "repo", measure)


def top_names_by_day(popularity: DataFrame, name: str) -> DataFrame:
    """The five languages or topics of each day with most occurrences; ties by name descending."""
    return top_k_per_group(popularity, ["day"], [F.desc("num_of_occurrences"), F.desc(name)], TOP_LIVE) \
        .select("day", "rank", name, "num_of_occurrences")


def distinct_top(popularity: DataFrame, name: str, measure: str, best_name: str) -> DataFrame:
    """Ten names with the highest single-day count, each once, with the earliest day reaching it."""
    best = popularity.groupBy(name).agg(
        F.max(measure).alias(best_name),
        F.min_by("day", F.struct((-F.col(measure)).alias("m"), F.col("day").alias("d"))).alias("best_day"))
    return global_top_k(best, [F.desc(best_name), F.asc(name)], TOP_DISTINCT) \
        .select("rank", name, best_name, "best_day")


def stars_by_hour(events: DataFrame) -> DataFrame:
    """Stars of each repository per hour, ``hour`` counted from the start of 1970."""
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    return events.where((F.col("type") == "WatchEvent") & F.col("repo").isNotNull()) \
        .groupBy("repo", hour.alias("hour")).agg(F.count(F.lit(1)).alias("stars"))


def trending_repos(hourly: DataFrame) -> DataFrame:
    """At every full hour the five repositories whose stars of the last 24 hours most exceed their usual day.

    The usual day is the mean of the 7 days before; ties go by repository, descending.  Hours run from the first to
    the last star.  ``hourly`` holds the stars of each hour once.  They enter the last day at its end, and leave it for
    the week before 24 hours later, so running sums of these changes give both figures, whatever the spans' lengths.
    """
    n, none = F.col("stars"), F.lit(0).cast("long")
    changes = hourly.select("repo", F.explode(F.array(*[
        F.struct((F.col("hour") + after).alias("hour"), day.alias("day"), week.alias("week"))
        for after, day, week in ((1, n, none), (1 + 24, -n, n), (1 + 8 * 24, none, -n))])).alias("_c")) \
        .groupBy("repo", "_c.hour").agg(F.sum("_c.day").alias("day"), F.sum("_c.week").alias("week"))
    order = Window.partitionBy("repo").orderBy("hour")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last = (hourly.agg(F.max("hour")).first()[0] or 0) + 1
    # Until the next change the figures stay; while a repository has stars of the last day, that is 24 hours at most.
    until = F.least(F.lead("hour").over(order) - 1, F.lit(last))
    hours = changes.select("repo", "hour", F.sum("day").over(so_far).alias("stars_24h"),
                           F.sum("week").over(so_far).alias("stars_week_before"), until.alias("until")) \
        .where((F.col("stars_24h") > 0) & (F.col("hour") <= F.col("until"))) \
        .withColumn("hour", F.explode(F.sequence("hour", "until")))
    top = top_k_per_group(hours, ["hour"], [F.desc(7 * F.col("stars_24h") - F.col("stars_week_before")), F.desc("repo")], TOP_LIVE)
    return top.select(F.timestamp_seconds(F.col("hour") * 3600).alias("as_of"), "rank", "repo", "stars_24h", "stars_week_before")


def latest_star_fork_feed(events: DataFrame) -> DataFrame:
    """The 20 latest star and fork events, oldest first, with a readable line each."""
    kinds = events.where(F.col("type").isin("WatchEvent", "ForkEvent")).select(
        "id", F.col("actor").alias("username"), F.col("type").alias("event_type"),
        F.col("repo").alias("repo_name"), F.col("created_at_text").alias("timestamp"),
        "created_at", numeric_id("id").alias("_nid"))
    latest = kinds.orderBy(F.desc("created_at"), F.desc("_nid")).limit(LATEST_FEED)
    # At most twenty rows remain, so numbering them in one task is bounded.
    position = F.row_number().over(Window.orderBy(F.asc("created_at"), F.asc("_nid"))).cast("int")
    verb = F.when(F.col("event_type") == "WatchEvent", F.lit(" starred ")).otherwise(F.lit(" forked "))
    return latest.select(position.alias("position"), "id", "username", "event_type", "repo_name",
                         "timestamp", F.concat("username", verb, "repo_name").alias("message"))


def star_fork_messages(events: DataFrame) -> DataFrame:
    """Every star and fork event as a compact JSON message (null username kept as null)."""
    kinds = events.where(F.col("type").isin("WatchEvent", "ForkEvent"))
    body = F.struct(F.col("actor").alias("username"), F.col("type").alias("event_type"),
                    F.col("repo").alias("repo_name"), F.col("created_at_text").alias("timestamp"))
    return kinds.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def ordered_events(messages: DataFrame) -> DataFrame:
    """Ordered-topic events once per id, keeping the smallest (partition, offset)."""
    decoded = decode_ordered(messages.where(F.col("topic") == ORDERED_TOPIC)).drop("broker_ts")
    return first_per_key(decoded, ["id"], ["partition", "offset"]) \
        .select("id", "created_at", "partition", "offset")


def events_per_second(ordered: DataFrame) -> DataFrame:
    """Events per whole second of event time, from ordered events already one per id."""
    return ordered.groupBy(second_start("created_at").alias("second_start")) \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select("second_start", time_of_day("second_start").alias("time_of_day"), "events")


def latest_event_seconds(per_second: DataFrame) -> DataFrame:
    """The seven latest seconds holding events, oldest first."""
    latest = per_second.orderBy(F.desc("second_start")).limit(LATEST_SECONDS)
    # Seven rows at most: a single numbering task is bounded.
    position = F.row_number().over(Window.orderBy("second_start")).cast("int")
    return latest.select(position.alias("position"), "second_start", "time_of_day", "events")


def latest_active_day(stats: DataFrame, as_of: date | str = AS_OF) -> DataFrame:
    """The greatest day with daily totals not after ``as_of`` (null when none), as one row."""
    as_of_day = as_of if isinstance(as_of, str) else as_of.isoformat()
    return stats.where(F.col("day") <= as_of_day).agg(F.max("day").alias("latest_day")) \
        .select(F.lit(as_of_day).alias("as_of_day"), "latest_day")


def dashboard_snapshot(day: str | None, stats: DataFrame, popularity: DataFrame, languages: DataFrame,
                       topics: DataFrame) -> DataFrame:
    """Totals and the top fives of one day as ``day, section, rank, name, value`` rows."""
    measures = ["commits", "stars", "forks", "pull_requests"]
    one_day = stats.where(F.col("day") == F.lit(day))
    stat_rows = one_day.select("day", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("rank"), F.lit(m).alias("name"), F.col(m).cast("long").alias("value"))
        for i, m in enumerate(measures)])).alias("s")).select(
        "day", F.lit("stats").alias("section"), "s.rank", "s.name", "s.value")
    pop = popularity.where(F.col("day") == F.lit(day))

    def ranked(df: DataFrame, section: str, name: str, value: str) -> DataFrame:
        return df.select("day", F.lit(section).alias("section"), F.col("rank").cast("int").alias("rank"),
                         F.col(name).alias("name"), F.col(value).cast("long").alias("value"))

    parts = [
        stat_rows.select("day", "section", F.col("rank").cast("int"), "name", "value"),
        ranked(top_repos_by_day(pop, "stars"), "stars", "repo", "stars"),
        ranked(top_repos_by_day(pop, "forks"), "forks", "repo", "forks"),
        ranked(top_names_by_day(languages.where(F.col("day") == F.lit(day)), "language"),
               "languages", "language", "num_of_occurrences"),
        ranked(top_names_by_day(topics.where(F.col("day") == F.lit(day)), "topic"),
               "topics", "topic", "num_of_occurrences"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = ["DAILY_STATS_COLUMNS", "daily_stats"]
