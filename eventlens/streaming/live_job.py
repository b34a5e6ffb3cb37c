"""The live screen job: the message feed read once as a stream, and the questions asked of it.

One stream decodes every message and appends it to the log of the live screen, by kind (events,
undecodable messages, ordered events, undecodable ordered messages) and day.  Redelivered messages are dropped when the log is
read.  Queries first let the stream catch up, which costs only new input, and then read the days
they need.  Two questions have streams of their own: the event rate, which stops counting after a
lateness limit, and the messages for other consumers, which must not contain repeats.

``start_live_screen`` keeps the stream running and computes the screen anew after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import storage
from eventlens.functions.predicates import counts_for_daily_stats
from eventlens.functions.time import format_utc, time_of_day
from eventlens.operators.dedup import first_per_key, one_per_id
from eventlens.plans import live
from eventlens.plans.activity import DAILY_STATS_COLUMNS, daily_stats
from eventlens.sources.feed import (LIVE_TOPIC, ORDERED_TOPIC, decode_events, decode_ordered, event_fields, failure_reason,
                                    is_valid_event, ordered_fields, stream_feed, with_parsed)
from eventlens.streaming.batches import append, catch_up

#: Events up to ten seconds late count.  Spark drops times equal to the watermark, and event times are
#: whole seconds, so the watermark trails by one more.
LATENESS = "11 seconds"
REFRESH = "5 seconds"

EVENT, UNDECODABLE, ORDERED, UNDECODABLE_ORDERED = "event", "undecodable", "ordered", "undecodable_ordered"
LOG = (
    "kind string, day string, id string, type string, repo string, actor string, created_at timestamp, created_at_text string, "
    "action string, push_size long, push_distinct_size long, pr_language string, pr_topics array<string>, "
    "topic string, partition int, offset long, broker_ts timestamp, value string, reason string")
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "broker_ts", "value", "reason"]
SNAPSHOT = "day string, section string, rank int, name string, value bigint"


def log_rows(messages: DataFrame) -> DataFrame:
    """Messages of both topics as rows of the log.

    Every message becomes one row of one kind, without a filter on what was parsed.  So one pass reads and
    parses each message once, and a batch of any size is never held in memory.
    """
    kind, decoded = F.col("kind"), F.col("kind").isin(EVENT, ORDERED)
    is_live = F.col("topic") == LIVE_TOPIC
    parsed = with_parsed(messages.where(F.col("topic").isin(LIVE_TOPIC, ORDERED_TOPIC))).withColumn(
        "kind", F.when(is_live & F.col("_valid"), EVENT).when(is_live, UNDECODABLE)
        .when(is_valid_event(F.col("_v"), needs_type=False), ORDERED).otherwise(UNDECODABLE_ORDERED))
    event = F.when(kind == EVENT, F.struct(*event_fields()))
    ordered = F.when(kind == ORDERED, F.struct(*ordered_fields()))
    rows = parsed.select("kind", event.alias("event"), ordered.alias("ordered"), "partition", "offset", "broker_ts", *[
        F.when(~decoded, column).alias(name)
        for name, column in (("topic", F.col("topic")), ("value", F.col("value")), ("reason", failure_reason()))])
    day = F.when(kind == EVENT, F.col("day")).otherwise(
        format_utc(F.when(kind == ORDERED, F.col("ordered.created_at")).otherwise(F.col("broker_ts")), "yyyy-MM-dd"))
    return rows.select("kind", "event.*", "ordered", "partition", "offset", "broker_ts", "topic", "value", "reason") \
        .withColumns({"day": day, "id": F.coalesce("id", "ordered.id"),
                      "created_at": F.coalesce("created_at", "ordered.created_at")}).drop("ordered")


class LiveLog:
    """The stored log of one feed, below ``root``, and where its streams keep their checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def store(self, messages: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch of messages and append it."""
        append(log_rows(messages), f"{self.root}/log", "kind", "day")

    def rows(self, kind: str) -> DataFrame:
        """Everything of a kind as it was delivered, repeats included; a filter on ``day`` opens only those folders."""
        log = storage.if_exists(lambda: self.spark.read.schema(LOG).parquet(f"{self.root}/log"))
        return (self.spark.createDataFrame([], LOG) if log is None else log).where(F.col("kind") == kind)

    def events(self) -> DataFrame:
        """Decoded events, one per id."""
        return one_per_id(self.rows(EVENT))

    def newest(self, rows: DataFrame, enough: int, *distinct: str) -> DataFrame:
        """``rows`` of the newest days only: as many days as hold ``enough`` different values of ``distinct``."""
        days = sorted((r["day"] for r in rows.select("day").distinct().collect() if r["day"]), reverse=True)
        for day in days[:-1]:
            newest = rows.where(F.col("day") >= day)
            if newest.select(*distinct).distinct().limit(enough).count() == enough:
                return newest
        return rows

    def snapshot(self, as_of: str) -> DataFrame:
        """The live screen for the latest active day not after ``as_of``; only that day's events are read in full."""
        counted = counts_for_daily_stats("type", "action", "push_size", "push_distinct_size")
        active = self.newest(self.rows(EVENT).where(counted & (F.col("day") <= as_of)), 1, "day")
        day = active.agg(F.max("day")).first()[0]
        if day is None:
            return self.spark.createDataFrame([], SNAPSHOT)
        events = one_per_id(self.rows(EVENT).where(F.col("day") == day))
        return live.dashboard_snapshot(day, daily_stats(events), live.repo_popularity_by_day(events),
                                       live.language_popularity_by_day(events), live.topic_popularity_by_day(events))


def live_log(spark: SparkSession, folder: str, out_root: str | None = None) -> LiveLog:
    return LiveLog(spark, f"{storage.shared_root(spark, out_root)}/live/{storage.input_key(folder)}")


def update_live_log(spark: SparkSession, folder: str, out_root: str | None = None, messages: DataFrame | None = None) -> LiveLog:
    """Bring the log of the feed in ``folder`` up to date and return it.

    ``messages`` may be any streaming DataFrame shaped like the message log (for example
    ``sources.feed.stream_kafka``); by default the stored log of ``folder`` is read as a file stream.
    """
    log = live_log(spark, folder, out_root)
    source = messages if messages is not None else stream_feed(spark, folder)
    catch_up(source, log.store, f"{log.root}/checkpoints/log")
    return log


# ---------------------------------------------------------------- the running screen

def start_live_screen(log: LiveLog, messages: DataFrame, as_of: str = "9999-12-31", every: str = REFRESH) -> StreamingQuery:
    """Keep the log current from a stream of messages, and compute the screen anew after each batch, ``every`` so often.

    Screens are written to two folders in turn, so that readers always find a whole one.  Both belong to this run.
    """
    run = f"{log.root}/screens/run={storage.new_run_id()}"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        log.store(batch, batch_id)
        log.snapshot(as_of).withColumn("refresh", F.lit(batch_id).cast("long")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{run}/turn={batch_id % 2}")

    return messages.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{log.root}/checkpoints/log") \
        .trigger(processingTime=every).start()


def read_live_screen(log: LiveLog) -> DataFrame | None:
    """The newest screen that ``start_live_screen`` wrote; None before the first."""
    screens = storage.if_exists(lambda: log.spark.read.schema(f"{SNAPSHOT}, refresh long, run string, turn int")
                                .option("ignoreMissingFiles", "true").parquet(f"{log.root}/screens"))
    newest = None if screens is None else screens.agg(F.max(F.struct("run", "refresh"))).first()[0]
    if newest is None:
        return None
    return screens.where((F.col("run") == newest["run"]) & (F.col("refresh") == newest["refresh"])).drop("refresh", "run", "turn")


# ---------------------------------------------------------------- registered live queries

def run_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return daily_stats(update_live_log(spark, folder).events()).select(*DAILY_STATS_COLUMNS)


def run_repo_popularity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.repo_popularity_by_day(update_live_log(spark, folder).events())


def run_language_popularity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.language_popularity_by_day(update_live_log(spark, folder).events())


def run_topic_popularity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.topic_popularity_by_day(update_live_log(spark, folder).events())


def run_top_starred_repos_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.top_repos_by_day(run_repo_popularity_by_day(spark, folder), "stars")


def run_top_forked_repos_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.top_repos_by_day(run_repo_popularity_by_day(spark, folder), "forks")


def run_top_languages_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.top_names_by_day(run_language_popularity_by_day(spark, folder), "language")


def run_top_topics_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return live.top_names_by_day(run_topic_popularity_by_day(spark, folder), "topic")


def run_distinct_top_starred_repos(spark: SparkSession, folder: str) -> DataFrame:
    return live.distinct_top(run_repo_popularity_by_day(spark, folder), "repo", "stars", "best_day_stars")


def run_distinct_top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return live.distinct_top(run_language_popularity_by_day(spark, folder), "language",
                             "num_of_occurrences", "best_day_count")


def run_distinct_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return live.distinct_top(run_topic_popularity_by_day(spark, folder), "topic",
                             "num_of_occurrences", "best_day_count")


def run_live_trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour the repositories with most stars beyond their usual day (see ``live.trending_repos``), as a table."""
    log = update_live_log(spark, folder)
    return storage.save_and_reload(live.trending_repos(live.stars_by_hour(log.events())), f"{log.root}/trending")


def run_decode_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    return update_live_log(spark, folder).events().select(*live.EVENT_COLUMNS)


def run_live_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return update_live_log(spark, folder).rows(UNDECODABLE).select(*QUARANTINE_COLUMNS) \
        .dropDuplicates(["topic", "partition", "offset"])


def publish_star_fork_messages(spark: SparkSession, folder: str, out_root: str | None = None,
                               messages: DataFrame | None = None) -> DataFrame:
    """Write every star and fork event of the feed once as a JSON line (``id``, ``value``) for other consumers.

    Repeats are dropped in the stream, whose state holds the ids published so far; Spark's file sink then keeps each
    line once across restarts.
    """
    root = live_log(spark, folder, out_root).root
    events = decode_events(live.live_messages(messages if messages is not None else stream_feed(spark, folder)))
    stars_and_forks = events.where(F.col("type").isin("WatchEvent", "ForkEvent")).dropDuplicates(["id"])
    live.star_fork_messages(stars_and_forks).writeStream.format("json").trigger(availableNow=True) \
        .option("checkpointLocation", f"{root}/checkpoints/star_fork_messages") \
        .start(f"{root}/star_fork_messages").awaitTermination()
    return spark.read.schema("id string, value string").json(f"{root}/star_fork_messages")


def run_star_fork_messages(spark: SparkSession, folder: str) -> DataFrame:
    return publish_star_fork_messages(spark, folder)


def run_latest_star_fork_feed(spark: SparkSession, folder: str) -> DataFrame:
    log = update_live_log(spark, folder)
    kinds = log.rows(EVENT).where(F.col("type").isin("WatchEvent", "ForkEvent"))
    return live.latest_star_fork_feed(one_per_id(log.newest(kinds, live.LATEST_FEED, "id")))


def run_ordered_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    rows = update_live_log(spark, folder).rows(ORDERED).select("id", "created_at", "partition", "offset")
    return first_per_key(rows, ["id"], ["partition", "offset"]).select("id", "created_at", "partition", "offset")


def count_events_per_second(spark: SparkSession, folder: str, out_root: str | None = None,
                            messages: DataFrame | None = None) -> DataFrame:
    """Events of the ordered topic for each second of their time, without those more than ten seconds late.

    Repeats share their id and time, so the stream forgets both together, after the lateness limit.  A second's count
    only ever grows, so the largest one written is the last, also after a batch that ran twice.
    """
    root = live_log(spark, folder, out_root).root
    source = messages if messages is not None else stream_feed(spark, folder)
    counts = decode_ordered(source.where(F.col("topic") == ORDERED_TOPIC)).withWatermark("created_at", LATENESS) \
        .dropDuplicates(["id", "created_at"]).groupBy(F.window("created_at", "1 second")) \
        .agg(F.count(F.lit(1)).alias("events")).select(F.col("window.start").alias("second_start"), "events")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.orderBy("second_start").write.mode("append").parquet(f"{root}/per_second")

    catch_up(counts, write, f"{root}/checkpoints/per_second", output_mode="update")
    written = spark.read.schema("second_start timestamp, events long").parquet(f"{root}/per_second")
    return written.groupBy("second_start").agg(F.max("events").alias("events")) \
        .select("second_start", time_of_day("second_start").alias("time_of_day"), "events").orderBy("second_start")


def run_events_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return count_events_per_second(spark, folder)


def run_latest_event_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """The seven latest seconds, counting every ordered event (no lateness limit)."""
    log = update_live_log(spark, folder)
    newest = one_per_id(log.newest(log.rows(ORDERED), live.LATEST_SECONDS, "created_at"))
    return live.latest_event_seconds(live.events_per_second(newest))


def run_latest_active_day(spark: SparkSession, folder: str, as_of: str = live.AS_OF) -> DataFrame:
    return live.latest_active_day(run_daily_stats(spark, folder), as_of)


def run_live_dashboard_snapshot(spark: SparkSession, folder: str, as_of: str = live.AS_OF) -> DataFrame:
    """One refresh of the live screen for the latest active day not after ``as_of``."""
    return update_live_log(spark, folder).snapshot(as_of)
