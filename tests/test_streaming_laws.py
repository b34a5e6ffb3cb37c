"""Laws of the streaming jobs and the resumable ingest: restarts, repeats and order leave no trace.

Input files are written here, in stages, from the odd test tables (nulls,
repeated rows, repeated keys); each stage is followed by a restart of the job
from its checkpoint.  Every final table must equal the batch result.
"""

import glob
import json
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import activity, closing, live, watched
from eventlens.schema import FEED_MESSAGES, RAW_EVENTS
from eventlens.sources.archive import read_raw_events
from eventlens.sources.feed import read_feed
from eventlens.sources.watch_list import read_watch_list
from eventlens.streaming import archive_jobs, batches, ingest, live_job
from eventlens.streaming.batches import PeriodTables
from tests.archive_lines import line, rows, table
from tests.oracle import data_dir, rows_of_spark


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    cols = a.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(rows_of_spark(a, cols), key=key) == sorted(rows_of_spark(b, cols), key=key)


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_events(spark, data_dir("odd"))


def _stages(raw):
    day = F.substring("source_file", 1, 10)
    first = raw.where(day <= "2025-03-10")
    second = raw.where((day > "2025-03-10") & (day <= "2025-03-20"))
    third = raw.where(day > "2025-03-20")
    # The second stage repeats lines of the first, as a re-delivered hour file would.
    return [first, second.unionByName(first.limit(200)), third]


def _run_in_stages(spark, raw, job, **kwargs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = None
    for stage in _stages(raw):
        stage.repartition(3).write.mode("append").parquet(folder)
        lines = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", "2").parquet(folder)
        result = job(spark, folder, out_root=out_root, lines=lines, **kwargs)
    return result


def test_daily_counters_survive_restarts_and_repeats(spark, raw):
    _same(_run_in_stages(spark, raw, archive_jobs.run_incremental_daily_counters), activity.daily_stats_from_archive(raw))


def test_watch_list_tables_survive_restarts_and_repeats(spark, raw):
    folder, out_root, watch = data_dir("odd"), scratch(), read_watch_list(spark, data_dir("odd"))
    staged = scratch()
    for stage in _stages(raw):
        stage.repartition(3).write.mode("append").parquet(staged)
        lines = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", "2").parquet(staged)
        tables = archive_jobs.watch_list_tables(spark, folder, out_root, lines)
    _same(tables["watched_repo_stars_by_day"], watched.watched_repo_stars_by_day(raw, watch))
    _same(tables["repo_contributions_by_month"], watched.repo_contributions_by_month(raw, watch))


def test_closing_merge_is_independent_of_arrival_order(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = None
    for stage in reversed(_stages(raw)):
        stage.write.mode("append").parquet(folder)
        lines = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", "1").parquet(folder)
        result = archive_jobs.run_closing_times_merge_stream(spark, folder, out_root=out_root, lines=lines)
    prs = closing.public(closing.pull_request_closing_times(raw)).select(
        F.lit("pull_request").alias("kind"), "repo_name", F.col("pull_request_number").alias("number"),
        "opening_time", "closing_time")
    issues = closing.public(closing.issue_closing_times(raw)).select(
        F.lit("issue").alias("kind"), "repo_name", F.col("issue_number").alias("number"),
        "opening_time", "closing_time")
    _same(result, prs.unionByName(issues))


def test_batches_compute_only_the_days_they_touch(spark, raw):
    root, seen = scratch(), []

    def build(rows):
        seen.append({r[0] for r in rows.select(F.substring("created_at", 1, 10)).distinct().collect()})
        return activity.daily_stats_from_archive(rows)

    tables = PeriodTables(root, {"daily_stats": build}, {"daily_stats": "day"})
    for batch_id, day in enumerate(["2025-03-02", "2025-03-03", "2025-03-02"]):
        tables.process(raw.where(F.col("created_at").startswith(day)), batch_id)
    tables.process(raw.limit(0), 3)
    assert seen == [{"2025-03-02"}, {"2025-03-03"}, {"2025-03-02"}]
    some = raw.where(F.substring("created_at", 1, 10).isin("2025-03-02", "2025-03-03"))
    _same(tables.read(spark, "daily_stats", archive_jobs.SCHEMAS["daily_stats"]), activity.daily_stats_from_archive(some))


def test_live_log_drops_repeats_of_earlier_batches(spark):
    folder, staged, out_root = data_dir("odd"), scratch(), scratch()
    feed = read_feed(spark, folder)
    parts = feed.randomSplit([1.0, 1.0], seed=11)
    for part in [parts[0], parts[1], parts[0]]:  # the first file is delivered again, positions included
        part.coalesce(1).write.mode("append").parquet(staged)
        messages = spark.readStream.schema(FEED_MESSAGES).option("maxFilesPerTrigger", "1").parquet(staged)
        log = live_job.update_live_log(spark, folder, out_root, messages)
        published = live_job.publish_star_fork_messages(spark, folder, out_root, messages)
    expected = live.feed_events(feed)
    _same(log.events().select(*live.EVENT_COLUMNS), expected.select(*live.EVENT_COLUMNS))
    assert log.rows(live_job.EVENT).count() > expected.count()
    bad = log.rows(live_job.UNDECODABLE).select(*live_job.QUARANTINE_COLUMNS).dropDuplicates(["topic", "partition", "offset"])
    _same(bad, live.quarantine(feed).select(*live_job.QUARANTINE_COLUMNS))
    # Whoever reads the published files by themselves finds each event once.
    _same(published, live.star_fork_messages(expected))
    lines = [json.loads(line) for path in glob.glob(f"{log.root}/star_fork_messages/*.json") for line in open(path, encoding="utf-8")]
    assert sorted(line["id"] for line in lines) == sorted(r.id for r in published.collect())


def message(offset, seconds, kind="WatchEvent", topic="live-events", **more):
    """A made-up feed message about an event ``seconds`` after noon."""
    at = datetime(2025, 3, 5, 12, tzinfo=timezone.utc) + timedelta(seconds=seconds)
    event = {"id": str(more.pop("id", offset)), "type": kind, "repo": {"full_name": more.pop("repo", "a/b")},
             "created_at": at.strftime("%Y-%m-%dT%H:%M:%SZ"), **more}
    return topic, 0, offset, at, json.dumps(event)


def deliver(spark, folder, *messages):
    spark.createDataFrame(list(messages), FEED_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_live_screen_refreshes_while_messages_arrive(spark):
    staged = scratch()
    log = live_job.LiveLog(spark, scratch())
    assert live_job.read_live_screen(log) is None
    deliver(spark, staged, message(0, 0), message(1, 1, repo="c/d"), message(2, 1, repo="c/d"))
    screen = live_job.start_live_screen(log, spark.readStream.schema(FEED_MESSAGES).parquet(staged), every="1 second")

    def stars_when(enough):
        """The starred repositories of the screen, once all ``enough`` stars are on it."""
        for _ in range(240):
            shown = live_job.read_live_screen(log)
            rows = [] if shown is None else shown.collect()
            if any(r.section == "stats" and r.name == "stars" and r.value >= enough for r in rows):
                return [(r.name, r.value) for r in sorted(rows, key=lambda r: r["rank"]) if r.section == "stars"]
            time.sleep(0.5)
        raise AssertionError("the screen did not change")

    try:
        assert stars_when(3) == [("c/d", 2), ("a/b", 1)]
        deliver(spark, staged, message(3, 5), message(4, 5), message(2, 1, repo="c/d"))
        assert stars_when(5) == [("a/b", 3), ("c/d", 2)]
        deliver(spark, staged, message(5, 86400, repo="next/day"), message(6, 86400, repo="next/day"))
        for _ in range(240):
            if {r.day for r in live_job.read_live_screen(log).collect()} == {"2025-03-06"}:
                break
            time.sleep(0.5)
        assert stars_when(2) == [("next/day", 2)]
    finally:
        screen.stop()


def test_events_per_second_leaves_out_only_late_events(spark):
    staged, out_root, at = scratch(), scratch(), lambda offset, s, **k: message(offset, s, topic="live-events-ordered", **k)
    batches = [[at(0, 100), at(1, 100)], [at(2, 200), at(3, 190)],
               # 190 is ten seconds late and counts, also once more; 189 and 150 are later than that.
               [at(4, 190), at(5, 189), at(6, 150), at(7, 200, id=2), at(8, 195)], [at(9, 300)]]
    for batch in batches:
        deliver(spark, staged, *batch)
        messages = spark.readStream.schema(FEED_MESSAGES).parquet(staged)
        counts = live_job.count_events_per_second(spark, "feed", out_root, messages)
    noon = datetime(2025, 3, 5, 12, tzinfo=timezone.utc).timestamp()
    found = [(r.second_start.timestamp() - noon, r.events) for r in counts.collect()]
    assert found == [(100, 2), (190, 2), (195, 1), (200, 1), (300, 1)]


def test_events_per_second_are_written_in_time_order(spark):
    out_root = scratch()
    live_job.count_events_per_second(spark, data_dir("odd"), out_root)
    files = sorted(glob.glob(f"{live_job.live_log(spark, data_dir('odd'), out_root).root}/per_second/part-*"))
    seconds = [t for file in files for t in pq.read_table(file)["second_start"].to_pylist()]
    assert seconds and seconds == sorted(seconds)


def test_events_per_second_never_exceeds_true_counts(spark):
    folder = data_dir("odd")
    streamed = {r["second_start"]: r["events"] for r in live_job.run_events_per_second(spark, folder).collect()}
    exact = {r["second_start"]: r["events"]
             for r in live.events_per_second(live_job.run_ordered_feed_events(spark, folder)).collect()}
    assert streamed
    assert all(streamed[s] <= exact[s] for s in streamed)
    assert sum(streamed.values()) >= 0.9 * sum(exact.values())


def test_trending_repos(spark):
    hour = 3600
    # Four stars a day for eight days against three within the last one.
    stars = [message(i, i * 6 * hour, repo="old/r") for i in range(32)] + [
        message(100 + i, 8 * 24 * hour - (i + 1) * hour, repo="new/r") for i in range(3)]
    feed = spark.createDataFrame([*stars, stars[0]], FEED_MESSAGES)
    rows = {(r.as_of.timestamp(), r["rank"]): (r.repo, r.stars_24h, r.stars_week_before)
            for r in live.trending_repos(live.stars_by_hour(live.feed_events(feed))).collect()}
    noon = datetime(2025, 3, 5, 12, tzinfo=timezone.utc).timestamp()
    assert rows[noon + hour, 1] == ("old/r", 1, 0) and (noon, 1) not in rows
    assert rows[noon + 8 * 24 * hour, 1] == ("new/r", 3, 0) and rows[noon + 8 * 24 * hour, 2] == ("old/r", 4, 28)
    assert max(rows) == (noon + 8 * 24 * hour, 2)


def test_star_fork_messages_are_json_with_the_four_keys(spark):
    rows = live_job.run_star_fork_messages(spark, data_dir("odd")).collect()
    assert rows
    for row in rows[:200]:
        body = json.loads(row["value"])
        assert list(body) == ["username", "event_type", "repo_name", "timestamp"]
        assert body["event_type"] in ("WatchEvent", "ForkEvent")


def test_resume_ingest_after_stops_equals_one_run(spark, raw):
    folder = data_dir("odd")
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.resume_archive_ingest(spark, folder, out_root=out_root, files_per_step=100, max_steps=1)
    assert first.count() == 100
    ingest.resume_archive_ingest(spark, folder, out_root=out_root, files_per_step=150, max_steps=2)
    progress = ingest.resume_archive_ingest(spark, folder, out_root=out_root, files_per_step=300)
    expected = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_done")) \
        .select("source_file", "lines_done", F.lit(True).alias("complete"))
    _same(progress, expected)
    root = f"{out_root}/ingest/" + __import__("eventlens.storage", fromlist=["input_key"]).input_key(folder)
    events = ingest.ingested_events(spark, root)
    assert events.count() == events.select("id").distinct().count() == raw.select("id").distinct().count()


def test_resume_ingest_rejects_progress_that_moves_backwards():
    files = [("2025-03-01-0.json.gz", 10), ("2025-03-01-1.json.gz", 5)]
    with pytest.raises(ingest.ProgressError):
        ingest._check({"2025-03-01-0.json.gz": (11, True)}, files)
    with pytest.raises(ingest.ProgressError):
        ingest._check({"2025-03-01-1.json.gz": (5, True)}, files)
    assert ingest._check({"2025-03-01-0.json.gz": (10, True)}, files) == 1


def test_thinned_hour_files_are_skipped_unless_redone(spark, raw):
    from eventlens.plans import normalise
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = normalise.thin_hour_files(spark, raw, out)
    again = normalise.thin_hour_files(spark, raw, out)
    redone = normalise.thin_hour_files(spark, raw, out, redo=True)
    assert first.count() == again.count() == redone.count() == raw.count()


@pytest.fixture
def appended(monkeypatch):
    """The plans of what the streaming jobs append."""
    plans = []

    def noting(module):
        append = module.append

        def note(rows, *args):
            plans.append(rows._jdf.queryExecution().toString())
            append(rows, *args)

        monkeypatch.setattr(module, "append", note)

    noting(live_job)
    noting(batches)
    return plans


def test_messages_are_not_held_in_memory(spark, appended):
    # Made up for the test.
    message = ("live-events", 0, 0, datetime(2025, 3, 1, tzinfo=timezone.utc), '{"id": "1"}')
    live_job.LiveLog(spark, scratch()).store(spark.createDataFrame([message], FEED_MESSAGES), 0)
    assert len(appended) == 1 and "InMemoryRelation" not in appended[0]


def test_every_message_is_one_row_of_the_log(spark):
    # Made up for the test, with texts cut off on purpose.
    event = '{"id": "1", "type": "ForkEvent", "created_at": "2025-03-01T00:00:00Z"}'
    messages = [(topic, 0, offset, datetime(2025, 3, 1, tzinfo=timezone.utc), text)
                for topic in ("live-events", "live-events-ordered") for offset, text in enumerate((event, event[:30], None))]
    log = live_job.LiveLog(spark, scratch())
    log.store(spark.createDataFrame(messages, FEED_MESSAGES), 0)
    kinds = (live_job.EVENT, live_job.UNDECODABLE, live_job.ORDERED, live_job.UNDECODABLE_ORDERED)
    assert [log.rows(kind).count() for kind in kinds] == [1, 2, 1, 2]
    assert {(row["id"], row["day"]) for row in log.rows(live_job.ORDERED).collect()} == {("1", "2025-03-01")}


def test_daily_counters_hold_no_lines_in_memory(spark, appended):
    folder, star = scratch(), line("01T01", "WatchEvent")
    table(spark, [star, star, line("02T01", "ForkEvent")]).write.parquet(f"{folder}/raw_events.parquet")
    counters = archive_jobs.run_incremental_daily_counters(spark, folder, out_root=scratch())
    assert appended and not any("InMemoryRelation" in plan for plan in appended)
    assert rows(counters) == [("2025-03-01", 0, 1, 0, 0), ("2025-03-02", 0, 0, 1, 0)]
