"""Loading gzip hour files: expected figures are written by hand."""

import gzip
import json
import re

import pytest

from eventlens.plans.hour_files import load_hour_files
from eventlens.plans.normalise import read_thinned

START, END = "2025-03-01T08:00:00Z", "2025-03-01T11:00:00Z"


def event(number, kind, **payload):
    return json.dumps({"id": number, "type": kind, "actor": {"id": 1, "login": "ann"}, "repo": {"id": 2, "name": "a/b"},
                       "created_at": "2025-03-01T09:00:00Z", "payload": payload})


def write(folder, name, lines):
    with gzip.open(folder / name, "wt", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))


@pytest.fixture
def archive(tmp_path):
    folder = tmp_path / "archive"
    folder.mkdir()
    push = event("1", "PushEvent", size=5, distinct_size=3)
    merged = {"number": 7, "merged_at": "2025-03-01T09:00:00Z"}
    write(folder, "2025-03-01-9.json.gz", [
        push, push, event("2", "PushEvent", size=4, distinct_size=4), '{"id": "3", "type": "Push',  # cut off on purpose
        event("4", "PullRequestEvent", action="closed", pull_request=merged),
        event("5", "PullRequestEvent", action="closed", pull_request={"number": 8}),
        event("6", "IssuesEvent", action="closed", issue={"number": 9}),
        event("7", "IssuesEvent", action="opened", issue={"number": 9})])
    write(folder, "2025-03-01-10.json.gz", [push, event("8", "WatchEvent", action="started")])
    write(folder, "2025-03-01-11.json.gz", [])
    write(folder, "2025-03-01-12.json.gz", [push])  # after the range
    write(folder, "notes.json.gz", [push])
    return folder


EXPECTED = [("2025-03-01-10.json.gz", 2, 2, 3, 0, 0), ("2025-03-01-11.json.gz", 0, 0, 0, 0, 0),
            ("2025-03-01-9.json.gz", 8, 6, 7, 1, 1)]


def report(df):
    return sorted(tuple(r) for r in df.collect())


def test_files_are_loaded_once_and_redone_on_request(spark, archive, tmp_path):
    table = str(tmp_path / "thinned")
    assert report(load_hour_files(spark, str(archive), table, START, END)) == EXPECTED
    first = sorted(map(str, read_thinned(spark, table).collect()))
    assert len(first) == 10

    # A file that changes after it was loaded is read again only if asked for.
    write(archive, "2025-03-01-10.json.gz", [event("9", "PushEvent", size=1, distinct_size=1)])
    assert report(load_hour_files(spark, str(archive), table, START, END)) == EXPECTED
    assert sorted(map(str, read_thinned(spark, table).collect())) == first
    redone = report(load_hour_files(spark, str(archive), table, START, END, redo=True))
    assert redone == [("2025-03-01-10.json.gz", 1, 1, 1, 0, 0), *EXPECTED[1:]]

    # A later range adds its files and reports only on them.
    later = load_hour_files(spark, str(archive), table, "2025-03-01T12:00:00Z", "2025-03-01T12:00:00Z")
    assert report(later) == [("2025-03-01-12.json.gz", 1, 1, 3, 0, 0)]
    assert read_thinned(spark, table).count() == 10


def test_unfinished_loads_do_not_count(spark, archive, tmp_path):
    table = str(tmp_path / "thinned")
    load_hour_files(spark, str(archive), table, "2025-03-01T10:00:00Z", "2025-03-01T10:00:00Z")
    half = read_thinned(spark, table).limit(1).collect()
    schema = read_thinned(spark, table).schema
    # A run without a completion record, as a load that died would leave it.
    rows = spark.createDataFrame([r.asDict() | {"source_file": "2025-03-01-9.json.gz"} for r in half], schema)
    rows.write.partitionBy("source_file").parquet(f"{table}/run=99999999-dead")
    assert report(load_hour_files(spark, str(archive), table, START, END)) == EXPECTED


def test_ranges(spark, archive, tmp_path):
    table = str(tmp_path / "thinned")
    for start, end in ((END, START), ("2025-03-01T08:30:00Z", END)):
        with pytest.raises(ValueError):
            load_hour_files(spark, str(archive), table, start, end)
    assert load_hour_files(spark, str(archive), table, "2024-01-01T00:00:00Z", "2024-01-01T05:00:00Z").count() == 0


def test_events_are_counted_in_tasks_that_are_never_merged(spark, archive, tmp_path):
    loaded = load_hour_files(spark, str(archive), str(tmp_path / "thinned"), START, END)
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(file_name#\d+, id#\d+, {tasks}\), REPARTITION_BY_NUM", plan)
    assert report(loaded) == EXPECTED
