import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.operators.histogram import log_histogram
from eventlens.sources.archive import read_raw_events
from eventlens.sources.feed import parsed_value
from eventlens.streaming import ingest
from eventlens.streaming.ingest import ingested_events, resume_archive_ingest
from tests.archive_lines import line, table


def test_log_histogram_keeps_the_largest_duration(spark):
    for seconds in ([44, 5000, 345208658], [1, 2], [7, 7]):
        table = log_histogram(spark.createDataFrame([(s,) for s in seconds], "seconds long"))[1]
        assert table.agg(F.sum("frequency")).first()[0] == len(seconds)


def test_only_one_json_value_is_accepted(spark):
    # Message texts made up for the test, some of them broken on purpose.
    cases = {'{"id": "1"}': True, ' {"id": "[1]} ]"} ': True, '{"id": "1"} tail': False, '{"id": "1"}{"id": "2"}': False,
             '{"id": "1"}, {"id": "2"}': False, '{"id": "1"}] tail': False, '{"id": "1"}} tail': False, "{'id': 1}": False,
             '{"id": "1"} ] [ {}': False}
    rows = spark.createDataFrame([(v,) for v in cases], "value string") \
        .select("value", parsed_value("value").isNotNull().alias("accepted")).collect()
    assert {r["value"]: r["accepted"] for r in rows} == cases


def test_only_a_missing_path_counts_as_no_data(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert storage.if_exists(lambda: spark.read.parquet(f"{folder}/none")) is None
    with open(f"{folder}/part.parquet", "w") as file:
        file.write("no parquet, on purpose")
    with pytest.raises(Exception, match="part.parquet"):
        storage.if_exists(lambda: spark.read.parquet(f"{folder}/part.parquet"))


def test_repeated_line_with_unparsable_time_is_ingested_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = read_raw_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(1) \
        .withColumn("created_at", F.lit("some day"))  # broken on purpose
    files = [line.withColumn("source_file", F.lit(f"2025-03-01-{hour}.json.gz")) for hour in (1, 2)]
    files[0].unionByName(files[1]).write.parquet(f"{folder}/raw_events.parquet")
    resume_archive_ingest(spark, folder, folder, files_per_step=1)
    assert ingested_events(spark, f"{folder}/ingest/{storage.input_key(folder)}").count() == 1


def test_ingest_of_busier_hours_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 100)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [line("01T01", "WatchEvent") for _ in range(1000)] + [line("01T02", "WatchEvent") for _ in range(1000)]
    late = [{**copy, "source_file": "2025-03-01T02.json.gz"} for copy in lines[:500]]
    table(spark, lines + late).write.parquet(f"{folder}/raw_events.parquet")
    resume_archive_ingest(spark, folder, folder, files_per_step=1)
    events = spark.read.parquet(f"{folder}/ingest/{storage.input_key(folder)}/events")
    tasks = events.groupBy("step", F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count().collect()
    assert sum(t["count"] for t in tasks) == events.select("id").distinct().count() == 2000
    assert max(t["count"] for t in tasks) < 2 * 100
