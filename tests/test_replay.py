"""The historical replay's copy of the lines in its range."""

import tempfile
from datetime import date

import pytest

from eventlens import storage
from eventlens.plans import replay
from eventlens.schema import WATCH_LIST
from tests.archive_lines import line, table


class LinesCopied(Exception):
    """Ends the replay once the lines are copied."""


def test_lines_are_copied_without_a_shuffle(spark, monkeypatch):
    folder, shuffled, copied = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], []
    lines = [line("01T01", "WatchEvent") | {"source_file": f"2025-03-0{day}-1.json.gz"} for day in (1, 2)]
    table(spark, lines).write.parquet(f"{folder}/raw_events.parquet")
    spark.createDataFrame([(1, "a/b", "b", date(2025, 3, 1))], WATCH_LIST).write.parquet(f"{folder}/watch_list.parquet")

    def balanced(df, partition_by=()):
        shuffled.append(df)
        return df

    def stop(lines, watch):
        copied.append(lines.count())
        raise LinesCopied

    monkeypatch.setattr(storage, "balanced", balanced)
    monkeypatch.setattr(replay, "tables_of_lines", stop)
    with pytest.raises(LinesCopied):
        replay.run_historical_replay(spark, folder, "2025-03-01T00:00:00Z", "2025-03-01T23:00:00Z")
    assert copied == [1] and not shuffled
