"""Made-up archive lines, short to write: an id is given to each in turn."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from eventlens.schema import RAW_EVENTS

_IDS = count(1)


def line(time: str, kind: str, repo: str | None = "a/b", actor: str | None = "ann", **payload) -> dict:
    """An event of March 2025; ``time`` is its day and hour, such as ``03T10``."""
    return {"id": str(next(_IDS)), "type": kind, "actor": {"id": 1, "login": actor}, "repo": {"id": 1, "name": repo},
            "created_at": f"2025-03-{time}:00:00Z", "payload": payload, "source_file": f"2025-03-{time}.json.gz"}


def table(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return spark.createDataFrame(lines, RAW_EVENTS)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)
