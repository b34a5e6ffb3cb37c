"""The watch list: a small, fixed dimension of repositories shown on the star screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schema import WATCH_LIST
from eventlens.sources.archive import table_path


def read_watch_list(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(WATCH_LIST).parquet(table_path(folder, "watch_list"))
