"""The hourly event archive: table reads, NDJSON hour files, hour ranges.

The archive arrives as one gzip NDJSON file per hour named
``yyyy-MM-dd-H.json.gz`` (hour not zero-padded).  It is read either from a
table that keeps each line with its ``source_file`` or straight from the hour
files; both give the ``RAW_EVENTS`` schema.  Gzip files cannot be split, so a
read of hour files is one task per file; callers that do heavy work after it
rely on the shuffle of their first aggregation to spread the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import format_utc
from eventlens.schema import RAW_EVENT_LINE, RAW_EVENTS

HOUR_FILE_PATTERN = "yyyy-MM-dd-H"
HOUR_FILE_SUFFIX = ".json.gz"


def table_path(folder: str, name: str) -> str:
    """Location of a named table (a parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A glob for the file stream source that matches the table file or folder itself."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """The archive table of ``folder`` with the explicit line schema."""
    return spark.read.schema(RAW_EVENTS).parquet(table_path(folder, "raw_events"))


def stream_raw_events(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """The archive table of ``folder`` as a file stream; new files are new input."""
    reader = spark.readStream.schema(RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, "raw_events"))


def read_hour_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read NDJSON hour files (gzip or plain) with the line schema; ``source_file`` = file name."""
    df = spark.read.schema(RAW_EVENT_LINE).option("mode", "PERMISSIVE").json(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def stream_hour_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Hour files dropped into ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(RAW_EVENT_LINE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder).withColumn("source_file", F.col("_metadata.file_name"))


def hour_file_name(hour_start) -> F.Column:
    """``yyyy-MM-dd-H.json.gz`` of an hour-start instant, in UTC."""
    return F.concat(format_utc(hour_start, HOUR_FILE_PATTERN), F.lit(HOUR_FILE_SUFFIX))


def hour_of_file_name(file_name) -> F.Column:
    """The UTC hour an hour file name stands for, as an instant (null if it is not one)."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    parts = F.regexp_extract(name, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$", 1)
    hour = F.regexp_extract(name, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$", 2)
    text = F.concat(parts, F.lit("T"), F.lpad(hour, 2, "0"), F.lit(":00:00Z"))
    return F.when(parts != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def _as_utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def hour_range(spark: SparkSession, start_hour: datetime | str, end_hour: datetime | str
               ) -> DataFrame:
    """One row per whole UTC hour from start to end, both inclusive: ``hour_start``, ``file_name``.

    Raises ``ValueError`` when start is after end or either is not a whole hour.
    The rows come from ``spark.range``, so a long range is generated in
    parallel rather than on the driver.
    """
    start, end = _as_utc(start_hour), _as_utc(end_hour)
    for value in (start, end):
        if value.minute or value.second or value.microsecond:
            raise ValueError(f"{value.isoformat()} is not a whole hour")
    if start > end:
        raise ValueError(f"hour range starts after it ends: {start.isoformat()} > {end.isoformat()}")
    hours = int((end - start) / timedelta(hours=1)) + 1
    first = int(start.timestamp())
    return (spark.range(hours)
            .select(F.timestamp_seconds(F.lit(first) + F.col("id") * 3600).alias("hour_start"))
            .withColumn("file_name", hour_file_name("hour_start")))
