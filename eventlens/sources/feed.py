"""The live message feed: reading it (batch, file stream or Kafka) and decoding messages.

Two topics: ``live-events`` carries thinned events as JSON text, several
partitions; ``live-events-ordered`` carries ``{"id", "created_at"}`` for every
event once, one partition per producer.  A message decodes only if it is
standard JSON (single-quoted legacy text, cut-off text and null do not) and
an object with string ``id``, ``type`` and ``created_at`` of the form
``yyyy-MM-ddTHH:mm:ssZ``.  Decoding is built-in variant parsing, so it stays
inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import day_of_text, is_iso_utc, parse_utc
from eventlens.schema import FEED_MESSAGES
from eventlens.sources.archive import stream_path, table_path

LIVE_TOPIC = "live-events"
ORDERED_TOPIC = "live-events-ordered"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored message log of ``folder`` (one row per message)."""
    return spark.read.schema(FEED_MESSAGES).parquet(table_path(folder, "feed_messages"))


def stream_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The stored message log of ``folder`` read as a file stream."""
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, "feed_messages"))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The feed straight from Kafka, shaped like the stored log.

    Starts from the earliest offsets on the first run; afterwards the query
    checkpoint holds the committed offsets.  Needs the Kafka connector on the
    class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"))


def _string_field(v: Column, path: str) -> Column:
    """A JSON string field of a variant; null when absent or of another JSON type."""
    return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING",
                  F.try_variant_get(v, path, "string"))


def parsed_value(value: Column | str = "value") -> Column:
    """Standard-JSON parse of a message text as a variant; null when it is not one JSON value and nothing else.

    The parser ignores what follows the first value, so the text is parsed as the only
    element of an array.  A text that closes that array itself would still pass; where
    one might, it must also parse as the only field of an object.
    """
    text = F.col(value) if isinstance(value, str) else value
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(array, "$[1]", "variant").isNull() & (
        ~text.rlike(r"\}\s*\]") | F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))


def is_valid_event(v: Column, needs_type: bool = True) -> Column:
    """A JSON object with string id, (type) and an ISO UTC created_at."""
    ok = _string_field(v, "$.id").isNotNull() & F.coalesce(is_iso_utc(_string_field(v, "$.created_at")),
                                                          F.lit(False))
    if needs_type:
        ok = ok & _string_field(v, "$.type").isNotNull()
    return F.coalesce(ok, F.lit(False))


def with_parsed(messages: DataFrame) -> DataFrame:
    """Adds the parsed variant ``_v`` and the validity flag ``_valid`` of live-events messages."""
    return (messages.withColumn("_v", parsed_value("value"))
            .withColumn("_valid", is_valid_event(F.col("_v"))))


def event_fields() -> list[Column]:
    """The fields of a valid live event that ``with_parsed`` parsed to ``_v``."""
    v = F.col("_v")
    created_text = _string_field(v, "$.created_at")
    return [
        _string_field(v, "$.id").alias("id"),
        _string_field(v, "$.type").alias("type"),
        F.try_variant_get(v, "$.repo.full_name", "string").alias("repo"),
        F.try_variant_get(v, "$.actor", "string").alias("actor"),
        parse_utc(created_text).alias("created_at"),
        created_text.alias("created_at_text"),
        day_of_text(created_text).alias("day"),
        F.try_variant_get(v, "$.payload.action", "string").alias("action"),
        F.try_variant_get(v, "$.payload.size", "bigint").alias("push_size"),
        F.try_variant_get(v, "$.payload.distinct_size", "bigint").alias("push_distinct_size"),
        F.try_variant_get(v, "$.payload.pull_request.base.repo.language", "string").alias("pr_language"),
        F.try_variant_get(v, "$.payload.pull_request.base.repo.topics", "array<string>").alias("pr_topics"),
    ]


def decode_events(parsed: DataFrame) -> DataFrame:
    """Decoded live events of messages that went through ``with_parsed`` and are valid.

    Keeps the message position (partition, offset, broker_ts) for ordering
    duplicate deliveries.  Duplicates are not removed here.
    """
    return parsed.where("_valid").select(*event_fields(), "partition", "offset", "broker_ts")


def failure_reason() -> Column:
    """Why a message does not decode."""
    return F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("unparsable"))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Messages of ``with_parsed`` that do not decode, with the reason."""
    return parsed.where(~F.col("_valid")).select(
        "topic", "partition", "offset", "broker_ts", "value", failure_reason().alias("reason"))


def ordered_fields() -> list[Column]:
    """The fields of a valid ordered message that was parsed to ``_v``."""
    v = F.col("_v")
    return [_string_field(v, "$.id").alias("id"), parse_utc(_string_field(v, "$.created_at")).alias("created_at")]


def decode_ordered(messages: DataFrame) -> DataFrame:
    """``(id, created_at)`` and position of ordered-topic messages with string id and ISO created_at."""
    return messages.withColumn("_v", parsed_value("value")).where(is_valid_event(F.col("_v"), needs_type=False)) \
        .select(*ordered_fields(), "partition", "offset", "broker_ts")
