"""Live posting feed source: keyed JSON messages read from Kafka or a directory of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.json import is_string_field, parse_json_object
from jobtide.schemas import FEEDBACK_SCHEMA
from jobtide.sources.datasets import stream_folder

BATCH_RECORDS_PER_CORE = 250_000

_KAFKA_SCHEME = "kafka://"


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port[,host:port]/topic`` into brokers and topic. Return None for a directory path."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    brokers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"Expected kafka://<brokers>/<topic>, got {location!r}")
    return brokers, topic


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the feed schema."""
    return kafka_df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
    )


def build_kafka_options(source: str, start_at: str, cores: int) -> dict[str, str]:
    """Build Kafka reader options, capping micro-batch size by core count so a backlog is not read all at once."""
    brokers, topic = parse_kafka_address(source)
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": start_at,
        "maxOffsetsPerTrigger": str(BATCH_RECORDS_PER_CORE * cores),
    }


def read_feed_stream(
    spark: SparkSession, source: str, start_at: str = "earliest"
) -> DataFrame:
    """Read the posting feed as a stream. ``start_at`` applies only to Kafka, and only until a checkpoint exists."""
    if parse_kafka_address(source) is None:
        return stream_folder(spark, source, "live_feed")
    options = build_kafka_options(
        source, start_at, spark.sparkContext.defaultParallelism
    )
    return from_kafka_columns(spark.readStream.load(format="kafka", **options))


def parse_feedback(feed_df: DataFrame) -> DataFrame:
    """Parse each JSON message into a feedback ``event`` and add a rejection ``reason`` if it is invalid."""
    reason = (
        F.when(F.coalesce("msg_value", F.lit("")) == "", "no_value")
        .when(F.col("event.event_id").isNull(), "no_event_id")
        .when(F.col("event.event_time").isNull(), "no_event_time")
    )
    return feed_df.withColumn(
        "event", F.explode(F.array(F.from_json("msg_value", FEEDBACK_SCHEMA)))
    ).withColumn("reason", reason)


def extract_feedback_events(feed_df: DataFrame) -> DataFrame:
    """Extract events from valid feedback messages. ``speed_layer.FeedbackRejects`` quarantines invalid ones."""
    events_df = (
        parse_feedback(feed_df)
        .filter(F.col("reason").isNull())
        .select("event.*", "msg_time")
    )
    return events_df.withColumn(
        "received_time", F.coalesce("received_time", "msg_time")
    ).drop("msg_time")


def read_feedback_stream(
    spark: SparkSession, source: str, start_at: str = "earliest"
) -> DataFrame:
    """Stream user feedback events from a Kafka topic of JSON messages or a directory of Parquet files."""
    if parse_kafka_address(source) is None:
        return stream_folder(spark, source, "feedback_events")
    return extract_feedback_events(read_feed_stream(spark, source, start_at))


def publish_messages(messages_df: DataFrame, destination: str) -> None:
    """Append ``msg_key`` and ``msg_value`` to a Kafka topic, or to a Parquet directory used in place of one."""
    address = parse_kafka_address(destination)
    if address is None:
        messages_df.write.mode("append").parquet(destination)
        return
    brokers, topic = address
    kafka_df = messages_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    kafka_df.write.format("kafka").option("kafka.bootstrap.servers", brokers).option(
        "topic", topic
    ).save()


def parse_records(feed_df: DataFrame) -> DataFrame:
    """Parse each record into ``fields``, adding its ``job_link`` if valid or a rejection ``reason`` if not.

    A record is valid if its value is a single JSON object whose ``job_link`` is a non-empty string.
    """
    job_link = F.col("fields")["job_link"]
    reason = (
        F.when(F.coalesce("msg_value", F.lit("")) == "", "no_value")
        .when(F.col("fields").isNull(), "not_object")
        .when(
            ~is_string_field("msg_value", "job_link", job_link) | (job_link == ""),
            "bad_link",
        )
    )
    # Wrap the parse in a generator so it runs once; otherwise each downstream filter would re-parse the JSON.
    return (
        feed_df.withColumn("fields", F.explode(F.array(parse_json_object("msg_value"))))
        .withColumn("reason", reason)
        .withColumn("job_link", F.when(F.col("reason").isNull(), job_link))
    )


def parse_valid_records(feed_df: DataFrame) -> DataFrame:
    """Return the job link, parsed fields, partition, offset and timestamp of each valid record."""
    return (
        parse_records(feed_df)
        .filter(F.col("reason").isNull())
        .select("job_link", "fields", "msg_partition", "msg_offset", "msg_time")
    )


def build_versioned_value(value_expr: str) -> Column:
    """Version a SQL expression by offset and partition so that ``max`` picks the latest value. Nulls stay null."""
    return F.expr(
        f"if({value_expr} IS NULL, NULL, struct(msg_offset, msg_partition, {value_expr} AS value))"
    )


def build_versioned_fields(field_names: Sequence[str]) -> list[Column]:
    """Build a versioned column for each of the given parsed fields, using ``build_versioned_value``."""
    return [
        build_versioned_value(f"fields['{name}']").alias(name) for name in field_names
    ]


def unwrap_versioned_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace the given versioned columns with their plain values."""
    return df.withColumns({name: F.col(f"{name}.value") for name in column_names})


def build_versioned_schema(column_names: Sequence[str]) -> str:
    """Build the DDL schema for the given versioned string columns."""
    return ", ".join(
        f"{name} struct<msg_offset: bigint, msg_partition: int, value: string>"
        for name in column_names
    )
