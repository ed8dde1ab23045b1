"""Publish stored rows as keyed JSON messages to seed or backfill the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import to_feed_flag
from jobtide.functions.text import is_non_empty
from jobtide.schemas import FEEDBACK_SCHEMA, FLAG_COLUMNS, POSTING_COLUMNS
from jobtide.sources.datasets import read_table
from jobtide.sources.feeds import publish_messages
from jobtide.workspace import new_output_path

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def build_posting_messages(postings: DataFrame) -> DataFrame:
    """Serialize all fields of each posting as a compact JSON message keyed by job link, skipping rows with no link."""
    formatted = postings.filter(is_non_empty("job_link")).withColumns(
        {name: to_feed_flag(name) for name in FLAG_COLUMNS}
    )
    payload = F.to_json(F.struct(*POSTING_COLUMNS), _JSON_OPTIONS)
    return formatted.select(
        F.col("job_link").alias("msg_key"), payload.alias("msg_value")
    )


def build_feedback_messages(feedback: DataFrame) -> DataFrame:
    """Serialize each feedback event in the message format that ``feeds.read_feedback_stream`` expects.

    Messages are keyed by event ID so that a bot or a promoted posting cannot create a hot partition.
    """
    payload = F.to_json(F.struct(*FEEDBACK_SCHEMA.fieldNames()), _JSON_OPTIONS)
    return feedback.select(
        F.col("event_id").cast("string").alias("msg_key"), payload.alias("msg_value")
    )


def _publish_and_read_back(messages: DataFrame) -> DataFrame:
    spark = messages.sparkSession
    outbound_path = new_output_path(spark, "outbound")
    publish_messages(messages, outbound_path)
    return spark.read.schema(messages.schema).parquet(outbound_path)


def run_publish_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored postings as feed messages to an outbound directory."""
    return _publish_and_read_back(
        build_posting_messages(read_table(spark, data_dir, "job_postings"))
    )


def run_publish_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all feedback events, regardless of reaction type, as messages to an outbound directory."""
    return _publish_and_read_back(
        build_feedback_messages(read_table(spark, data_dir, "feedback_events"))
    )
