"""Field-level change history and point-in-time lookups derived from the posting feed.

The feed can be heavily skewed by job link, so hot keys are scanned in blocks rather than in one window partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.ordered import (
    HOT_KEY_MIN_ROWS,
    RunningAggregate,
    build_hot_key_condition,
    with_running_aggregates,
)
from jobtide.sources.datasets import read_table
from jobtide.sources.feeds import build_versioned_value, parse_valid_records
from jobtide.workspace import materialize

# Block sizes for scanning a hot key's records: 16,384 offsets, or ten minutes.
OFFSET_BLOCK_BITS = 14
TIME_BLOCK_SECONDS = 600

_FEED_ORDER = ("msg_offset", "msg_partition")


def build_field_history(
    feed: DataFrame,
    block_bits: int = OFFSET_BLOCK_BITS,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return one row per field change for each job link, with a version number in feed order and a validity interval."""
    records = materialize(parse_valid_records(feed))
    field_values = records.select(
        "job_link",
        F.explode("fields").alias("field_name", "field_value"),
        *_FEED_ORDER,
        "msg_time"
    ).filter(F.col("field_value").isNotNull() & (F.col("field_name") != "job_link"))
    window_kwargs = {
        "keys": ["job_link", "field_name"],
        "order": _FEED_ORDER,
        "block": F.shiftright("msg_offset", block_bits),
        "busy": build_hot_key_condition(records, "job_link", busy_rows),
    }
    # A redelivered record sorts next to the original, so filtering out unchanged values also deduplicates it.
    changes = (
        with_running_aggregates(
            field_values,
            **window_kwargs,
            before=RunningAggregate("max", build_versioned_value("field_value"))
        )
        .filter(~F.col("field_value").eqNullSafe(F.col("before.value")))
        .drop("before")
    )
    versions = with_running_aggregates(
        changes,
        **window_kwargs,
        earlier=RunningAggregate("sum", F.lit(1)),
        after=RunningAggregate("min", build_versioned_value("msg_time"), "later")
    )
    return versions.select(
        "job_link",
        "field_name",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "field_value",
        F.col("msg_time").alias("valid_from"),
        F.col("after.value").alias("valid_to"),
    )


def join_status_as_of_event(
    feedback: DataFrame, feed: DataFrame, busy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Join each feedback event to its posting's latest open flag in the feed as of the event time.

    This as-of join unions status updates with events and forward-fills the latest status, so each event
    matches at most one update.
    """
    open_flag = F.col("fields")["is_being_worked"]
    status_updates = materialize(
        parse_valid_records(feed)
        .filter(open_flag.isNotNull())
        .select(
            F.col("job_link").alias("timeline"),
            F.col("msg_time").alias("moment"),
            F.struct(
                "msg_time", *_FEED_ORDER, open_flag.alias("is_being_worked")
            ).alias("report"),
        )
    )
    partition_key = F.coalesce("job_link", F.lit("")).alias("timeline")
    events = feedback.select(
        "event_id", "job_link", "reaction", F.col("event_time").alias("moment")
    ).distinct()
    # Status updates have a null event_id, so they sort before events with the same timestamp.
    forward_filled = with_running_aggregates(
        status_updates.unionByName(
            events.select("*", partition_key), allowMissingColumns=True
        ),
        keys=["timeline"],
        order=["moment", "event_id"],
        block=F.floor(F.unix_seconds("moment") / TIME_BLOCK_SECONDS),
        busy=build_hot_key_condition(
            status_updates.select("timeline").union(feedback.select(partition_key)),
            "timeline",
            busy_rows,
        ),
        latest=RunningAggregate("max", "report"),
    )
    return forward_filled.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        "job_link",
        "reaction",
        "latest.is_being_worked",
        F.col("latest.msg_time").alias("status_time"),
    )


def run_live_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each posting's fields from the live feed."""
    return build_field_history(read_table(spark, data_dir, "live_feed"))


def run_feedback_status_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feedback event with its posting's open or closed status as of the event time."""
    return join_status_as_of_event(
        read_table(spark, data_dir, "feedback_events"),
        read_table(spark, data_dir, "live_feed"),
    )
