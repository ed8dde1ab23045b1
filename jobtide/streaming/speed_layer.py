"""The speed layer: streaming upserts of live postings, keyed by link.

Every stored value is versioned by the feed position of its source record, and merges keep the highest version.
Batches can therefore be written without reading the table, and late or duplicate records cannot overwrite newer data.
"""

import abc
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.operators.joins import lookup
from jobtide.schemas import FEED_SCHEMA, POSTING_FIELDS, RECORD_KEY
from jobtide.sources.datasets import read_table, stream_table
from jobtide.sources.feeds import (
    read_feed_stream,
    parse_feedback,
    parse_records,
    build_versioned_value,
    build_versioned_fields,
    build_versioned_schema,
    unwrap_versioned_columns,
    parse_valid_records,
)
from jobtide.sources.tables import MergingTable, Table
from jobtide.streaming.job import TableJob
from jobtide.workspace import new_output_path, run_concurrently

log = logging.getLogger(__name__)

CELL_FAMILY = "details"


def get_latest_fields_table(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> MergingTable:
    """Return a table that keeps the latest non-null value of each field per link, versioned by feed position."""
    schema = f"job_link string, {build_versioned_schema(fields)}"
    return MergingTable(
        spark, path, ["job_link"], dict.fromkeys(fields, F.max), schema=schema
    )


class FeedRejects(TableJob):
    """Quarantines invalid records with their rejection reason, deduplicated by record key."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.rejects = MergingTable(
            spark,
            f"{output_dir}/rejects",
            RECORD_KEY,
            dict.fromkeys(["msg_key", "msg_value", "reason"], F.min),
            schema="msg_partition int, msg_offset bigint, msg_key string, msg_value string, reason string",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_records(feed).filter(F.col("reason").isNotNull()).drop("fields")

    def apply(self, batch: DataFrame, label: str) -> None:
        rejected = batch.filter(F.col("reason").isNotNull())
        if rejected_count := rejected.count():
            self.rejects.upsert(rejected, label)
            log.warning(
                "Batch %s: %d unusable rows are logged in %s",
                label,
                rejected_count,
                self.rejects.folder.path,
            )

    def result(self) -> DataFrame:
        return self.rejects.read()


class FeedbackRejects(FeedRejects):
    """Quarantines feedback topic messages that cannot be parsed as events."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        return parse_feedback(feed).filter(F.col("reason").isNotNull()).drop("event")


class _QuarantiningJob(TableJob):
    """Stores a batch's valid records and quarantines the invalid ones, parsing each message only once."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.quarantine = FeedRejects(spark, output_dir)

    @abc.abstractmethod
    def store(self, records: DataFrame, label: str) -> None:
        """Write the valid records of a batch."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_rejected = F.col("reason").isNotNull()
        return parse_records(feed).withColumns(
            {
                name: F.when(is_rejected, F.col(name))
                for name in ("msg_key", "msg_value")
            }
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store(batch.filter(F.col("reason").isNull()), label),
            lambda: self.quarantine.apply(batch, label),
        )


class LivePostings(_QuarantiningJob):
    """Maintains one row per link with the latest non-null value of each field."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.postings = get_latest_fields_table(
            spark, f"{output_dir}/postings", POSTING_FIELDS
        )

    def store(self, records: DataFrame, label: str) -> None:
        self.postings.upsert(
            records.select("job_link", *build_versioned_fields(POSTING_FIELDS)), label
        )

    def result(self) -> DataFrame:
        return unwrap_versioned_columns(self.postings.read(), POSTING_FIELDS)


class LiveCells(_QuarantiningJob):
    """Stores every feed field, including unknown ones, as a cell keyed by link and cell name."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.cells = MergingTable(
            spark,
            f"{output_dir}/cells",
            ["job_link", "cell_name"],
            {"cell_value": F.max},
            schema=f"job_link string, cell_name string, {build_versioned_schema(['cell_value'])}",
        )

    def store(self, records: DataFrame, label: str) -> None:
        cells = (
            records.select(
                "job_link", *RECORD_KEY, F.explode("fields").alias("name", "value")
            )
            .filter(F.col("value").isNotNull())
            .withColumns(
                {
                    "cell_name": F.concat(F.lit(f"{CELL_FAMILY}:"), "name"),
                    "cell_value": build_versioned_value("value"),
                }
            )
        )
        self.cells.upsert(cells, label)

    def result(self) -> DataFrame:
        return unwrap_versioned_columns(self.cells.read(), ["cell_value"])


class LiveLedger(TableJob):
    """Tracks each link's status and applied record count, so that lost or duplicated records can be detected."""

    FIELDS = ("is_being_worked", "job_location", "job_type")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.postings = MergingTable(
            spark,
            f"{output_dir}/postings",
            ["job_link"],
            {
                "records_applied": F.sum,
                "last_offset": F.max,
                **dict.fromkeys(self.FIELDS, F.max),
            },
            schema=f"job_link string, records_applied bigint, last_offset bigint, {build_versioned_schema(self.FIELDS)}",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        updates = parse_valid_records(feed).select(
            *RECORD_KEY, "job_link", *build_versioned_fields(self.FIELDS)
        )
        return updates.dropDuplicates(list(RECORD_KEY))

    def apply(self, batch: DataFrame, label: str) -> None:
        updates = batch.withColumns(
            {"records_applied": F.lit(1), "last_offset": F.col("msg_offset")}
        )
        self.postings.upsert(updates, label)

    def result(self) -> DataFrame:
        return unwrap_versioned_columns(self.postings.read(), self.FIELDS)


class NewPostings(TableJob):
    """Keeps the first record of each live link that is not in the stored postings.

    The stored links are clustered by hash when the job is created, so that each batch looks up only its own links.
    """

    FIELDS = ("job_title", "company", "job_location", "job_level")

    def __init__(self, spark: SparkSession, output_dir: str, postings: DataFrame):
        super().__init__(spark, output_dir)
        self.stored_links = Table(
            spark, f"{output_dir}/stored_links", cluster_by=["job_link"]
        )
        self.stored_links.overwrite(postings.select("job_link"))
        position_schema = "msg_offset: bigint, msg_partition: int, msg_time: timestamp"
        fields_schema = ", ".join(f"{name}: string" for name in self.FIELDS)
        self.announcements = MergingTable(
            spark,
            f"{output_dir}/new_postings",
            ["job_link"],
            {"first": F.min},
            schema=f"job_link string, first struct<{position_schema}, {fields_schema}>",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        fields = [F.col("fields")[name].alias(name) for name in self.FIELDS]
        record = F.struct("msg_offset", "msg_partition", "msg_time", *fields)
        return parse_valid_records(feed).select("job_link", record.alias("first"))

    def apply(self, batch: DataFrame, label: str) -> None:
        existing_links = self.stored_links.read(batch.select("job_link").distinct())
        self.announcements.upsert(
            lookup(batch, existing_links.distinct(), ["job_link"], "left_anti"), label
        )

    def result(self) -> DataFrame:
        return self.announcements.read().selectExpr(
            "job_link",
            "first.msg_offset AS first_offset",
            "first.msg_time AS announced_at",
            *[f"first.{name}" for name in self.FIELDS],
        )


def start_speed_layer(
    spark: SparkSession,
    source: str,
    interval_seconds: float,
    output_dir: str,
    start_at: str = "latest",
) -> StreamingQuery:
    """Start or resume a query that upserts postings from a topic or directory every ``interval_seconds``."""
    return LivePostings(spark, output_dir).start(
        read_feed_stream(spark, source, start_at), interval_seconds=interval_seconds
    )


def restart_drill(feed: DataFrame, output_dir: str, stop_at: str) -> DataFrame:
    """Replay an archived feed in two runs with a simulated outage, and return the resulting ledger.

    The first run processes the records sent before ``stop_at``. The rest arrive while the job is stopped, and a
    second run processes them using only the state that the first persisted under ``output_dir``.
    """
    spark = feed.sparkSession
    topic_path = f"{output_dir}/topic"
    is_before_stop = F.col("msg_time") < F.lit(stop_at).cast("timestamp")
    for run_filter in (is_before_stop, ~is_before_stop):
        feed.filter(run_filter).select(FEED_SCHEMA.fieldNames()).write.mode(
            "append"
        ).parquet(topic_path)
        ledger = LiveLedger(spark, output_dir).catch_up(
            read_feed_stream(spark, topic_path)
        )
    return ledger


def run_live_postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed into a table keyed by link, using field-level upserts."""
    return LivePostings(spark, new_output_path(spark, "live_postings")).catch_up(
        stream_table(spark, data_dir, "live_feed")
    )


def run_live_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live feed into a schemaless cell store."""
    return LiveCells(spark, new_output_path(spark, "live_cells")).catch_up(
        stream_table(spark, data_dir, "live_feed")
    )


def run_live_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from the live feed."""
    return FeedRejects(spark, new_output_path(spark, "feed_rejects")).catch_up(
        stream_table(spark, data_dir, "live_feed")
    )


def run_live_upsert_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-12-16T00:00:00Z"
) -> DataFrame:
    """Stop and restart the speed layer mid-feed, producing the same table as an uninterrupted run."""
    return restart_drill(
        read_table(spark, data_dir, "live_feed"),
        new_output_path(spark, "restart_drill"),
        stop_at,
    )


def run_stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live postings that are not yet in the batch table."""
    job = NewPostings(
        spark,
        new_output_path(spark, "new_postings"),
        read_table(spark, data_dir, "job_postings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))
