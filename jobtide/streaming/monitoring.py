"""Monitoring jobs for the posting feed: a human-readable record log and hourly volume metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtide.schemas import RECORD_KEY
from jobtide.sources.datasets import stream_table
from jobtide.sources.feeds import parse_records
from jobtide.sources.tables import CounterTable, Table
from jobtide.streaming.job import StreamJob, TableJob
from jobtide.workspace import materialize, new_output_path, scratch_scope


def _format_log_line() -> Column:
    return F.format_string(
        "Offset = %d, Key = %s, Value = %s", "msg_offset", "msg_key", "msg_value"
    ).alias("log_line")


def tail(feed: DataFrame, emit: Callable[[str], object] = print) -> StreamingQuery:
    """Start a query that emits one log line per record. Batches are materialized and read incrementally to bound memory."""
    spark = feed.sparkSession

    def emit_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            for (line,) in materialize(batch, spark).toLocalIterator():
                emit(line)

    writer = feed.select(_format_log_line()).writeStream.foreachBatch(emit_batch)
    return writer.start(checkpointLocation=new_output_path(spark, "tail"))


class ReplayLog(StreamJob):
    """Appends one line per record, including malformed records, to a log directory."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*RECORD_KEY, _format_log_line()).dropDuplicates(
            list(RECORD_KEY)
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.output_dir}/log")

    def result(self) -> DataFrame:
        schema = "msg_partition int, msg_offset bigint, log_line string"
        return self.spark.read.schema(schema).parquet(f"{self.output_dir}/log")


class HourlyVolume(TableJob):
    """Counts records, rejected records and distinct links per UTC hour of event time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        counters = ["record_count", "rejected_count", "posting_count"]
        self.hours = CounterTable(
            spark, f"{output_dir}/hours", {"hour_start": "timestamp"}, counters
        )
        self.sightings = Table(
            spark, f"{output_dir}/sightings", "hour_start timestamp, job_link string"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        hour_start = F.window("msg_time", "1 hour")["start"].alias("hour_start")
        return (
            parse_records(feed)
            .select(*RECORD_KEY, hour_start, "job_link")
            .dropDuplicates(list(RECORD_KEY))
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        # Unlike streaming deduplication, a batch distinct reduces a hot link's rows before the shuffle.
        hourly_links = batch.select("hour_start", "job_link").dropna().distinct()
        is_recent = F.col("hour_start") >= batch.select(F.min("hour_start")).scalar()
        new_links = materialize(
            hourly_links.join(
                self.sightings.read().filter(is_recent),
                hourly_links.columns,
                "left_anti",
            )
        )
        increments = batch.selectExpr(
            "hour_start",
            "1 AS record_count",
            "int(job_link IS NULL) AS rejected_count",
            "0 AS posting_count",
        ).union(new_links.selectExpr("hour_start", "0", "0", "1"))
        self.hours.upsert(increments, label)
        self.sightings.append(new_links, label)

    def result(self) -> DataFrame:
        return self.hours.read()


def run_feed_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed from its earliest record into a human-readable log."""
    return ReplayLog(spark, new_output_path(spark, "replay_log")).catch_up(
        stream_table(spark, data_dir, "live_feed")
    )


def run_stream_hourly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume metrics for the live feed."""
    return HourlyVolume(spark, new_output_path(spark, "hourly_volume")).catch_up(
        stream_table(spark, data_dir, "live_feed")
    )
