"""Base classes for streaming jobs: triggers, checkpointing and idempotent micro-batch writes."""

import abc
import contextlib
import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtide.sources.tables import MergingTable
from jobtide.workspace import materialize, scratch_scope

# Duplicates can arrive arbitrarily late, so deduplication state is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class StreamJob(abc.ABC):
    """A streaming query that stores its output and checkpoint under one directory.

    Restarting a job on the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abc.abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations: parsing, filtering and deduplication."""

    @abc.abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last micro-batch written."""

    def start(self, *streams: DataFrame, interval_seconds: float) -> StreamingQuery:
        """Start a query that triggers a micro-batch every ``interval_seconds`` until stopped."""
        if interval_seconds <= 0:
            raise ValueError(
                f"The batch interval must be positive, got {interval_seconds}"
            )
        return self._start(streams, processingTime=f"{interval_seconds} seconds")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._start(streams, availableNow=True).awaitTermination()
        return self.result()

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger_options
    ) -> StreamingQuery:
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", f"{self.output_dir}/progress"
        )
        with _query_start_lock, _use_state_settings(self.spark):
            return self.sink(writer).trigger(**trigger_options).start()


class TableJob(StreamJob):
    """A streaming job that writes each micro-batch to tables.

    Spark commits a batch only after ``apply`` returns, and replays it otherwise. Each table records the label
    of its last batch and ignores a replay. If one table's update is derived from another table's previous
    state, ``apply`` must therefore write that other table last.
    """

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write a non-empty micro-batch of prepared rows, passing ``label`` to every write as the idempotency key."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            # Use the job's session: the stream's own session disables AQE, and with it skew handling.
            materialized_df = materialize(batch_df, self.spark)
            if not materialized_df.isEmpty():
                self.apply(materialized_df, f"{query_id}.{batch_id}")


def compute_signed_changes(table: MergingTable, updates_df: DataFrame) -> DataFrame:
    """Return the before (``sign`` -1) and after (``sign`` +1) images of the rows an upsert would affect."""
    before_df = table.read(updates_df.select(table.key).distinct())
    if table.exists():
        before_df = materialize(before_df)
    after_df = table.merged(before_df.unionByName(updates_df))
    return before_df.withColumn("sign", F.lit(-1)).unionByName(
        after_df.withColumn("sign", F.lit(1))
    )


@contextlib.contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_SETTINGS``. A query keeps the copy of the config it takes at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
