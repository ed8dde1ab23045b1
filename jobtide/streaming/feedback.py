"""Streaming jobs for user feedback: latest reactions, sessions, trending postings and early reactions.

Each micro-batch reads existing rows only as far back as it can affect them, which lets scans skip older files.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import is_non_empty
from jobtide.operators.joins import lookup
from jobtide.operators.ordered import with_session_number
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import stream_table
from jobtide.sources.feeds import parse_valid_records
from jobtide.sources.tables import CounterTable, KeyedTable, MergingTable, Table
from jobtide.streaming.job import TableJob
from jobtide.views import votes
from jobtide.workspace import materialize, new_output_path


def _reaction_count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("reaction") == reaction).alias(f"{reaction}_count")
        for reaction in ("like", "skip")
    ]


class LatestReactions(TableJob):
    """Maintains the latest like or skip, and the vote count, for each user and job link."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.reactions = MergingTable(
            spark,
            f"{output_dir}/reactions",
            ["user_id", "job_link"],
            {"latest": F.max, "event_count": F.sum},
            schema="user_id bigint, job_link string,"
            " latest struct<event_time: timestamp, event_id: bigint, reaction: string>, event_count bigint",
        )

    def prepare(self, feedback_df: DataFrame) -> DataFrame:
        vote = F.struct("event_time", "event_id", "reaction")
        events_df = votes(feedback_df).dropDuplicates(["event_id"])
        return events_df.select(
            "user_id", "job_link", vote.alias("latest"), F.lit(1).alias("event_count")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.reactions.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.reactions.read().select(
            *self.reactions.key, "latest.reaction", "latest.event_time", "event_count"
        )


class BrowsingSessions(TableJob):
    """Sessionizes each user's events using an inactivity timeout of ``gap``.

    Spark's built-in session windows require a watermark, which drops late events. Here an arbitrarily late
    event can still extend an existing session or merge two.
    """

    COUNTS = ("event_count", "like_count", "skip_count")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: datetime.timedelta = datetime.timedelta(minutes=30),
    ):
        super().__init__(spark, output_dir)
        self.gap = gap
        key = {
            "user_id": "bigint",
            "session_start": "timestamp",
            "session_end": "timestamp",
        }
        self.sessions = CounterTable(
            spark, f"{output_dir}/sessions", key, self.COUNTS, cluster_by=["user_id"]
        )

    def prepare(self, feedback_df: DataFrame) -> DataFrame:
        df = feedback_df.filter(F.col("user_id").isNotNull()).select(
            "event_id", "user_id", "reaction", "event_time"
        )
        return df.dropDuplicates(["event_id"]).drop("event_id")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        gap_micros = self.gap // datetime.timedelta(microseconds=1)
        # Events in the same gap-sized window share a session, so pre-aggregating leaves few rows even for a bot.
        windows_df = batch_df.groupBy(
            "user_id", F.window("event_time", f"{gap_micros} microseconds")
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            *_reaction_count_aggregates(),
        )
        is_merge_candidate = (
            F.col("session_end")
            >= batch_df.select(F.min("event_time") - self.gap).scalar()
        )
        existing_df = self.sessions.read(batch_df.select("user_id").distinct()).filter(
            is_merge_candidate
        )
        intervals_df = windows_df.drop("window").unionByName(existing_df)
        start = F.unix_micros("session_start")
        end = F.unix_micros("session_end")
        merged_df = (
            with_session_number(
                intervals_df, ["user_id"], start, end, gap_micros, "session"
            )
            .groupBy("user_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *[F.sum(name).alias(name) for name in self.COUNTS],
            )
        )
        retractions_df = existing_df.withColumns(
            {name: -F.col(name) for name in self.COUNTS}
        )
        self.sessions.upsert(
            merged_df.drop("session").unionByName(retractions_df), label
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class TrendingPostings(TableJob):
    """Maintains the ``k`` job links liked by the most users per sliding window. Windows align to midnight UTC."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        k: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, output_dir)
        self.k, self.length, self.slide = k, length, slide
        key = {"window_start": "timestamp", "job_link": "string"}
        self.counts = CounterTable(spark, f"{output_dir}/counts", key, ["liking_users"])
        self.ranking = KeyedTable(
            spark,
            f"{output_dir}/ranking",
            ["window_start"],
            schema="window_start timestamp, job_link string, liking_users bigint, trend_rank int",
        )

    def prepare(self, feedback_df: DataFrame) -> DataFrame:
        window_start = F.window("event_time", self.length, self.slide)["start"].alias(
            "window_start"
        )
        likes_df = votes(feedback_df).filter(F.col("reaction") == "like")
        return (
            likes_df.select(window_start, "job_link", "user_id")
            .dropDuplicates()
            .drop("user_id")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.counts.upsert(batch_df.withColumn("liking_users", F.lit(1)), label)
        # Counts only increase, so the new top k must come from the previous top k or the links in this batch.
        is_recent = (
            F.col("window_start") >= batch_df.select(F.min("window_start")).scalar()
        )
        previous_top_df = self.ranking.read(
            batch_df.select("window_start").distinct()
        ).select(self.counts.key)
        candidates_df = self.counts.read(
            batch_df.unionByName(previous_top_df).distinct()
        ).filter(is_recent)
        order_by = [F.desc("liking_users"), "job_link"]
        self.ranking.upsert(
            top_k_per_group(
                candidates_df, ["window_start"], order_by, self.k, "trend_rank"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class EarlyReactions(TableJob):
    """Maintains each live posting's like and skip counts within ``period`` of its earliest record.

    Either stream may lag the other, and a late record may move ``announced_at`` earlier. Reactions are therefore
    stored, and a link's counts are recomputed whenever ``announced_at`` changes; otherwise they are incremented.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        period: datetime.timedelta = datetime.timedelta(hours=24),
    ):
        super().__init__(spark, output_dir)
        self.period = period
        schema = "job_link string, event_time timestamp, reaction string"
        self.reactions = Table(
            spark, f"{output_dir}/reactions", schema, cluster_by=["job_link"]
        )
        self.counts = KeyedTable(
            spark,
            f"{output_dir}/counts",
            ["job_link"],
            schema="job_link string, announced_at timestamp, like_count bigint, skip_count bigint,"
            " first_like_at timestamp",
        )

    def prepare(self, feed_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
        reactions_df = (
            feedback_df.filter(
                is_non_empty("job_link") & F.col("reaction").isin("like", "skip")
            )
            .dropDuplicates(["event_id"])
            .select("job_link", "event_time", "reaction")
        )
        return reactions_df.unionByName(
            parse_valid_records(feed_df).select("job_link", "msg_time"),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_reactions_df = batch_df.filter(F.col("reaction").isNotNull()).drop(
            "msg_time"
        )
        batch_links_df = batch_df.groupBy("job_link").agg(
            F.min("msg_time").alias("sent_at")
        )
        earliest_time = F.least("announced_at", "sent_at")
        links_df = materialize(
            batch_links_df.join(
                self.counts.read(batch_links_df.select("job_link")), "job_link", "left"
            )
            .withColumns(
                {
                    "afresh": ~earliest_time.eqNullSafe(F.col("announced_at")),
                    "announced_at": earliest_time,
                }
            )
            .filter(F.col("announced_at").isNotNull())
        )
        recount_df = links_df.filter("afresh")
        is_recent = (
            F.col("event_time") >= recount_df.select(F.min("announced_at")).scalar()
        )
        pending_df = new_reactions_df.unionByName(
            self.reactions.read(recount_df.select("job_link")).filter(is_recent)
        )
        elapsed_micros = F.unix_micros("event_time") - F.unix_micros("announced_at")
        new_counts_df = (
            lookup(
                pending_df, links_df.select("job_link", "announced_at"), ["job_link"]
            )
            .filter(
                (elapsed_micros >= 0)
                & (elapsed_micros < self.period // datetime.timedelta(microseconds=1))
            )
            .groupBy("job_link")
            .agg(
                *_reaction_count_aggregates(),
                F.expr(
                    "min(event_time) FILTER (WHERE reaction = 'like') AS first_like_at"
                ),
            )
        )
        exclude_stale = "FILTER (WHERE afresh IS NOT TRUE)"
        totals_df = (
            links_df.unionByName(new_counts_df, allowMissingColumns=True)
            .groupBy("job_link")
            .agg(
                F.min("announced_at").alias("announced_at"),
                F.expr(f"coalesce(sum(like_count) {exclude_stale}, 0) AS like_count"),
                F.expr(f"coalesce(sum(skip_count) {exclude_stale}, 0) AS skip_count"),
                F.expr(f"min(first_like_at) {exclude_stale} AS first_like_at"),
            )
        )
        self.counts.upsert(totals_df, label)
        self.reactions.append(new_reactions_df, label)

    def result(self) -> DataFrame:
        return self.counts.read()


def _stream_feedback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feedback_events")


def run_feedback_latest_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream likes and skips into a table of the latest reaction per user and job link."""
    return LatestReactions(spark, new_output_path(spark, "latest_reactions")).catch_up(
        _stream_feedback_events(spark, data_dir)
    )


def run_stream_feedback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feedback stream into browsing sessions per user."""
    return BrowsingSessions(spark, new_output_path(spark, "sessions")).catch_up(
        _stream_feedback_events(spark, data_dir)
    )


def run_stream_trending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most liked postings in each 24-hour sliding window."""
    return TrendingPostings(spark, new_output_path(spark, "trending")).catch_up(
        _stream_feedback_events(spark, data_dir)
    )


def run_stream_early_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each live posting's likes and skips in its first 24 hours, using the posting and feedback streams."""
    job = EarlyReactions(spark, new_output_path(spark, "early_reactions"))
    return job.catch_up(
        stream_table(spark, data_dir, "live_feed"),
        _stream_feedback_events(spark, data_dir),
    )
