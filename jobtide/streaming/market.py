"""Job market statistics maintained incrementally from live postings and incoming CSV files.

A live posting's location or level can change. Each micro-batch therefore retracts the affected postings from
their old counters and adds them to the new ones, without recomputing the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import is_remote, mean_days
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import top_k_per_group
from jobtide.plans.geography import compute_country_stats
from jobtide.plans.results import DURATION_TOTAL_COLUMNS
from jobtide.schemas import POSTINGS_SCHEMA
from jobtide.sources.datasets import read_table, stream_table
from jobtide.sources.deliveries import (
    filter_accepted,
    parse_lines,
    extract_rejections,
    restore_files,
    stream_lines,
)
from jobtide.sources.feeds import (
    build_versioned_fields,
    unwrap_versioned_columns,
    parse_valid_records,
)
from jobtide.sources.tables import CounterTable, Table
from jobtide.streaming.job import TableJob, compute_signed_changes
from jobtide.streaming.speed_layer import get_latest_fields_table
from jobtide.views import filter_postings_with_location, build_skill_chunks
from jobtide.workspace import materialize, new_output_path, run_concurrently


class LiveLocationStats(TableJob):
    """Maintains per-location counts of live postings (total, open and remote) and of distinct companies."""

    FIELDS = ("job_location", "company", "job_type", "is_being_worked")
    COUNTS = ("job_count", "open_count", "remote_job_count")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.postings = get_latest_fields_table(
            spark, f"{output_dir}/postings", self.FIELDS
        )
        self.employers = CounterTable(
            spark,
            f"{output_dir}/employers",
            {"location_key": "string", "company": "string"},
            ["job_count"],
        )
        self.locations = CounterTable(
            spark,
            f"{output_dir}/locations",
            {"location_key": "string"},
            [*self.COUNTS, "unique_companies"],
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return parse_valid_records(feed_df).select(
            "job_link", *build_versioned_fields(self.FIELDS)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        sign = F.col("sign")
        deltas_df = materialize(
            filter_postings_with_location(
                unwrap_versioned_columns(
                    compute_signed_changes(self.postings, batch_df), self.FIELDS
                )
            )
            .groupBy(self.employers.key)
            .agg(
                F.sum(sign).alias("job_count"),
                F.sum(
                    F.when(F.col("is_being_worked").isin("t", "true"), sign).otherwise(
                        0
                    )
                ).alias("open_count"),
                F.sum(F.when(is_remote(), sign).otherwise(0)).alias("remote_job_count"),
            )
        )
        # A company counts towards a location as long as it has at least one posting there.
        existing_df = self.employers.read(
            deltas_df.select(self.employers.key)
        ).withColumnRenamed("job_count", "held")
        previous_count = F.coalesce("held", F.lit(0))
        company_delta = (previous_count + F.col("job_count") > 0).cast("int") - (
            previous_count > 0
        ).cast("int")
        location_deltas_df = deltas_df.join(
            existing_df, self.employers.key, "left"
        ).withColumn(
            "unique_companies",
            F.when(F.col("company").isNull(), 0).otherwise(company_delta),
        )
        self.locations.upsert(location_deltas_df, label)
        self.employers.upsert(deltas_df.filter(F.col("company").isNotNull()), label)
        self.postings.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.locations.read()


class LiveTopSkills(TableJob):
    """Maintains the ``k`` most requested skills per job level for live postings, using stored skill lists.

    The lists are bucketed by job link when the job is created, so each micro-batch reads only the buckets it needs.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, skills: DataFrame, k: int = 5
    ):
        super().__init__(spark, output_dir)
        self.skills = Table(
            spark, f"{output_dir}/skills", cluster_by=["job_link"]
        ).overwrite(skills)
        self.k = k
        self.levels = get_latest_fields_table(
            spark, f"{output_dir}/levels", ["job_level"]
        )
        key = {"job_level": "string", "skill": "string"}
        self.counts = CounterTable(
            spark,
            f"{output_dir}/counts",
            key,
            ["posting_count"],
            cluster_by=["job_level"],
        )
        self.ranking = Table(
            spark,
            f"{output_dir}/ranking",
            "job_level string, skill string, posting_count bigint, skill_rank int",
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return (
            parse_valid_records(feed_df)
            .select("job_link", *build_versioned_fields(["job_level"]))
            .dropna()
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deltas_df = materialize(
            unwrap_versioned_columns(
                compute_signed_changes(self.levels, batch_df), ["job_level"]
            )
            .groupBy("job_link", "job_level")
            .agg(F.sum("sign").alias("posting_count"))
            .filter(F.col("posting_count") != 0)
        )
        skills_df = materialize(
            self.skills.read(deltas_df.select("job_link").distinct())
        )
        skill_deltas_df = lookup(
            build_skill_chunks(skills_df), deltas_df, ["job_link"]
        ).withColumn("skill", F.explode("skills"))
        self.counts.upsert(skill_deltas_df, label)
        changed_df = deltas_df.select("job_level").distinct()
        order_by = [F.desc("posting_count"), "skill"]
        ranked_df = top_k_per_group(
            self.counts.read(changed_df), ["job_level"], order_by, self.k, "skill_rank"
        )
        self.ranking.overwrite(
            self.ranking.read()
            .join(changed_df, "job_level", "left_anti")
            .union(ranked_df),
            label,
        )
        self.levels.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.ranking.read()


class DeliveryIngestion(TableJob):
    """Appends incoming CSV files to a postings table and maintains that table's per-country statistics."""

    COUNTS = ("total_count", "delivered_count", "open_count")

    def __init__(self, spark: SparkSession, output_dir: str, postings: Table):
        super().__init__(spark, output_dir)
        self.postings = postings
        self.rejects = Table(
            spark,
            f"{output_dir}/rejects",
            "file_name string, line_text string, reason string",
        )
        self.countries = CounterTable(
            spark,
            f"{output_dir}/countries",
            {"search_country": "string"},
            [*self.COUNTS, *DURATION_TOTAL_COLUMNS],
        )
        if not self.countries.exists():
            self._count(postings.read(), delivered=False)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df, POSTINGS_SCHEMA)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        accepted_df = filter_accepted(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.postings.append(accepted_df, label),
            lambda: self.rejects.append(extract_rejections(batch_df), label),
            lambda: self._count(accepted_df, delivered=True, label=label),
        )

    def result(self) -> DataFrame:
        avg_duration = mean_days(*DURATION_TOTAL_COLUMNS).alias("avg_duration_days")
        return self.countries.read().select(
            "search_country", *self.COUNTS, avg_duration
        )

    def _count(
        self, postings: DataFrame, delivered: bool, label: str | None = None
    ) -> None:
        stats_df = compute_country_stats(postings).fillna(0, "duration_sum")
        self.countries.upsert(
            stats_df.withColumn(
                "delivered_count", F.col("total_count") * int(delivered)
            ),
            label,
        )


def run_stream_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-location statistics as live postings are added, updated or relocated."""
    job = LiveLocationStats(spark, new_output_path(spark, "live_locations"))
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def run_stream_top_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five skills per job level for live postings."""
    job = LiveTopSkills(
        spark,
        new_output_path(spark, "live_top_skills"),
        read_table(spark, data_dir, "job_skills"),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def run_stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each posting CSV file from a landing directory exactly once and update per-country statistics."""
    output_dir = new_output_path(spark, "delivery_intake")
    postings = Table(spark, f"{output_dir}/postings", POSTINGS_SCHEMA)
    landing_dir, _ = run_concurrently(
        spark,
        lambda: restore_files(
            read_table(spark, data_dir, "posting_csv_lines"), f"{output_dir}/landing"
        ),
        lambda: postings.overwrite(read_table(spark, data_dir, "job_postings")),
    )
    return DeliveryIngestion(spark, output_dir, postings).catch_up(
        stream_lines(spark, landing_dir)
    )
