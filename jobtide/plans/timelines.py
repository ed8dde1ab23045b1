"""Time-series reports on postings: listing duration, volume and reposts.

All window functions run on rows pre-aggregated by day, month or duration, so window size is bounded by
the date range rather than the number of postings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.postings import (
    MONTH_NAMES,
    duration_days,
    is_remote,
    extract_date,
)
from jobtide.functions.text import is_non_empty
from jobtide.operators.ordered import with_session_number
from jobtide.plans.results import store_result
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings
from jobtide.workspace import materialize

MONTH_COLUMNS = tuple(f"avg_duration_{name[:3].lower()}" for name in MONTH_NAMES)


def compute_year_month_durations(postings: DataFrame) -> DataFrame:
    """Compute mean duration by first-seen month, pivoted to one row per year. Unparseable dates give a null year."""
    first_seen = extract_date("first_seen")
    monthly_means = (
        postings.filter(F.col("first_seen").isNotNull())
        .groupBy(F.trunc(first_seen, "month").alias("month"))
        .agg(F.avg(duration_days()).cast("float").alias("mean"))
    )
    return monthly_means.groupBy(F.year("month").cast("string").alias("year")).agg(
        *[
            F.expr(
                f"max(mean) FILTER (WHERE month(month) = {month_number}) AS {column}"
            )
            for month_number, column in enumerate(MONTH_COLUMNS, 1)
        ]
    )


def duration_percentiles(
    postings: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact nearest-rank duration percentiles per level and job type from a histogram."""
    group_cols = ["job_level", "job_type"]
    histogram = (
        postings.select(*group_cols, duration_days().alias("days"))
        .groupBy(*group_cols, "days")
        .count()
        .dropna()
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("days")),
            "job_count": F.sum("count").over(window),
        }
    )
    return cumulative.groupBy(*group_cols, "job_count").agg(
        *[
            F.expr(
                f"min(days) FILTER (WHERE reached * 100 >= job_count * {p}) AS p{p}_days"
            )
            for p in percentiles
        ]
    )


def monthly_posting_trends(postings: DataFrame) -> DataFrame:
    """Count new postings per country and month, with prior-month, same-month-last-year and year-to-date counts."""
    monthly_stats = (
        postings.groupBy(
            "search_country",
            F.trunc(extract_date("first_seen"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("job_count"),
            F.avg(is_remote().cast("int")).alias("remote_share"),
        )
        .dropna(subset=["search_country", "month_start"])
    )
    year = F.year("month_start")
    month_window = Window.partitionBy("search_country").orderBy(
        year * 12 + F.month("month_start")
    )
    ytd_window = Window.partitionBy("search_country", year).orderBy("month_start")

    def get_lagged_count(lag_months: int) -> Column:
        return F.coalesce(
            F.sum("job_count").over(
                month_window.rangeBetween(-lag_months, -lag_months)
            ),
            F.lit(0),
        )

    return monthly_stats.withColumns(
        {
            "previous_month_count": get_lagged_count(1),
            "previous_year_count": get_lagged_count(12),
            "year_to_date_count": F.sum("job_count").over(ytd_window),
        }
    )


def listed_postings_by_day(postings: DataFrame) -> DataFrame:
    """Count active postings per city on each day that a posting starts or ends.

    Each posting emits one start and one end event regardless of duration; a running sum gives the active count.
    """
    intervals = (
        get_current_postings(
            postings, "search_city", "first_seen", "last_processed_time"
        )
        .select(
            "search_city",
            extract_date("first_seen").alias("first"),
            extract_date("last_processed_time").alias("last"),
        )
        .filter(F.col("search_city").isNotNull() & (F.col("first") <= F.col("last")))
    )
    daily_counts = (
        intervals.unpivot("search_city", ["first", "last"], "edge", "listing_date")
        .groupBy("search_city", "listing_date")
        .agg(
            F.count_if(F.col("edge") == "first").alias("started"),
            F.count_if(F.col("edge") == "last").alias("ended"),
        )
    )
    running_window = Window.partitionBy("search_city").orderBy("listing_date")
    return daily_counts.withColumn(
        "listed",
        F.sum(F.col("started") - F.col("ended")).over(running_window) + F.col("ended"),
    )


def repost_chains(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find chains of two or more links sharing a company, title and location, with gaps up to ``max_gap_days``."""
    vacancy_keys = ["company", "job_title", "job_location"]
    daily_counts = (
        get_current_postings(postings, *vacancy_keys, "first_seen")
        .filter(
            is_non_empty("company")
            & is_non_empty("job_title")
            & is_non_empty("job_location")
        )
        .groupBy(*vacancy_keys, F.unix_date(extract_date("first_seen")).alias("day"))
        .agg(F.count("*").alias("links"), F.min("job_link").alias("job_link"))
        .filter(F.col("day").isNotNull())
    )
    return (
        with_session_number(
            daily_counts, vacancy_keys, "day", "day", max_gap_days, "chain"
        )
        .groupBy(*vacancy_keys, "chain")
        .agg(
            F.min_by("job_link", "day").alias("first_link"),
            F.sum("links").alias("link_count"),
            F.date_from_unix_date(F.min("day")).alias("first_date"),
            F.date_from_unix_date(F.max("day")).alias("last_date"),
        )
        .filter(F.col("link_count") >= 2)
        .select("first_link", *vacancy_keys, "link_count", "first_date", "last_date")
    )


def run_year_month_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of monthly mean durations keyed by year; the null year is returned but not stored."""
    durations = materialize(
        compute_year_month_durations(read_table(spark, data_dir, "job_postings"))
    )
    return (
        store_result(durations, "years")
        .read()
        .unionByName(durations.filter(F.col("year").isNull()))
    )


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per job level and job type."""
    return duration_percentiles(read_table(spark, data_dir, "job_postings"))


def run_monthly_posting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track new postings and their remote share per country and month."""
    return monthly_posting_trends(read_table(spark, data_dir, "job_postings"))


def run_listed_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings per city and day."""
    return listed_postings_by_day(read_table(spark, data_dir, "job_postings"))


def run_repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that are reposted under new links."""
    return repost_chains(read_table(spark, data_dir, "job_postings"))
