"""End-to-end job that runs the batch layer, speed layer and reports to answer lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans.cards import answer_lookup_requests
from jobtide.plans.geography import city_stats, compute_location_stats
from jobtide.plans.merged import merged_postings
from jobtide.plans.results import get_result_table
from jobtide.plans.staging import load_csv
from jobtide.plans.timelines import compute_year_month_durations
from jobtide.schemas import POSTINGS_SCHEMA
from jobtide.sources.datasets import read_table, stream_table
from jobtide.sources.deliveries import restore_files
from jobtide.sources.tables import KeyedTable
from jobtide.streaming.monitoring import ReplayLog
from jobtide.streaming.speed_layer import LivePostings
from jobtide.workspace import new_output_path, run_concurrently

SERVED_REPORTS = {
    "locations": compute_location_stats,
    "cities": city_stats,
    "years": compute_year_month_durations,
}

_LOCATION_METRICS = (
    "job_count",
    "avg_duration_days",
    "remote_job_count",
    "unique_companies",
    "top_job_type",
)


def serve(
    postings: DataFrame, live: DataFrame, name: str, output_dir: str
) -> KeyedTable:
    """Overwrite a result table with metrics over the deduplicated staged and ``live`` postings.

    An upsert would leave stale rows, such as a location that no longer has any postings.
    """
    table = get_result_table(postings.sparkSession, output_dir, name)
    return table.overwrite(
        SERVED_REPORTS[name](merged_postings(postings, live)).dropna(subset=table.key)
    )


def build_all_layers(
    postings: DataFrame,
    csv_dir: str,
    feed: DataFrame,
    requests: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Stage the stored ``postings`` with a CSV delivery, catch up with the ``feed`` stream, and answer ``requests``.

    Writes to ``output_dir`` the staged ``postings`` and ``postings_rejects``, the speed layer in ``live``, a
    per-record log in ``tail`` and the keyed ``locations`` table. Reruns resume the streams and are idempotent.
    Returns each location lookup with its status and, if the status is 'ok', its metrics.
    """
    spark = postings.sparkSession
    staged, live, _ = run_concurrently(
        spark,
        lambda: load_csv(
            spark, csv_dir, POSTINGS_SCHEMA, f"{output_dir}/postings", postings
        ),
        lambda: LivePostings(spark, f"{output_dir}/live").catch_up(feed),
        lambda: ReplayLog(spark, f"{output_dir}/tail").catch_up(feed),
    )
    locations = serve(staged.read(), live, "locations", output_dir)
    requested_keys = (
        requests.filter(F.col("report_kind") == "location")
        .selectExpr("lookup_key AS location_key")
        .distinct()
    )
    metrics = {name: F.col(name) for name in _LOCATION_METRICS}
    return answer_lookup_requests(
        requests, "location", locations.read(requested_keys), "location_key", metrics
    )


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers on the archived delivery and feed, and answer all location lookups from the merged data."""
    work_dir = new_output_path(spark, "all_layers")
    csv_dir = restore_files(
        read_table(spark, data_dir, "posting_csv_lines"), f"{work_dir}/csv"
    )
    postings, requests = (
        read_table(spark, data_dir, name)
        for name in ("job_postings", "lookup_requests")
    )
    return build_all_layers(
        postings,
        csv_dir,
        stream_table(spark, data_dir, "live_feed"),
        requests,
        f"{work_dir}/tables",
    )
