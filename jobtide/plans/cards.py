"""Report cards that serve visitor lookup requests from the keyed result tables.

A request's status is 'bad_request' if it has no key, 'not_found' if the key is not in the table, and 'ok' otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import MONTH_NAMES
from jobtide.functions.text import is_non_empty
from jobtide.operators.joins import lookup
from jobtide.plans.geography import city_stats, compute_location_stats
from jobtide.plans.results import store_result
from jobtide.plans.timelines import MONTH_COLUMNS, compute_year_month_durations
from jobtide.sources.datasets import read_table

NOT_AVAILABLE = "N/A"


def _format_display_value(value: Column) -> Column:
    return F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit(NOT_AVAILABLE))


def _format_mean_duration() -> Column:
    """Format the mean duration to two decimal places. Decimal arithmetic rounds halves exactly and avoids -0.00."""
    mean = F.try_divide(
        F.col("duration_sum").cast("decimal(19,0)"),
        F.col("duration_count").cast("decimal(19,0)"),
    )
    return _format_display_value(mean.cast("decimal(21,2)"))


def answer_lookup_requests(
    requests: DataFrame,
    report_kind: str,
    results: DataFrame,
    key_column: str,
    card_fields: Mapping[str, Column],
) -> DataFrame:
    """Return the status and card fields for each request of ``report_kind``.

    Cards are formatted before the join, so each is formatted once regardless of how often it is requested.
    """
    cards = results.filter(is_non_empty(key_column)).select(
        F.col(key_column).alias("lookup_key"),
        F.lit("ok").alias("status"),
        *[value.alias(name) for name, value in card_fields.items()],
    )
    error_status = F.when(is_non_empty("lookup_key"), "not_found").otherwise(
        "bad_request"
    )
    responses = lookup(
        requests.filter(F.col("report_kind") == report_kind),
        cards,
        ["lookup_key"],
        "left",
    )
    return responses.select(
        "request_id", F.coalesce("status", error_status).alias("status"), *card_fields
    )


def build_location_cards(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the five formatted report fields for each location request."""
    card_fields = {
        "job_count": _format_display_value(F.col("job_count")),
        "avg_duration_days": _format_mean_duration(),
        "remote_job_count": _format_display_value(F.col("remote_job_count")),
        "unique_companies": _format_display_value(F.col("unique_companies")),
        "top_job_type": _format_display_value(F.col("top_job_type")),
    }
    return answer_lookup_requests(
        requests, "location", locations, "location_key", card_fields
    )


def build_city_cards(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the formatted open count, total count and mean duration for each city request."""
    card_fields = {
        "open_count": _format_display_value(F.col("open_count")),
        "total_count": _format_display_value(F.col("total_count")),
        "avg_duration_days": _format_mean_duration(),
    }
    return answer_lookup_requests(requests, "city", cities, "search_city", card_fields)


def build_year_cards(requests: DataFrame, years: DataFrame) -> DataFrame:
    """Return twelve rows of monthly mean durations per year request, or one row with month 0 if the lookup fails."""
    responses = answer_lookup_requests(
        requests, "year", years, "year", {"means": F.array(*MONTH_COLUMNS)}
    )
    months = responses.select(
        "request_id", "status", F.posexplode_outer("means").alias("index", "mean")
    )
    return months.select(
        "request_id",
        "status",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("month_no"),
        F.get(F.lit(list(MONTH_NAMES)), "index").alias("month_name"),
        F.col("mean").alias("avg_duration_days"),
    )


def run_location_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location result table and serve all location requests from it."""
    locations = store_result(
        compute_location_stats(read_table(spark, data_dir, "job_postings")), "locations"
    )
    return build_location_cards(
        read_table(spark, data_dir, "lookup_requests"), locations.read()
    )


def run_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city result table and serve all city requests from it."""
    cities = store_result(
        city_stats(read_table(spark, data_dir, "job_postings")), "cities"
    )
    return build_city_cards(
        read_table(spark, data_dir, "lookup_requests"), cities.read()
    )


def run_year_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year result table and serve all year requests from it."""
    years = store_result(
        compute_year_month_durations(read_table(spark, data_dir, "job_postings")),
        "years",
    )
    return build_year_cards(
        read_table(spark, data_dir, "lookup_requests"), years.read()
    )
