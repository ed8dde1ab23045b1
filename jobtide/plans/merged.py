"""Merged view of batch postings with updates from the live feed applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import to_stored_flag
from jobtide.plans.geography import compute_area_stats, compute_location_stats
from jobtide.plans.results import DURATION_TOTAL_COLUMNS
from jobtide.schemas import FLAG_COLUMNS, POSTING_FIELDS
from jobtide.sources.datasets import read_table
from jobtide.sources.feeds import build_versioned_fields, parse_valid_records
from jobtide.sources.tables import KeyedTable
from jobtide.views import get_current_postings
from jobtide.workspace import new_output_path

_DATE_FIELDS = ("first_seen", "last_processed_time")


def live_postings(feed: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per job link in the feed, matching the speed layer's state."""
    updates = parse_valid_records(feed).select(
        "job_link", *build_versioned_fields(POSTING_FIELDS)
    )
    return updates.groupBy("job_link").agg(
        *[F.expr(f"max({name}).value AS {name}") for name in POSTING_FIELDS]
    )


def merged_postings(
    postings: DataFrame,
    live: DataFrame,
    fields: Sequence[str] = POSTING_FIELDS,
    shuffle_once: bool = False,
) -> DataFrame:
    """Merge batch and live postings into one row per job link, preferring non-null live values.

    ``live`` must have one row per link. Flags are normalized to 't' and 'f'. ``origin`` is 'batch', 'live' or 'both'.

    With ``shuffle_once``, deduplication and the join run in the same stage, which saves a shuffle of all batch
    postings. Leave it disabled if an aggregation follows directly, as it would compete for the same task memory.
    """
    current = get_current_postings(postings, *fields, hashed=not shuffle_once)
    stored = current.withColumn("in_batch", F.lit(True)).alias("stored")
    joined = stored.join(
        live.withColumn("in_live", F.lit(True)).alias("live"), "job_link", "full"
    )
    origin = (
        F.when(F.col("in_live").isNull(), "batch")
        .when(F.col("in_batch"), "both")
        .otherwise("live")
    )
    merged = joined.select(
        "job_link",
        *[F.coalesce(f"live.{name}", f"stored.{name}").alias(name) for name in fields],
        origin.alias("origin"),
    )
    return merged.withColumns(
        {name: to_stored_flag(name) for name in fields if name in FLAG_COLUMNS}
    )


def merged_location_stats(postings: DataFrame, live: DataFrame) -> DataFrame:
    """Compute location heat map metrics over batch and live postings, counting each posting once."""
    merged = merged_postings(
        postings,
        live,
        ("job_location", "company", "job_type", *_DATE_FIELDS),
        shuffle_once=True,
    )
    return compute_location_stats(merged, rebalance=True).drop(*DURATION_TOTAL_COLUMNS)


def merged_country_stats(postings: DataFrame, live: DataFrame) -> DataFrame:
    """Compute country statistics over batch and live postings, counting each posting once.

    ``live_count`` is the number of postings that appear in the live feed.
    """
    merged = merged_postings(
        postings, live, ("search_country", "is_being_worked", *_DATE_FIELDS)
    )
    live_count = F.count_if(F.col("origin") != "batch").alias("live_count")
    return compute_area_stats(merged, "search_country", live_count).drop(
        *DURATION_TOTAL_COLUMNS
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "job_postings"), live_postings(
        read_table(spark, data_dir, "live_feed")
    )


def run_merged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch table with the live feed and write one current row per posting."""
    table = KeyedTable(spark, new_output_path(spark, "merged_postings"), ["job_link"])
    return table.overwrite(
        merged_postings(*_read_inputs(spark, data_dir), shuffle_once=True)
    ).read()


def run_merged_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location heat map over batch and live postings together."""
    return merged_location_stats(*_read_inputs(spark, data_dir))


def run_merged_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country statistics over the merged batch and live postings."""
    return merged_country_stats(*_read_inputs(spark, data_dir))
