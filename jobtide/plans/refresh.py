"""Incremental refresh of stored tables from a new delivery.

Each refresh is atomic and idempotent, and writes only the data that the delivery changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import extract_date
from jobtide.functions.text import is_non_empty
from jobtide.plans.geography import city_stats
from jobtide.plans.results import DURATION_TOTAL_COLUMNS, store_result
from jobtide.plans.staging import exploded_skills
from jobtide.plans.timelines import MONTH_COLUMNS, compute_year_month_durations
from jobtide.schemas import (
    POSTING_COLUMNS,
    POSTING_FIELDS,
    POSTINGS_SCHEMA,
    SKILLS_SCHEMA,
)
from jobtide.sources.datasets import read_table
from jobtide.sources.deliveries import parse_accepted_records, extract_archived_lines
from jobtide.sources.tables import KeyedTable
from jobtide.workspace import materialize, new_output_path


def _upsert_and_report(
    table: KeyedTable, changes: DataFrame, outcome_column: str, default_outcome: str
) -> DataFrame:
    """Upsert ``changes`` without ``outcome_column``, then return the full table with that column joined back."""
    changes = materialize(changes)
    table.upsert(changes.drop(outcome_column))
    with_outcome = table.read().join(
        changes.select(*table.key, outcome_column), table.key, "left"
    )
    return with_outcome.fillna(default_outcome, outcome_column)


def _read_stored_keys(table: KeyedTable, *columns: Column) -> DataFrame:
    return table.read().select(*table.key, F.lit(True).alias("stored"), *columns)


def refresh_city_stats(cities: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert city statistics computed from the delivery alone, replacing any existing rows for those cities.

    Returns the table with each row's ``outcome``: 'inserted', 'replaced' or 'kept'.
    """
    outcome = F.when(F.col("stored"), "replaced").otherwise("inserted")
    changes = city_stats(delivery).join(_read_stored_keys(cities), cities.key, "left")
    return _upsert_and_report(
        cities, changes.withColumn("outcome", outcome).drop("stored"), "outcome", "kept"
    )


def refresh_year_durations(years: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert the delivery's non-null monthly mean durations, leaving other months unchanged, and return the table."""
    changes = (
        compute_year_month_durations(delivery)
        .alias("new")
        .join(years.read().alias("old"), "year", "left")
    )
    merged_months = [
        F.coalesce(f"new.{month}", f"old.{month}").alias(month)
        for month in MONTH_COLUMNS
    ]
    return years.upsert(changes.select("year", *merged_months)).read()


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return the row with the latest processed date per non-empty job link, breaking ties by greatest field values."""
    sortable_row = F.struct(
        extract_date("last_processed_time").alias("scanned"), *POSTING_FIELDS
    )
    latest = (
        postings.filter(is_non_empty("job_link"))
        .groupBy("job_link")
        .agg(F.max(sortable_row).alias("row"))
    )
    return latest.select("job_link", "row.*").drop("scanned")


def merge_postings(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert the delivery's latest row per job link, unless the stored row has a later processed date.

    ``table`` must have one row per link. Returns the table with each row's ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    processed_date = extract_date("last_processed_time")
    changes = (
        get_latest_postings(delivery)
        .join(
            _read_stored_keys(table, processed_date.alias("stored_scan")),
            "job_link",
            "left",
        )
        .filter(
            F.col("stored_scan").isNull() | (processed_date >= F.col("stored_scan"))
        )
        .select(
            *POSTING_COLUMNS,
            F.when(F.col("stored"), "updated").otherwise("inserted").alias("outcome"),
        )
    )
    return _upsert_and_report(table, changes, "outcome", "kept")


def replace_exploded_skills(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Replace all rows for each job link that has a skill list in the delivery, setting ``origin`` to 'delivered'."""
    delivered_skills = exploded_skills(delivery.filter(is_non_empty("job_link")))
    return table.upsert(
        delivered_skills.withColumn("origin", F.lit("delivered"))
    ).read()


def _read_delivered_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_accepted_records(
        extract_archived_lines(read_table(spark, data_dir, "posting_csv_lines")),
        POSTINGS_SCHEMA,
    )


def run_city_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city table from the stored postings, then upsert the delivery's city statistics."""
    cities = store_result(
        city_stats(read_table(spark, data_dir, "job_postings")), "cities"
    )
    return refresh_city_stats(cities, _read_delivered_postings(spark, data_dir)).drop(
        *DURATION_TOTAL_COLUMNS
    )


def run_year_durations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year table from the stored postings, then upsert the delivery's monthly mean durations."""
    years = store_result(
        compute_year_month_durations(read_table(spark, data_dir, "job_postings")),
        "years",
    )
    return refresh_year_durations(years, _read_delivered_postings(spark, data_dir))


def run_postings_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a postings table keyed by job link, then merge in the delivery, keeping the latest row per link."""
    table = KeyedTable(spark, new_output_path(spark, "postings"), ["job_link"])
    table.overwrite(get_latest_postings(read_table(spark, data_dir, "job_postings")))
    return merge_postings(table, _read_delivered_postings(spark, data_dir))


def run_exploded_skills_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploded skills table, then replace the skills for each job link in the delivery."""
    table = KeyedTable(spark, new_output_path(spark, "exploded_skills"), ["job_link"])
    stored_skills = exploded_skills(read_table(spark, data_dir, "job_skills"))
    table.overwrite(stored_skills.withColumn("origin", F.lit("stored")))
    delivery = parse_accepted_records(
        extract_archived_lines(read_table(spark, data_dir, "skill_csv_lines")),
        SKILLS_SCHEMA,
    )
    return replace_exploded_skills(table, delivery)
