"""Posting statistics by location, city and country.

All queries use partial aggregation, so a heavily skewed location does not incur a disproportionate cost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import duration_days, is_remote, mean_days
from jobtide.operators.ranking import most_frequent_value
from jobtide.plans.results import DURATION_TOTAL_COLUMNS, store_result
from jobtide.sources.datasets import read_table
from jobtide.views import filter_postings_with_location

UNKNOWN_JOB_TYPE = "UNKNOWN"


def open_count() -> Column:
    """Return an aggregate expression that counts rows whose open flag is exactly 't'."""
    return F.count_if(F.col("is_being_worked") == "t").alias("open_count")


def _duration_aggregates() -> list[Column]:
    total = F.sum("duration")
    count = F.count("duration")
    return [
        mean_days(total, count).alias("avg_duration_days"),
        total.alias("duration_sum"),
        count.alias("duration_count"),
    ]


def compute_location_stats(
    postings: DataFrame, location: str = "job_location", rebalance: bool = False
) -> DataFrame:
    """Compute heat map metrics per location: posting count, mean duration, remote count and distinct companies.

    ``top_job_type`` is the maximum job type in code point order. For the most frequent job type, use
    ``get_most_common_job_type_by_location``.

    Set ``rebalance`` when the input comes directly from a large join. The aggregation then runs in a separate stage
    and does not compete with the join for memory. Each task handles whole locations or part of a skewed one.
    """
    enriched = filter_postings_with_location(postings, location).withColumns(
        {"duration": duration_days(), "remote": is_remote()}
    )
    if rebalance:
        enriched = enriched.hint("rebalance", "location_key")
    # Spark uses a sort aggregate for max over strings, so first reduce the rows with a single-scan hash aggregate.
    grouping_sets = [["location_key", "job_type"], ["location_key", "company"]]
    partial_aggregates = enriched.groupingSets(
        grouping_sets, "location_key", "job_type", "company"
    ).agg(
        (F.grouping("company") == 1).alias("by_type"),
        F.count("*").alias("job_count"),
        F.count_if("remote").alias("remote_job_count"),
        *_duration_aggregates(),
    )

    def sum_over_job_types(name: str) -> Column:
        return F.sum(F.when(F.col("by_type"), F.col(name))).alias(name)

    return partial_aggregates.groupBy("location_key").agg(
        sum_over_job_types("job_count"),
        mean_days(*map(sum_over_job_types, DURATION_TOTAL_COLUMNS)).alias(
            "avg_duration_days"
        ),
        *map(sum_over_job_types, DURATION_TOTAL_COLUMNS),
        sum_over_job_types("remote_job_count"),
        F.count("company").alias("unique_companies"),
        F.coalesce(F.max("job_type"), F.lit(UNKNOWN_JOB_TYPE)).alias("top_job_type"),
    )


def compute_area_stats(
    postings: DataFrame, area_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Compute open and total posting counts, any ``extra_aggregates`` and mean duration, grouped by ``area_column``."""
    return (
        postings.filter(F.col(area_column).isNotNull())
        .withColumn("duration", duration_days())
        .groupBy(area_column)
        .agg(
            open_count(),
            F.count("*").alias("total_count"),
            *extra_aggregates,
            *_duration_aggregates(),
        )
    )


def compute_country_stats(postings: DataFrame) -> DataFrame:
    return compute_area_stats(postings, "search_country")


def city_stats(postings: DataFrame) -> DataFrame:
    """Compute statistics by city name. Same-named cities in different countries are combined; see ``geography_rollup``."""
    return compute_area_stats(postings, "search_city")


def geography_rollup(postings: DataFrame) -> DataFrame:
    """Roll up statistics by (country, city), by country and overall. ``grain`` distinguishes subtotals from null keys."""
    company_stats = (
        postings.withColumn("duration", duration_days())
        .groupBy("search_country", "search_city", "company")
        .agg(F.count("*").alias("total_count"), open_count(), *_duration_aggregates())
    )
    aggregates = [
        F.coalesce(F.sum("total_count"), F.lit(0)).alias("total_count"),
        F.coalesce(F.sum("open_count"), F.lit(0)).alias("open_count"),
        F.count_distinct("company").alias("unique_companies"),
        mean_days(F.sum("duration_sum"), F.sum("duration_count")).alias(
            "avg_duration_days"
        ),
    ]
    grain = (
        F.when(F.grouping("search_city") == 1, "country")
        .otherwise("city")
        .alias("grain")
    )
    group_columns = ["search_country", "search_city"]
    area_stats = company_stats.groupingSets(
        [group_columns, ["search_country"]], *group_columns
    ).agg(grain, *aggregates)
    # Unlike an empty grouping set, a global aggregate returns a grand total row even for empty input.
    grand_total = company_stats.agg(F.lit("all").alias("grain"), *aggregates)
    return area_stats.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *group_columns, *grand_total.columns[1:]
    )


def get_most_common_job_type_by_location(postings: DataFrame) -> DataFrame:
    """Return the most frequent job type per location, breaking ties in ascending code point order."""
    type_counts = (
        filter_postings_with_location(postings)
        .groupBy("location_key", "job_type")
        .agg(F.count("*").alias("rows"))
    )
    return type_counts.groupBy("location_key").agg(
        F.sum("rows").alias("job_count"),
        F.coalesce(
            most_frequent_value("job_type", "rows"), F.lit(UNKNOWN_JOB_TYPE)
        ).alias("common_job_type"),
        F.max(F.when(F.col("job_type").isNull(), 0).otherwise(F.col("rows"))).alias(
            "type_count"
        ),
    )


def compute_location_employer_concentration(postings: DataFrame) -> DataFrame:
    """Compute each location's top employer, its share, and the Herfindahl-Hirschman index (sum of squared shares)."""
    company_counts = (
        filter_postings_with_location(postings)
        .filter(F.col("company").isNotNull())
        .groupBy("location_key", "company")
        .agg(F.count("*").alias("rows"))
    )
    total = F.sum("rows")
    return company_counts.groupBy("location_key").agg(
        total.alias("job_count"),
        most_frequent_value("company", "rows").alias("top_company"),
        (F.max("rows") / total).alias("top_share"),
        (F.sum(F.pow("rows", 2)) / F.pow(total, 2)).alias("concentration"),
    )


def run_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location heat map as a keyed table."""
    stats = compute_location_stats(read_table(spark, data_dir, "job_postings"))
    return store_result(stats, "locations").read().drop(*DURATION_TOTAL_COLUMNS)


def run_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table of open and total posting counts and mean duration per country."""
    stats = compute_country_stats(read_table(spark, data_dir, "job_postings"))
    return store_result(stats, "countries").read().drop(*DURATION_TOTAL_COLUMNS)


def run_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table of open and total posting counts and mean duration per city."""
    stats = city_stats(read_table(spark, data_dir, "job_postings"))
    return store_result(stats, "cities").read().drop(*DURATION_TOTAL_COLUMNS)


def run_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city statistics with country subtotals and a grand total."""
    return geography_rollup(read_table(spark, data_dir, "job_postings"))


def run_location_common_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent job type in each location."""
    return get_most_common_job_type_by_location(
        read_table(spark, data_dir, "job_postings")
    )


def run_location_employer_concentration(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute employer concentration for each location."""
    return compute_location_employer_concentration(
        read_table(spark, data_dir, "job_postings")
    )
