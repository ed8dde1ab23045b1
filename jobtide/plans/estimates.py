"""Approximate aggregations using mergeable sketches whose size is bounded regardless of data volume."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import duration_days, extract_date
from jobtide.sources.datasets import read_table
from jobtide.sources.tables import Table
from jobtide.views import filter_postings_with_location, explode_skill_mentions
from jobtide.workspace import new_output_path

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.1%.
COMPANY_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Number of intermediate merge groups for the per-task frequency sketches, so that no single task merges them all.
_MERGE_GROUPS = 64


def build_monthly_company_sketches(postings: DataFrame) -> DataFrame:
    """Build a posting count and HyperLogLog company sketch per location and month. Undated rows get a null month."""
    # Hash the company name because the sketch would otherwise ignore empty strings, as it does nulls.
    company_hash = F.when(F.col("company").isNotNull(), F.xxhash64("company"))
    return (
        filter_postings_with_location(postings)
        .groupBy(
            "location_key",
            F.trunc(extract_date("first_seen"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("job_count"),
            F.hll_sketch_agg(company_hash, COMPANY_SKETCH_BITS).alias("companies"),
        )
    )


def unique_companies(
    sketches: DataFrame, month_range: tuple[datetime.date, datetime.date] | None = None
) -> DataFrame:
    """Estimate distinct company counts per location and overall, optionally within an inclusive month range."""
    if month_range:
        sketches = sketches.filter(
            F.col("month_start").between(
                *(month.replace(day=1) for month in month_range)
            )
        )
    aggregates = [
        F.coalesce(F.sum("job_count"), F.lit(0)).alias("job_count"),
        F.hll_sketch_estimate(F.hll_union_agg("companies", True)).alias(
            "approx_companies"
        ),
    ]
    location_estimates = sketches.groupBy(
        F.lit("location").alias("grain"), "location_key"
    ).agg(*aggregates)
    return location_estimates.union(sketches.agg(F.lit("all"), F.lit(""), *aggregates))


def estimate_duration_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of posting duration per location."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_postings_with_location(postings)
        .withColumn("days", duration_days())
        .groupBy("location_key")
        .agg(
            F.count("days").alias("job_count"),
            *[
                quantiles[index].alias(f"p{percentile}_days")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .filter(F.col("job_count") > 0)
    )


def estimate_frequent_skills(
    skills: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Estimate, in one pass, mention counts for all skills with at least ``1 / support_denominator`` of mentions.

    Each task keeps a frequent-items sketch of ``10 * support_denominator`` counters. Counts are never
    underestimated, and are overestimated by less than half the reporting threshold.
    """
    num_counters = 10 * support_denominator
    sketches = (
        explode_skill_mentions(skills)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(skill, {num_counters}) AS sketch"),
            F.count("*").alias("mentions"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("mentions").alias("mentions"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * support_denominator}))",
            "mentions",
        )
        .filter(F.col("count") * support_denominator >= F.col("mentions"))
        .selectExpr("item AS skill", "count AS approx_mentions")
    )


def run_approx_unique_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly company sketches per location, then estimate distinct company counts from the sketches alone."""
    sketches = build_monthly_company_sketches(
        read_table(spark, data_dir, "job_postings")
    )
    return unique_companies(
        Table(spark, new_output_path(spark, "company_sketches"))
        .overwrite(sketches)
        .read()
    )


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of posting duration per location."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "job_postings"))


def run_approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent skills without counting the long tail."""
    return estimate_frequent_skills(read_table(spark, data_dir, "job_skills"))
