"""Posting counts and rankings by company and job level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.ranking import top_k_overall, top_k_per_group, with_count_rank
from jobtide.plans.results import store_result
from jobtide.sources.datasets import read_table
from jobtide.workspace import materialize


def compute_company_counts_by_level(postings: DataFrame) -> DataFrame:
    """Count postings by job level and company."""
    return (
        postings.filter(F.col("job_level").isNotNull() & F.col("company").isNotNull())
        .groupBy("job_level", "company")
        .agg(F.count("*").alias("total_job_postings"))
    )


def get_top_companies_per_level(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies per job level from the output of ``compute_company_counts_by_level``."""
    return top_k_per_group(
        counts,
        ["job_level"],
        [F.desc("total_job_postings"), "company"],
        k,
        "company_rank",
    )


def get_top_company_levels_overall(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` (job level, company) pairs from the output of ``compute_company_counts_by_level``."""
    return top_k_overall(
        counts,
        [F.desc("total_job_postings"), "job_level", "company"],
        k,
        "overall_rank",
    )


def job_level_distribution(postings: DataFrame) -> DataFrame:
    """Compute each job level's posting count, share of postings with a non-null level, and distinct company count."""
    postings_with_level = postings.filter(F.col("job_level").isNotNull())
    level_stats = postings_with_level.groupBy("job_level").agg(
        F.count("*").alias("job_count"),
        F.count_distinct("company").alias("unique_companies"),
    )
    share = F.col("job_count") / postings_with_level.select(F.count("*")).scalar()
    return level_stats.select(
        "job_level", "job_count", share.alias("share"), "unique_companies"
    )


def compute_company_posting_totals(postings: DataFrame) -> DataFrame:
    """Compute each company's posting count, distinct job level count and rank. Equal posting counts share a rank."""
    totals = (
        postings.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("total_job_postings"),
            F.count_distinct("job_level").alias("level_count"),
        )
    )
    return with_count_rank(materialize(totals), "total_job_postings", "company_rank")


def run_company_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table of posting counts by job level and company."""
    counts = compute_company_counts_by_level(
        read_table(spark, data_dir, "job_postings")
    )
    return store_result(counts, "level_companies").read()


def run_top_companies_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by posting count for each job level."""
    return get_top_companies_per_level(
        compute_company_counts_by_level(read_table(spark, data_dir, "job_postings"))
    )


def run_top_company_levels_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (job level, company) pairs from the stored posting counts."""
    return get_top_company_levels_overall(run_company_counts_by_level(spark, data_dir))


def run_job_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of postings and companies across job levels."""
    return job_level_distribution(read_table(spark, data_dir, "job_postings"))


def run_company_posting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's total posting count and overall rank."""
    return compute_company_posting_totals(read_table(spark, data_dir, "job_postings"))
