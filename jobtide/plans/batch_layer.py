"""End-to-end batch layer job that loads delivered CSV files into staging tables and keyed result tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans.companies import compute_company_counts_by_level
from jobtide.plans.geography import (
    city_stats,
    compute_country_stats,
    compute_location_stats,
)
from jobtide.plans.results import store_result
from jobtide.plans.skills import compute_skill_counts_by_level
from jobtide.plans.staging import exploded_skills, load_csv
from jobtide.plans.timelines import compute_year_month_durations
from jobtide.schemas import POSTINGS_SCHEMA, SKILLS_SCHEMA
from jobtide.sources.datasets import read_table
from jobtide.sources.deliveries import restore_files
from jobtide.sources.tables import Table
from jobtide.workspace import new_output_path, run_concurrently

# The column in each result table that holds the count of postings or posting-skill pairs.
_COUNT_COLUMNS = {
    "locations": "job_count",
    "countries": "total_count",
    "cities": "total_count",
    "level_companies": "total_job_postings",
    "level_skills": "skill_count",
}


def build_batch_layer(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Stage the ``postings`` and ``skills`` CSV directories in ``input_dir`` and update all tables in ``output_dir``.

    Staging tables are overwritten and result tables are upserted. Each write is atomic and idempotent, so an
    interrupted job can safely be rerun. Returns the row count and count total of each stored table.
    """
    tables: dict[str, Table] = {}
    tables["postings"], tables["skills"] = run_concurrently(
        spark,
        lambda: load_csv(
            spark, f"{input_dir}/postings", POSTINGS_SCHEMA, f"{output_dir}/postings"
        ),
        lambda: load_csv(
            spark, f"{input_dir}/skills", SKILLS_SCHEMA, f"{output_dir}/skills"
        ),
    )
    postings = tables["postings"].read()
    skills = tables["skills"].read()
    results = {
        "level_skills": compute_skill_counts_by_level(postings, skills),
        "locations": compute_location_stats(postings),
        "countries": compute_country_stats(postings),
        "cities": city_stats(postings),
        "years": compute_year_month_durations(postings),
        "level_companies": compute_company_counts_by_level(postings),
    }
    writes = {
        name: functools.partial(store_result, df, name, output_dir)
        for name, df in results.items()
    }
    exploded_table = Table(spark, f"{output_dir}/exploded_skills")
    writes["exploded_skills"] = functools.partial(
        exploded_table.overwrite, exploded_skills(skills)
    )
    tables.update(zip(writes, run_concurrently(spark, *writes.values())))
    return functools.reduce(
        DataFrame.unionByName,
        [_summarize_table(name, table) for name, table in tables.items()],
    )


def _summarize_table(name: str, table: Table) -> DataFrame:
    count_col = _COUNT_COLUMNS.get(name)
    total = (
        F.coalesce(F.sum(count_col), F.lit(0))
        if count_col
        else F.lit(None).cast("bigint")
    )
    return table.read().agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total.alias("count_total"),
    )


def run_batch_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch layer on the archived delivery and report the size of every output table."""
    work_dir = new_output_path(spark, "batch_layer")
    run_concurrently(
        spark,
        lambda: restore_files(
            read_table(spark, data_dir, "posting_csv_lines"), f"{work_dir}/csv/postings"
        ),
        lambda: restore_files(
            read_table(spark, data_dir, "skill_csv_lines"), f"{work_dir}/csv/skills"
        ),
    )
    return build_batch_layer(spark, f"{work_dir}/csv", f"{work_dir}/tables")
