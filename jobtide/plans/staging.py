"""Staging: load raw CSV files into the columnar postings, skills and exploded-skills tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.functions.postings import to_boolean_flag, is_remote, extract_date
from jobtide.functions.text import trim_to_null
from jobtide.schemas import POSTINGS_SCHEMA, SKILLS_SCHEMA
from jobtide.sources.datasets import read_table
from jobtide.sources.deliveries import (
    filter_accepted,
    parse_lines,
    read_lines,
    extract_rejections,
    restore_files,
)
from jobtide.sources.tables import Table
from jobtide.views import get_current_postings, listed_items
from jobtide.workspace import (
    materialize,
    new_output_path,
    release_materialized,
    run_concurrently,
)

_DESCRIPTIVE_COLUMNS = (
    "job_title",
    "company",
    "job_location",
    "search_city",
    "search_country",
    "search_position",
    "job_level",
    "job_type",
)


def load_csv(
    spark: SparkSession,
    csv_dir: str,
    schema: StructType,
    table_path: str,
    existing: DataFrame | None = None,
) -> Table:
    """Overwrite an ORC table with the records in a CSV directory, plus the ``existing`` rows if given.

    Each line is parsed once. Malformed lines are written to ``<table_path>_rejects`` with their file and reason.
    """
    parsed = materialize(parse_lines(read_lines(spark, csv_dir), schema))
    records = (
        filter_accepted(parsed)
        if existing is None
        else existing.unionByName(filter_accepted(parsed))
    )
    table = Table(spark, table_path, schema, "orc")
    rejects = Table(spark, f"{table_path}_rejects")
    run_concurrently(
        spark,
        lambda: table.overwrite(records),
        lambda: rejects.overwrite(extract_rejections(parsed)),
    )
    release_materialized(parsed)
    return table


def exploded_skills(skills: DataFrame) -> DataFrame:
    """Explode each skill list into one row per item, preserving the raw values."""
    return skills.select("job_link", listed_items())


def typed_postings(postings: DataFrame) -> DataFrame:
    """Return the current row per link with trimmed text, parsed dates and booleans, and its duration."""
    first_seen = extract_date("first_seen")
    last_processed = extract_date("last_processed_time")
    return get_current_postings(postings).select(
        "job_link",
        *[trim_to_null(name).alias(name) for name in _DESCRIPTIVE_COLUMNS],
        first_seen.alias("first_seen_date"),
        last_processed.alias("last_processed_date"),
        F.datediff(last_processed, first_seen).alias("duration_days"),
        to_boolean_flag("got_summary").alias("got_summary"),
        to_boolean_flag("got_ner").alias("got_ner"),
        to_boolean_flag("is_being_worked").alias("is_open"),
        is_remote().alias("is_remote"),
    )


def store_typed_postings(postings: DataFrame, path: str) -> Table:
    """Overwrite the typed table, partitioned by ``first_seen_year`` and ``first_seen_month``.

    Rows with a null date get their own partition. The rebalance hint writes a small month as one file and
    splits a large month across tasks.
    """
    partition_cols = {
        "first_seen_year": F.year("first_seen_date"),
        "first_seen_month": F.month("first_seen_date"),
    }
    rebalanced = (
        typed_postings(postings)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    return Table(
        postings.sparkSession, path, partition_by=list(partition_cols)
    ).overwrite(rebalanced)


def _load_archive(
    spark: SparkSession, data_dir: str, archive: str, schema: StructType, name: str
) -> DataFrame:
    output_dir = new_output_path(spark, f"load_{name}")
    csv_dir = restore_files(read_table(spark, data_dir, archive), f"{output_dir}/csv")
    return load_csv(spark, csv_dir, schema, f"{output_dir}/{name}").read()


def run_load_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posting CSV files into an ORC table, quarantining malformed lines."""
    return _load_archive(
        spark, data_dir, "posting_csv_lines", POSTINGS_SCHEMA, "postings"
    )


def run_load_skills_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the skill CSV files into an ORC table, quarantining malformed lines."""
    return _load_archive(spark, data_dir, "skill_csv_lines", SKILLS_SCHEMA, "skills")


def run_explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the skill lists as a table with one row per listed item."""
    items = exploded_skills(read_table(spark, data_dir, "job_skills"))
    return (
        Table(spark, new_output_path(spark, "exploded_skills")).overwrite(items).read()
    )


def run_typed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one typed row per link, partitioned by month, for analysts."""
    table = store_typed_postings(
        read_table(spark, data_dir, "job_postings"),
        new_output_path(spark, "typed_postings"),
    )
    return table.read().drop(*table.partition_by)
