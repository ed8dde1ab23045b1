"""Data quality reports on deliveries, stored tables and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.functions.postings import extract_date
from jobtide.operators.ordered import RunningAggregate, with_running_aggregates
from jobtide.operators.ranking import most_frequent_value
from jobtide.schemas import POSTING_COLUMNS, POSTINGS_SCHEMA, RECORD_KEY, SKILLS_SCHEMA
from jobtide.sources.datasets import read_table
from jobtide.sources.deliveries import extract_archived_lines, with_csv_fields

# A feed partition is scanned in blocks of about a million offsets.
OFFSET_BLOCK_BITS = 20


def audit_delivery(lines: DataFrame, schema: StructType, dataset: str) -> DataFrame:
    """Validate each CSV file's header against the schema and count its data lines by category."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in schema.fieldNames())
    field_count = F.size("fields")
    category = (
        F.when(F.col("is_header"), "header")
        .when(F.col("defect").isNotNull(), F.col("defect"))
        .when(field_count < len(schema), "short")
        .when(field_count > len(schema), "long")
        .otherwise("complete")
    )
    categories = ("complete", "short", "long", "malformed", "empty")
    return (
        with_csv_fields(lines)
        .withColumn("kind", category)
        .groupBy(F.lit(dataset).alias("dataset"), "file_name")
        .agg(
            F.bool_or(
                F.col("is_header") & F.col("line_text").rlike(rf"\A{header_pattern}\z")
            ).alias("header_ok"),
            F.count_if(~F.col("is_header")).alias("data_lines"),
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_lines")
                for name in categories
            ],
        )
    )


def postings_column_profile(postings: DataFrame) -> DataFrame:
    """Profile every column in one scan: null, blank, distinct and invalid date counts, max length and mode."""
    value_counts = (
        postings.unpivot([], list(POSTING_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # A zero-count placeholder row keeps each column in the report when the table is empty.
    placeholders = postings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(POSTING_COLUMNS))), F.lit(None), F.lit(0)
    )
    value = F.col("value")
    is_date_column = F.col("column_name").isin("first_seen", "last_processed_time")

    def row_count_if(condition):
        return F.when(condition, F.col("rows")).otherwise(0)

    is_invalid_date = is_date_column & value.isNotNull() & extract_date(value).isNull()
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count_if(value.isNull())).alias("null_count"),
            F.sum(row_count_if(F.trim(value) == "")).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent_value("value", "rows").alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
            F.when(is_date_column, F.sum(row_count_if(is_invalid_date))).alias(
                "bad_date_count"
            ),
        )
    )


def skills_link_audit(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the job links that do not have exactly one posting row and one skills row."""
    tagged_links = postings.select("job_link", F.lit(True).alias("is_posting")).union(
        skills.select("job_link", F.lit(False))
    )
    problem = (
        F.when(F.col("posting_rows") == 0, "no_posting")
        .when(F.col("skill_rows") == 0, "no_skills")
        .when(F.greatest("posting_rows", "skill_rows") > 1, "repeated")
    )
    return (
        tagged_links.filter(F.col("job_link").isNotNull())
        .groupBy("job_link")
        .agg(
            F.count_if("is_posting").alias("posting_rows"),
            F.count_if(~F.col("is_posting")).alias("skill_rows"),
        )
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def feed_offset_audit(
    feed: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Count missing offsets, redelivered rows and late (out-of-order) records per feed partition."""
    records = feed.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("copies"), F.min("msg_time").alias("msg_time")
    )
    with_running_max = with_running_aggregates(
        records,
        keys=["msg_partition"],
        order=["msg_offset"],
        block=F.shiftright("msg_offset", block_bits),
        offset_before=RunningAggregate("max", "msg_offset"),
        latest_before=RunningAggregate("max", "msg_time"),
    )
    gap_size = F.coalesce(F.col("msg_offset") - F.col("offset_before") - 1, F.lit(0))
    return with_running_max.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("record_count"),
        F.sum(F.col("copies") - 1).alias("redelivered_rows"),
        F.sum(gap_size).alias("missing_offsets"),
        F.count_if(gap_size > 0).alias("gap_count"),
        F.count_if(F.col("msg_time") < F.col("latest_before")).alias("late_records"),
    )


def run_csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and the lines of every delivered CSV file before it is loaded."""
    postings = extract_archived_lines(read_table(spark, data_dir, "posting_csv_lines"))
    skills = extract_archived_lines(read_table(spark, data_dir, "skill_csv_lines"))
    return audit_delivery(postings, POSTINGS_SCHEMA, "postings").unionByName(
        audit_delivery(skills, SKILLS_SCHEMA, "skills")
    )


def run_postings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the postings table."""
    return postings_column_profile(read_table(spark, data_dir, "job_postings"))


def run_skills_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job links whose missing or duplicate rows distort skill counts."""
    return skills_link_audit(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "job_skills"),
    )


def run_feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed partition for gaps, redeliveries and late records."""
    return feed_offset_audit(read_table(spark, data_dir, "live_feed"))
