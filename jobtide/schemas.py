"""Explicit schemas for all job inputs. Schema inference is never used."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Posting columns, in the order used by the CSV files and the stored table.
POSTING_COLUMNS = (
    "job_link",
    "last_processed_time",
    "got_summary",
    "got_ner",
    "is_being_worked",
    "job_title",
    "company",
    "job_location",
    "first_seen",
    "search_city",
    "search_country",
    "search_position",
    "job_level",
    "job_type",
)
POSTING_FIELDS = POSTING_COLUMNS[1:]
FLAG_COLUMNS = ("got_summary", "got_ner", "is_being_worked")

# Deduplication key for feed records.
RECORD_KEY = ("msg_partition", "msg_offset")

POSTINGS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in POSTING_COLUMNS]
)

SKILLS_SCHEMA = (
    StructType().add("job_link", StringType()).add("job_skills", StringType())
)

SKILL_TAGS_SCHEMA = (
    StructType().add("job_link", StringType()).add("skill_tags", StringType())
)

ARCHIVED_LINES_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

FEED_SCHEMA = (
    StructType()
    .add("msg_key", StringType())
    .add("msg_value", StringType())
    .add("msg_partition", IntegerType())
    .add("msg_offset", LongType())
    .add("msg_time", TimestampType())
)

FEEDBACK_SCHEMA = (
    StructType()
    .add("event_id", LongType())
    .add("user_id", LongType())
    .add("job_link", StringType())
    .add("reaction", StringType())
    .add("event_time", TimestampType())
    .add("received_time", TimestampType())
)

LOOKUP_REQUESTS_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("report_kind", StringType())
    .add("lookup_key", StringType())
    .add("requested_at", TimestampType())
)
