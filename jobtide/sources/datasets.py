"""Read input tables from a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.sources.files import Folder
from jobtide.sources.tables import Table

TABLE_SCHEMAS = {
    "job_postings": schemas.POSTINGS_SCHEMA,
    "job_skills": schemas.SKILLS_SCHEMA,
    "employer_skill_tags": schemas.SKILL_TAGS_SCHEMA,
    "posting_csv_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "skill_csv_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "live_feed": schemas.FEED_SCHEMA,
    "feedback_events": schemas.FEEDBACK_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUESTS_SCHEMA,
}

# Micro-batch size limit when processing a backlog, in on-disk bytes per cluster core.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Maps input table names to the batch layer's staged table names.
_STAGED_TABLE_NAMES = {"job_postings": "postings", "job_skills": "skills"}


def get_staged_table(spark: SparkSession, tables_dir: str, name: str) -> Table:
    """Return the batch layer's staged ORC table for ``job_postings`` or ``job_skills``."""
    return Table(
        spark, f"{tables_dir}/{_STAGED_TABLE_NAMES[name]}", TABLE_SCHEMAS[name], "orc"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. For staged tables, ``data_dir`` may also be the batch layer's output directory."""
    if name in _STAGED_TABLE_NAMES and not Folder(spark, data_dir).exists(
        f"{name}.parquet"
    ):
        if (staged := get_staged_table(spark, data_dir, name)).exists():
            return staged.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_folder(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the schema of table ``name``."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table from the beginning, reading its files in place."""
    basename = f"{name}.parquet"
    # The file stream source accepts only directories and globs, so wrap a single file name in a glob.
    pattern = (
        f"{{{basename}}}" if Folder(spark, data_dir).is_file(basename) else basename
    )
    return stream_folder(spark, f"{data_dir}/{pattern}", name)
