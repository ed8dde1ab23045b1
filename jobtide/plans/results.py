"""Keyed result tables maintained by the batch layer and used to serve reports."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.tables import KeyedTable
from jobtide.workspace import new_output_path

RESULT_KEYS = {
    "locations": ["location_key"],
    "countries": ["search_country"],
    "cities": ["search_city"],
    "years": ["year"],
    "level_companies": ["job_level", "company"],
    "level_skills": ["job_level", "skill"],
}

# Stored alongside each mean duration so that reports can recompute it without floating-point error.
DURATION_TOTAL_COLUMNS = ("duration_sum", "duration_count")


def get_result_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    """Return the result table ``name`` under ``output_dir``."""
    return KeyedTable(spark, f"{output_dir}/{name}", RESULT_KEYS[name])


def store_result(
    rows: DataFrame, name: str, output_dir: str | None = None
) -> KeyedTable:
    """Upsert ``rows`` into result table ``name`` under ``output_dir``, which defaults to a new shared directory."""
    spark = rows.sparkSession
    return get_result_table(
        spark, output_dir or new_output_path(spark, "results"), name
    ).upsert(rows)
