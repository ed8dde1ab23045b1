"""Build a Spark session with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults, applied only if not already set by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return settings for local mode, where query planning and code generation dominate the run time."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def build_session(
    app_name: str = "jobtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, then apply any recommended settings that are still unset."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
