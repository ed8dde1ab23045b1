"""Skill demand by job level, location and year.

The stored counts use raw list items and do not deduplicate rows. The other reports count each current
posting once, with its skills trimmed and lowercased.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.postings import extract_date
from jobtide.functions.text import is_non_empty
from jobtide.operators.joins import find_skewed_keys, lookup, get_shuffle_partitions
from jobtide.operators.ranking import top_k_per_group
from jobtide.plans.results import store_result
from jobtide.sources.datasets import read_table
from jobtide.sources.tables import KeyedTable
from jobtide.views import (
    listed_items,
    filter_postings_with_location,
    build_posting_skill_chunks,
)
from jobtide.workspace import materialize, new_output_path


def compute_skill_counts_by_level(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count raw skill occurrences per job level, joining postings to skill lists on ``job_link``.

    Duplicate posting rows are pre-aggregated into a weight to avoid join fan-out. Lists are exploded after
    the join, so the shuffle carries one row per list rather than one per item.
    """
    level_weights = (
        postings.filter(F.col("job_link").isNotNull() & F.col("job_level").isNotNull())
        .groupBy("job_link", "job_level")
        .agg(F.count("*").alias("rows"))
    )
    return (
        lookup(
            skills.filter(F.col("job_skills").isNotNull()), level_weights, ["job_link"]
        )
        .select("job_level", listed_items(), "rows")
        .groupBy("job_level", "skill")
        .agg(F.sum("rows").alias("skill_count"))
        .select(F.concat("job_level", F.lit("_"), "skill").alias("table_id"), "*")
    )


def get_top_skills_by_level(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` skills per level from the output of ``compute_skill_counts_by_level``."""
    return top_k_per_group(counts, ["job_level"], [F.desc("skill_count"), "skill"], k)


def get_top_skills_for_level(counts: DataFrame, level: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` skills for ``level`` from the output of ``compute_skill_counts_by_level``."""
    level_counts = counts.filter(F.col("job_level") == level).select(
        "job_level", "skill", "skill_count"
    )
    return level_counts.orderBy(F.desc("skill_count"), "skill").limit(k)


def _compute_skill_demand(
    chunks: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute ``posting_count`` per group and skill, and ``group_size`` per group, in a single pass.

    A null sentinel skill is appended once per posting, so its count equals the group size.
    """
    skills_with_sentinel = F.expr("if(opens, concat(skills, array(NULL)), skills)")
    counts = materialize(
        chunks.filter(F.col(group_col).isNotNull())
        .select(group_col, F.explode(skills_with_sentinel).alias("skill"))
        .groupBy(group_col, "skill")
        .agg(F.count("*").alias("posting_count"))
    )
    sizes = counts.filter(F.col("skill").isNull()).select(
        group_col, F.col("posting_count").alias("group_size")
    )
    return counts.filter(F.col("skill").isNotNull()), sizes


def compute_clean_skill_counts_by_level(
    postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Count postings per level and skill. ``share`` is relative to the level's postings that have skills."""
    counts, sizes = _compute_skill_demand(
        build_posting_skill_chunks(postings, skills, "job_level"), "job_level"
    )
    share = F.col("posting_count") / F.col("group_size")
    return (
        lookup(counts, sizes, ["job_level"])
        .withColumn("share", share)
        .drop("group_size")
    )


def distinctive_skills_by_level(
    postings: DataFrame, skills: DataFrame, k: int = 10, min_postings: int = 5
) -> DataFrame:
    """Return the top ``k`` skills per level by ``lift``, the rate within the level divided by the overall rate."""
    counts, sizes = _compute_skill_demand(
        build_posting_skill_chunks(postings, skills, "job_level"), "job_level"
    )
    counts = counts.withColumnRenamed("posting_count", "level_count")
    overall_counts = counts.groupBy("skill").agg(
        F.sum("level_count").alias("overall_count")
    )
    exclusivity = F.col("level_count") / F.col("overall_count")
    ranked = top_k_per_group(
        lookup(
            counts.filter(F.col("level_count") >= min_postings),
            overall_counts,
            ["skill"],
        ),
        ["job_level"],
        [exclusivity.desc(), F.desc("level_count"), "skill"],
        k,
        "skill_rank",
    )
    lift = (
        exclusivity * sizes.select(F.sum("group_size")).scalar() / F.col("group_size")
    )
    return ranked.join(sizes, "job_level").select(
        "job_level",
        "skill",
        "level_count",
        "overall_count",
        lift.alias("lift"),
        "skill_rank",
    )


def _count_skills_by_salted_location(
    postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Compute ``posting_count`` per location, salt (``portion``) and skill. Unskewed locations have a null salt.

    Location-skill pairs rarely repeat within a join task, so each posting's skills are shuffled by location as
    a single string and counted afterwards. Skewed locations are salted by posting.
    """
    # Each task both aggregates and ranks, so halve the partition size. Four salt buckets per task balance the load.
    num_partitions = 2 * get_shuffle_partitions(postings.sparkSession)
    chunks = filter_postings_with_location(
        build_posting_skill_chunks(postings, skills, "job_location", hashed=False)
    )
    # Raw rows plus the extra chunks of skewed links give an upper bound on location size without running the join.
    location_keys = (
        filter_postings_with_location(postings)
        .select("location_key")
        .union(chunks.filter("NOT opens").select("location_key"))
    )
    # The minimum skill distinguishes a skewed link's chunks and, unlike skill order, is stable across task retries.
    salt = F.pmod(F.xxhash64("job_link", F.array_min("skills")), "portions")
    return (
        chunks.join(
            F.broadcast(
                find_skewed_keys(location_keys, "location_key", 4 * num_partitions)
            ),
            "location_key",
            "left",
        )
        .select(
            "location_key",
            salt.alias("portion"),
            F.array_join("skills", ",").alias("job_skills"),
        )
        .repartition(num_partitions, "location_key", "portion")
        .select("location_key", "portion", listed_items())
        .filter(is_non_empty("skill"))
        .groupBy("location_key", "portion", "skill")
        .agg(F.count("*").alias("posting_count"))
    )


def top_skills_by_location(
    postings: DataFrame, skills: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` skills per location by posting count.

    Unsalted locations are pruned to their top ``k`` early. Salted ones keep all partial counts for the final sum.
    """
    order = [F.desc("posting_count"), "skill"]
    local_rank = F.row_number().over(
        Window.partitionBy("location_key", "portion").orderBy(*order)
    )
    counts = (
        _count_skills_by_salted_location(postings, skills)
        .withColumn("place", local_rank)
        .filter((F.col("place") <= k) | F.col("portion").isNotNull())
        # Repartition first: map-side aggregation would use memory while barely reducing the row count.
        .repartition("location_key", "skill")
        .groupBy("location_key", "skill")
        .agg(F.sum("posting_count").alias("posting_count"))
    )
    return top_k_per_group(counts, ["location_key"], order, k, "skill_rank")


def skill_demand_by_year(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's yearly share of postings and its prior-year share (null if that year had no postings)."""
    chunks = build_posting_skill_chunks(postings, skills, "first_seen")
    counts, sizes = _compute_skill_demand(
        chunks.withColumn("posting_year", F.year(extract_date("first_seen"))),
        "posting_year",
    )
    previous_sizes = sizes.selectExpr(
        "posting_year + 1 AS posting_year", "group_size AS size_before"
    )
    previous_year_window = (
        Window.partitionBy("skill").orderBy("posting_year").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.sum("posting_count").over(previous_year_window), F.lit(0)
    )
    return lookup(
        counts, sizes.join(previous_sizes, "posting_year", "left"), ["posting_year"]
    ).select(
        "skill",
        "posting_year",
        "posting_count",
        (F.col("posting_count") / F.col("group_size")).alias("share"),
        (previous_count / F.col("size_before")).alias("previous_share"),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "job_postings"), read_table(
        spark, data_dir, "job_skills"
    )


def run_skill_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed table of skill counts per job level."""
    return store_result(
        compute_skill_counts_by_level(*_read_inputs(spark, data_dir)), "level_skills"
    ).read()


def run_top_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each level's five most requested skills, overwriting the table to remove stale rows."""
    top_skills = get_top_skills_by_level(
        compute_skill_counts_by_level(*_read_inputs(spark, data_dir))
    )
    return (
        KeyedTable(spark, new_output_path(spark, "top_skills"), ["table_id"])
        .overwrite(top_skills)
        .read()
    )


def run_entry_level_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five most requested entry-level skills from the stored counts."""
    return get_top_skills_for_level(
        run_skill_counts_by_level(spark, data_dir), "Entry level"
    )


def run_clean_skill_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalised, deduplicated skills per job level."""
    return compute_clean_skill_counts_by_level(*_read_inputs(spark, data_dir))


def run_distinctive_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten skills with the highest lift at each job level."""
    return distinctive_skills_by_level(*_read_inputs(spark, data_dir))


def run_top_skills_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most requested skills per location."""
    return top_skills_by_location(*_read_inputs(spark, data_dir))


def run_skill_demand_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year demand for each skill."""
    return skill_demand_by_year(*_read_inputs(spark, data_dir))
