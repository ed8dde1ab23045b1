"""Segment the job market by clustering postings that require similar skills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.clustering import cluster_sets
from jobtide.sources.datasets import read_table
from jobtide.views import build_indexed_skill_chunks
from jobtide.workspace import materialize


def posting_segments(
    skills: DataFrame, num_segments: int = 20, seed: int = 42
) -> DataFrame:
    """Return the ``skill_count`` and zero-based ``segment`` of each job link with at least one skill.

    Skill vectors are normalized so long and short lists have equal weight. Identical skill sets share a segment.
    """
    skill_chunks = materialize(build_indexed_skill_chunks(skills))
    posting_skills = skill_chunks.select("posting", F.explode("skills").alias("skill"))
    clusters = cluster_sets(
        posting_skills, "posting", "skill", num_segments, seed=seed
    ).toDF("posting", "skill_count", "segment")
    return (
        skill_chunks.filter("opens")
        .join(clusters.hint("merge"), "posting")
        .select("job_link", "skill_count", "segment")
    )


def run_posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into twenty segments by their required skills."""
    return posting_segments(read_table(spark, data_dir, "job_skills"))
