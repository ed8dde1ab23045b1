"""Skill co-occurrence analysis: pairs, frequent itemsets, clusters and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.cooccurrence import count_co_occurrences
from jobtide.operators.graph import connected_components, page_rank
from jobtide.operators.itemsets import find_frequent_itemsets
from jobtide.sources.datasets import read_table
from jobtide.views import build_indexed_skill_chunks
from jobtide.workspace import materialize


def _explode_posting_skills(skills: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per ``posting`` and ``skill``, along with the total posting count."""
    chunks = materialize(build_indexed_skill_chunks(skills).drop("job_link"))
    return (
        chunks.select("posting", F.explode("skills").alias("skill")),
        chunks.filter("opens").count(),
    )


def compute_skill_pairs(skills: DataFrame, min_postings: int = 3) -> DataFrame:
    """Return skill pairs found in at least ``min_postings`` postings. ``lift`` is observed over expected count."""
    posting_skills, posting_count = _explode_posting_skills(skills)
    expected_count = F.col("count_a").cast("double") * F.col("count_b") / posting_count
    return (
        count_co_occurrences(posting_skills, "posting", "skill", min_postings)
        .withColumnsRenamed({"item_a": "skill_a", "item_b": "skill_b"})
        .withColumn("lift", F.col("pair_count") / expected_count)
    )


def compute_skill_centrality(pairs: DataFrame) -> DataFrame:
    """Run PageRank on the output of ``compute_skill_pairs``, weighting edges by co-occurrence count."""
    edges = pairs.selectExpr("skill_a AS src", "skill_b AS dst", "pair_count AS weight")
    return page_rank(edges).toDF("skill", "neighbour_count", "score")


def find_skill_clusters(pairs: DataFrame) -> DataFrame:
    """Find connected components over the ``compute_skill_pairs`` rows with Jaccard similarity of at least 0.1."""
    similar_pairs = pairs.filter("pair_count * 10 >= count_a + count_b - pair_count")
    edges = similar_pairs.selectExpr("skill_a AS src", "skill_b AS dst")
    return connected_components(edges).toDF("skill", "cluster_name", "cluster_size")


def find_skill_bundles(
    skills: DataFrame, min_postings: int = 10, support_denominator: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more skills.

    An itemset needs at least ``min_postings`` postings and a support of at least ``1 / support_denominator``.
    """
    posting_skills, posting_count = _explode_posting_skills(skills)
    min_count = max(min_postings, -(-posting_count // support_denominator))
    return (
        find_frequent_itemsets(posting_skills, "posting", "skill", min_count)
        .filter(F.size("itemset") >= 2)
        .select(
            F.array_join("itemset", ",").alias("bundle"),
            F.size("itemset").alias("bundle_size"),
            F.col("count").alias("posting_count"),
            F.try_divide("count", F.lit(posting_count)).alias("support"),
        )
    )


def run_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs."""
    return compute_skill_pairs(read_table(spark, data_dir, "job_skills"))


def run_skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score skills by their centrality in the co-occurrence graph."""
    return compute_skill_centrality(run_skill_pairs(spark, data_dir))


def run_skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills that tend to appear in the same postings."""
    return find_skill_clusters(run_skill_pairs(spark, data_dir))


def run_skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of skills that are frequently requested together."""
    return find_skill_bundles(read_table(spark, data_dir, "job_skills"))
