"""Unbiased random sampling of postings for each user.

Links are indexed, and each user traverses the indices with their own offset and stride. A prime modulus
ensures that every link is visited exactly once, so a user needs one step per slot and per skip.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import is_non_empty
from jobtide.operators.joins import lookup, repeated
from jobtide.operators.ordered import RunningAggregate, with_running_aggregates
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import read_table
from jobtide.workspace import materialize


def _index_links(postings: DataFrame, seed: int) -> DataFrame:
    """Assign each distinct link a zero-based ``position`` that depends only on the links and the seed."""
    links = postings.filter(is_non_empty("job_link")).select("job_link").distinct()
    indexed = with_running_aggregates(
        links.withColumn("lot", F.xxhash64(F.lit(seed), "job_link")),
        keys=[],
        order=["lot", "job_link"],
        block=F.shiftright("lot", 48),
        position=RunningAggregate("sum", F.lit(1)),
    )
    return materialize(indexed.drop("lot"))


def _prime_at_least(lower_bound: int) -> int:
    candidates = itertools.count(max(lower_bound, 2))
    return next(
        n
        for n in candidates
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def build_shuffled_recommendations(
    postings: DataFrame, feedback: DataFrame, k: int = 10, seed: int = 42
) -> DataFrame:
    """Sample ``k`` links per user, excluding any they have ever skipped. Deterministic for a given seed."""
    links = _index_links(postings, seed)
    link_count = links.count()
    modulus = _prime_at_least(link_count)

    def hash_user(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "user_id"), num_buckets)

    events = feedback.filter(F.col("user_id").isNotNull())
    is_skip = F.col("reaction") == "skip"
    users = events.groupBy("user_id").agg(F.count_if(is_skip).alias("skips"))
    skipped = (
        lookup(events.filter(is_skip), links, ["job_link"])
        .select("user_id", "position")
        .distinct()
    )
    steps = repeated(
        users,
        F.least(F.col("skips") + k + (modulus - link_count), F.lit(modulus)),
        "step",
    )
    step_offset = F.col("step").cast("decimal(18,0)") * (
        hash_user("stride", modulus - 1) + 1
    )
    candidates = (
        steps.withColumn(
            "position",
            F.pmod(hash_user("start", modulus) + step_offset, modulus).cast("bigint"),
        )
        .filter(F.col("position") < link_count)
        .join(skipped, ["user_id", "position"], "left_anti")
    )
    sampled = top_k_per_group(candidates, ["user_id"], ["step"], k, "slot")
    return lookup(sampled, links, ["position"]).select("user_id", "slot", "job_link")


def run_shuffled_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten random postings per user, excluding those they have skipped."""
    postings = read_table(spark, data_dir, "job_postings")
    return build_shuffled_recommendations(
        postings, read_table(spark, data_dir, "feedback_events")
    )
