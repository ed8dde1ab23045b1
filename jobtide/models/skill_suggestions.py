"""Suggest skills for a posting based on similar earlier postings.

Each posting has several peer groups: same title, same search position, same level, and all postings. A skill's
score is the highest lower confidence bound on its rate across these groups. The overall top skills are therefore
among the per-group top skills, so a posting is never scored against the whole vocabulary.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import is_first_seen_before
from jobtide.functions.text import is_non_blank
from jobtide.models import POSTING_CUTOFF
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings, link_skills
from jobtide.workspace import materialize

_PEER_GROUP_COLUMNS = ("job_title", "search_position", "job_level")

# A skill's rate in a group is the Wilson lower bound at WILSON_Z_SCORE, smoothed by adding PRIOR_POSTINGS
# postings that lack the skill.
WILSON_Z_SCORE = 2.0
PRIOR_POSTINGS = 10


def _peer_group_ids() -> Column:
    """Return an array of a posting's peer group IDs, skipping groups whose column is blank."""
    group_ids = [
        F.when(is_non_blank(name), F.xxhash64(F.lit(name), F.lower(F.trim(name))))
        for name in _PEER_GROUP_COLUMNS
    ]
    return F.array_compact(F.array(F.lit(0).cast("bigint"), *group_ids))


def _wilson_lower_bound(count: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which keeps small samples from outweighing large ones."""
    margin = WILSON_Z_SCORE * F.sqrt(
        count / total * (total - count) + WILSON_Z_SCORE**2 / 4
    )
    return (count + WILSON_Z_SCORE**2 / 2 - margin) / (total + WILSON_Z_SCORE**2)


def _get_top_group_skills(
    train_postings: DataFrame, posting_skills: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most frequent skills in each peer group, with their ``rate``."""
    group = F.explode("groups").alias("group")
    skill_counts = (
        lookup(posting_skills, train_postings, ["job_link"])
        .select(group, "skill")
        .groupBy("group", "skill")
        .count()
    )
    group_sizes = (
        train_postings.select(group).groupBy("group").agg(F.count("*").alias("size"))
    )
    top_skills = top_k_per_group(
        skill_counts, ["group"], [F.desc("count"), "skill"], k
    ).join(group_sizes, "group")
    rate = _wilson_lower_bound(F.col("count"), F.col("size") + PRIOR_POSTINGS)
    return top_skills.select("group", "skill", rate.alias("rate"))


def suggest_skills(
    postings: DataFrame,
    skills: DataFrame,
    k: int = 10,
    cutoff: datetime.date = POSTING_CUTOFF,
) -> DataFrame:
    """Train on the skill lists of postings first seen before ``cutoff``, and suggest ``k`` skills for all others."""
    current = get_current_postings(postings, *_PEER_GROUP_COLUMNS, "first_seen")
    posting_skills = materialize(link_skills(skills))
    flagged = current.join(
        posting_skills.select("job_link", F.lit(True).alias("listed")).distinct(),
        "job_link",
        "left",
    )
    is_training = F.coalesce(
        is_first_seen_before(cutoff) & F.col("listed"), F.lit(False)
    )
    examples = materialize(
        flagged.select(
            "job_link", _peer_group_ids().alias("groups"), is_training.alias("known")
        )
    )
    unlabeled = examples.filter("NOT known")
    group_combinations = (
        unlabeled.select("groups").distinct().withColumn("group", F.explode("groups"))
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct(-F.col("rate"), "skill")))[
        "skill"
    ]
    suggestions = (
        lookup(
            group_combinations,
            _get_top_group_skills(examples.filter("known"), posting_skills, k),
            ["group"],
        )
        .groupBy("groups")
        .agg(F.slice(F.array_distinct(ranked_skills), 1, k).alias("suggested"))
    )
    exploded = lookup(unlabeled, suggestions, ["groups"]).select(
        "job_link", F.posexplode("suggested").alias("at", "skill")
    )
    return exploded.select("job_link", (F.col("at") + 1).alias("slot"), "skill")


def run_missing_skills_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten likely skills for newer postings and for those without a skill list."""
    return suggest_skills(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "job_skills"),
    )
