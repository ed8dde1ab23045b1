"""Engagement metrics for companies, skills and postings, based on users' latest likes and skips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.cooccurrence import count_co_occurrences
from jobtide.operators.graph import symmetrize_pairs
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings, build_skill_chunks, get_latest_reactions
from jobtide.workspace import materialize


def _vote_count_aggregates() -> list[Column]:
    return [
        F.count_if("liked").alias("like_count"),
        F.count_if(~F.col("liked")).alias("skip_count"),
    ]


def compute_company_feedback_rates(
    feedback: DataFrame, postings: DataFrame
) -> DataFrame:
    """Aggregate the latest reactions by company: likes, skips, like rate, and distinct user and posting counts."""
    posting_companies = get_current_postings(postings, "company").filter(
        F.col("company").isNotNull()
    )
    return (
        lookup(get_latest_reactions(feedback), posting_companies, ["job_link"])
        .groupBy("company")
        .agg(
            *_vote_count_aggregates(),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("job_link").alias("posting_count"),
        )
        .withColumn(
            "like_rate",
            F.col("like_count") / (F.col("like_count") + F.col("skip_count")),
        )
    )


def build_user_skill_profiles(
    feedback: DataFrame, skills: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` skills, ranked by most liked postings, then by fewest skipped postings."""
    reaction_counts = (
        lookup(get_latest_reactions(feedback), build_skill_chunks(skills), ["job_link"])
        .select("user_id", F.explode("skills").alias("skill"), "liked")
        .groupBy("user_id", "skill")
        .agg(*_vote_count_aggregates())
        .filter(F.col("like_count") > 0)
    )
    return top_k_per_group(
        reaction_counts,
        ["user_id"],
        [F.desc("like_count"), "skip_count", "skill"],
        k,
        "skill_rank",
    )


def find_co_liked_postings(
    feedback: DataFrame, k: int = 5, min_shared_users: int = 2
) -> DataFrame:
    """Return each posting's top ``k`` neighbours by Jaccard similarity of the users who like them.

    Pairs are generated once per ``audience``: a group of postings with the same like count and the same users,
    ignoring users with only one like. Postings in an audience tie on every metric, so only the first ``k + 1`` are
    candidates. This also prevents a pair explosion when two bots like many of the same postings.
    """
    likes = materialize(
        get_latest_reactions(feedback).filter("liked").select("user_id", "job_link")
    )
    eligible_likes = lookup(
        likes,
        likes.groupBy("user_id").count().filter("count > 1"),
        ["user_id"],
        "left_semi",
    )
    # Fingerprint the set of users with two independent hashes.
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "user_id")).alias(f"hash_{seed}")
        for seed in range(2)
    ]
    fingerprints = eligible_likes.groupBy("job_link").agg(
        *hashes, F.count("*").alias("sharers")
    )
    posting_audiences = materialize(
        fingerprints.filter(F.col("sharers") >= min_shared_users)
        .join(likes.groupBy("job_link").agg(F.count("*").alias("fans")), "job_link")
        .select(
            "job_link",
            F.struct("hash_0", "hash_1", "sharers", "fans").alias("audience"),
        )
    )
    candidates = materialize(
        top_k_per_group(posting_audiences, ["audience"], ["job_link"], k + 1, "place")
    )
    representatives = candidates.filter("place = 1")
    audience_users = materialize(
        lookup(eligible_likes, representatives, ["job_link"]).select(
            "user_id", "audience"
        )
    )
    pairs = count_co_occurrences(
        audience_users, "user_id", "audience", min_shared_users
    ).select("item_a", "item_b", "pair_count")
    neighbours = (
        symmetrize_pairs(
            pairs.toDF("audience", "other", "shared_users"), "audience", "other"
        )
        .union(representatives.select("audience", "audience", "audience.sharers"))
        .withColumn(
            "similarity",
            F.expr("shared_users / (audience.fans + other.fans - shared_users)"),
        )
    )
    neighbour_links = lookup(
        neighbours,
        candidates.selectExpr("audience AS other", "job_link AS other_link"),
        ["other"],
    )
    order_by = [F.desc("similarity"), F.desc("shared_users"), "other_link"]
    matches = lookup(
        posting_audiences,
        top_k_per_group(neighbour_links, ["audience"], order_by, k + 1),
        ["audience"],
    )
    non_self_matches = matches.filter("job_link != other_link").select(
        "job_link", "other_link", "shared_users", "similarity"
    )
    return top_k_per_group(non_self_matches, ["job_link"], order_by, k, "match_rank")


def run_company_feedback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reaction counts and the like rate for each company."""
    feedback = read_table(spark, data_dir, "feedback_events")
    return compute_company_feedback_rates(
        feedback, read_table(spark, data_dir, "job_postings")
    )


def run_user_skill_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's top ten skills from their feedback."""
    feedback = read_table(spark, data_dir, "feedback_events")
    return build_user_skill_profiles(
        feedback, read_table(spark, data_dir, "job_skills")
    )


def run_co_liked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-liked postings for each posting, ranked by Jaccard similarity."""
    return find_co_liked_postings(read_table(spark, data_dir, "feedback_events"))
