"""Collaborative filtering recommendations from user feedback.

ALS learns latent factors for users and links, and k-means clusters the users, with the cluster count growing
with the user count. Candidates come from the link ranking of each user's cluster and are scored by popularity
in the cluster and cosine similarity to the user. Similarity can only lower a link's popularity score, so the
scan of a ranking stops once no remaining link could enter the user's top k.
"""

import datetime
import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.models import FEEDBACK_CUTOFF
from jobtide.operators.joins import lookup, repeated
from jobtide.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_exclusive_prefix_sum,
)
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import read_table
from jobtide.views import get_latest_reactions
from jobtide.workspace import materialize

# Implicit feedback weights. A skip is a weak positive signal, since users mostly view postings in their own field.
LIKE_POINTS = 3
SKIP_POINTS = 1

LATENT_DIMENSIONS = 20
GLOBAL_AUDIENCE_ID = -1

# Unseen links scored per recommendation in the first pass. Affects performance only, not the result.
CANDIDATES_PER_SLOT = 5

# Users are joined to rankings in pages of this many links, so candidates are not shuffled before scoring.
LINKS_PER_PAGE = 64

# Smoothing pseudo-count added to each audience size, so small clusters do not inflate link scores.
PRIOR_MEMBERS = 5

# ALS solves each user or link in a single task, so those with more votes than this are sharded.
VOTES_PER_SHARD = 10_000
_VOTES_PER_BLOCK = 5_000_000


class LatentFactors(NamedTuple):
    """Unit-length user factors (``taste``) and link factors (``appeal``), plus each user's cluster (``circle``)."""

    users: DataFrame
    links: DataFrame


def _with_shard_id(
    votes: DataFrame, key_col: str, hash_col: str, name: str, votes_per_shard: int
) -> DataFrame:
    """Assign each user or link shard a zero-based ID that is independent of input row order."""
    skewed_keys = (
        votes.groupBy(key_col)
        .agg(F.ceil(F.count("*") / votes_per_shard).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    shard = F.coalesce(F.pmod(F.xxhash64(hash_col), "parts"), F.lit(0))
    sharded = (
        lookup(votes, skewed_keys, [key_col], "left")
        .withColumn("part", shard)
        .drop("parts")
    )
    shard_ids = with_exclusive_prefix_sum(
        sharded.select(key_col, "part").distinct(), [key_col, "part"], F.lit(1), name
    )
    return materialize(
        lookup(sharded, shard_ids, [key_col, "part"])
        .withColumn(name, F.col(name).cast("int"))
        .drop("part")
    )


def _dot_product(vector: Column | str, other: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(vector, other, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _normalize_factors(
    factors: DataFrame, ratings: DataFrame, key_col: str, shard_id_col: str, name: str
) -> DataFrame:
    first_shard_factors = (
        ratings.groupBy(key_col)
        .agg(F.min(shard_id_col).alias("id"))
        .join(factors, "id")
    )
    with_norm = first_shard_factors.withColumn(
        "length", F.greatest(F.sqrt(_dot_product("features", "features")), F.lit(1e-30))
    )
    return with_norm.select(
        key_col,
        F.transform("features", lambda value: value / F.col("length")).alias(name),
    )


def learn_tastes(
    votes: DataFrame, seed: int = 42, votes_per_shard: int = VOTES_PER_SHARD
) -> LatentFactors:
    """Fit latent factors with ALS and cluster the users with k-means.

    ``votes`` must be non-empty, with one row of ``user_id``, ``job_link`` and ``points`` per vote.
    """
    ratings = _with_shard_id(votes, "user_id", "job_link", "user", votes_per_shard)
    ratings = _with_shard_id(ratings, "job_link", "user_id", "item", votes_per_shard)
    als = ALS(
        rank=LATENT_DIMENSIONS,
        maxIter=6,
        regParam=0.3,
        implicitPrefs=True,
        alpha=1.5,
        ratingCol="points",
        seed=seed,
    )
    model = als.setNumBlocks(max(4, ratings.count() // _VOTES_PER_BLOCK)).fit(ratings)
    link_factors = materialize(
        _normalize_factors(model.itemFactors, ratings, "job_link", "item", "appeal")
    )
    user_factors = materialize(
        _normalize_factors(
            model.userFactors, ratings, "user_id", "user", "taste"
        ).orderBy("user_id")
    )
    features = user_factors.withColumn("features", array_to_vector(F.col("taste")))
    kmeans = KMeans(
        k=max(2, math.isqrt(2 * user_factors.count())),
        maxIter=8,
        seed=seed,
        predictionCol="circle",
    )
    return LatentFactors(
        materialize(kmeans.fit(features).transform(features).drop("features")),
        link_factors,
    )


def _rank_links_by_audience(votes: DataFrame, user_clusters: DataFrame) -> DataFrame:
    """Rank the links each ``audience`` voted on by descending ``score``, with a zero-based ``position``.

    An audience is one cluster or all users. Only links liked by at least one user, in any cluster, are ranked.
    """
    audience = F.explode(F.array("circle", F.lit(GLOBAL_AUDIENCE_ID))).alias("audience")
    sizes = (
        user_clusters.select(audience)
        .groupBy("audience")
        .agg(F.count("*").alias("members"))
    )
    point_totals = (
        lookup(votes, user_clusters, ["user_id"])
        .select(audience, "job_link", "points")
        .groupBy("audience", "job_link")
        .agg(F.sum("points").alias("points"))
    )
    liked = lookup(
        point_totals,
        votes.filter("liked").select("job_link").distinct(),
        ["job_link"],
        "left_semi",
    )
    ranked = with_running_aggregates(
        materialize(liked).withColumns(
            {"behind": -F.col("points"), "lot": F.xxhash64("job_link")}
        ),
        keys=["audience"],
        order=["behind", "lot", "job_link"],
        block=F.struct("behind", F.shiftright("lot", 56)),
        position=RunningAggregate("sum", F.lit(1)),
    )
    score = F.col("points") / LIKE_POINTS / (F.col("members") + PRIOR_MEMBERS)
    with_sizes = lookup(ranked, F.broadcast(sizes), ["audience"])
    return with_sizes.select("audience", "position", "job_link", score.alias("score"))


def _extend_scan_ranges(
    scan_ranges: DataFrame, top_candidates: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the remaining ranges to scan, up to the last link that could match each user's ``k``-th best score."""
    score_stops = rankings.groupBy("audience", F.round("score", 9).alias("score")).agg(
        (F.max("position") + 1).alias("stop")
    )
    stops_by_audience = score_stops.groupBy("audience").agg(
        F.collect_list(F.struct("score", "stop")).alias("steps")
    )
    thresholds = top_candidates.filter(F.col("slot") == k).select(
        "user_id", F.col("score").alias("bar")
    )
    stop = F.array_max(
        F.filter("steps", lambda step: step["score"] >= F.col("bar"))["stop"]
    )
    joined = lookup(
        scan_ranges.drop("bar").join(thresholds, "user_id"),
        stops_by_audience,
        ["audience"],
    )
    remaining_ranges = joined.select(
        "user_id", "audience", "bar", F.col("stop").alias("start"), stop.alias("stop")
    )
    return remaining_ranges.filter("stop > start")


def _scan_ranked_links(scan_ranges: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the links in each user's ``[start, stop)`` range, dropping those below the ``bar`` threshold if set."""
    first_page = F.expr(f"start div {LINKS_PER_PAGE}")
    last_page = F.expr(f"(stop - 1) div {LINKS_PER_PAGE}")
    user_pages = repeated(scan_ranges, last_page - first_page + 1, "turn").withColumn(
        "page", first_page + F.col("turn")
    )
    # Force a sort-merge join: Spark's size estimate ignores the row expansion, so it would broadcast that side.
    ranking_pages = rankings.withColumn(
        "page", F.expr(f"position div {LINKS_PER_PAGE}")
    ).hint("merge")
    candidates = lookup(user_pages, ranking_pages, ["audience", "page"]).filter(
        "position >= start AND position < stop"
    )
    score = F.round(
        F.col("score") * (1 + F.least(_dot_product("taste", "appeal"), F.lit(1.0))) / 2,
        9,
    )
    return (
        candidates.withColumn("score", score)
        .filter("bar IS NULL OR score >= bar")
        .select("user_id", "job_link", "score")
    )


def collaborative_recommendations(
    feedback: DataFrame, k: int = 10, seed: int = 42
) -> DataFrame:
    """Recommend the top ``k`` links to each user with at least one like.

    Candidates are links that someone has liked and the user has not voted on.
    """
    points = F.when(F.col("liked"), LIKE_POINTS).otherwise(SKIP_POINTS)
    votes = materialize(get_latest_reactions(feedback).withColumn("points", points))
    if votes.isEmpty():
        return votes.selectExpr("user_id", "0 AS slot", "job_link", "0D AS score")
    factors = learn_tastes(votes, seed)
    rankings = materialize(
        lookup(
            _rank_links_by_audience(votes, factors.users.drop("taste")),
            factors.links.hint("merge"),
            ["job_link"],
        )
    )
    eligible_users = (
        votes.groupBy("user_id")
        .agg(F.count("*").alias("seen"), F.bool_or("liked").alias("likes"))
        .filter("likes")
    )

    def build_initial_ranges(users: DataFrame, num_candidates: int) -> DataFrame:
        bounds = [
            "double(NULL) AS bar",
            "0 AS start",
            f"seen + {num_candidates} AS stop",
        ]
        return users.selectExpr("user_id", "audience", *bounds)

    def score_unseen(
        scan_ranges: DataFrame, ranked_links: DataFrame = rankings
    ) -> DataFrame:
        scored = _scan_ranked_links(
            lookup(scan_ranges, factors.users.drop("circle"), ["user_id"]), ranked_links
        )
        return lookup(scored, votes.hint("merge"), ["user_id", "job_link"], "left_anti")

    def select_top_k(candidates: DataFrame) -> DataFrame:
        deduplicated = candidates.groupBy("user_id", "job_link").agg(
            F.max("score").alias("score")
        )
        return top_k_per_group(
            deduplicated, ["user_id"], [F.desc("score"), "job_link"], k, "slot"
        )

    user_clusters = factors.users.selectExpr("user_id", "circle AS audience")
    cluster_ranges = materialize(
        build_initial_ranges(
            eligible_users.join(user_clusters, "user_id"), CANDIDATES_PER_SLOT * k
        )
    )
    cluster_candidates = materialize(score_unseen(cluster_ranges))
    # Fall back to the global ranking only for users with fewer than k candidates from their cluster.
    fallback_users = eligible_users.join(
        cluster_candidates.groupBy("user_id").count().filter(F.col("count") >= k),
        "user_id",
        "left_anti",
    )
    global_ranges = materialize(
        build_initial_ranges(
            fallback_users.withColumn("audience", F.lit(GLOBAL_AUDIENCE_ID)), k
        )
    )
    top_candidates = materialize(
        select_top_k(
            cluster_candidates.union(
                score_unseen(
                    global_ranges,
                    rankings.filter(F.col("audience") == GLOBAL_AUDIENCE_ID),
                )
            )
        )
    )
    remaining_ranges = _extend_scan_ranges(
        cluster_ranges.union(global_ranges), top_candidates, rankings, k
    )
    return select_top_k(
        top_candidates.drop("slot").union(score_unseen(remaining_ranges))
    ).select("user_id", "slot", "job_link", "score")


def run_collaborative_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = FEEDBACK_CUTOFF
) -> DataFrame:
    """Train on likes and skips before ``cutoff`` and recommend ten unseen postings per user."""
    feedback = read_table(spark, data_dir, "feedback_events")
    return collaborative_recommendations(feedback.filter(F.col("event_time") < cutoff))
