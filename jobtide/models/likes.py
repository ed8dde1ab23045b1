"""Predict the probability that a user likes a posting.

Historical votes are aggregated over several feature groups: by posting, by user, by level, and by user combined with
position, level or skill. The aggregates are tables, so they scale to any number of users. A logistic regression
with two weights per feature group converts them to a probability.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.models import FEEDBACK_CUTOFF
from jobtide.operators.joins import lookup, repartition_for_aggregation
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings, link_skills, get_latest_reactions, votes
from jobtide.workspace import materialize

# Grouping columns for each feature group. The final group, user and skill, is built separately.
_FEATURE_GROUPS = (
    ("job_link",),
    ("user_id",),
    ("job_level",),
    ("user_id", "search_position"),
    ("user_id", "job_level"),
)
_SKILL_GROUP_INDEX = len(_FEATURE_GROUPS)

# Smoothing prior: an aggregate with this many votes is shrunk halfway toward the overall like rate.
PRIOR_VOTES = 3


def _explode_feature_groups(examples: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one row per example and aggregation key (``tally``), with the key's feature group index (``angle``)."""
    group_keys = F.array(
        *[
            F.xxhash64(F.lit(group_index), *columns)
            for group_index, columns in enumerate(_FEATURE_GROUPS)
        ]
    )
    skill_entries = lookup(examples, skills, ["job_link"]).select(
        "example",
        "label",
        F.lit(_SKILL_GROUP_INDEX),
        F.xxhash64(F.lit(_SKILL_GROUP_INDEX), "user_id", "skill"),
    )
    return examples.select(
        "example", "label", F.posexplode(group_keys).alias("angle", "tally")
    ).union(skill_entries)


def _compute_leave_one_out_features(entries: DataFrame, like_rate: float) -> DataFrame:
    """Compute the smoothed deviation from ``like_rate`` and the log vote count per ``example`` and feature group.

    Each example's own vote is excluded from its aggregates to prevent target leakage.
    """
    num_entries = entries.count()
    labeled = repartition_for_aggregation(entries.dropna(), num_entries, "example")
    vote_counts = labeled.groupBy("tally").agg(
        F.count("*").alias("votes"), F.sum("label").alias("likes")
    )
    other_votes = F.coalesce("votes", F.lit(0)) - F.col("label").isNotNull().cast("int")
    other_likes = F.coalesce("likes", F.lit(0)) - F.coalesce("label", F.lit(0))
    metrics = [
        (other_likes - like_rate * other_votes) / (other_votes + PRIOR_VOTES),
        F.log1p(other_votes),
    ]
    features = [
        F.coalesce(F.avg(F.when(F.col("angle") == group_index, metric)), F.lit(0.0))
        for group_index in range(_SKILL_GROUP_INDEX + 1)
        for metric in metrics
    ]
    with_counts = repartition_for_aggregation(
        lookup(entries, vote_counts.hint("merge"), ["tally"], "left"),
        num_entries,
        "example",
    )
    return with_counts.groupBy("example", "label").agg(
        F.array(*features).alias("evidence")
    )


def predict_like_probabilities(
    feedback: DataFrame,
    postings: DataFrame,
    skills: DataFrame,
    cutoff: datetime.datetime = FEEDBACK_CUTOFF,
) -> DataFrame:
    """Train on votes before ``cutoff``, and return a ``like_probability`` for each vote at or after it."""
    train_votes = get_latest_reactions(feedback.filter(F.col("event_time") < cutoff))
    test_votes = (
        votes(feedback)
        .filter(F.col("event_time") >= cutoff)
        .select("event_id", "user_id", "job_link")
        .distinct()
    )
    pairs = train_votes.withColumn("label", F.col("liked").cast("int")).unionByName(
        test_votes, allowMissingColumns=True
    )
    link_hashes = materialize(
        votes(feedback).select(F.xxhash64("job_link").alias("link_hash")).distinct()
    )

    def filter_to_voted_links(df: DataFrame) -> DataFrame:
        """Semi-join on link hashes, which are much cheaper to broadcast than links. Later joins drop false positives."""
        return df.join(
            link_hashes, F.xxhash64("job_link") == F.col("link_hash"), "left_semi"
        )

    posting_features = get_current_postings(
        filter_to_voted_links(postings), "search_position", "job_level"
    )
    examples = materialize(
        lookup(pairs, posting_features, ["job_link"], "left").withColumn(
            "example", F.monotonically_increasing_id()
        )
    )
    unlabeled = examples.filter(F.col("label").isNull()).drop("label")
    num_labeled, num_likes = examples.agg(F.count("label"), F.count_if("liked")).first()
    like_rate = (num_likes + 1) / (num_labeled + 2)
    if num_likes in (0, num_labeled):
        return unlabeled.select(
            *test_votes.columns, F.lit(like_rate).alias("like_probability")
        )
    entries = materialize(
        _explode_feature_groups(
            examples,
            link_skills(materialize(filter_to_voted_links(skills))).hint("merge"),
        )
    )
    features = materialize(
        _compute_leave_one_out_features(entries, like_rate)
    ).withColumn("features", array_to_vector(F.col("evidence")))
    model = LogisticRegression(regParam=10 / num_labeled, maxIter=15).fit(
        features.dropna(subset="label")
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    predictions = model.transform(features.filter(F.col("label").isNull()))
    return unlabeled.join(predictions, "example").select(
        *test_votes.columns, probability.alias("like_probability")
    )


def run_like_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feedback events with the probability of a like, using a model trained on earlier events."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("feedback_events", "job_postings", "job_skills")
    ]
    return predict_like_probabilities(*tables)
