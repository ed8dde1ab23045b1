"""Predict a posting's job level from its title, job type and skills using naive Bayes.

The model is a table of counts per term and level. Postings are scored by joining against it, so there is no limit on
the number of terms or levels.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import is_first_seen_before
from jobtide.functions.text import is_non_empty
from jobtide.models import POSTING_CUTOFF
from jobtide.operators.joins import lookup, repartition_for_aggregation
from jobtide.operators.ranking import most_frequent_value
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings, build_skill_chunks
from jobtide.workspace import materialize

# Smoothing pseudo-count added to each term, split across levels in proportion to their share of all term occurrences.
# This down-weights rare terms without dropping them.
PRIOR_MENTIONS = 10


def _extract_terms(current: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the ``terms`` of each ``posting`` in one or more rows, with ``level`` set only for training examples."""
    # Uppercase the title and job type tokens so they do not collide with skills.
    tokens = F.split(
        F.upper(F.concat_ws(" ", "job_title", "job_type")), r"[^\p{L}\p{N}]+"
    )
    skill_terms = lookup(build_skill_chunks(skills), current, ["job_link"]).select(
        "posting", "level", "skills"
    )
    return current.select("posting", "level", tokens.alias("terms")).union(skill_terms)


def predict_levels(
    postings: DataFrame, skills: DataFrame, cutoff: datetime.date = POSTING_CUTOFF
) -> DataFrame:
    """Train on labeled postings first seen before ``cutoff``, and predict the level of all others.

    Each posting gets the highest-scoring level it shares a term with, falling back to the most frequent level.
    """
    label = F.when(
        is_first_seen_before(cutoff) & is_non_empty("job_level"), F.col("job_level")
    )
    current = get_current_postings(
        postings, "job_title", "first_seen", "job_level", "job_type"
    )
    current = current.select("job_link", "job_title", "job_type", label.alias("level"))
    current = materialize(
        current.withColumn("posting", F.monotonically_increasing_id())
    )
    terms = materialize(_extract_terms(current, skills))
    term = F.explode("terms").alias("term")
    term_counts = materialize(
        terms.dropna(subset="level")
        .select(term, "level")
        .groupBy("term", "level")
        .count()
    )
    posting_counts = (
        current.dropna(subset="level")
        .groupBy("level")
        .agg(F.count("*").alias("postings"))
    )
    term_totals = term_counts.groupBy("level").sum("count").toDF("level", "mentions")
    share = F.col("mentions") / term_counts.select(F.sum("count")).scalar()
    level_stats = materialize(
        posting_counts.join(term_totals, "level").withColumn("share", share)
    )
    # Log-likelihood ratio of a term for this level, relative to a level it never occurred with.
    log_ratio = F.log1p(F.col("count") / (PRIOR_MENTIONS * F.col("share"))).cast(
        "decimal(18,9)"
    )
    model = lookup(term_counts, level_stats, ["level"]).select(
        "term", "level", "postings", log_ratio.alias("evidence")
    )
    unlabeled_terms = terms.filter(F.col("level").isNull())
    num_groups = current.filter(F.col("level").isNull()).count() * level_stats.count()
    posting_terms = repartition_for_aggregation(
        unlabeled_terms, num_groups, "posting"
    ).select("posting", term)
    # If the model is broadcast, the terms keep their partitioning and Spark skips the second shuffle.
    best_levels = (
        repartition_for_aggregation(
            lookup(posting_terms, materialize(model), ["term"]), num_groups, "posting"
        )
        .groupBy("posting", "level", "postings")
        .agg((F.log("postings") + F.sum("evidence")).alias("score"))
        .groupBy("posting")
        .agg(most_frequent_value("level", "score").alias("likeliest"))
    )
    predicted_level = F.coalesce(
        "likeliest",
        level_stats.select(most_frequent_value("level", "postings")).scalar(),
    )
    unlabeled = current.filter(F.col("level").isNull()).join(
        best_levels.hint("merge"), "posting", "left"
    )
    return unlabeled.select("job_link", predicted_level.alias("predicted_level"))


def run_job_level_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict job levels to impute missing values and validate the levels of new postings."""
    return predict_levels(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "job_skills"),
    )
