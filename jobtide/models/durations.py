"""Predict how long a posting will stay listed.

Position, level, job type, month, remote status and employer each have a multiplicative effect, fitted by regression
on log duration. Effects are stored in tables with one row per feature value, so values never collide.
The log transform targets the median, which is robust to the few postings that stay listed for months.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.postings import (
    duration_days,
    is_remote,
    is_first_seen_before,
    extract_date,
)
from jobtide.models import POSTING_CUTOFF
from jobtide.operators.joins import lookup
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings
from jobtide.workspace import materialize, replace_materialized

# Durations that are negative or exceed this limit come from invalid dates.
MAX_DAYS = 365

# Smoothing prior: the effect of an employer, position, etc. with this many postings is shrunk by half.
PRIOR_POSTINGS = 3

_FEATURE_COLUMNS = ("search_position", "job_level", "job_type", "month", "remote")


def _build_examples(postings: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return training examples labeled with ``log_days``, and examples to predict, where it is null."""
    first_seen = extract_date("first_seen")
    is_training = is_first_seen_before(cutoff) & duration_days().between(0, MAX_DAYS)
    return (
        get_current_postings(postings)
        .filter(is_training | (first_seen >= cutoff))
        .withColumns(
            {"month": F.month(first_seen).cast("string"), "remote": is_remote()}
        )
        .select(
            "job_link",
            F.struct(*_FEATURE_COLUMNS).alias("traits"),
            F.lower(F.trim("company")).alias("employer"),
            F.when(is_training, F.log1p(duration_days())).alias("log_days"),
        )
    )


def _fit_feature_effects(examples: DataFrame) -> DataFrame:
    """Return a ``prediction`` for each feature combination in ``traits``, fitted on one weighted row per combination.

    Features are fitted sequentially, each on the residuals of the previous ones.
    """
    aggregations = [
        F.count("log_days").alias("postings"),
        F.avg("log_days").alias("label"),
    ]
    global_mean = examples.agg(F.avg("log_days")).first()[0] or 0.0
    combinations = materialize(
        examples.groupBy("traits").agg(
            *aggregations, F.lit(global_mean).alias("prediction")
        )
    )
    effect = F.sum(F.col("postings") * (F.col("label") - F.col("prediction"))) / (
        F.sum("postings") + PRIOR_POSTINGS
    )
    for feature in _FEATURE_COLUMNS:
        # Wrap the join key in a struct to make the join null-safe.
        keyed = combinations.withColumn("value", F.struct(f"traits.{feature}"))
        fitted = lookup(
            keyed,
            keyed.groupBy("value").agg(F.coalesce(effect, F.lit(0.0)).alias("effect")),
            ["value"],
        )
        combinations = replace_materialized(
            combinations,
            fitted.withColumn("prediction", F.expr("prediction + effect")).select(
                combinations.columns
            ),
        )
    return combinations.select("traits", "prediction")


def predict_durations(
    postings: DataFrame, cutoff: datetime.date = POSTING_CUTOFF
) -> DataFrame:
    """Train on postings first seen before ``cutoff``, and return ``predicted_days`` for those first seen since."""
    examples = materialize(_build_examples(postings, cutoff))
    base_predictions = lookup(examples, _fit_feature_effects(examples), ["traits"])
    is_training = F.col("log_days").isNotNull()
    employer_effect = F.sum(F.col("log_days") - F.col("prediction")) / (
        F.count("*") + PRIOR_POSTINGS
    )
    employers = (
        base_predictions.filter(is_training)
        .groupBy("employer")
        .agg(employer_effect.alias("habit"))
    )
    days = F.expm1(F.col("prediction") + F.coalesce("habit", F.lit(0.0)))
    return lookup(
        base_predictions.filter(~is_training), employers, ["employer"], "left"
    ).select(
        "job_link",
        F.round(F.least(F.greatest(days, F.lit(0)), F.lit(MAX_DAYS)), 2).alias(
            "predicted_days"
        ),
    )


def run_posting_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many days the newer postings stay listed."""
    return predict_durations(read_table(spark, data_dir, "job_postings"))
