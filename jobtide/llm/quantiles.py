"""Compute exact weighted quantiles without sorting a large group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup
from jobtide.workspace import materialize, release_materialized

BLOCK_BITS = 12


def hash_block(hash_col: Column | str) -> Column:
    """Bucket a 64-bit hash into one of ``2**BLOCK_BITS`` equal-width ranges."""
    return F.shiftright(hash_col, 64 - BLOCK_BITS)


def compute_weighted_cutoffs(
    df: DataFrame,
    key: str,
    order_col: str,
    block: Column,
    weight_col: str,
    target: Column,
) -> DataFrame:
    """Find the cutoff for each key where the cumulative weight, ordered by ``order_col``, is closest to ``target``.

    Returns the key, the ``order_col`` value at which the target is exceeded (``cut``), the number of rows with that
    value (``at_cut``), and how many of them are ``needed`` in addition to all preceding rows. Keys whose total weight
    does not exceed their target are omitted.

    ``block`` buckets ``order_col`` into ranges. Weights are summed per block first, so only the block containing the
    cutoff is sorted. Keys must not be null.
    """
    points = df.select(key, order_col, block, weight_col, target).toDF(
        key, "cut", "block", "weight", "goal"
    )
    cutoff_blocks = materialize(
        _find_cutoff_step(points, key, "block").select(key, "block", "goal")
    )
    cutoff_points = _find_cutoff_step(
        lookup(points.drop("goal"), cutoff_blocks, [key, "block"]), key, "cut"
    )
    rows_needed = F.round(F.col("goal") / F.col("weight") * F.col("at_cut")).cast(
        "long"
    )
    cutoffs = materialize(
        cutoff_points.select(key, "cut", "at_cut", rows_needed.alias("needed"))
    )
    release_materialized(cutoff_blocks)
    return cutoffs


def _find_cutoff_step(points: DataFrame, key: str, step_col: str) -> DataFrame:
    """Return each key's first step whose cumulative weight exceeds ``goal``, reducing ``goal`` by the prior weight."""
    steps = points.groupBy(key, "goal", step_col).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("at_cut")
    )
    prior_weight = F.sum("weight").over(
        Window.partitionBy(key).orderBy(step_col)
    ) - F.col("weight")
    return steps.withColumn("goal", F.col("goal") - prior_weight).filter(
        "goal >= 0 AND goal < weight"
    )
