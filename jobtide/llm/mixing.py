"""Mix sources according to target weights, with a cap on the epochs per source.

Capped water-filling sets each source's target word count. Each source is repeated for as many full epochs as fit,
and the remainder is sampled in a seeded random order. Only built-in Spark expressions are used. Sources stay in a
DataFrame, so there can be any number of them, and no source needs a full sort.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import null_to_empty, row_struct, word_count
from jobtide.llm.quantiles import hash_block, compute_weighted_cutoffs
from jobtide.operators.joins import lookup
from jobtide.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_exclusive_prefix_sum,
)
from jobtide.workspace import materialize, release_materialized

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources ordered by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_exclusive_prefix_sum(
            flagged, ["unnamed", "source"], F.lit(1), "rank"
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


class MixConfig(NamedTuple):
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``.

    Sizes are word counts, and null text counts as 0. Each source's output is within half a document of its target,
    even with duplicate rows. Null is treated as a separate source. Sources with no words or no positive weight get
    no copies. If the caps make the requested volume unreachable, all remaining sources are filled to their caps.
    """
    sizes = materialize(
        docs.select(
            "doc_id", *_sampling_columns(config), word_count("text").alias("size")
        )
    )
    planned = _with_copy_counts(sizes, _compute_quotas(sizes, config))
    return planned.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by the copy count that ``plan_mix`` reports, dropping rows with zero copies."""
    sizes = materialize(
        docs.select(*_sampling_columns(config), word_count("text").alias("size"))
    )
    quotas = _compute_quotas(sizes, config)
    release_materialized(sizes)
    planned = _with_copy_counts(
        docs.select(row_struct(), *_sampling_columns(config)), quotas
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return a null-safe join key (the source wrapped in a struct) and a seeded hash that sets the sampling order."""
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", null_to_empty("text"))
    return [
        F.struct(F.col("source").alias("source")).alias("origin"),
        sample_hash.alias("draw"),
    ]


def water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count computed from each source's ``source_size`` and ``weight``.

    All sources share one level, in words per unit of weight. Sources that exceed their cap are clamped and the
    excess is redistributed to the others. This repeats until no more sources are clamped.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = level * weight >= cap
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            volume * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = max(level, remaining_words / uncapped_weight)
        prev_capped_count = capped_count


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the sampling cutoff (``cut``) for its final partial epoch."""
    totals = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = materialize(config.weighting(totals))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(sources, config.volume, config.max_epochs).withColumn(
        "epochs", epochs
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    candidates = lookup(sizes, targets.filter(remainder > 0), ["origin"])
    cutoffs = compute_weighted_cutoffs(
        candidates, "origin", "draw", hash_block("draw"), "size", remainder
    )
    quotas = materialize(
        targets.drop("source", "weight").join(cutoffs, "origin", "left")
    )
    release_materialized(sources, cutoffs)
    return quotas


def _with_copy_counts(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``copies``. Duplicate rows share a hash, so they are numbered to break ties when a cutoff splits them."""
    splits_duplicates = F.col("needed").between(1, F.col("at_cut") - 1)
    numbered = lookup(df, quotas, ["origin"]).withColumn(
        "repeat", F.lit(0).cast("long")
    )
    if not quotas.filter(splits_duplicates).isEmpty():
        is_tied = F.coalesce(
            splits_duplicates & (F.col("draw") == F.col("cut")), F.lit(False)
        )
        ties = materialize(
            numbered.filter(is_tied)
            .drop("repeat")
            .withColumn("id", F.monotonically_increasing_id())
        )
        ranked_ties = with_running_aggregates(
            ties,
            ["origin"],
            ["id"],
            F.shiftright("id", 16),
            repeat=RunningAggregate("sum", F.lit(1)),
        )
        numbered = numbered.filter(~is_tied).unionByName(ranked_ties.drop("id"))
    is_sampled = (F.col("draw") < F.col("cut")) | (F.col("draw") == F.col("cut")) & (
        F.col("repeat") < F.col("needed")
    )
    return numbered.withColumn(
        "copies", (F.col("epochs") + F.when(is_sampled, 1).otherwise(0)).cast("int")
    )
