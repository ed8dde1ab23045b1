"""Exact Jaccard similarity join on sets, without an all-pairs comparison.

With tokens sorted by ascending frequency, two similar sets must share several tokens in their prefixes (prefix
filtering). Each combination of those tokens is hashed into a signature, and only sets that share a signature are
compared. Single-token signatures would yield too many candidates; five rare tokens seldom co-occur by chance.
False positives still grow quadratically with the number of sets, so a 64-bit sketch prunes them before the shuffle.
"""

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup, repartition_for_fanout
from jobtide.workspace import materialize

MAX_SIGNATURE_TOKENS = 5

# Larger sets use shorter signatures to stay within this many signatures per token.
SIGNATURES_PER_TOKEN = 16

_MAX_SET_SIZE = 2**31


class _SizeTier(NamedTuple):
    """The signature ``width``, in tokens, for pairs whose smaller set has ``smallest`` to ``largest`` tokens."""

    smallest: int
    largest: int
    width: int


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unique pair (``id``, ``other``) in the same scope whose ``similarity`` is at least ``threshold``.

    ``sets`` has a numeric ``id``, a ``scope`` and distinct ``tokens``. It is scanned several times, so it
    should be materialized. Identical sets should be deduplicated first.
    """
    signatures = materialize(_generate_signatures(sets, threshold))
    return _filter_matching_pairs(
        _find_candidate_pairs(signatures.filter("as_smaller"), signatures, threshold),
        sets,
        threshold,
    )


def find_spanning_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of the pairs from ``find_similar_pairs`` that yields the same connected components.

    All sets with a given signature are first compared with one pivot set. Those that match are connected through
    the pivot and need not be compared with each other, so a cluster of near-duplicates takes linear work.
    """
    signatures = materialize(_generate_signatures(sets, threshold))
    pivots = (
        signatures.filter("as_smaller")
        .groupBy("signature")
        .agg(F.min("id").alias("other"))
    )
    pivot_pairs = lookup(signatures, pivots, ["signature"]).filter(
        F.col("id") != F.col("other")
    )
    scored = materialize(_score_pairs(pivot_pairs, sets, threshold))
    matched = scored.filter("is_match")
    unmatched = scored.filter("NOT is_match")
    candidates = _find_candidate_pairs(
        unmatched.filter("as_smaller"), scored, threshold
    ).union(_find_candidate_pairs(matched.filter("as_smaller"), unmatched, threshold))
    return (
        matched.select("id", "other", "similarity")
        .union(_filter_matching_pairs(candidates, sets, threshold))
        .distinct()
    )


def _build_size_tiers(threshold: Fraction) -> list[_SizeTier]:
    def get_signature_width(size: int) -> int:
        min_overlap = math.ceil(2 * threshold / (1 + threshold) * size)
        max_other_size = math.floor(size / threshold)
        max_missing = math.floor((1 - threshold) * max_other_size)
        widths = range(1, min(MAX_SIGNATURE_TOKENS, min_overlap) + 1)
        return max(
            w
            for w in widths
            if math.comb(max_missing + w, w) <= SIGNATURES_PER_TOKEN * max_other_size
        )

    # Width is limited by the minimum overlap for small sets, and by the number of signatures for large ones.
    bounds = [*range(1, MAX_SIGNATURE_TOKENS + 1), 12, 24, 36, 72, 600]
    tiers, min_size = [], 1
    for tier_width, tier_bounds in itertools.groupby(bounds, get_signature_width):
        tiers.append(
            _SizeTier(
                min_size,
                max(tier_bounds),
                min(tier_width, get_signature_width(min_size)),
            )
        )
        min_size = tiers[-1].largest + 1
    return [*tiers, _SizeTier(min_size, _MAX_SET_SIZE, 1)]


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select(
        "id", F.xxhash64("scope").alias("scope"), F.explode("tokens").alias("token")
    )
    tokens = tokens.withColumn("token", F.xxhash64("token"))
    with_counts = lookup(
        tokens, materialize(tokens.groupBy("token").count()), ["token"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    # Every token flips one bit, so the Hamming distance of two sketches is at most the size of the sets'
    # symmetric difference.
    sketch = F.expr("bit_xor(shiftleft(1L, int(pmod(token, 64)))) AS sketch")
    return (
        repartition_for_fanout(with_counts, "id")
        .groupBy("id", "scope")
        .agg(sorted_tokens.alias("tokens"), sketch)
    )


def _max_missing_tokens(min_overlap_ratio: Fraction) -> Column:
    """Return how many of a set's tokens another set can lack while containing ``min_overlap_ratio`` of them."""
    missing_ratio = 1 - min_overlap_ratio
    return F.expr(
        f"int(bigint(size) * {missing_ratio.numerator} div {missing_ratio.denominator})"
    )


def _generate_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures. The smaller set of a pair needs only those flagged ``as_smaller``."""
    size = F.col("size")
    tier_structs = [
        F.when(
            size.between(tier.smallest, math.floor(tier.largest / threshold)),
            F.struct(
                F.lit(tier.width).alias("width"),
                (size <= tier.largest).alias("own_tier"),
            ),
        )
        for tier in _build_size_tiers(threshold)
    ]
    rows = (
        _sort_tokens_by_frequency(sets)
        .withColumn("size", F.size("tokens"))
        .select("*", F.inline(F.array(*tier_structs)))
        .filter(F.col("width").isNotNull())
        .withColumns({"signature": F.col("scope"), "skipped": F.lit(0)})
    )
    # Enumerate token combinations from left to right, skipping at most ``_max_missing_tokens`` in total.
    for position in range(MAX_SIGNATURE_TOKENS):
        needs_token = F.col("width") > position
        max_skipped = F.when(needs_token, _max_missing_tokens(threshold)).otherwise(
            F.col("skipped")
        )
        token = F.when(needs_token, F.get("tokens", F.col("skipped") + position))
        rows = rows.withColumn("skipped", F.explode(F.sequence("skipped", max_skipped)))
        rows = rows.withColumn("signature", F.xxhash64("signature", token))
    as_smaller = F.col("own_tier") & (
        F.col("skipped") <= _max_missing_tokens(2 * threshold / (1 + threshold))
    )
    complete = rows.filter(F.col("skipped") + F.col("width") <= size)
    return complete.select(
        "signature", "id", "size", "sketch", as_smaller.alias("as_smaller")
    )


def _find_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join ``larger`` to ``smaller`` on signature, then prune the pairs by sketch distance and set size."""
    others = smaller.selectExpr(
        "signature", "id AS other", "size AS other_size", "sketch AS other_sketch"
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    hamming_distance = F.expr("bigint(bit_count(sketch ^ other_sketch))")
    return (
        larger.select("signature", "id", "size", "sketch")
        .join(others.hint("merge"), "signature")
        .filter(
            hamming_distance * max_diff_ratio.denominator
            <= F.expr("bigint(size) + other_size") * max_diff_ratio.numerator
        )
        .filter("other_size < size OR (other_size = size AND other < id)")
        .filter(
            f"bigint(other_size) * {threshold.denominator} >= bigint(size) * {threshold.numerator}"
        )
        .select("id", "other")
    )


def _score_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    pairs = materialize(pairs)
    paired_ids = (
        pairs.select(F.explode(F.array("id", "other")).alias("id"))
        .distinct()
        .hint("merge")
    )
    paired_sets = materialize(
        sets.select("id", "scope", "tokens").join(paired_ids, "id", "left_semi")
    ).hint("merge")
    joined = lookup(
        lookup(pairs, paired_sets, ["id"]),
        paired_sets.toDF("other", "other_scope", "other_tokens"),
        ["other"],
    )
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens")).cast(
        "bigint"
    )
    union_size = F.size("tokens") + F.size("other_tokens") - intersection_size
    meets_threshold = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    is_match = meets_threshold & F.col("scope").eqNullSafe(F.col("other_scope"))
    return joined.select(
        *pairs.columns,
        (intersection_size / union_size).alias("similarity"),
        is_match.alias("is_match"),
    )


def _filter_matching_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    return (
        _score_pairs(pairs.distinct(), sets, threshold)
        .filter("is_match")
        .drop("is_match")
    )
