"""Fuzzy matching of names within Damerau-Levenshtein distance 1, without an all-pairs comparison.

Each name is indexed by its *patterns*: the name with a wildcard in place of a character, with a wildcard between two
characters, or with two adjacent characters in sorted order. Two names share a pattern exactly when they differ by
at most one substitution, deletion, insertion or adjacent transposition. The number of names per pattern is bounded
by the alphabet size, so the cost stays linear even when many names are similar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup, repartition_for_fanout


def _with_name_id(names: DataFrame) -> DataFrame:
    """Add an ``id`` per name. Digits never count as typos, so they are included in the id and in every pattern."""
    digits = F.xxhash64(F.regexp_replace("name", r"\D", "")).alias("digits")
    return names.withColumn(
        "id",
        F.struct(
            F.xxhash64("name").alias("hash"), F.crc32("name").alias("check"), digits
        ),
    )


def _generate_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Return each name's ``id`` with its hashed patterns.

    The prefix and suffix around a wildcard are hashed incrementally, with character positions counted from the
    start and end of the name respectively, so the cost is linear in the name's length.
    """
    chars = names.select(
        "id",
        F.length("name").alias("length"),
        F.posexplode(F.array_append(F.split("name", ""), "")).alias("at", "one"),
    )
    window = Window.partitionBy("id").orderBy("at")
    forward_hash = F.xxhash64("at", "one")
    reverse_hash = F.xxhash64(F.col("length") - F.col("at"), "one")
    reverse_hash = F.when(F.col("one") != "", reverse_hash).otherwise(0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_cols = {
        "before": F.bit_xor(forward_hash).over(window).bitwiseXOR(forward_hash),
        "after": F.bit_xor(reverse_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(reverse_hash).over(window)),
        "own": reverse_hash,
        "next": F.lead(reverse_hash, default=0).over(window),
        "two": F.lead("one", default="").over(window),
    }
    suffix_expr = "stack(3, NULL, after ^ own, NULL, after, least(one, two) || greatest(one, two), after ^ next)"
    return (
        repartition_for_fanout(chars, "id")
        .withColumns(context_cols)
        .selectExpr("id", "before", f"{suffix_expr} AS (swapped, ending)")
        .selectExpr("id", "xxhash64(id.digits, before, swapped, ending) AS pattern")
    )


def find_spelling_candidates(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pair each ``name`` in ``queries`` with every ``vocabulary`` name (``meant``) at most one edit away."""
    queries, vocabulary = (
        _with_name_id(names.select("name").distinct())
        for names in (queries, vocabulary)
    )
    # Force a sort-merge join: Spark estimates one pattern per name and would broadcast three rows per character.
    pattern_index = (
        _generate_wildcard_patterns(vocabulary)
        .toDF("meant_id", "pattern")
        .hint("merge")
    )
    pairs = (
        _generate_wildcard_patterns(queries)
        .join(pattern_index, "pattern")
        .drop("pattern")
        .distinct()
    )
    return lookup(
        lookup(pairs, queries, ["id"]),
        vocabulary.toDF("meant", "meant_id"),
        ["meant_id"],
    ).select("name", "meant")


def find_best_spelling_matches(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each ``name`` in ``queries`` to the ``vocabulary`` name within one edit that has the highest ``weight``.

    Returns ``name``, ``meant`` and ``meant_weight``. Unmatched names are omitted.
    """
    weights = vocabulary.selectExpr("name AS meant", "weight AS meant_weight")
    return select_best_candidates(
        lookup(find_spelling_candidates(queries, vocabulary), weights, ["meant"])
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the candidate with the highest ``meant_weight`` for each name.

    Ties go to the longest candidate, because omitted characters are a common typo.
    """
    best = F.max(F.struct("meant_weight", F.length("meant"), "meant")).alias("best")
    return (
        candidates.groupBy("name")
        .agg(best)
        .select("name", "best.meant", "best.meant_weight")
    )
