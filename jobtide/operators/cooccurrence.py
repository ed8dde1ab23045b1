"""Exact co-occurrence counts for items in baskets, such as skills in postings or postings in a user's likes.

Pair generation is quadratic in basket size, so it is limited to baskets of bounded size and to items that meet
the minimum support. Larger baskets are mostly just probed for candidate pairs generated elsewhere.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup, repartition_for_fanout
from jobtide.operators.ranking import top_k_per_group
from jobtide.workspace import materialize

TILE_SIZE = 1000


def ordered_pairs(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Pair each element ``a`` of a bounded-size array with every later element ``b``."""
    exploded = df.select(
        *keep_cols, array_col, F.posexplode(array_col).alias("_at", "a")
    )
    return exploded.select(
        *keep_cols,
        "a",
        F.explode(F.slice(array_col, F.col("_at") + 2, F.size(array_col))).alias("b"),
    )


def striped_pairs(
    df: DataFrame, array_col: str, *keep_cols: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute ``ordered_pairs``, distributing long arrays across tasks in stripes of about ``tile_size**2`` pairs."""
    size = F.size(array_col)
    width = F.greatest((tile_size**2 / size).cast("int"), F.lit(1))
    stripes = df.filter(size > tile_size).withColumn(
        "_from", F.explode(F.sequence(F.lit(0), size - 1, width))
    )
    left_element = F.posexplode(F.slice(array_col, F.col("_from") + 1, width)).alias(
        "_at", "a"
    )
    right_element = F.explode(
        F.slice(array_col, F.col("_from") + F.col("_at") + 2, size)
    ).alias("b")
    long_array_pairs = (
        repartition_for_fanout(stripes, *keep_cols, "_from")
        .select("*", left_element)
        .select(*keep_cols, "a", right_element)
    )
    return ordered_pairs(df.filter(size <= tile_size), array_col, *keep_cols).union(
        long_array_pairs
    )


def cross_pairs(
    df: DataFrame, left_col: str, right_col: str, *keep_cols: str
) -> DataFrame:
    """Return the Cartesian product of two bounded-size arrays, with the smaller element of each pair as ``a``."""
    exploded = df.select(*keep_cols, right_col, F.explode(left_col).alias("_one"))
    pairs = exploded.select(*keep_cols, "_one", F.explode(right_col).alias("_other"))
    return pairs.select(
        *keep_cols,
        F.least("_one", "_other").alias("a"),
        F.greatest("_one", "_other").alias("b"),
    )


def count_co_occurrences(
    members: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    tile_size: int = TILE_SIZE,
    across: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count item pairs that co-occur in at least ``min_count`` baskets.

    ``members`` has one row per basket and item and is read several times, so it should be materialized.
    Returns ``item_a`` < ``item_b``, their ``pair_count``, and each item's basket count, ``count_a`` and ``count_b``.
    The optional predicate ``across`` splits items into two groups and keeps only pairs with one item from each.
    """
    members = members.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    items = members.groupBy("item").count().filter(F.col("count") >= min_count)
    items, pair_filter = items.withColumn("id", F.monotonically_increasing_id()), F.lit(
        True
    )
    if across:
        items = items.withColumn(
            "id", F.when(across(F.col("item")), -1 - F.col("id")).otherwise(F.col("id"))
        )
        pair_filter = (F.col("a") < 0) & (F.col("b") >= 0)
    items = materialize(items)
    indexed = lookup(members, items, ["item"]).select("basket", "id")
    large_baskets = (
        members.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )
    if large_baskets.isEmpty():
        pair_counts = _count_pairs(
            ordered_pairs(_collect_sorted_ids(indexed, "basket"), "ids").filter(
                pair_filter
            )
        )
    else:
        pair_counts = _count_pairs_with_large_baskets(
            indexed, materialize(large_baskets), pair_filter, min_count, tile_size
        )

    def get_item_details(side: str) -> DataFrame:
        return items.select(
            F.col("id").alias(side), F.struct("item", "count").alias(f"about_{side}")
        )

    frequent_pairs = pair_counts.filter(F.col("pair_count") >= min_count)
    enriched_pairs = lookup(
        lookup(frequent_pairs, get_item_details("a"), ["a"]),
        get_item_details("b"),
        ["b"],
    )
    first = F.least("about_a", "about_b")
    second = F.greatest("about_a", "about_b")
    return enriched_pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "pair_count",
        first["count"].alias("count_a"),
        second["count"].alias("count_b"),
    )


def _collect_sorted_ids(members: DataFrame, *group_cols: str) -> DataFrame:
    return (
        repartition_for_fanout(members, *group_cols)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("pair_count"))


def _count_pairs_with_large_baskets(
    members: DataFrame,
    large_baskets: DataFrame,
    pair_filter: Column,
    min_count: int,
    tile_size: int,
) -> DataFrame:
    """Count pairs matching ``pair_filter``. Counts are exact for every pair that reaches ``min_count``.

    Candidate generation excludes each item from its ``min_count - 1`` largest baskets. A pair with ``min_count``
    common baskets is still found in the smallest of them, and the excluded baskets are then probed to complete its
    count. A single huge basket, such as a bot's likes, therefore generates no candidate pairs.
    """
    large_members = materialize(lookup(members, large_baskets, ["basket"]))
    excluded = materialize(
        top_k_per_group(
            large_members, ["id"], [F.desc("size"), "basket"], min_count - 1
        )
    )
    remaining = large_members.join(excluded, ["basket", "id"], "left_anti")
    small_baskets = _collect_sorted_ids(
        lookup(members, large_baskets, ["basket"], "left_anti"), "basket"
    )
    candidates = materialize(
        _count_pairs(
            ordered_pairs(small_baskets, "ids")
            .union(_tiled_pairs(remaining, tile_size))
            .filter(pair_filter)
        )
    )

    def probe_excluded(
        excluded_side: str, other_side: str, other_members: DataFrame
    ) -> DataFrame:
        candidate_baskets = lookup(
            candidates,
            excluded.select(F.col("id").alias(excluded_side), "basket"),
            [excluded_side],
        )
        other_items = other_members.select(F.col("id").alias(other_side), "basket")
        return lookup(
            candidate_baskets, other_items, [other_side, "basket"], "left_semi"
        ).select("a", "b", F.lit(1))

    partial_counts = candidates.union(probe_excluded("a", "b", large_members)).union(
        probe_excluded("b", "a", remaining)
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("pair_count").alias("pair_count"))


def _tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs from the remaining items of large baskets, split into tiles to distribute work across tasks."""
    tile_id = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / tile_size))
    tiles = materialize(
        _collect_sorted_ids(members.withColumn("tile", tile_id), "basket", "tile")
    )
    other_tiles = tiles.toDF("basket", "other_tile", "other_ids")
    tile_pairs = tiles.join(other_tiles, "basket").filter(
        F.col("tile") < F.col("other_tile")
    )
    cross_tile_pairs = cross_pairs(
        repartition_for_fanout(tile_pairs, "basket", "tile", "other_tile"),
        "ids",
        "other_ids",
    )
    return ordered_pairs(tiles, "ids").union(cross_tile_pairs)
