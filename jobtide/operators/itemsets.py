"""Level-wise mining of frequent itemsets of any size, using joins and aggregations.

Unlike FP-growth, this builds no tree in executor memory, so every step can spill to disk.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.cooccurrence import TILE_SIZE, striped_pairs
from jobtide.operators.joins import lookup, repartition_for_fanout
from jobtide.workspace import materialize, release_materialized, replace_materialized


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return every sorted ``itemset`` contained in at least ``min_count`` baskets, with its support ``count``.

    ``basket_items`` has one row per basket and item. Baskets with the same frequent items are deduplicated and
    weighted. A basket generates a candidate only from two *siblings*: frequent itemsets that it contains and that
    differ only in their last item. The work per basket is therefore bounded by its frequent itemsets rather than
    all its subsets, and is split across tasks when there are more than ``tile_size`` siblings.
    """
    basket_items = basket_items.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    items = materialize(
        frequent_items.withColumns(
            {"itemset": F.array("item"), "id": F.monotonically_increasing_id()}
        )
    )
    siblings = materialize(
        repartition_for_fanout(
            lookup(basket_items, items.select("item", "id"), ["item"]), "basket"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .groupBy("ids")
        .agg(F.count("*").alias("weight"))
        .selectExpr(
            "monotonically_increasing_id() AS basket",
            "weight",
            "cast(arrays_zip(ids, ids) AS array<struct<last: bigint, id: bigint>>) AS siblings",
        )
    )
    levels = [items]
    while True:
        # A candidate consists of the id of a frequent prefix (``stem``) and the id of one additional item.
        pairs = striped_pairs(
            siblings, "siblings", "basket", "weight", tile_size=tile_size
        )
        candidates = pairs.select(
            "basket", "weight", F.col("a.id").alias("stem"), "b.last"
        )
        levels.append(
            materialize(
                _filter_frequent_candidates(candidates, min_count, levels[-1], items)
            )
        )
        if levels[-1].groupBy("stem").count().filter(F.col("count") > 1).isEmpty():
            release_materialized(siblings)
            return functools.reduce(
                DataFrame.union, [level.select("itemset", "count") for level in levels]
            )
        siblings = replace_materialized(
            siblings, _group_extensions_by_prefix(candidates, levels[-1])
        )


def _filter_frequent_candidates(
    candidates: DataFrame, min_count: int, prefixes: DataFrame, items: DataFrame
) -> DataFrame:
    support = candidates.groupBy("stem", "last").agg(F.sum("weight").alias("count"))
    frequent = lookup(
        support.filter(F.col("count") >= min_count),
        prefixes.selectExpr("id AS stem", "itemset"),
        ["stem"],
    )
    return lookup(
        frequent, items.selectExpr("id AS last", "item"), ["last"]
    ).withColumns(
        {
            "itemset": F.sort_array(F.array_append("itemset", F.col("item"))),
            "id": F.monotonically_increasing_id(),
        }
    )


def _group_extensions_by_prefix(
    candidates: DataFrame, frequent: DataFrame
) -> DataFrame:
    extensions = lookup(
        candidates, frequent.select("stem", "last", "id"), ["stem", "last"]
    )
    return (
        repartition_for_fanout(extensions, "basket", "stem")
        .groupBy("basket", "stem", "weight")
        .agg(F.sort_array(F.collect_list(F.struct("last", "id"))).alias("siblings"))
        .filter(F.size("siblings") > 1)
        .drop("stem")
    )
