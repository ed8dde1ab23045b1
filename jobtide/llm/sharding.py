"""Assign similar documents to shards of near-equal byte size using a k-d tree over their metadata.

Each dimension is mapped to its cumulative byte distribution, which makes languages, sources and lengths
comparable. At each level, every node is split along its widest dimension at the exact byte-weighted median, or in
proportion to its children's leaf counts if it has an odd number of leaves. Each leaf is a shard. Only metadata is
shuffled, and the tree is stored as a DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import document_key, null_to_empty, row_struct
from jobtide.llm.quantiles import BLOCK_BITS, hash_block, compute_weighted_cutoffs
from jobtide.operators.joins import lookup, repeated
from jobtide.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_exclusive_prefix_sum,
)
from jobtide.workspace import materialize, release_materialized

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 16

# Identical texts are co-located if their total size is at most this fraction of a shard or the largest document size.
_GROUP_SHARE = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` within the shard.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. Each shard is within
    about one document or group of the mean size, so a few large documents may leave some shards empty. Identical
    texts form a group that is assigned to one shard, unless it is large enough to cause skew. Slots are consecutive
    from 0, in a deterministic pseudorandom order.

    ``size`` is the text's UTF-8 byte length (0 for null) plus the record overhead. Nulls sort first in each
    dimension. Ties are broken by hash, so skewed values and heavily duplicated rows are also split evenly.
    """
    if not dimensions or target_bytes < 1 or shards is not None and shards < 1:
        raise ValueError(
            "Sharding needs a dimension, and a positive target or number of shards"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    axis_values = [
        F.struct(docs[name].alias("value")).alias(axis)
        for name, axis in zip(dimensions, axes)
    ]
    text = null_to_empty("text").cast("binary")
    metadata = docs.select(
        "doc_id",
        _row_key(docs),
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.struct(*axis_values).alias("at"),
    )
    records = materialize(
        metadata.groupBy(metadata.columns).agg(F.count("*").alias("rows"))
    )
    total_size, max_size = (
        value or 1
        for value in records.agg(
            F.sum(F.col("size") * F.col("rows")), F.max("size")
        ).first()
    )
    num_shards = shards or math.ceil(total_size / target_bytes)
    units = materialize(
        _assign_units(records, max(max_size, _GROUP_SHARE * total_size / num_shards))
    )
    points = materialize(
        _to_byte_coordinates(units, axes).withColumns(
            {"shard": F.lit(0), "leaves": F.lit(num_shards)}
        )
    )
    release_materialized(records, units)
    for _ in range((num_shards - 1).bit_length()):
        points = _split_nodes(points, axes)
    assigned = points.select("doc_id", "row_key", "size", "text_crc32", "shard", "draw")
    row_index = RunningAggregate("sum", F.lit(1))
    return with_running_aggregates(
        assigned, ["shard"], ["draw", "row_key"], hash_block("draw"), slot=row_index
    ).drop("draw")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write one Parquet file per shard under ``<path>/shard=<number>``, with rows sorted by slot.

    If ``docs`` already has a ``shard`` column, the partition column is named ``shard_``.
    """
    distinct_rows = docs.select(_row_key(docs), row_struct()).dropDuplicates(
        ["row_key"]
    )
    assigned_rows = lookup(
        assignment.select("row_key", "shard", "slot"), distinct_rows, ["row_key"]
    )
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    sorted_rows = assigned_rows.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.select("row.*", F.col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(path)


def _row_key(docs: DataFrame) -> Column:
    """Build a key shared by rows that are identical in every column."""
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return F.struct(
        document_key(), F.xxhash64(F.to_json(F.struct(*non_text_cols))).alias("rest")
    ).alias("row_key")


def _assign_units(records: DataFrame, max_group_bytes: float) -> DataFrame:
    """Assign each row a placement ``unit``.

    A small group of identical texts is one unit, located at its minimum coordinates. Any other row is its own unit.
    """
    groups = records.groupBy("group").agg(
        F.sum(F.col("size") * F.col("rows")).alias("bytes"),
        F.sum("rows").alias("members"),
        F.min("at").alias("first"),
    )
    small_groups = groups.filter(
        (F.col("members") > 1) & (F.col("bytes") <= max_group_bytes)
    ).select("group", "first")
    rows = repeated(
        lookup(records, small_groups, ["group"], "left"), F.col("rows"), "copy"
    )
    row_hash = F.xxhash64("row_key", "copy")
    unit = F.when(F.isnull("first"), row_hash).otherwise(F.col("group"))
    assigned = rows.withColumns(
        {"draw": row_hash, "unit": unit, "at": F.coalesce("first", "at")}
    )
    return assigned.select(
        "doc_id", "row_key", "size", "text_crc32", "draw", "unit", "at.*"
    )


def _to_byte_coordinates(units: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replace each axis value with its byte range (``start``, ``extent``) in the corpus sorted by that axis."""
    value_sizes = units.groupingSets([[axis] for axis in axes], *axes).agg(
        F.sum("size").alias("extent")
    )
    byte_ranges = materialize(
        with_exclusive_prefix_sum(value_sizes, axes, "extent", "start")
    )
    points = units
    for axis in axes:
        axis_ranges = byte_ranges.filter(F.isnotnull(axis)).select(
            axis, F.struct("start", "extent").alias("range")
        )
        points = (
            lookup(points, axis_ranges, [axis])
            .drop(axis)
            .withColumnRenamed("range", axis)
        )
    return points


def _split_nodes(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Split each non-leaf node in two. A node is identified by its first ``shard`` and its number of ``leaves``."""
    leaves = F.col("leaves")
    left_leaves = F.shiftright("leaves", 1)
    widest_axis = F.array_max(
        F.array(*[_axis_bounds(axis, index) for index, axis in enumerate(axes)])
    )
    left_bytes = F.sum("size") * F.max(left_leaves / leaves)
    nodes = materialize(
        points.filter(leaves > 1)
        .groupBy("shard")
        .agg(widest_axis.alias("side"), left_bytes.alias("goal"))
    )
    split_axis = F.col("side")
    byte_range = F.array(*axes)[split_axis["number"]]
    position = (
        byte_range["start"]
        - split_axis["low"]
        + byte_range["extent"] * (F.col("unit") / 2.0**64 + 0.5)
    )
    projected = lookup(points, nodes, ["shard"], "left").withColumn(
        "position", position
    )
    block = F.floor(
        F.col("position") / (split_axis["high"] - split_axis["low"]) * 2**BLOCK_BITS
    )
    cutoffs = compute_weighted_cutoffs(
        projected.filter(leaves > 1), "shard", "position", block, "size", F.col("goal")
    )
    ties_go_right = 2 * F.col("needed") < F.col("at_cut")
    in_right_child = (F.col("position") > F.col("cut")) | (
        F.col("position") == F.col("cut")
    ) & ties_go_right
    child_cols = {
        "shard": F.col("shard") + F.when(in_right_child, left_leaves).otherwise(0),
        "leaves": F.when(in_right_child, leaves - left_leaves).otherwise(
            F.greatest(left_leaves, F.lit(1))
        ),
        "unit": F.xxhash64("unit"),
    }
    next_level = materialize(
        lookup(projected, cutoffs, ["shard"], "left")
        .withColumns(child_cols)
        .select(points.columns)
    )
    release_materialized(points, nodes, cutoffs)
    return next_level


def _axis_bounds(axis: str, axis_index: int) -> Column:
    """Aggregate a node's bounds on an axis into a struct that sorts by the distance between its extreme values."""
    start = F.col(axis)["start"]
    extent = F.col(axis)["extent"]
    width = F.max(start + extent / 2) - F.min(start + extent / 2)
    bounds = F.min(start).alias("low"), F.max(start + extent).alias("high")
    return F.struct(width.alias("width"), F.lit(axis_index).alias("number"), *bounds)
