"""Running aggregates over the ordered rows of each key, for keys too large for one task."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobtide.functions.text import as_column
from jobtide.workspace import materialize

# Keys with fewer rows are small enough to process in a single task.
HOT_KEY_MIN_ROWS = 10_000

# Maps each aggregate name to its aggregate function and the function that merges two partial results.
_AGGREGATES = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    ),
}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows strictly before, or strictly after, the current one."""

    aggregate: Literal["max", "min", "sum"]
    value: Column | str
    over: Literal["earlier", "later"] = "earlier"

    def frame(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.asc if self.over == "earlier" else F.desc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def build_hot_key_condition(
    rows: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS
) -> Column:
    """Build a condition that matches every key with at least ``min_rows`` rows, for any number of such keys.

    Keys are counted in 65,536 hash buckets to minimize the shuffle, so false positives are possible.
    """
    bucket_expr = f"shiftright(xxhash64({key}), 48)"
    busy = (
        rows.groupBy(F.expr(bucket_expr))
        .count()
        .filter(F.col("count") >= min_rows)
        .collect()
    )
    return (
        F.expr(
            f"{bucket_expr} IN ({', '.join(f'{bucket_id}L' for bucket_id, _ in busy)})"
        )
        if busy
        else F.lit(False)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    busy: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, like a window function but without shuffling a whole hot key to one task.

    ``block`` splits the sort order into ranges, such as the hour of a timestamp, and must be non-decreasing in
    that order. Rows are aggregated within their block, and one summary row per block carries the result across
    blocks. If ``busy`` is given (see ``build_hot_key_condition``), only matching keys are split. Keys and blocks
    must not be null. Over an empty frame, max and min are null and sum is 0.
    """
    busy = F.lit(True) if busy is None else busy
    blocked = rows.withColumn("_block", F.when(busy, block)).withColumn(
        "_hash", F.xxhash64(*keys, "_block")
    )
    block_keys = ["_hash", *keys, "_block"]
    block_totals, carry_exprs, results = [], {}, {}
    for name, spec in aggregates.items():
        aggregate, combine = _AGGREGATES[spec.aggregate]
        carry_col = f"_carried_{name}"
        block_totals.append(aggregate(spec.value).alias(carry_col))
        carry_exprs[carry_col] = aggregate(carry_col).over(spec.frame(keys, ["_block"]))
        within_block = aggregate(spec.value).over(spec.frame(block_keys, order))
        results[name] = combine(within_block, F.col(carry_col))
    summaries = (
        blocked.filter(busy)
        .groupBy(block_keys)
        .agg(*block_totals)
        .withColumns(carry_exprs)
    )
    return (
        blocked.join(summaries, block_keys, "left")
        .withColumns(results)
        .select(*rows.columns, *aggregates)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[str], weight: Column | str, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows of the table, sorted by ``order``."""
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    return with_running_aggregates(
        partitioned,
        [],
        order,
        F.col("_range"),
        **{output_col: RunningAggregate("sum", weight)},
    ).drop("_range")


def with_session_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column | str,
    end: Column | str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Add a session number per key, grouping intervals that overlap or are at most ``max_gap`` apart.

    This uses a plain window per key. Pre-aggregate to one interval per day or time slot, so that the window
    partition's size depends on the time range and not on the key's row count.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_break", as_column(start) - previous_max_end > max_gap
    )
    return flagged.withColumn(output_col, F.count_if("_break").over(window)).drop(
        "_break"
    )
