"""Join and partitioning helpers for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Aggregating this many groups takes about 100 MB of memory.
GROUPS_PER_TASK = 1_000_000


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits the
    skewed fact partitions. It can split them only if both sides come directly from a shuffle, which a dimension
    just aggregated by the join key does not. Adding the key's hash to the join forces that shuffle, and lets
    the join sort integers instead of URLs with a common prefix.
    """
    key_types = [[dict(df.dtypes)[name] for name in on] for df in (facts, dimension)]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"Keys of different types hash differently: {on} are {key_types[0]} and {key_types[1]}"
        )
    key_hash = F.xxhash64(*on)
    joined = facts.withColumn("_key_hash", key_hash).join(
        dimension.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def repartition_for_fanout(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE coalesces partitions by input size and would otherwise run such a step in only a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *cols)


def repartition_for_aggregation(
    rows: DataFrame, max_groups: int, *cols: Column | str
) -> DataFrame:
    """Repartition before aggregating up to ``max_groups`` groups, adding partitions to keep task size bounded."""
    return rows.repartition(
        max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(max_groups / GROUPS_PER_TASK),
        ),
        *cols,
    )


def find_skewed_keys(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return the keys with more than ``1 / num_partitions`` of the rows.

    ``portions`` is the number of equal-sized partitions a key needs. The result has fewer than
    ``num_partitions`` rows regardless of table size, so it can be broadcast.
    """
    partitions_needed = F.ceil(
        F.col("count") * num_partitions / rows.select(F.count("*")).scalar()
    )
    return (
        rows.groupBy(key)
        .count()
        .select(key, partitions_needed.alias("portions"))
        .filter(F.col("portions") > 1)
    )


def repeated(
    rows: DataFrame, times: Column, index_col: str, run_length: int = 10_000
) -> DataFrame:
    """Replicate each row ``times`` times (at least once), numbering the copies from 0 in ``index_col``.

    Copies are generated in chunks of ``run_length``, so a large count is split across tasks.
    """
    chunks = rows.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), times - 1, F.lit(run_length)))
    )
    last_index = F.least(F.col("_from") + run_length, times) - 1
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .withColumn(index_col, F.explode(F.sequence("_from", last_index)))
        .drop("_from")
    )
