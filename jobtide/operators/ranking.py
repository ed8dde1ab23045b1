"""Ranking operators that avoid sorting a whole table or large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col`` if given.

    Spark plans this as a window group limit: every task keeps ``k`` rows per group before the shuffle.
    """
    row_number_col = rank_col or "_place"
    ranked = rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
    )
    return ranked.filter(F.col(row_number_col) <= k).drop("_place")


def top_k_overall(
    rows: DataFrame, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the table's top ``k`` rows, numbered from 1. Each task sends only ``k`` rows to the final merge."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def with_count_rank(rows: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher value in ``count_col``.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct values,
    about a million for a trillion rows.
    """
    higher_counts = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        rows.groupBy(count_col)
        .agg(F.count("*").alias("_rows"))
        .select(
            count_col,
            (F.coalesce(F.sum("_rows").over(higher_counts), F.lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return lookup(rows, ranks, [count_col]).select(*rows.columns, rank_col)


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the mode of pre-counted values, ignoring nulls. Ties go to the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]
