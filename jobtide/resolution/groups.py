"""Group matched names under a canonical spelling and apply the mapping to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.graph import find_roots
from jobtide.operators.joins import lookup
from jobtide.workspace import materialize


def group_spellings(
    spellings: DataFrame, variants: DataFrame, variant_kind: str
) -> DataFrame:
    """Map each ``spelling`` to its canonical spelling (``leader``), with ``match_kind``, ``weight`` and ``group_weight``.

    Spellings are grouped by ``name``, and groups are merged along the ``name`` to ``meant`` edges in ``variants``.
    The highest-weight spelling of the root name is canonical. ``match_kind`` is 'same' for the canonical spelling,
    'form' for other spellings of the root name, and ``variant_kind`` otherwise.
    """
    roots = find_roots(variants.selectExpr("name AS node", "meant AS target")).toDF(
        "name", "meant"
    )
    grouped = lookup(spellings, roots, ["name"], "left").withColumn(
        "group", F.coalesce("meant", "name")
    )
    precedence = F.struct(F.col("meant").isNotNull(), -F.col("weight"), "spelling")
    groups = grouped.groupBy("group").agg(
        F.min(precedence)["spelling"].alias("leader"),
        F.sum("weight").alias("group_weight"),
    )
    match_kind = F.when(F.col("spelling") == F.col("leader"), "same").when(
        F.col("meant").isNull(), "form"
    )
    return lookup(grouped, groups, ["group"]).select(
        "spelling",
        "leader",
        match_kind.otherwise(variant_kind).alias("match_kind"),
        "weight",
        "group_weight",
    )


def replace_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using the (old, new) rows of ``mapping``, leaving unmapped values unchanged."""
    changes = materialize(
        mapping.toDF(column, "_new").filter(F.col(column) != F.col("_new"))
    )
    return (
        lookup(df, changes, [column], "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(df.columns)
    )
