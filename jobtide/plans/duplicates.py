"""Near-duplicate posting detection based on skill set similarity.

Identical skill sets are deduplicated before comparison. The similarity search is exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import is_non_empty
from jobtide.operators.cooccurrence import TILE_SIZE, ordered_pairs, cross_pairs
from jobtide.operators.graph import connected_components
from jobtide.operators.joins import lookup, repartition_for_fanout
from jobtide.operators.set_similarity import find_spanning_pairs, find_similar_pairs
from jobtide.sources.datasets import read_table
from jobtide.views import (
    filter_comparable_lists,
    build_skill_sets,
    join_postings_with_skills,
)
from jobtide.workspace import materialize

MIN_SKILLS = 5
MIN_SIMILARITY = Fraction(4, 5)


def _deduplicate_skill_sets(
    posting_skills: DataFrame, scope: Column, min_skills: int
) -> tuple[DataFrame, DataFrame]:
    """Return the job links with at least ``min_skills`` skills, and their distinct skill sets within each scope.

    Each set has an ``id`` and a link count (``links``). Both results carry a 128-bit ``digest`` as their join key,
    which avoids shuffling the skill arrays again.
    """
    links = materialize(
        posting_skills.filter(F.size("skills") >= min_skills).select(
            "job_link", scope.alias("scope"), F.sort_array("skills").alias("tokens")
        )
    )
    skill_sets = links.groupBy("scope", "tokens").agg(F.count("*").alias("links"))
    skill_sets = materialize(
        skill_sets.withColumn("id", F.monotonically_increasing_id())
    )
    digest = F.unhex(
        F.substring(F.sha2(F.to_json(F.struct("scope", "tokens")), 256), 1, 32)
    ).alias("digest")
    return links.select("job_link", digest), skill_sets.select("*", digest)


def duplicate_posting_groups(
    postings: DataFrame,
    skills: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_skills: int = MIN_SKILLS,
) -> DataFrame:
    """Group each company's near-duplicate postings into connected components, omitting postings with no match."""
    company_postings = join_postings_with_skills(
        postings, filter_comparable_lists(skills, threshold), "company"
    ).filter(is_non_empty("company"))
    links, skill_sets = _deduplicate_skill_sets(
        company_postings, F.col("company"), min_skills
    )
    edges = find_spanning_pairs(skill_sets, threshold).selectExpr(
        "id AS src", "other AS dst"
    )
    components = connected_components(edges).select(
        F.col("node").alias("id"), "component"
    )
    duplicate_sets = (
        materialize(skill_sets.select("id", "links", "digest"))
        .join(components, "id", "left")
        .filter(F.col("component").isNotNull() | (F.col("links") > 1))
        .select("digest", F.coalesce("component", "id").alias("group"))
    )
    members = materialize(
        lookup(links, duplicate_sets.hint("merge"), ["digest"]).select(
            "job_link", "group"
        )
    )
    groups = members.groupBy("group").agg(
        F.min("job_link").alias("group_link"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["group"]).drop("group")


def similar_postings(
    skills: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_skills: int = MIN_SKILLS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs of job links whose skill sets have a Jaccard similarity of at least ``threshold``.

    Skill sets are expanded into link pairs last, and only if they contribute to the result. The links of a
    heavily duplicated set are split into tiles to distribute pair generation across tasks.
    """
    links, skill_sets = _deduplicate_skill_sets(
        build_skill_sets(filter_comparable_lists(skills, threshold)),
        F.lit(0),
        min_skills,
    )
    matches = materialize(find_similar_pairs(skill_sets, threshold))
    matched_set_ids = matches.select(
        F.explode(F.array("id", "other")).alias("id")
    ).union(skill_sets.filter(F.col("links") > 1).select("id"))
    tiles = materialize(
        lookup(
            links,
            skill_sets.join(matched_set_ids.distinct(), "id").hint("merge"),
            ["digest"],
        )
        .groupBy(
            "id",
            F.pmod(F.xxhash64("job_link"), F.ceil(F.col("links") / tile_size)).alias(
                "tile"
            ),
        )
        .agg(F.sort_array(F.collect_list("job_link")).alias("links"))
    )
    other_tiles = tiles.toDF("other", "other_tile", "other_links")
    self_matches = tiles.withColumns({"other": F.col("id"), "similarity": F.lit(1.0)})
    tile_pairs = lookup(
        lookup(matches, tiles, ["id"]).unionByName(self_matches), other_tiles, ["other"]
    ).filter("id != other OR tile < other_tile")
    cross_tile_pairs = cross_pairs(
        repartition_for_fanout(tile_pairs, "id", "tile", "other", "other_tile"),
        "links",
        "other_links",
        "similarity",
    )
    link_pairs = ordered_pairs(
        repartition_for_fanout(self_matches, "id", "tile"), "links", "similarity"
    ).union(cross_tile_pairs)
    return link_pairs.selectExpr("a AS link_a", "b AS link_b", "similarity")


def run_duplicate_posting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's near-duplicate postings so that each vacancy is counted once."""
    postings = read_table(spark, data_dir, "job_postings")
    return duplicate_posting_groups(postings, read_table(spark, data_dir, "job_skills"))


def run_similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of postings with near-identical skill sets across all companies."""
    return similar_postings(read_table(spark, data_dir, "job_skills"))
