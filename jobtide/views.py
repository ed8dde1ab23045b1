"""Cleaned views shared by many jobs: current postings, skill sets and latest reactions.

Each is a plain aggregation, so rows with a hot key are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from jobtide.functions.text import is_non_blank, is_non_empty
from jobtide.operators.joins import lookup, repartition_for_aggregation
from jobtide.operators.ordered import build_hot_key_condition
from jobtide.schemas import POSTING_FIELDS

# Hot key threshold: a link with this many skill lists is a placeholder and may have unbounded distinct skills.
BUSY_LISTS = 100_000

# A skill list and its link use about as much memory as this many groups in a plain aggregation.
_LIST_WEIGHT = 4


def _group_by_link(rows: DataFrame, hashed: bool = True) -> GroupedData:
    """Group by non-empty link. Links share a prefix and sort slowly, so by default the key starts with their hash."""
    key_prefix = [F.xxhash64("job_link").alias("_link_hash")] if hashed else []
    return rows.filter(is_non_empty("job_link")).groupBy(*key_prefix, "job_link")


def _get_current_rows(
    postings: DataFrame, fields: Sequence[str], hashed: bool = True
) -> DataFrame:
    fields = fields or POSTING_FIELDS
    ordering_fields = POSTING_FIELDS[: max(map(POSTING_FIELDS.index, fields)) + 1]
    latest_rows = _group_by_link(postings, hashed).agg(
        F.max(F.struct(*ordering_fields)).alias("row")
    )
    return latest_rows.select("*", *[f"row.{name}" for name in fields]).drop("row")


def _deduplicate_mentions(skills: DataFrame, hashed: bool = True) -> DataFrame:
    """Collect distinct skills per link. Lists are split after the shuffle to avoid shuffling the link with every item."""
    merged_list = F.array_join(F.collect_set("job_skills"), ",")
    non_blank_lists = skills.filter(F.col("job_skills").rlike("[^ ,]"))
    return _group_by_link(non_blank_lists, hashed).agg(
        parse_distinct_skills(merged_list).alias("skills")
    )


def _split_hot_link_lists(skills: DataFrame) -> DataFrame:
    """Explode the skill lists of hot links into single items, which have much lower cardinality. Keep other lists intact."""
    chunks = F.when(
        _build_hot_link_condition(skills), F.split("job_skills", ",")
    ).otherwise(F.array("job_skills"))
    return skills.select("job_link", F.explode(chunks).alias("job_skills"))


def get_current_postings(
    postings: DataFrame, *fields: str, hashed: bool = True
) -> DataFrame:
    """Return the latest row for each non-empty link, with the given fields (all by default).

    Rows are compared column by column in schema order, so the maximum is the latest scan. Columns after the last
    requested field cannot affect the result and are not read.

    With ``hashed=False``, links are slower to sort. In exchange, similar rows are adjacent and compress better
    in the shuffle, and the result is already partitioned and sorted for a join on the link.
    """
    return _get_current_rows(postings, fields, hashed).drop("_link_hash")


def filter_postings_with_location(
    postings: DataFrame, location: str = "job_location"
) -> DataFrame:
    """Keep postings with a non-blank location and add the untrimmed value as ``location_key``."""
    return postings.filter(is_non_blank(location)).withColumn(
        "location_key", F.col(location)
    )


def listed_items() -> Column:
    """Return a column that explodes ``job_skills`` into its raw items, including empty and duplicate ones."""
    return F.explode(F.split("job_skills", ",")).alias("skill")


def explode_skill_mentions(skills: DataFrame) -> DataFrame:
    """Return ``job_link`` and the trimmed, lowercased ``skill`` for every non-blank list item."""
    items = skills.select("job_link", listed_items())
    return items.filter(is_non_blank("skill")).withColumn(
        "skill", F.lower(F.trim("skill"))
    )


def parse_distinct_skills(skill_list: Column | str) -> Column:
    """Parse a comma-separated list into an array of distinct skills, normalized as in ``explode_skill_mentions``."""
    items = F.transform(F.split(skill_list, ","), lambda item: F.lower(F.trim(item)))
    return F.array_distinct(F.array_remove(items, ""))


def link_skills(skills: DataFrame) -> DataFrame:
    """Return one row per distinct pair of non-empty ``job_link`` and ``skill``."""
    return build_skill_chunks(skills).select(
        "job_link", F.explode("skills").alias("skill")
    )


def build_skill_sets(skills: DataFrame) -> DataFrame:
    """Return one row per non-empty link that has a skill, with the distinct ``skills`` from all its lists.

    Set size is bounded by the skill vocabulary, however often a link repeats. If the full set is not needed
    in one row, ``build_skill_chunks`` avoids building such large arrays.
    """
    return _deduplicate_mentions(_split_hot_link_lists(skills)).drop("_link_hash")


def join_postings_with_skills(
    postings: DataFrame, skills: DataFrame, *fields: str, how: str = "inner"
) -> DataFrame:
    """Join current postings with their skill sets, reusing the partitioning of both aggregations."""
    skill_sets = _deduplicate_mentions(_split_hot_link_lists(skills))
    return (
        _get_current_rows(postings, fields)
        .join(skill_sets, ["_link_hash", "job_link"], how)
        .drop("_link_hash")
    )


def _split_skills_by_skew(
    skills: DataFrame, busy: Column, hashed: bool = True
) -> tuple[DataFrame, DataFrame]:
    regular_sets = _deduplicate_mentions(skills.filter(~busy), hashed).withColumn(
        "opens", F.lit(True)
    )
    chunk_col = F.explode(F.array(F.array(), F.array("skill"))).alias("skills")
    hot_chunks = (
        explode_skill_mentions(skills.filter(busy & is_non_empty("job_link")))
        .select("job_link", chunk_col)
        .distinct()
    )
    return regular_sets, hot_chunks.withColumn("opens", F.size("skills") == 0)


def _build_hot_link_condition(skills: DataFrame) -> Column:
    return build_hot_key_condition(
        skills.filter(is_non_empty("job_link")), "job_link", BUSY_LISTS
    )


def build_skill_chunks(skills: DataFrame) -> DataFrame:
    """Build chunked skill sets for jobs that only count and do not need all of a link's skills in one row.

    A hot link gets one row per skill plus one with an empty array. ``opens`` is true for exactly one row per link.
    """
    regular_sets, hot_chunks = _split_skills_by_skew(
        skills, _build_hot_link_condition(skills)
    )
    return regular_sets.drop("_link_hash").unionByName(hot_chunks)


def build_indexed_skill_chunks(skills: DataFrame) -> DataFrame:
    """Build skill chunks with a numeric ``posting`` ID, which is stable only once the rows are materialized.

    An ID is much cheaper than a link to shuffle with every skill. The few links that span multiple chunks use
    their hash as the ID, made negative to avoid collisions with the monotonically increasing IDs.
    """
    is_full_set = F.col("opens") & (F.size("skills") > 0)
    posting_id = F.when(is_full_set, F.monotonically_increasing_id()).otherwise(
        F.xxhash64("job_link").bitwiseOR(-(2**63))
    )
    return build_skill_chunks(skills).withColumn("posting", posting_id)


def build_tagged_skill_chunks(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one row per tagged, non-empty ``job_link`` with its distinct ``tags`` and ``skills``, flagged as ``whole``.

    Both tables are shuffled once, before their lists are split. A hot link, tagged or not, instead gets one row
    per tag and one per skill.
    """
    source_cols = {"tags": "skill_tags", "skills": "job_skills"}
    lists = tags.select("job_link", "skill_tags").unionByName(
        skills.select("job_link", "job_skills"), allowMissingColumns=True
    )
    is_hot = _build_hot_link_condition(lists)
    regular_lists = repartition_for_aggregation(
        lists.filter(~is_hot & is_non_empty("job_link")),
        _LIST_WEIGHT * lists.count(),
        "job_link",
    )
    merged = _group_by_link(regular_lists).agg(
        *[
            F.array_join(F.collect_set(source), ",").alias(source)
            for source in source_cols.values()
        ]
    )
    set_cols = [
        parse_distinct_skills(source).alias(target)
        for target, source in source_cols.items()
    ]
    chunks = merged.filter(F.col("skill_tags").rlike("[^ ,]")).select(
        "job_link", *set_cols, F.lit(True).alias("whole")
    )
    for target, source in source_cols.items():
        mentions = explode_skill_mentions(
            lists.filter(is_hot & is_non_empty("job_link")).withColumn(
                "job_skills", F.col(source)
            )
        )
        chunk_cols = [
            F.array("skill") if name == target else F.array() for name in source_cols
        ]
        chunks = chunks.union(
            mentions.distinct().select("job_link", *chunk_cols, F.lit(False))
        )
    return chunks


def build_posting_skill_chunks(
    postings: DataFrame, skills: DataFrame, *fields: str, hashed: bool = True
) -> DataFrame:
    """Join skill chunks with the given fields of the current postings. See ``get_current_postings`` for ``hashed``."""
    is_hot = _build_hot_link_condition(skills)
    regular_sets, hot_chunks = _split_skills_by_skew(skills, is_hot, hashed)
    join_keys = ["_link_hash", "job_link"] if hashed else ["job_link"]
    regular_postings = (
        _get_current_rows(postings, fields, hashed)
        .join(regular_sets, join_keys)
        .drop("_link_hash")
    )
    return regular_postings.unionByName(
        lookup(
            hot_chunks,
            get_current_postings(postings.filter(is_hot), *fields),
            ["job_link"],
        )
    )


def filter_comparable_lists(skills: DataFrame, ratio: Fraction) -> DataFrame:
    """Drop the skill lists of hot links whose skill count is not within ``ratio`` of any other link's.

    Such links cannot be similar to any other. Filtering on counts avoids collecting their skills into one row.
    """
    regular_sets, hot_chunks = _split_skills_by_skew(
        skills, _build_hot_link_condition(skills)
    )
    hot_link_sizes = (
        hot_chunks.filter("NOT opens")
        .groupBy("job_link")
        .agg(F.count("*").alias("size"))
    )
    sizes = hot_link_sizes.select("size").union(regular_sets.select(F.size("skills")))

    def is_within_ratio(smaller: Column, larger: Column) -> Column:
        return F.coalesce(
            smaller * ratio.denominator >= larger * ratio.numerator, F.lit(False)
        )

    # The unpartitioned window stays small: sets with n skills in total have fewer than sqrt(2n) distinct sizes.
    size = F.col("size")
    by_size = Window.orderBy("size")
    has_peer = (
        (F.col("count") > 1)
        | is_within_ratio(F.lag(size).over(by_size), size)
        | is_within_ratio(size, F.lead(size).over(by_size))
    )
    unmatched_sizes = (
        sizes.groupBy("size")
        .count()
        .withColumn("has_peer", has_peer)
        .filter("NOT has_peer")
    )
    return lookup(
        skills,
        hot_link_sizes.join(unmatched_sizes, "size").select("job_link"),
        ["job_link"],
        "left_anti",
    )


def votes(feedback: DataFrame) -> DataFrame:
    """Return the like and skip events that have a user ID and a non-empty link."""
    is_vote = F.col("reaction").isin("like", "skip")
    return feedback.filter(
        F.col("user_id").isNotNull() & is_non_empty("job_link") & is_vote
    )


def get_latest_reactions(feedback: DataFrame) -> DataFrame:
    """Return the latest vote, by event time and ID, for each ``user_id`` and ``job_link`` as a ``liked`` flag."""
    vote = F.struct(
        "event_time", "event_id", (F.col("reaction") == "like").alias("liked")
    )
    return (
        votes(feedback)
        .groupBy("user_id", "job_link")
        .agg(F.max(vote)["liked"].alias("liked"))
    )
