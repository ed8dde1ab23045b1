"""Resolve employers' free-text skill tags (initials, contractions and in-house terms) to skills.

A posting's tags and skill list carry largely the same information, so they can be aligned like parallel text. Tags
are matched to skills by competitive linking (Melamed, 2000), in order of confidence: exact matches, then
abbreviations, then co-occurrence. Each stage removes its matches from the candidate pool, so a skill that appears in
every list is not matched to every unknown term. The matches are aggregated into a glossary, which is also used to
resolve the tags of postings that have no skill list.

The first two stages need only a single posting, so they run as array operations within its row, and only unmatched
items are shuffled again. Postings too large for one row go through the same stages using joins.

Postings are keyed by a numeric ID, which is much cheaper to shuffle with every tag than the job link. These tables
look small on disk regardless of row count, so merge join hints keep Spark from broadcasting them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import normalize_text, is_non_empty
from jobtide.operators.cooccurrence import count_co_occurrences
from jobtide.operators.joins import lookup, repartition_for_fanout
from jobtide.operators.ranking import top_k_per_group
from jobtide.sources.datasets import read_table
from jobtide.views import explode_skill_mentions, build_tagged_skill_chunks
from jobtide.workspace import materialize, release_materialized, replace_materialized

# An in-house term must co-occur with a skill in at least this many postings, and in over half of the term's postings.
MIN_POSTINGS = 2

# The glossary fallback resolves a tag only if one skill accounts for at least this share of its matches.
MIN_SHARE = 0.8

# In-row matching compares every tag with every skill, so postings with more items than this in total use joins.
ROW_ITEMS = 1000


def tag_glossary(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Return each matched ``tag`` and ``skill`` pair with its posting count and ``share`` of the tag's matches.

    ``match_kind`` is 'same', 'initials', 'contraction' or 'context'. Unmatched tags are omitted.
    """
    return _build_glossary(
        _match_tags_to_skills(
            materialize(_prepare_tagged_postings(tags, skills).drop("job_link"))
        )
    )


def resolved_skill_tags(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Resolve each distinct ``tag`` of each non-empty job link to a ``skill``, or null if there is no confident match.

    ``evidence`` gives the source, in order of precedence: 'list' (the posting's own skill list), 'glossary', or
    'wording' (the tag appears verbatim in other skill lists).
    """
    postings = materialize(_prepare_tagged_postings(tags, skills))
    matches = _match_tags_to_skills(postings)
    glossary = materialize(
        _build_glossary(matches)
        .filter(F.col("share") >= MIN_SHARE)
        .selectExpr("tag", "skill AS glossary")
    )
    mentions = explode_skill_mentions(skills.filter(is_non_empty("job_link")))
    vocabulary = materialize(mentions.select("skill").distinct()).selectExpr(
        "skill AS tag", "skill AS wording"
    )
    list_matches = matches.selectExpr("posting", "tag", "skill AS list").hint("merge")
    posting_tags = postings.select(
        "job_link", "posting", F.explode(F.concat("links.tag", "tags")).alias("tag")
    )
    with_list_matches = posting_tags.join(list_matches, ["posting", "tag"], "left")
    sources = ("list", "glossary", "wording")
    evidence = F.coalesce(*[F.when(F.isnotnull(source), source) for source in sources])
    enriched = lookup(
        lookup(with_list_matches, glossary, ["tag"], "left"),
        vocabulary,
        ["tag"],
        "left",
    )
    return enriched.select(
        "job_link",
        "tag",
        F.coalesce(*sources).alias("skill"),
        evidence.alias("evidence"),
    )


def _prepare_tagged_postings(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Return each ``posting`` ID with its matches (``links``) and its unmatched ``tags`` and ``skills``.

    IDs are stable only once materialized. Only ``in_row`` postings are matched here; the others may span several rows.
    """
    fits_in_row = F.col("whole") & (F.size("tags") + F.size("skills") <= ROW_ITEMS)
    chunks = build_tagged_skill_chunks(tags, skills).withColumns(
        {"in_row": fits_in_row, "has_list": F.size("skills") > 0}
    )
    matched = _match_abbreviations_in_row(
        _match_exact_in_row(chunks.withColumn("links", F.array()))
    )
    posting_id = F.when(F.col("whole"), F.monotonically_increasing_id())
    matched = matched.withColumn(
        "posting", posting_id.otherwise(F.xxhash64("job_link").bitwiseOR(-(2**63)))
    )
    return matched.select(
        "job_link", "posting", "in_row", "has_list", "links", "tags", "skills"
    )


def _build_glossary(matches: DataFrame) -> DataFrame:
    pair_counts = matches.groupBy("tag", "skill").agg(
        F.max("match_kind").alias("match_kind"), F.count("*").alias("posting_count")
    )
    totals = pair_counts.groupBy("tag").agg(F.sum("posting_count").alias("uses"))
    return (
        lookup(pair_counts, totals, ["tag"])
        .withColumn("share", F.col("posting_count") / F.col("uses"))
        .drop("uses")
    )


def _match_tags_to_skills(postings: DataFrame) -> DataFrame:
    """Match each ``tag`` to at most one ``skill`` in the same ``posting``, and record the ``match_kind``."""
    small = postings.filter("in_row AND has_list")
    large = postings.filter("NOT in_row")
    flags = large.groupBy("posting").agg(
        (F.bool_or("has_list") & F.bool_or(F.size("tags") > 0)).alias("has_both")
    )
    large = lookup(large, flags.filter("has_both"), ["posting"], "left_semi")
    tags = materialize(_open(large, "tag"))
    skills = materialize(_open(large, "skill"))
    matches = small.select("posting", F.inline("links"))
    for matcher in (_match_exact, _match_abbreviations):
        new_matches = materialize(matcher(tags, skills))
        tags = replace_materialized(
            tags, tags.join(new_matches.hint("merge"), ["posting", "tag"], "left_anti")
        )
        skills = replace_materialized(
            skills,
            skills.join(new_matches.hint("merge"), ["posting", "skill"], "left_anti"),
        )
        matches = matches.unionByName(new_matches)
    context_matches = materialize(
        _match_by_cooccurrence(
            _open(small, "tag").union(tags), _open(small, "skill").union(skills)
        )
    )
    release_materialized(tags, skills)
    return matches.unionByName(context_matches)


def _open(postings: DataFrame, col_name: str) -> DataFrame:
    return postings.select("posting", F.explode(f"{col_name}s").alias(col_name))


def _build_match_struct(tag: Column, skill: Column, match_kind: Column) -> Column:
    return F.struct(
        tag.alias("tag"), skill.alias("skill"), match_kind.alias("match_kind")
    )


def _with_matches(postings: DataFrame, matches: Column) -> DataFrame:
    """Append ``matches`` to the ``in_row`` postings and remove the matched tags and skills from the candidates."""
    updated = postings.withColumn(
        "latest", F.when(F.col("in_row"), matches).otherwise(F.array())
    )
    unmatched = {
        f"{name}s": F.array_except(f"{name}s", f"latest.{name}")
        for name in ("tag", "skill")
    }
    return updated.withColumns(unmatched | {"links": F.concat("links", "latest")}).drop(
        "latest"
    )


def _match_exact(tags: DataFrame, skills: DataFrame) -> DataFrame:
    matches = tags.join(
        skills.withColumnRenamed("skill", "tag").hint("merge"), ["posting", "tag"]
    )
    return matches.withColumns({"skill": F.col("tag"), "match_kind": F.lit("same")})


def _match_exact_in_row(postings: DataFrame) -> DataFrame:
    matched_tags = F.array_intersect("tags", "skills")
    return _with_matches(
        postings,
        F.transform(
            matched_tags, lambda tag: _build_match_struct(tag, tag, F.lit("same"))
        ),
    )


def _extract_initials(words: Column) -> Column:
    return F.regexp_replace(words, r"(\S)\S* ?", "$1")


def _extract_consonant_skeleton(words: Column) -> Column:
    """Reduce each word to its first letter and next two consonants, which contractions preserve."""
    return F.regexp_replace(
        F.regexp_replace(words, r"(?<=\S)[aeiouy+#]", ""), r"(\S{3})\S+", "$1"
    )


def _build_abbreviation_struct(name: Column, match_kind: str, form: Column) -> Column:
    return F.struct(
        name.alias("name"), F.lit(match_kind).alias("match_kind"), form.alias("form")
    )


def _generate_skill_abbreviations(skill: Column, words: Column) -> Column:
    """Generate a skill's initials and contraction from its normalized ``words``."""
    forms = {
        "initials": _extract_initials(words),
        "contraction": _extract_consonant_skeleton(words),
    }
    return F.array(
        *[
            _build_abbreviation_struct(skill, match_kind, form)
            for match_kind, form in forms.items()
        ]
    )


def _parse_tag_abbreviation(tag: Column) -> Column:
    """Parse a tag as a contraction if it ends with a period, otherwise as initials."""
    contraction = _build_abbreviation_struct(
        tag, "contraction", _extract_consonant_skeleton(normalize_text(tag))
    )
    return F.when(tag.endswith("."), contraction).otherwise(
        _build_abbreviation_struct(tag, "initials", normalize_text(tag))
    )


def _match_abbreviations(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Match tags that abbreviate exactly one skill in the same posting."""
    join_keys = ["posting", "match_kind", "form"]
    skill_abbrevs = skills.select(
        "posting",
        F.inline(
            _generate_skill_abbreviations(F.col("skill"), normalize_text("skill"))
        ),
    ).groupBy(join_keys)
    unambiguous = skill_abbrevs.agg(
        F.min("name").alias("skill"), F.count("*").alias("fitting")
    ).filter("fitting = 1 AND form != ''")
    tag_abbrevs = tags.withColumn(
        "typed", _parse_tag_abbreviation(F.col("tag"))
    ).select("posting", "tag", "typed.match_kind", "typed.form")
    return tag_abbrevs.join(unambiguous.hint("merge"), join_keys).drop(
        "form", "fitting"
    )


def _match_abbreviations_in_row(postings: DataFrame) -> DataFrame:
    def find_matches(tag_abbrev: Column) -> Column:
        form = tag_abbrev["form"]
        match_kind = tag_abbrev["match_kind"]
        candidates = F.filter(
            "offered",
            lambda abbrev: (abbrev["form"] == form)
            & (abbrev["match_kind"] == match_kind),
        )
        matches = F.transform(
            candidates,
            lambda abbrev: _build_match_struct(
                tag_abbrev["name"], abbrev["name"], match_kind
            ),
        )
        return F.when(form != "", matches)

    needs_matching = F.col("in_row") & (F.size("tags") > 0) & (F.size("skills") > 0)
    skill_abbrevs = F.when(
        needs_matching,
        F.flatten(
            F.zip_with(
                "skills",
                F.transform("skills", normalize_text),
                _generate_skill_abbreviations,
            )
        ),
    )
    # Use explode so the optimizer does not inline the abbreviations and recompute them for every tag.
    postings = postings.withColumn("offered", F.explode(F.array(skill_abbrevs)))
    tag_abbrevs = F.transform(
        F.when(needs_matching, F.col("tags")).otherwise(F.array()),
        _parse_tag_abbreviation,
    )
    unambiguous = F.filter(
        F.transform(tag_abbrevs, find_matches), lambda matches: F.size(matches) == 1
    )
    return _with_matches(postings, F.flatten(unambiguous)).drop("offered")


def _match_by_cooccurrence(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Match frequently co-occurring tags and skills, keeping each posting's best skill per tag, then tag per skill."""

    def to_items(df: DataFrame, col_name: str) -> DataFrame:
        return df.select(
            "posting",
            F.struct(
                F.lit(col_name).alias("side"), F.col(col_name).alias("name")
            ).alias("item"),
        )

    items = to_items(skills, "skill").union(to_items(tags, "tag"))
    candidates = materialize(
        count_co_occurrences(
            items,
            "posting",
            "item",
            MIN_POSTINGS,
            across=lambda item: item["side"] == "skill",
        )
        .filter("2 * pair_count > count_b")
        .selectExpr(
            "item_a.name AS skill",
            "item_b.name AS tag",
            "pair_count",
            "count_a AS skill_count",
        )
    )
    posting_pairs = lookup(tags, candidates, ["tag"]).join(
        skills.hint("merge"), ["posting", "skill"], "left_semi"
    )
    order_by = [F.desc("pair_count"), "skill_count", "skill", "tag"]
    best_per_tag = top_k_per_group(
        repartition_for_fanout(posting_pairs, "posting"),
        ["posting", "tag"],
        order_by,
        1,
    )
    best_per_skill = top_k_per_group(best_per_tag, ["posting", "skill"], order_by, 1)
    return best_per_skill.select(
        "posting", "tag", "skill", F.lit("context").alias("match_kind")
    )


def run_tag_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a glossary that maps employers' initials, contractions and in-house terms to skills."""
    return tag_glossary(
        read_table(spark, data_dir, "employer_skill_tags"),
        read_table(spark, data_dir, "job_skills"),
    )


def run_resolved_skill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tags of all postings to skill names, including postings without a skill list."""
    tags = read_table(spark, data_dir, "employer_skill_tags")
    return resolved_skill_tags(tags, read_table(spark, data_dir, "job_skills"))
