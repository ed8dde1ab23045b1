"""Group synonymous skill names.

Case, accents, punctuation and word order are ignored. Beyond that, candidates are generated from the text and
validated by context: a skill that differs from another by one extra word or a typo is its synonym if both co-occur
with the same skills. Most variants are too rare to score individually, so all variants that add the same word are
scored together. This learns that 'skills' is a stop word and 'offshore' is not, without a predefined word list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import is_non_empty, words
from jobtide.operators.joins import lookup, repartition_for_aggregation
from jobtide.operators.ordered import with_exclusive_prefix_sum
from jobtide.operators.ranking import top_k_per_group
from jobtide.operators.spelling import find_best_spelling_matches
from jobtide.resolution.groups import replace_column_values, group_spellings
from jobtide.sources.datasets import read_table
from jobtide.views import parse_distinct_skills, link_skills, build_posting_skill_chunks
from jobtide.workspace import materialize, replace_materialized

# A typo's correction must appear in at least this many times as many postings as the typo.
TYPO_RATIO = 10

# Minimum context similarity between variants and their canonical name (1 is the canonical name's own score),
# and the minimum number of postings supporting that score.
MIN_CONTEXT_SIMILARITY = 0.7
MIN_POSTINGS = 3

# Skills that appear in more lists than this are salted across multiple tasks.
LISTS_PER_TASK = 100_000

# Integer IDs of a variant and its candidate canonical name, used because co-occurrence rows far outnumber names.
_PAIR_COLUMNS = ["wording", "usual"]


def _find_synonym_candidates(names: DataFrame) -> DataFrame:
    """Pair each ``name`` with its candidate canonical names (``meant``) and the ``change`` to group it by."""
    tokens = F.split("name", " ")
    without_token = F.array_join(F.array_remove(tokens, F.col("change")), " ")
    shortened = names.withColumn("change", F.explode(tokens)).withColumn(
        "meant", without_token
    )
    word_variants = lookup(
        shortened, names.toDF("meant", "meant_weight"), ["meant"]
    ).filter("meant_weight >= weight")
    frequent_names = names.filter(F.col("weight") >= TYPO_RATIO * MIN_POSTINGS)
    typo_variants = (
        find_best_spelling_matches(
            names.filter(F.col("weight") >= MIN_POSTINGS), frequent_names
        )
        .join(names, "name")
        .filter(F.col("meant_weight") >= TYPO_RATIO * F.col("weight"))
        .withColumn("change", F.concat(F.lit("TYPO "), "name"))
    )
    return word_variants.unionByName(typo_variants)


def _index_skill_lists(skills: DataFrame, spellings: DataFrame) -> DataFrame:
    """Encode each distinct skill ``list`` of a job link as an array of skill IDs, ``skills``.

    Lists are not merged, so each row's size is bounded by its source text.
    """
    hashes = F.sort_array(
        F.transform(
            parse_distinct_skills("job_skills"), lambda skill: F.xxhash64(skill)
        )
    )
    skill_lists = (
        skills.filter(is_non_empty("job_link"))
        .select("job_link", hashes.alias("skills"))
        .distinct()
    )
    skill_lists = materialize(
        skill_lists.select(F.monotonically_increasing_id().alias("list"), "skills")
    )
    mentions = skill_lists.filter(F.size("skills") > 1).select(
        "list", F.explode("skills").alias("hash")
    )
    skill_ids = spellings.select(F.xxhash64("spelling").alias("hash"), "skill")
    by_list = lookup(mentions, skill_ids, ["hash"], "left").groupBy("list")
    return replace_materialized(
        skill_lists, by_list.agg(F.sort_array(F.collect_list("skill")).alias("skills"))
    )


def _count_cooccurrences(skill_lists: DataFrame, spellings: DataFrame) -> DataFrame:
    """Count the lists in which each ``wording`` co-occurs with each ``companion``, as ``beside``.

    Each mention splits a ``share`` of 1 across its co-occurring skills, so long and short lists have equal weight.
    Whole lists are repartitioned by wording before pairs are generated, so pairs are aggregated before being shuffled.
    """
    num_salts = F.ceil(F.col("weight") / LISTS_PER_TASK).alias("parts")
    name_ids = materialize(spellings.select("skill", "wording", num_salts))
    mentions = lookup(
        skill_lists.withColumn("skill", F.explode("skills")), name_ids, ["skill"]
    )
    salted = mentions.select(
        "wording", "skill", "skills", F.pmod(F.xxhash64("list"), "parts").alias("part")
    )
    num_pairs = skill_lists.agg(F.sum(F.pow(F.size("skills"), 2))).first()[0] or 0
    return (
        repartition_for_aggregation(salted, int(num_pairs), "wording", "part")
        .select(
            "wording",
            "skill",
            (1 / (F.size("skills") - 1)).alias("share"),
            F.explode("skills").alias("companion"),
        )
        .filter("companion != skill")
        .groupBy("wording", "companion")
        .agg(F.count("*").alias("beside"), F.sum("share").alias("share"))
    )


def _filter_candidates_by_context(
    candidates: DataFrame, cooccurrences: DataFrame, skill_lists: DataFrame
) -> DataFrame:
    """Keep the candidates whose change preserves the skill's co-occurrence context.

    A context skill's association with a name is the fraction of its occurrences in which the two appear together.
    Similarity is the weighted mean association of the variant's context skills with the canonical name, divided
    by that of the canonical name's own context skills.
    """
    totals = (
        skill_lists.select(F.explode("skills").alias("companion"))
        .groupBy("companion")
        .agg(F.count("*").alias("total"))
    )
    totals = materialize(totals)
    canonical_ids = materialize(candidates.select("usual").distinct())
    canonical = lookup(
        cooccurrences.withColumnRenamed("wording", "usual"),
        canonical_ids,
        ["usual"],
        "left_semi",
    )
    # Leave-one-out: exclude the mention being scored from the counts, just as a variant's mentions are excluded.
    baseline_score = F.sum(
        F.col("share") * F.try_divide(F.col("beside") - 1, F.col("total") - 1)
    ) / F.sum("share")
    expected = (
        lookup(canonical, totals, ["companion"])
        .groupBy("usual")
        .agg(baseline_score.alias("expected"))
    )
    observed = lookup(
        cooccurrences.drop("beside"),
        materialize(candidates.select(*_PAIR_COLUMNS).distinct()),
        ["wording"],
    )
    overlap = lookup(
        observed.join(canonical.drop("share").hint("merge"), ["usual", "companion"]),
        totals,
        ["companion"],
    )
    association_score = F.sum(
        F.col("share") * F.try_divide("beside", F.col("total") - 1)
    )
    shares = cooccurrences.groupBy("wording").agg(F.sum("share").alias("share"))
    valid_changes = (
        lookup(lookup(candidates, expected, ["usual"]), shares, ["wording"])
        .join(
            overlap.groupBy(*_PAIR_COLUMNS).agg(association_score.alias("pull")),
            _PAIR_COLUMNS,
            "left",
        )
        .groupBy("change")
        .agg(
            F.try_divide(
                F.sum("pull"), F.sum(F.col("share") * F.col("expected"))
            ).alias("fit"),
            F.round(F.sum("share")).alias("postings"),
        )
        .filter(
            (F.col("fit") >= MIN_CONTEXT_SIMILARITY)
            & (F.col("postings") >= MIN_POSTINGS)
        )
    )
    accepted = lookup(candidates, valid_changes, ["change"], "left_semi")
    return accepted.groupBy("name").agg(
        F.max(F.struct("meant_weight", "meant"))["meant"].alias("meant")
    )


def resolve_skill_synonyms(skills: DataFrame) -> DataFrame:
    """Map each ``skill`` to its canonical name, ``resolved_skill``.

    ``match_kind`` is 'same' (identical), 'form' (equal after normalization) or 'context' (validated by co-occurrence).
    ``posting_count`` is the number of job links with the skill, and ``group_mentions`` is its sum over the group.
    """
    normalized_name = F.array_join(F.sort_array(words("spelling")), " ")
    spellings = (
        link_skills(skills)
        .groupBy(F.col("skill").alias("spelling"))
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "name", F.coalesce(F.nullif(normalized_name, F.lit("")), "spelling")
        )
    )
    indexed = with_exclusive_prefix_sum(spellings, ["spelling"], F.lit(1), "skill")
    spellings = materialize(indexed.withColumn("skill", F.col("skill").cast("int")))
    skill_lists = _index_skill_lists(skills, spellings)
    names = materialize(
        spellings.groupBy("name").agg(
            F.sum("weight").alias("weight"), F.min("skill").alias("wording")
        )
    )
    name_ids = names.drop("weight")
    candidates = lookup(
        _find_synonym_candidates(names.drop("wording")), name_ids, ["name"]
    )
    candidates = materialize(
        lookup(candidates, name_ids.toDF("meant", "usual"), ["meant"])
    )
    candidate_names = (
        candidates.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("wording"))
        .distinct()
        .join(name_ids, "wording")
    )
    variants = _filter_candidates_by_context(
        candidates,
        materialize(
            _count_cooccurrences(skill_lists, candidate_names.join(spellings, "name"))
        ),
        skill_lists,
    )
    return group_spellings(spellings, variants, "context").toDF(
        "skill", "resolved_skill", "match_kind", "posting_count", "group_mentions"
    )


def resolved_top_skills(
    postings: DataFrame, skills: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` skills per job level by posting count, counting each posting once per synonym group."""
    synonyms = materialize(resolve_skill_synonyms(skills))
    num_mentions = synonyms.agg(F.sum("posting_count")).first()[0] or 0
    # Partition by posting before exploding, so synonyms are deduplicated without shuffling job_link with every skill.
    chunks = repartition_for_aggregation(
        build_posting_skill_chunks(postings, skills, "job_level").dropna(),
        num_mentions,
        "job_link",
    )
    posting_skills = chunks.select(
        "job_link", "job_level", F.explode("skills").alias("skill")
    )
    counts = (
        replace_column_values(
            posting_skills, "skill", synonyms.select("skill", "resolved_skill")
        )
        .distinct()
        .groupBy("job_level", "skill")
        .agg(F.count("*").alias("posting_count"))
    )
    return top_k_per_group(
        counts, ["job_level"], [F.desc("posting_count"), "skill"], k, "skill_rank"
    )


def run_skill_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn skill synonym groups from text similarity and co-occurrence."""
    return resolve_skill_synonyms(read_table(spark, data_dir, "job_skills"))


def run_resolved_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most requested skills of each job level, with synonyms counted together."""
    return resolved_top_skills(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "job_skills"),
    )
