"""Resolve company name variants to one canonical name per employer.

Many distinct employers have names that differ by one letter. A name is treated as a typo only if it is much less
frequent than the other, has the same first character and single-character tokens, and shares a location or job title.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import normalize_text, is_non_blank
from jobtide.operators.joins import lookup
from jobtide.operators.spelling import select_best_candidates, find_spelling_candidates
from jobtide.plans.companies import (
    compute_company_counts_by_level,
    get_top_companies_per_level,
)
from jobtide.resolution.groups import replace_column_values, group_spellings
from jobtide.sources.datasets import read_table
from jobtide.workspace import materialize

# Legal suffixes that may follow a company name, with punctuation removed.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "ltd",
    "plc",
    "pty",
    "sa",
)

# A correction must be at least this many times as frequent as its typo. Short names need a higher ratio, because
# a single edit often produces another real name.
TYPO_RATIO = 4
SHORT_NAME_TYPO_RATIO = 20
SHORT_NAME_LETTERS = 5


def normalize_company_name(company: Column | str) -> Column:
    """Normalise a company name's case, strip accents, punctuation and legal suffixes, and replace 'and' with '&'."""
    name = F.replace(normalize_text(company), F.lit(" and "), F.lit(" & "))
    return F.regexp_replace(name, rf"(?: &)?(?: (?:{'|'.join(LEGAL_FORMS)})\b)++$", "")


def _find_typo_candidates(names: DataFrame) -> DataFrame:
    def extract_signature(column: str) -> Column:
        return F.regexp_extract_all(column, F.lit(r"^.|(?<= )\S(?= |$)"), 0)

    min_ratio = F.when(
        F.length("meant") <= SHORT_NAME_LETTERS, SHORT_NAME_TYPO_RATIO
    ).otherwise(TYPO_RATIO)
    pairs = find_spelling_candidates(
        names, names.filter(F.col("weight") >= TYPO_RATIO)
    ).join(names, "name")
    weighted_pairs = lookup(pairs, names.toDF("meant", "meant_weight"), ["meant"])
    return weighted_pairs.filter(
        (F.col("weight") * min_ratio <= F.col("meant_weight"))
        & (extract_signature("name") == extract_signature("meant"))
    )


def _filter_corroborated_typos(
    typos: DataFrame, postings: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Keep the ``typos`` whose two names share a location or title, or each have a posting with both fields blank."""
    field_hashes = [
        F.when(is_non_blank(column), F.xxhash64(normalize_text(column)))
        for column in ("job_location", "job_title")
    ]
    fingerprints = F.when(
        F.coalesce(*field_hashes).isNull(), F.array(F.lit(0))
    ).otherwise(F.array_compact(F.array(*field_hashes)))
    candidate_spellings = (
        typos.select(F.explode(F.array("name", "meant")).alias("name"))
        .distinct()
        .join(spellings, "name")
    )
    evidence = lookup(
        postings.withColumnRenamed("company", "spelling"),
        candidate_spellings,
        ["spelling"],
    )
    # Force a sort-merge join: fingerprints grow with the postings, and a file holding millions of them can still
    # fall under the broadcast threshold.
    evidence = materialize(
        evidence.select("name", F.explode(fingerprints).alias("trace")).distinct()
    ).hint("merge")
    return lookup(
        lookup(evidence, typos, ["name"]),
        evidence.toDF("meant", "trace"),
        ["meant", "trace"],
        "left_semi",
    )


def resolve_companies(postings: DataFrame) -> DataFrame:
    """Map each ``company`` spelling to its employer's most frequent spelling, ``resolved_company``.

    ``match_kind`` is 'same' (identical), 'form' (equal after normalisation) or 'typo'. ``job_count`` is the
    row count for the spelling and ``resolved_job_count`` is the total for the employer.
    """
    spellings = materialize(
        postings.filter(is_non_blank("company"))
        .groupBy(F.col("company").alias("spelling"))
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "name",
            F.coalesce(
                F.nullif(normalize_company_name("spelling"), F.lit("")),
                F.trim("spelling"),
            ),
        )
    )
    names = materialize(spellings.groupBy("name").agg(F.sum("weight").alias("weight")))
    typos = select_best_candidates(
        _filter_corroborated_typos(
            materialize(_find_typo_candidates(names)), postings, spellings
        )
    )
    return group_spellings(spellings, typos, "typo").toDF(
        "company", "resolved_company", "match_kind", "job_count", "resolved_job_count"
    )


def with_resolved_companies(postings: DataFrame) -> DataFrame:
    """Replace each posting's ``company`` with its canonical name, for use in any company report."""
    return replace_column_values(
        postings,
        "company",
        resolve_companies(postings).select("company", "resolved_company"),
    )


def run_company_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve employer names that differ by case, legal suffix or typos."""
    return resolve_companies(read_table(spark, data_dir, "job_postings"))


def run_resolved_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five employers per job level by posting count, after name resolution."""
    postings = with_resolved_companies(read_table(spark, data_dir, "job_postings"))
    return get_top_companies_per_level(compute_company_counts_by_level(postings))
