"""Resolve location strings from postings and visitor lookups to canonical places.

A place is a town followed by a region. The two are matched separately, and regions are never spell-corrected, so
same-named towns in different regions stay distinct. Prefix and typo matching apply only to visitor input: postings
cover many small towns, and two names that differ by one letter are usually different towns. A location resolves to
unknown if it matches multiple towns, or if no place is dominant among those with the same town name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import normalize_text, is_non_blank, is_non_empty
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import most_frequent_value
from jobtide.operators.spelling import find_spelling_candidates
from jobtide.plans.cards import build_location_cards
from jobtide.plans.geography import compute_location_stats
from jobtide.plans.results import DURATION_TOTAL_COLUMNS
from jobtide.resolution.groups import replace_column_values
from jobtide.resolution.regions import REGION_CODES
from jobtide.sources.datasets import read_table
from jobtide.workspace import materialize

# Matches metro area names in normalized text and captures the town.
_METRO_AREA_PATTERN = r"^(?:greater )?(.+?) (?:metropolitan area|metro area|area)$"

# A bare town name resolves to the place with at least this share of the postings across all same-named towns.
MIN_DOMINANT_SHARE = 2 / 3

# Minimum name length for a prefix or typo match when there is no region to confirm it.
MIN_DISTINCTIVE_LETTERS = 5


def _parse_locations(locations: DataFrame) -> DataFrame:
    """Parse ``location_text`` into normalized ``name``, ``town`` and ``region``, ignoring parenthesized notes."""

    def normalize_location(text: Column) -> Column:
        return F.regexp_replace(normalize_text(text), _METRO_AREA_PATTERN, "$1")

    stripped = F.regexp_replace("location_text", r"(?<=\S)\s*+\([^()]*+\)", "")
    codes = F.map_from_arrays(
        F.lit(list(REGION_CODES)), F.lit(list(REGION_CODES.values()))
    )
    region = normalize_text(F.split_part(stripped, F.lit(","), F.lit(2)))
    town = normalize_location(F.substring_index(stripped, ",", 1))
    return locations.withColumns(
        {
            "name": normalize_location(stripped),
            "town": town,
            "region": F.coalesce(codes[region], region),
        }
    )


def _build_gazetteer(locations: DataFrame) -> DataFrame:
    """Return each ``place`` in the postings with its ``weight`` and normalized ``full`` name, town and region."""
    best_parse = F.max(F.struct(F.col("region") != "", "job_count", "town", "region"))
    return (
        locations.filter((F.col("job_count") > 0) & is_non_empty("name"))
        .groupBy(F.col("name").alias("full"))
        .agg(
            F.trim(most_frequent_value("location_text", "job_count")).alias("place"),
            best_parse["town"].alias("place_town"),
            best_parse["region"].alias("place_region"),
            F.sum("job_count").alias("weight"),
        )
    )


def _region_matches() -> Column:
    return (F.col("region") == "") | (F.col("region") == F.col("place_region"))


def _find_prefix_matches(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Find places whose name starts with a query. A two-letter region is a complete code, never a prefix."""
    prefix_hashes = F.transform(
        F.sequence(F.lit(1), F.length("full")),
        lambda size: F.xxhash64(F.left("full", size)),
    )
    prefix_index = places.select(
        F.xxhash64("full").alias("id"), F.explode(prefix_hashes).alias("start")
    )
    is_bare_name = normalize_text("location_text") == F.col("name")
    eligible = queries.filter(
        is_bare_name
        & (F.length("name") >= MIN_DISTINCTIVE_LETTERS)
        & (F.length("region") != 2)
    )
    matches = lookup(
        prefix_index, eligible.withColumn("start", F.xxhash64("name")), ["start"]
    )
    return lookup(matches, places.withColumn("id", F.xxhash64("full")), ["id"])


def _find_typo_matches(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Find places whose town is one typo away from a query.

    The first letter must match, as it is rarely mistyped. Substitutions need a region, as they often give another town.
    """

    def sorted_chars(col_name: str) -> Column:
        return F.sort_array(F.split(col_name, ""))

    typo_pairs = find_spelling_candidates(
        queries.selectExpr("town AS name"), places.selectExpr("place_town AS name")
    )
    candidates = lookup(
        lookup(queries, typo_pairs.toDF("town", "place_town"), ["town"]),
        places,
        ["place_town"],
    )
    is_substitution = (F.length("town") == F.length("place_town")) & (
        sorted_chars("town") != sorted_chars("place_town")
    )
    is_eligible = (F.col("region") != "") | (
        F.length("town") >= MIN_DISTINCTIVE_LETTERS
    ) & ~is_substitution
    return candidates.filter(
        _region_matches() & is_eligible & F.expr("left(town, 1) = left(place_town, 1)")
    )


def _find_best_matches(locations: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ``place`` and ``match_kind`` of the best-ranked unambiguous match for each ``location_text``."""

    def to_candidates(
        df: DataFrame, rank: Column | int, match_kind: Column | str
    ) -> DataFrame:
        columns = ["location_text", "place", "place_town", "weight"]
        return df.select(
            *columns, F.lit(rank).alias("doubt"), F.lit(match_kind).alias("match_kind")
        )

    exact_matches = lookup(
        locations, places.withColumnRenamed("full", "name"), ["name"]
    )
    town_matches = lookup(
        locations,
        places.filter("place_region != ''").withColumn("town", F.col("place_town")),
        ["town"],
    )
    # Rank places that include a region ahead of bare town names.
    exact_rank_and_kind = F.expr("if(place_region != '', 0, 2)"), F.expr(
        "if(location_text = place, 'same', 'form')"
    )
    direct = materialize(
        to_candidates(exact_matches, *exact_rank_and_kind).union(
            to_candidates(town_matches.filter(_region_matches()), 1, "town")
        )
    )
    unmatched = materialize(
        locations.filter("job_count = 0").join(direct, "location_text", "left_anti")
    )
    fuzzy = to_candidates(_find_prefix_matches(unmatched, places), 3, "short").union(
        to_candidates(_find_typo_matches(unmatched, places), 3, "typo")
    )
    fuzzy = fuzzy.groupBy(fuzzy.columns[:-1]).agg(F.min("match_kind"))
    is_unambiguous = (F.min("place_town") == F.max("place_town")) & (
        F.max("weight") >= MIN_DOMINANT_SHARE * F.sum("weight")
    )
    return (
        direct.union(fuzzy)
        .groupBy("location_text", "doubt")
        .agg(
            F.max(F.struct("weight", "place", "match_kind")).alias("best"),
            is_unambiguous.alias("clear"),
        )
        .filter("clear")
        .groupBy("location_text")
        .agg(F.min_by("best", "doubt").alias("best"))
        .select("location_text", "best.place", "best.match_kind")
    )


def resolve_locations(
    postings: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Resolve each ``location_text`` in the postings and location lookups to a ``place``, with counts from both.

    ``match_kind`` is 'same' (identical), 'form' (equal after normalization), 'town' (matched on town name),
    'short' (prefix match) or 'typo'. It is 'unknown' when the place is null.
    """
    mentions = postings.select(
        F.col("job_location").alias("location_text"), F.lit(True).alias("posted")
    )
    if requests is not None:
        mentions = mentions.union(
            requests.filter(F.col("report_kind") == "location").select(
                "lookup_key", F.lit(False)
            )
        )
    counts = [
        F.count_if("posted").alias("job_count"),
        F.count_if(~F.col("posted")).alias("lookup_count"),
    ]
    locations = materialize(
        _parse_locations(
            mentions.filter(is_non_blank("location_text"))
            .groupBy("location_text")
            .agg(*counts)
        )
    )
    matched = locations.join(
        _find_best_matches(locations, materialize(_build_gazetteer(locations))),
        "location_text",
        "left",
    )
    match_kind = F.coalesce("match_kind", F.lit("unknown")).alias("match_kind")
    return matched.select(
        "location_text", "place", match_kind, "job_count", "lookup_count"
    )


def compute_resolved_location_stats(
    postings: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute heat map stats per place from ``resolve_locations``. Remote detection still uses the original text."""
    with_place = postings.withColumn("place", F.col("job_location"))
    return compute_location_stats(
        replace_column_values(
            with_place, "place", places.select("location_text", "place")
        ),
        "place",
    )


def build_resolved_location_cards(
    postings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the location report for each request after resolving its lookup key to a canonical place."""
    places = materialize(
        resolve_locations(postings, requests).select("location_text", "place")
    )
    return build_location_cards(
        replace_column_values(requests, "lookup_key", places),
        compute_resolved_location_stats(postings, places),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "job_postings"), read_table(
        spark, data_dir, "lookup_requests"
    )


def run_location_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map posting locations and visitor lookup terms to canonical places."""
    return resolve_locations(*_read_inputs(spark, data_dir))


def run_resolved_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location heat map with all spellings of a place counted together."""
    postings = read_table(spark, data_dir, "job_postings")
    return compute_resolved_location_stats(postings, resolve_locations(postings)).drop(
        *DURATION_TOTAL_COLUMNS
    )


def run_resolved_location_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports for all location lookups, including truncated and misspelled ones."""
    return build_resolved_location_cards(*_read_inputs(spark, data_dir))
