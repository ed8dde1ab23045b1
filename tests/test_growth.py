"""Scalability tests for what the jobs broadcast, shuffle and process in a single task."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from jobtide import views
from jobtide.catalog import jobs
from jobtide.models import likes
from jobtide.operators import clustering, joins, set_similarity
from tests.support import frame, collect_sorted_rows, settings, make_dataframe


@pytest.fixture
def moved(spark, odd_data, monkeypatch, capsys):
    """Return a function that runs a job and lists the input columns of each shuffle or broadcast in all its plans."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        write_parquet(writer, path)

    def get_exchange_columns(
        job_name: str, exchange_type: str = "Exchange"
    ) -> list[set[str]]:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": (
                    -1 if exchange_type == "Exchange" else "10m"
                )
            },
        ):
            jobs()[job_name](spark, odd_data).explain("formatted")
        inputs = re.findall(
            rf"\) {exchange_type}\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        assert inputs
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return get_exchange_columns


def exchanges_with_columns(exchanges: list[set[str]], *columns: str) -> list[set[str]]:
    return [exchange for exchange in exchanges if exchange.issuperset(columns)]


def test_ranking_positions_are_not_broadcast(moved):
    broadcasts = moved("collaborative_recommendations", "BroadcastExchange")
    assert not exchanges_with_columns(broadcasts, "position") + exchanges_with_columns(
        broadcasts, "page"
    )


def test_spelling_patterns_are_not_broadcast(moved):
    assert not exchanges_with_columns(
        moved("company_name_resolution", "BroadcastExchange"), "pattern"
    )


def test_employer_trace_column_is_not_broadcast(moved):
    assert not exchanges_with_columns(
        moved("resolved_top_companies", "BroadcastExchange"), "trace"
    )


def test_level_prediction_does_not_shuffle_exploded_terms(moved):
    shuffles = moved("job_level_prediction")
    assert not exchanges_with_columns(
        shuffles, "job_link", "skill"
    ) + exchanges_with_columns(shuffles, "job_link", "term")


@pytest.mark.parametrize("busy_lists", [2, 100])
def test_skill_lists_are_merged_and_deduplicated_per_link(
    spark, monkeypatch, busy_lists
):
    monkeypatch.setattr(views, "BUSY_LISTS", busy_lists)
    rows = [
        ("a", "X, y,,x"),
        ("a", " Y ,\t"),
        ("a", None),
        ("b", " , "),
        ("c", None),
        ("", "x"),
        (None, "x"),
    ]
    skills = frame(
        spark,
        "job_skills",
        [{"job_link": link, "job_skills": raw_skills} for link, raw_skills in rows],
    )
    assert collect_sorted_rows(views.link_skills(skills)) == [
        ("a", "\t"),
        ("a", "x"),
        ("a", "y"),
    ]
    assert [
        (link, sorted(skill_set))
        for link, skill_set in collect_sorted_rows(views.build_skill_sets(skills))
    ] == [("a", ["\t", "x", "y"])]


def test_candidate_pairs_prune_spurious_signature_matches(spark):
    rng, threshold = random.Random(0), Fraction(4, 5)
    rows = [(set_id, 0, rng.sample(range(20), 10)) for set_id in range(400)]
    signatures = set_similarity._generate_signatures(
        make_dataframe(spark, rows, "id long, scope int, tokens array<int>"), threshold
    )
    candidate_pairs = set(
        collect_sorted_rows(
            set_similarity._find_candidate_pairs(
                signatures.filter("as_smaller"), signatures, threshold
            )
        )
    )
    similar_pairs = {
        (a, b)
        for a, _, tokens_a in rows
        for b, _, tokens_b in rows[:a]
        if len({*tokens_a, *tokens_b}) <= 11
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 15 * len(similar_pairs)
    )


def test_synonym_counting_limits_shuffles_of_exploded_skills(moved):
    shuffles = moved("resolved_top_skills")
    assert len(exchanges_with_columns(shuffles, "job_link", "skill")) <= 2
    assert not exchanges_with_columns(shuffles, "name", "companion")


def test_tag_resolution_does_not_shuffle_exploded_skills(moved):
    assert not exchanges_with_columns(moved("resolved_skill_tags"), "job_link", "skill")


def test_clustering_does_not_shuffle_exploded_tokens(moved):
    assert not exchanges_with_columns(moved("posting_segments"), "point", "token")


def test_chunking_sets_does_not_change_clusters(spark, monkeypatch):
    rows = [
        (owner, f"{owner % 2}-{token}")
        for owner in range(12)
        for token in range(owner % 5, 8)
    ]
    members = make_dataframe(spark, rows, "owner int, word string")
    expected = collect_sorted_rows(clustering.cluster_sets(members, "owner", "word", 2))
    monkeypatch.setattr(clustering, "PIECE_TOKENS", 2)
    monkeypatch.setattr(clustering, "BROADCAST_COORDINATES", 0)
    assert (
        collect_sorted_rows(clustering.cluster_sets(members, "owner", "word", 2))
        == expected
    )


def test_glossary_does_not_shuffle_exploded_tags(moved):
    assert not exchanges_with_columns(moved("tag_glossary"), "job_link", "tag")


def test_glossary_shuffles_skill_lists_by_link_once(moved):
    assert exchanges_with_columns(moved("tag_glossary"), "job_link") == [
        {"job_link", "skill_tags", "job_skills"}
    ]


def test_contexts_are_shuffled_as_numeric_ids(moved):
    context_shuffles = exchanges_with_columns(
        moved("skill_synonym_groups"), "companion"
    )
    assert context_shuffles and not set().union(*context_shuffles) & {
        "name",
        "meant",
        "change",
    }


def test_duplicate_grouping_does_not_shuffle_links_with_tokens(moved):
    assert not exchanges_with_columns(
        moved("duplicate_posting_groups"), "job_link", "tokens"
    )


def test_merged_location_stats_shuffles_links_once_per_source_then_prunes_columns(
    moved,
):
    shuffles = moved("merged_location_stats")
    assert len(exchanges_with_columns(shuffles, "job_link")) == 2
    assert exchanges_with_columns(shuffles, "duration") == [
        {"location_key", "company", "job_type", "duration", "remote"}
    ]


def test_skill_lists_are_shuffled_by_location_before_exploding(moved):
    assert exchanges_with_columns(moved("top_skills_by_location"), "portion") == [
        {"location_key", "portion", "job_skills"}
    ]


def test_location_skill_join_shuffles_each_side_once_without_link_hash(moved):
    shuffles = exchanges_with_columns(moved("top_skills_by_location"), "job_link")
    assert [len(columns) for columns in shuffles] == [2, 2]


@pytest.mark.parametrize("rows", [100, 100_000])
def test_skewed_key_count_does_not_grow_with_row_count(spark, rows):
    keys = spark.range(rows).selectExpr(
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted_rows(joins.find_skewed_keys(keys, "key", 10)) == [(-1, 5)]
    assert collect_sorted_rows(joins.find_skewed_keys(keys, "key", 15)) == [
        (-2, 2),
        (-1, 8),
    ]
    assert (
        collect_sorted_rows(joins.find_skewed_keys(keys.filter("key < -2"), "key", 10))
        == []
    )


def test_leave_one_out_partition_count_scales_with_input_size(spark, monkeypatch):
    entries = spark.range(400).selectExpr(
        "id div 4 AS example", "int(id div 4 % 2) AS label", "id % 4 AS angle"
    )
    entries = entries.selectExpr("*", "xxhash64(angle, example % 7) AS tally")
    expected = collect_sorted_rows(likes._compute_leave_one_out_features(entries, 0.5))
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 40)
    features = likes._compute_leave_one_out_features(entries, 0.5)
    assert (
        features.rdd.getNumPartitions() == 10
        and collect_sorted_rows(features) == expected
    )
