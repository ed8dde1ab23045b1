"""Scalability and data skew tests: query plans, large-data code paths, and intermediate storage."""

import functools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobtide import views
from jobtide.catalog import jobs
from jobtide.definitions import load_statements
from jobtide.operators.graph import connected_components
from jobtide.operators.joins import lookup
from jobtide.plans import (
    audits,
    companies,
    duplicates,
    engagement,
    feed_history,
    geography,
    merged,
    skills,
)
from jobtide.sources.datasets import read_table
from jobtide.sources.feeds import parse_valid_records
from jobtide.sources.tables import KeyedTable
from jobtide.workspace import materialize, scratch_scope, get_shared_root
from tests.support import (
    assert_same_table,
    event,
    executed_plan,
    frame,
    collect_sorted_rows,
    settings,
    make_skill_rows,
    query_arrow_table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Jobs and their input tables. Thresholds are lowered so the small edge-case tables trigger large-data code paths.
SPLIT_CASES = {
    "live_field_history": (
        functools.partial(feed_history.build_field_history, block_bits=3, busy_rows=20),
        ["live_feed"],
    ),
    "feedback_status_at_event": (
        functools.partial(feed_history.join_status_as_of_event, busy_rows=20),
        ["feedback_events", "live_feed"],
    ),
    "feed_offset_audit": (
        functools.partial(audits.feed_offset_audit, block_bits=2),
        ["live_feed"],
    ),
    "similar_postings": (
        functools.partial(duplicates.similar_postings, tile_size=1),
        ["job_skills"],
    ),
}


@pytest.fixture
def table(spark, odd_data):
    return functools.partial(read_table, spark, odd_data)


@pytest.mark.parametrize("name", SPLIT_CASES)
def test_splitting_hot_keys_preserves_results(odd_data, table, name):
    job, inputs = SPLIT_CASES[name]
    assert_same_table(
        job(*map(table, inputs)), query_arrow_table(odd_data, load_statements()[name])
    )


def test_hot_link_is_pruned_only_when_no_other_has_similar_skill_count(
    spark, monkeypatch
):
    monkeypatch.setattr(views, "BUSY_LISTS", 10)
    hot_link_sizes = {
        "placeholder": 500,
        "twin": 100,
        "other twin": 100,
        "larger": 50,
        "smaller": 16,
    }
    rows = [
        {"job_link": link, "job_skills": str(skill)}
        for link, size in hot_link_sizes.items()
        for skill in range(size)
    ]
    rows += make_skill_rows(
        {"forty": map(str, range(40)), "twenty": map(str, range(20))}
    )
    skills_df = frame(spark, "job_skills", rows)
    comparable_df = views.filter_comparable_lists(skills_df, duplicates.MIN_SIMILARITY)
    assert collect_sorted_rows(comparable_df) == collect_sorted_rows(
        skills_df.filter("job_link != 'placeholder'")
    )
    expected = [
        ("forty", "larger", 0.8),
        ("other twin", "twin", 1.0),
        ("smaller", "twenty", 0.8),
    ]
    assert collect_sorted_rows(duplicates.similar_postings(skills_df)) == expected


def test_co_likes_avoid_pair_explosion_for_bots_with_many_shared_likes(spark):
    links = [f"{number:05}" for number in range(20_000)]
    likes = [
        event(0, user, link, "like")
        for regular_user, link in enumerate(links)
        for user in (-1, -2, regular_user)
    ]
    feedback = frame(spark, "feedback_events", likes)
    expected = [
        (link, other_link, 2, 0.5, rank)
        for link in links
        for rank, other_link in enumerate(
            [other_link for other_link in links[:6] if other_link != link][:5], 1
        )
    ]
    assert collect_sorted_rows(engagement.find_co_liked_postings(feedback)) == expected


def test_connected_components_cleans_up_intermediate_results(spark):
    edges = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    with scratch_scope(spark):
        result_dir = Path(
            connected_components(edges).inputFiles()[0].removeprefix("file://")
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_lookup_uses_skew_join_for_hot_key(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "md5(string(id)) AS load"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined = lookup(facts, facts.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined.agg(F.max("load"), F.max("count")))


def test_country_stats_prune_columns_and_shuffle_once(table):
    plan = executed_plan(geography.compute_country_stats(table("job_postings")))
    assert "PushedFilters: [IsNotNull(search_country)]" in plan
    assert "job_title" not in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_location_stats_scan_postings_once(table):
    plan = executed_plan(geography.compute_location_stats(table("job_postings")))
    assert plan.count("FileScan") == 1 and "job_link" not in plan


def test_rebalancing_location_stats_splits_skewed_partition_and_preserves_results(
    spark, table
):
    postings = table("job_postings").repartition(6)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        stats = geography.compute_location_stats(postings, rebalance=True)
        assert "skewed" in executed_plan(stats)
        assert_same_table(stats, geography.compute_location_stats(postings).toArrow())


def test_rankings_apply_group_limit_before_shuffle(spark, odd_data):
    assert "5, Partial" in executed_plan(
        companies.run_top_companies_per_level(spark, odd_data)
    )


def test_skill_lists_are_exploded_after_join(spark, table):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(
            skills.compute_skill_counts_by_level(
                table("job_postings"), table("job_skills")
            )
        )
    assert plan.index("Generate explode") < plan.index("SortMergeJoin")


def test_posting_skill_join_shuffles_each_side_once(spark, table):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(
            views.build_posting_skill_chunks(
                table("job_postings"), table("job_skills"), "company"
            )
        )
    assert plan.count("Exchange") == 2 and "job_location" not in plan


def test_merging_stored_and_live_postings_shuffles_each_side_once(
    spark, odd_data, monkeypatch
):
    plans = []
    original_overwrite = KeyedTable.overwrite

    def capture_plan_and_overwrite(table, df):
        plans.append(executed_plan(df))
        return original_overwrite(table, df)

    monkeypatch.setattr(KeyedTable, "overwrite", capture_plan_and_overwrite)
    merged.run_merged_postings(spark, odd_data)
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_single_shuffle_merge_preserves_results_for_null_empty_and_duplicate_rows(
    table,
):
    postings = table("job_postings")
    live = merged.live_postings(table("live_feed"))
    for inputs in [
        (postings, live),
        (postings.limit(0), live),
        (postings, live.limit(0)),
    ]:
        assert_same_table(
            merged.merged_postings(*inputs, shuffle_once=True),
            merged.merged_postings(*inputs).toArrow(),
        )


def test_each_message_is_parsed_once(table):
    assert (
        executed_plan(parse_valid_records(table("live_feed"))).count(
            "from_json(ArrayType"
        )
        == 1
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        inner_file = write_scratch_file()
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
