"""Recommender tests: candidate eligibility, list completeness, and recommendation quality."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F
from jobtide.models import FEEDBACK_CUTOFF
from jobtide.recommend import collaborative
from jobtide.recommend.collaborative import (
    collaborative_recommendations,
    learn_tastes,
    run_collaborative_recommendations,
)
from jobtide.recommend.shuffled import (
    run_shuffled_recommendations,
    build_shuffled_recommendations,
)
from jobtide.sources.datasets import read_table
from jobtide.views import get_latest_reactions
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    event,
    frame,
    group_by_first_column,
    collect_sorted_rows,
    make_dataframe,
    write_tables,
)


def assert_complete_recommendations(
    recommendations: dict, candidates: dict, k: int
) -> None:
    """Assert each user gets ``k`` distinct candidates (all, if fewer) as ordered ``(rank, link, ...)`` rows."""
    assert recommendations.keys() == {
        user for user, links in candidates.items() if links
    }
    for user, rows in recommendations.items():
        ranks, links = [row[0] for row in rows], {row[1] for row in rows}
        assert ranks == list(range(1, min(k, len(candidates[user])) + 1))
        assert len(links) == len(ranks) and links <= set(candidates[user])


@pytest.mark.parametrize("link_count", [1, 2, 24])
def test_shuffled_recommendations_are_complete_and_exclude_skipped_links(
    spark, tmp_path, link_count
):
    links = [f"link-{number}" for number in range(link_count)]
    skips = [
        (user, link)
        for user in range(link_count + 1)
        for link in [*links[:user], "unknown", None]
    ]
    events = [event(n, user, link, "skip") for n, (user, link) in enumerate(skips)]
    events += [
        event(-1, 1, links[0], "like", 5),
        event(-2, 0, links[0], "SKIP"),
        event(-3, None, links[0], "skip"),
    ]
    postings = [{"job_link": link} for link in [*links, *links, "", None]]
    result = run_shuffled_recommendations(
        spark, write_tables(tmp_path, job_postings=postings, feedback_events=events)
    )
    assert_complete_recommendations(
        group_by_first_column(collect_sorted_rows(result)),
        {user: links[user:] for user in range(link_count + 1)},
        10,
    )


def test_shuffled_recommendations_are_uniform_and_deterministic_per_seed(spark):
    postings = frame(
        spark, "job_postings", [{"job_link": str(number)} for number in range(200)]
    )
    feedback = frame(
        spark,
        "feedback_events",
        [event(user, user, None, None) for user in range(2000)],
    )
    rows = collect_sorted_rows(build_shuffled_recommendations(postings, feedback))
    link_counts = collections.Counter(link for _, _, link in rows)
    assert (
        len(link_counts) == 200
        and 60 < min(link_counts.values())
        and max(link_counts.values()) < 140
    )
    assert (
        len({tuple(user_rows) for user_rows in group_by_first_column(rows).values()})
        > 1900
    )
    assert (
        collect_sorted_rows(
            build_shuffled_recommendations(
                postings.union(postings).repartition(5), feedback.repartition(2)
            )
        )
        == rows
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    build_shuffled_recommendations(postings, feedback, seed=1)
                )
            )
            & set(rows)
        )
        < 200
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_collaborative_recommendations_are_complete_and_outperform_popularity_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    feedback = read_table(spark, data_dir, "feedback_events")
    is_training_row = F.col("event_time") < FEEDBACK_CUTOFF
    reactions = collect_sorted_rows(
        get_latest_reactions(feedback.filter(is_training_row))
    )
    holdout_likes = set(
        collect_sorted_rows(
            feedback.filter(~is_training_row)
            .filter("reaction = 'like'")
            .select("user_id", "job_link")
        )
    )
    like_counts = collections.Counter(link for _, link, liked in reactions if liked)
    candidates = {
        user: sorted(
            like_counts.keys() - dict(user_reactions).keys(),
            key=lambda link: (-like_counts[link], link),
        )
        for user, user_reactions in group_by_first_column(reactions).items()
        if any(liked for _, liked in user_reactions)
    }
    recommendations = group_by_first_column(
        collect_sorted_rows(run_collaborative_recommendations(spark, data_dir))
    )
    assert_complete_recommendations(recommendations, candidates, 10)
    assert all(
        a[2] >= b[2]
        for rows in recommendations.values()
        for a, b in zip(rows, rows[1:])
    )
    hits = sum(
        (user, link) in holdout_likes
        for user, rows in recommendations.items()
        for _, link, _ in rows
    )
    assert hits >= 2 * sum(
        (user, link) in holdout_likes
        for user, links in candidates.items()
        for link in links[:10]
    )


def test_collaborative_recommendations_are_personalized_under_uniform_popularity(spark):
    rng = random.Random(0)
    users = range(3000)
    occupation_count = 60
    likes = {
        user: [
            f"{user % occupation_count}-{link}" for link in rng.sample(range(80), 14)
        ]
        for user in users
    }
    training_likes = [(user, link) for user in users for link in likes[user][:10]]
    feedback = frame(
        spark,
        "feedback_events",
        [event(n, *pair, "like") for n, pair in enumerate(training_likes)],
    )
    recommendations = group_by_first_column(
        collect_sorted_rows(
            collaborative_recommendations(feedback).select("user_id", "job_link")
        )
    )
    popular_links = [
        link
        for link, _ in collections.Counter(
            link for _, link in training_likes
        ).most_common(20)
    ]
    hits = sum(
        link in likes[user][10:] for user in users for (link,) in recommendations[user]
    )
    assert hits >= 5 * sum(
        link in likes[user][10:] for user in users for link in popular_links
    )
    assert len(set(map(tuple, recommendations.values()))) > len(users) / 2


def test_top_scoring_links_are_found_at_any_candidate_rank(spark, monkeypatch):
    angles = {f"link-{number}": number / 100 for number in range(300)}
    likes = {0: list(angles), 1: list(angles)[150:], 2: ["link-0"], 3: ["link-1"]}
    user_factors = [(user, [1.0, 0.0], int(user == 3)) for user in likes]
    item_factors = [
        (link, [math.cos(angle), math.sin(angle)]) for link, angle in angles.items()
    ]
    factors = collaborative.LatentFactors(
        make_dataframe(
            spark, user_factors, "user_id bigint, taste array<double>, circle int"
        ),
        make_dataframe(spark, item_factors, "job_link string, appeal array<double>"),
    )
    monkeypatch.setattr(collaborative, "learn_tastes", lambda *_: factors)
    interactions = [(user, link) for user, links in likes.items() for link in links]
    feedback = frame(
        spark,
        "feedback_events",
        [event(n, *pair, "like") for n, pair in enumerate(interactions)],
    )
    recommendations = group_by_first_column(
        collect_sorted_rows(collaborative_recommendations(feedback))
    )
    assert recommendations.keys() == {1, 2, 3}
    # User 3 is in a singleton cluster and falls back to the global ranking over all four users.
    for user, cohort in [(1, range(3)), (2, range(3)), (3, range(4))]:
        like_counts = collections.Counter(
            link for user_id, link in interactions if user_id in cohort
        )
        raw_scores = {
            link: like_counts[link] * (1 + math.cos(angle)) / 2
            for link, angle in angles.items()
        }
        expected_links = sorted(
            raw_scores.keys() - likes[user], key=raw_scores.get, reverse=True
        )[:10]
        expected_scores = [
            raw_scores[link] / (len(cohort) + collaborative.PRIOR_MEMBERS)
            for link in expected_links
        ]
        assert [link for _, link, _ in recommendations[user]] == expected_links
        assert [score for *_, score in recommendations[user]] == pytest.approx(
            expected_scores
        )


def test_collaborative_recommendations_ignore_events_after_cutoff(
    spark, tmp_path, odd_data
):
    holdout_events = [
        event(1000 + user, user, "link-1", "like", minute=60 * 24 * 25)
        for user in range(30)
    ]
    extended_data = write_tables(
        tmp_path,
        feedback_events=holdout_events
        + make_edge_case_tables()["feedback_events"][::-1],
    )
    before, after = (
        collect_sorted_rows(run_collaborative_recommendations(spark, data_dir))
        for data_dir in (odd_data, extended_data)
    )
    assert before == after


def test_user_clusters_reflect_preferences_when_hot_keys_are_split(spark):
    ratings = [
        (user, f"{user % 2}-{link}", 3)
        for user in range(20)
        for link in range(12)
        if (user + link) % 7
    ]
    ratings += [
        (99, f"{occupation}-{link}", 1) for occupation in range(2) for link in range(12)
    ]
    factors = learn_tastes(
        make_dataframe(spark, ratings, "user_id bigint, job_link string, points int"),
        42,
        15,
    )
    user_clusters = collect_sorted_rows(factors.users.select("user_id", "circle"))
    assert [user for user, _ in user_clusters] == [*range(20), 99]
    assert not {cluster for _, cluster in user_clusters[:20:2]} & {
        cluster for _, cluster in user_clusters[1:20:2]
    }
