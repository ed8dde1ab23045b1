"""Model tests: holdout accuracy, prediction coverage on edge-case rows, and label leakage."""

import collections
import statistics

import pytest
from pyspark.sql import functions as F

from jobtide.functions.postings import is_first_seen_before
from jobtide.models import (
    POSTING_CUTOFF,
    durations,
    levels,
    likes,
    segments,
    skill_suggestions,
)
from jobtide.sources.datasets import read_table
from jobtide.views import get_current_postings
from tests.support import (
    at,
    frame,
    group_by_first_column,
    collect_sorted_rows,
    query_rows,
)

BEFORE_CUTOFF_PREDICATE = f"coalesce(first_date < '{POSTING_CUTOFF}', false)"
SKILLS_BY_LINK_SQL = (
    "SELECT job_link, list(skill ORDER BY skill) FROM link_skills GROUP BY 1"
)


@pytest.fixture
def postings(spark, odd_data):
    return read_table(spark, odd_data, "job_postings")


@pytest.fixture
def skills(spark, odd_data):
    return read_table(spark, odd_data, "job_skills")


def replace_holdout_values(postings, **values):
    """Return the current postings with the given columns overwritten in the holdout rows."""
    is_training_row = is_first_seen_before(POSTING_CUTOFF)
    replacements = {
        name: F.when(is_training_row, F.col(name)).otherwise(value)
        for name, value in values.items()
    }
    return get_current_postings(postings).withColumns(replacements)


def test_level_model_supports_any_number_of_classes(spark):
    titles = {f"level {number}": f"grade{number} clerk" for number in range(40)}
    rows = [
        {
            "job_link": f"{level}/{year}",
            "first_seen": f"{year}-01-01",
            "job_title": title,
            "job_level": level,
        }
        for level, title in titles.items()
        for year in (2022, 2023, 2024)
    ]
    predictions = levels.predict_levels(
        frame(spark, "job_postings", rows), frame(spark, "job_skills", [])
    )
    assert dict(collect_sorted_rows(predictions)) == {
        f"{level}/2024": level for level in titles
    }


def test_level_and_duration_models_train_on_single_posting(spark):
    training_row = {
        "job_link": "a",
        "first_seen": "2023-01-01",
        "last_processed_time": "2023-01-08",
        "job_level": "Senior",
    }
    postings = frame(
        spark,
        "job_postings",
        [training_row, {"job_link": "b", "first_seen": "2024-01-01"}],
    )
    assert collect_sorted_rows(
        levels.predict_levels(postings, frame(spark, "job_skills", []))
    ) == [("b", "Senior")]
    assert collect_sorted_rows(durations.predict_durations(postings)) == [("b", 7.0)]


def test_skill_suggestions_outperform_frequency_baseline(spark, sample_data):
    link_skills = set(query_rows(sample_data, "FROM link_skills"))
    top_skills = [
        skill
        for skill, _ in collections.Counter(
            skill for _, skill in link_skills
        ).most_common(10)
    ]
    suggestions = collect_sorted_rows(
        skill_suggestions.run_missing_skills_prediction(spark, sample_data)
    )
    hits = sum((link, skill) in link_skills for link, _, skill in suggestions)
    assert hits >= 1.3 * sum(
        (link, skill) in link_skills
        for link in group_by_first_column(suggestions)
        for skill in top_skills
    )


def test_likes_get_higher_probabilities_than_skips(spark, sample_data):
    reactions = dict(
        query_rows(sample_data, "SELECT event_id, reaction FROM distinct_events")
    )
    predictions = collect_sorted_rows(likes.run_like_probability(spark, sample_data))
    like_scores, skip_scores = (
        [p for event_id, *_, p in predictions if reactions[event_id] == label]
        for label in ("like", "skip")
    )
    assert (
        statistics.fmean(like > skip for like in like_scores for skip in skip_scores)
        >= 0.66
    )
    assert statistics.fmean(like_scores + skip_scores) == pytest.approx(
        len(like_scores) / len(predictions), abs=0.05
    )


def test_like_model_scores_all_holdout_reactions_without_label_leakage(
    spark, odd_data, postings, skills
):
    feedback = read_table(spark, odd_data, "feedback_events")
    cutoff = at(3000)
    rows = collect_sorted_rows(
        likes.predict_like_probabilities(feedback, postings, skills, cutoff)
    )
    holdout_sql = f"""SELECT event_id, user_id, job_link FROM distinct_events
        WHERE user_id IS NOT NULL AND job_link <> '' AND reaction IN ('like', 'skip') AND event_time >= '{cutoff}'"""
    assert [row[:3] for row in rows] == query_rows(odd_data, holdout_sql)
    assert all(0 < row[3] < 1 for row in rows)
    is_holdout = F.col("event_time") >= cutoff
    relabeled_feedback = feedback.filter(~is_holdout).union(
        feedback.filter(is_holdout).replace("like", "skip", "reaction")
    )
    relabeled_rows = collect_sorted_rows(
        likes.predict_like_probabilities(relabeled_feedback, postings, skills, cutoff)
    )
    assert [row[3] for row in relabeled_rows] == pytest.approx(
        [row[3] for row in rows], abs=2e-6
    )


def test_segments_cluster_postings_with_similar_skills(spark, sample_data):
    skills_by_link = dict(query_rows(sample_data, SKILLS_BY_LINK_SQL))

    def compute_inertia(links) -> float:
        feature_sums = collections.Counter()
        for link in links:
            feature_sums.update(
                dict.fromkeys(skills_by_link[link], len(skills_by_link[link]) ** -0.5)
            )
        return len(links) - sum(total**2 for total in feature_sums.values()) / len(
            links
        )

    links_by_segment = group_by_first_column(
        collect_sorted_rows(
            segments.run_posting_segments(spark, sample_data).select(
                "segment", "job_link"
            )
        )
    )
    assert links_by_segment.keys() == set(range(20))
    assert sum(
        compute_inertia([link for (link,) in links])
        for links in links_by_segment.values()
    ) <= 0.905 * compute_inertia(skills_by_link)


def test_segments_depend_only_on_skills(odd_data, skills):
    skills_by_link = dict(query_rows(odd_data, SKILLS_BY_LINK_SQL))
    rows = collect_sorted_rows(segments.posting_segments(skills))
    assert [row[:2] for row in rows] == [
        (link, len(names)) for link, names in skills_by_link.items()
    ]
    assert len(
        {(tuple(skills_by_link[link]), segment) for link, _, segment in rows}
    ) == len(set(map(tuple, skills_by_link.values())))
    assert (
        collect_sorted_rows(
            segments.posting_segments(skills.union(skills).repartition(5))
        )
        == rows
    )
