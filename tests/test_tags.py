"""Tests for skill tag resolution. The skills and employer-specific tags defined here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from jobtide.resolution.tags import resolved_skill_tags, tag_glossary
from jobtide.sources.datasets import read_table
from jobtide.views import link_skills
from jobtide.workspace import materialize
from tests.support import assert_same_rows, frame

# Maps job_link to (skill_tags, job_skills).
POSTINGS = {
    "a": ("Zorbl, CC, Tm. Sprt.", "Welding, Customer Care, Team Spirit"),
    "b": (
        "zorbl,CC, team spirit, team spirit",
        "Welding, Cost Control, Team Spirit, Rigging",
    ),
    "c": ("CC, Quux", "Cost Control, Customer Care, Team Spirit"),
    "no list": ("Zorbl, CC, Tm. Sprt., Rigging, ,", None),
    "no tags": (None, "Welding"),
    "": ("Quux", "Team Spirit"),
    None: ("Quux", "Team Spirit"),
}


def tables(spark, postings: dict) -> tuple:
    rows = [
        {"job_link": link, "skill_tags": tags, "job_skills": skills}
        for link, (tags, skills) in postings.items()
    ]
    return frame(spark, "employer_skill_tags", rows * 2), frame(
        spark, "job_skills", rows * 2
    )


def test_resolution_prefers_posting_skill_list_and_leaves_ambiguous_tags_unresolved(
    spark,
):
    expected = [
        ("a", "zorbl", "welding", "list"),
        ("a", "cc", "customer care", "list"),
        ("a", "tm. sprt.", "team spirit", "list"),
        ("b", "zorbl", "welding", "list"),
        ("b", "cc", "cost control", "list"),
        ("b", "team spirit", "team spirit", "list"),
        ("c", "cc", None, None),
        ("c", "quux", None, None),
        ("no list", "zorbl", "welding", "glossary"),
        ("no list", "cc", None, None),
        ("no list", "tm. sprt.", "team spirit", "glossary"),
        ("no list", "rigging", "rigging", "wording"),
    ]
    assert_same_rows(resolved_skill_tags(*tables(spark, POSTINGS)).collect(), expected)


def test_oversized_tag_and_skill_lists_add_no_spurious_glossary_entries(spark):
    oversized_lists = tuple(
        ",".join(f"{prefix}{i}" for i in range(30_000)) for prefix in ("tag", "skill")
    )
    expected = [
        ("zorbl", "welding", "context", 2, 1.0),
        ("cc", "customer care", "initials", 1, 0.5),
        ("cc", "cost control", "initials", 1, 0.5),
        ("tm. sprt.", "team spirit", "contraction", 1, 1.0),
        ("team spirit", "team spirit", "same", 1, 1.0),
    ]
    assert_same_rows(
        tag_glossary(*tables(spark, POSTINGS | {"crowded": oversized_lists})).collect(),
        expected,
    )


def test_tags_matched_in_posting_skill_list_are_not_materialized_individually(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("jobtide.resolution.tags.materialize", materialize_spy)
    tags_and_skills = (
        "Welding, CC, Tm. Sprt.",
        "Welding, Customer Care, Team Spirit, Rigging",
    )
    glossary_df = tag_glossary(
        *tables(spark, {f"link {i}": tags_and_skills for i in range(50)})
    )
    assert [row.posting_count for row in glossary_df.collect()] == [50, 50, 50]
    assert sum(row_counts) == 50


@pytest.mark.parametrize(
    ("limit", "value"), [("resolution.tags.ROW_ITEMS", 0), ("views.BUSY_LISTS", 3)]
)
def test_join_based_and_in_row_matching_produce_same_glossary(
    spark, monkeypatch, limit, value
):
    rng = random.Random(0)
    pairs = [
        ("CC", "Customer Care"),
        ("C-C", "Cost Control"),
        ("Cst. Cntr.", "Cost Control"),
        ("C.", "C++"),
    ]
    pairs += [
        ("C", "C"),
        ("Cf.", "Café"),
        ("Zorbl", "Welding"),
        ("Quux", "Rigging"),
        ("...", "?"),
        ("", " "),
    ]
    tag_rows, skill_rows = [], []
    for _ in range(300):
        link, sample = f"link {rng.randrange(150)}", rng.sample(
            pairs, rng.randint(0, 5)
        )
        for index, (rows, column) in enumerate(
            [(tag_rows, "skill_tags"), (skill_rows, "job_skills")]
        ):
            if rng.random() < 0.7:
                rows.append(
                    {
                        "job_link": link,
                        column: ",".join(
                            pair[index] for pair in sample if rng.random() < 0.9
                        ),
                    }
                )
    tag_rows += [
        {"job_link": f"no list {i // 3}", "skill_tags": "Zorbl"} for i in range(300)
    ]
    input_dfs = frame(spark, "employer_skill_tags", tag_rows), frame(
        spark, "job_skills", skill_rows
    )
    expected = tag_glossary(*input_dfs).collect()
    assert {row.match_kind for row in expected} == {
        "same",
        "initials",
        "contraction",
        "context",
    }
    monkeypatch.setattr(f"jobtide.{limit}", value)
    assert_same_rows(tag_glossary(*input_dfs).collect(), expected)


def test_translated_tag_precision_is_close_to_exact_match_precision_on_holdout(
    spark, sample_data
):
    tags_df, skills_df = (
        read_table(spark, sample_data, name)
        for name in ("employer_skill_tags", "job_skills")
    )
    is_holdout = F.pmod(F.xxhash64("job_link"), 5) == 0
    ground_truth = set(map(tuple, link_skills(skills_df.filter(is_holdout)).collect()))
    links = {link for link, _ in ground_truth}
    rows = [
        row
        for row in resolved_skill_tags(tags_df, skills_df.filter(~is_holdout)).collect()
        if row.job_link in links
    ]
    exact_match_hits = [
        (row.job_link, row.skill) in ground_truth
        for row in rows
        if row.skill == row.tag
    ]
    translated_hits = [
        (row.job_link, row.skill) in ground_truth
        for row in rows
        if row.skill not in (None, row.tag)
    ]
    assert sum(translated_hits) / len(translated_hits) >= 0.9 * sum(
        exact_match_hits
    ) / len(exact_match_hits)
    assert len(translated_hits) >= 0.4 * (len(rows) - len(exact_match_hits))
