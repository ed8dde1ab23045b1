"""Tests comparing sketch-based estimates with exact counts."""

import collections
import datetime
import random

import pytest

from jobtide.plans import estimates
from tests.support import frame, collect_sorted_rows, query_rows, write_tables

FROM_POSTINGS_WITH_LOCATION = "FROM dated_postings WHERE trim(job_location, ' ') <> ''"


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write a dataset with more distinct companies, durations and skills than the sketches can represent exactly."""
    rng = random.Random(0)
    start_date = datetime.date(2020, 1, 1)

    def random_date() -> str:
        return str(start_date + datetime.timedelta(rng.randrange(1500)))

    def random_skill() -> str:
        return f"skill {int(rng.paretovariate(0.15))}"

    def random_posting() -> dict:
        employer = {"job_location": rng.choice("aab"), "company": str(rng.random())}
        return employer | {
            "first_seen": random_date(),
            "last_processed_time": random_date(),
        }

    postings = [random_posting() for _ in range(40_000)]
    skill_rows = [
        {"job_skills": ", ".join(random_skill() for _ in range(10))}
        for _ in range(20_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), job_postings=postings, job_skills=skill_rows
    )


@pytest.fixture(params=["odd_data", "crowded_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_company_sketches_merge_over_date_range(spark):
    rows = [
        ("x", "2024-01-31"),
        ("x", "2024-02-01"),
        ("", "2024-02-09"),
        (None, "2024-02-09"),
    ]
    rows += [("y", "2024-03-01"), ("z", None)]
    postings = frame(
        spark,
        "job_postings",
        [
            {"job_location": "a", "company": company, "first_seen": day}
            for company, day in rows
        ],
    )
    period = (datetime.date(2024, 1, 15), datetime.date(2024, 2, 15))
    result = estimates.unique_companies(
        estimates.build_monthly_company_sketches(postings), period
    )
    assert collect_sorted_rows(result) == [("all", "", 4, 2), ("location", "a", 4, 2)]


def test_approx_frequent_skills_includes_all_frequent_and_no_rare_skills(
    spark, data_dir
):
    statement = "SELECT lower(trim(skill, ' ')) AS name, count(*) FROM listed_items WHERE name <> '' GROUP BY 1"
    exact = collections.Counter(dict(query_rows(data_dir, statement)))
    estimated = dict(
        collect_sorted_rows(estimates.run_approx_frequent_skills(spark, data_dir))
    )
    max_error = exact.total() / 2000
    assert {
        skill for skill, count in exact.items() if count >= 2 * max_error
    } <= estimated.keys()
    assert all(
        exact[skill] >= max_error and abs(count - exact[skill]) <= max_error
        for skill, count in estimated.items()
    )
