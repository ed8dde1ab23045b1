"""Edge case tests for reports and audits, with hand-computed expected results. The malformed input is synthetic."""

from datetime import date

import pytest

from jobtide.catalog import jobs
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_feed_record,
    collect_sorted_rows,
    make_skill_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: jobs()[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def postings(columns: str, *rows: tuple, **defaults: str) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_trends_lag_by_calendar_month_and_reset_running_total_yearly(run):
    dates = [
        "2023-01-31",
        "2023-12-01",
        "2024-01-01",
        "2024-01-09",
        "2024-03-01",
        "2024-02-30",
    ]
    rows = postings(
        "first_seen job_type",
        *zip(dates, [None, None, "REMOTE", None, None, None]),
        search_country="",
    )
    assert collect_sorted_rows(
        run("monthly_posting_trends", job_postings=[*rows, {"first_seen": dates[0]}])
    ) == [
        ("", date(2023, 1, 1), 1, 0.0, 0, 0, 1),
        ("", date(2023, 12, 1), 1, 0.0, 0, 0, 2),
        ("", date(2024, 1, 1), 2, 0.5, 1, 1, 2),
        ("", date(2024, 3, 1), 1, 0.0, 0, 0, 3),
    ]


def test_listed_postings_use_inclusive_date_range_of_latest_record(run):
    day_ranges = [
        ("a", 1, 2),
        ("a", 1, 5),
        ("b", 3, 3),
        ("c", 5, 9),
        ("backwards", 4, 2),
        ("", 1, 9),
    ]
    rows = [
        (link, f"2024-03-0{first}", f"2024-03-0{last}")
        for link, first, last in day_ranges
    ]
    columns = "job_link first_seen last_processed_time"
    result = run(
        "listed_postings_by_day",
        job_postings=postings(columns, *rows, search_city="Aby"),
    )
    expected = [(1, 1, 0, 1), (3, 1, 1, 2), (5, 1, 1, 2), (9, 0, 1, 1)]
    assert collect_sorted_rows(result) == [
        ("Aby", date(2024, 3, day), *counts) for day, *counts in expected
    ]


def test_duration_percentiles_are_not_interpolated(run):
    end_dates = [
        "2024-03-08",
        "2024-03-11",
        "2024-03-11",
        "2024-03-20",
        "2024-03-30",
        "never",
    ]
    rows = postings(
        "last_processed_time",
        *zip(end_dates),
        first_seen="2024-03-10",
        job_level="",
        job_type="Contract",
    )
    assert collect_sorted_rows(run("duration_percentiles", job_postings=rows)) == [
        ("", "Contract", 5, 1, 1, 10, 20)
    ]


def test_repost_chain_allows_gaps_up_to_thirty_days(run):
    links = [
        ("b", "2024-01-01"),
        ("a", "2024-01-01"),
        ("c", "2024-01-31"),
        ("d", "2024-03-02"),
        ("d", "2024-03-02"),
    ]
    rows = postings(
        "job_link first_seen",
        *links,
        company="Acme",
        job_title="Cook",
        job_location="Aby",
    )
    expected_chain = (
        "a",
        "Acme",
        "Cook",
        "Aby",
        3,
        date(2024, 1, 1),
        date(2024, 1, 31),
    )
    assert collect_sorted_rows(run("repost_chains", job_postings=rows)) == [
        expected_chain
    ]


def test_rollup_keeps_null_groups_and_counts_distinct_companies_per_grain(run):
    values = [
        ("N", "Aby", "Acme", "t"),
        ("N", None, "Acme", "T"),
        (None, None, None, "true"),
    ]
    rows = postings("search_country search_city company is_being_worked", *values)
    assert collect_sorted_rows(run("geography_rollup", job_postings=rows)) == [
        ("all", None, None, 3, 1, 1, None),
        ("city", None, None, 1, 0, 0, None),
        ("city", "N", None, 1, 0, 1, None),
        ("city", "N", "Aby", 1, 1, 1, None),
        ("country", None, None, 1, 0, 0, None),
        ("country", "N", None, 2, 1, 1, None),
    ]


def test_prior_year_share_is_zero_for_new_skill_and_null_after_empty_year(run):
    link_years = zip("abcde", [2020, 2021, 2021, 2022, 2023])
    rows = postings(
        "job_link first_seen", *[(link, f"{year}-06-01") for link, year in link_years]
    )
    skill_rows = make_skill_rows({"a": "x", "b": "XxY", "c": "y", "d": " ", "e": "x"})
    expected = [
        ("x", 2020, 1, 1.0, None),
        ("x", 2021, 1, 0.5, 1.0),
        ("x", 2023, 1, 1.0, None),
        ("y", 2021, 2, 1.0, 0),
    ]
    assert (
        collect_sorted_rows(
            run("skill_demand_by_year", job_postings=rows, job_skills=skill_rows)
        )
        == expected
    )


def test_distinctive_skills_require_five_links_and_break_ties_by_count_then_name(run):
    skills_by_link = dict(enumerate(["abcdz"] * 4 + ["abcz", "az", "a", "a", "b"]))
    levels = ["Senior"] * 6 + ["Manager"] * 2 + [None]
    rows = postings("job_link job_level", *zip(map(str, skills_by_link), levels))
    skill_rows = make_skill_rows(
        {str(link): skills for link, skills in skills_by_link.items()}
    )
    expected = [
        ("z", 6, 6, 8 / 6, 1),
        ("b", 5, 5, 8 / 6, 2),
        ("c", 5, 5, 8 / 6, 3),
        ("a", 6, 8, 1.0, 4),
    ]
    result = run(
        "distinctive_skills_by_level", job_postings=rows, job_skills=skill_rows
    )
    assert_same_rows(
        collect_sorted_rows(result), [("Senior", *row) for row in expected]
    )


def test_field_history_orders_by_offset_and_skips_no_op_updates(run):
    updates = [
        (1, "a", 9),
        (2, None, 8),
        (3, "a", 7),
        (4, "", 6),
        (4, "", 6),
        (5, 7, 5),
    ]
    feed = [
        make_feed_record(offset, {"job_link": "x", "pay": value}, minute=minute)
        for offset, value, minute in updates
    ]
    expected = [(1, "a", at(9), at(6)), (2, "", at(6), at(5)), (3, "7", at(5), None)]
    assert collect_sorted_rows(run("live_field_history", live_feed=feed)) == [
        ("x", "pay", *row) for row in expected
    ]


def test_feedback_joins_latest_status_as_of_event_time(run):
    updates = [
        (9, "old", 1),
        (1, "tied", 5),
        (2, False, 5),
        (3, None, 6),
        (4, "later", 8),
    ]
    feed = [
        make_feed_record(
            offset, {"job_link": "x", "is_being_worked": flag}, minute=minute
        )
        for offset, flag, minute in updates
    ]
    events = [
        event(1, 7, "x", "like", 0),
        *[event(2, None, "x", None, 5)] * 2,
        event(3, 7, "x", "skip", 7),
    ]
    assert collect_sorted_rows(
        run("feedback_status_at_event", live_feed=feed, feedback_events=events)
    ) == [
        (1, "x", "like", None, None),
        (2, "x", None, "false", at(5)),
        (3, "x", "skip", "false", at(5)),
    ]


def test_live_values_override_batch_values_in_merged_reports(run):
    values = [
        ("a", "Acme", "f"),
        ("a", "Zeta", "f"),
        ("b", "Acme", "true"),
        ("", "Acme", "t"),
    ]
    tables = {
        "job_postings": postings(
            "job_link company is_being_worked",
            *values,
            job_location="Aby",
            search_country="N",
        ),
        "live_feed": [
            make_feed_record(
                2,
                {
                    "job_link": "a",
                    "job_location": "Remote",
                    "company": None,
                    "is_being_worked": True,
                },
            ),
            make_feed_record(
                1, {"job_link": "a", "job_location": "Earlier", "search_country": ""}
            ),
            make_feed_record(
                3, {"job_link": "c", "job_location": " ", "search_country": "N"}
            ),
        ],
    }
    merged = run("merged_postings", **tables).select(
        "job_link", "company", "is_being_worked", "origin"
    )
    assert collect_sorted_rows(merged) == [
        ("a", "Zeta", "t", "both"),
        ("b", "Acme", "t", "batch"),
        ("c", None, None, "live"),
    ]
    expected_locations = [
        ("Aby", 1, None, 0, 1, "UNKNOWN"),
        ("Remote", 1, None, 1, 1, "UNKNOWN"),
    ]
    assert (
        collect_sorted_rows(run("merged_location_stats", **tables))
        == expected_locations
    )
    assert collect_sorted_rows(run("merged_country_stats", **tables)) == [
        ("", 1, 1, 1, None),
        ("N", 1, 2, 1, None),
    ]


def test_csv_audit_assigns_each_line_to_one_category(run):
    data_lines = [",", "x", "x,y,", '"x', '"x"y', 'x"y', "", ""]
    files = {"a": ['"job_link",job_skills', *data_lines], "b": ["JOB_LINK,JOB_SKILLS"]}
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    expected = [
        ("skills", "a", True, 8, 1, 1, 1, 3, 2),
        ("skills", "b", False, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(run("csv_delivery_audit", skill_csv_lines=lines))
        == expected
    )


def test_column_profile_distinguishes_blanks_from_nulls_and_counts_code_points(run):
    rows = postings(
        "company first_seen",
        ("😀😀😀", "2024-02-29 x"),
        ("  ", "2023-02-29"),
        ("\t", ""),
        (None, None),
    )
    profile = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_rows(
            run("postings_column_profile", job_postings=rows)
        )
    }
    assert profile["company"] == (1, 1, 3, 3, "\t", 1, None)
    assert profile["first_seen"] == (1, 1, 3, 12, "", 1, 2)
    assert profile["last_processed_time"] == (4, 0, 0, None, None, 0, 0)


def test_link_audit_requires_exactly_one_posting_and_one_skill_list(run):
    rows = postings("job_link", *zip(["fine", "twice", "twice", "bare", "bare", None]))
    skill_rows = postings("job_link", *zip(["fine", "twice", "", None]))
    expected = [
        ("", 0, 1, "no_posting"),
        ("bare", 2, 0, "no_skills"),
        ("twice", 2, 1, "repeated"),
    ]
    assert (
        collect_sorted_rows(
            run("skills_link_audit", job_postings=rows, job_skills=skill_rows)
        )
        == expected
    )


def test_offset_audit_counts_gaps_duplicates_and_out_of_order_records(run):
    feed = [
        make_feed_record(offset, None, 3, minute)
        for offset, minute in [(2, 9), (2, 9), (5, 1), (6, 2), (8, 9)]
    ]
    assert collect_sorted_rows(run("feed_offset_audit", live_feed=feed)) == [
        (3, 2, 8, 4, 1, 3, 2, 2)
    ]
