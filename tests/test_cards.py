"""Tests for metric formatting in report cards."""

from jobtide.plans.cards import build_city_cards, build_location_cards
from jobtide.plans.geography import compute_location_stats
from tests.support import frame, collect_sorted_rows, make_dataframe


def make_lookup_requests(spark, report_kind, keys):
    rows = [
        {"request_id": index, "report_kind": report_kind, "lookup_key": key}
        for index, key in enumerate(keys)
    ]
    return frame(spark, "lookup_requests", rows)


def test_means_use_exact_half_away_from_zero_rounding(spark):
    cases = {
        "1.01": (201, 200),
        "-1.01": (-201, 200),
        "0.00": (-1, 300),
        "0.67": (2, 3),
        "N/A": (None, 0),
    }
    cities = make_dataframe(
        spark,
        [(expected_mean, 0, 1, *totals) for expected_mean, totals in cases.items()],
        "search_city string, open_count bigint, total_count bigint, duration_sum bigint, duration_count bigint",
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            build_city_cards(make_lookup_requests(spark, "city", cases), cities)
        )
    ] == list(cases)


def test_location_card_uses_defaults_for_missing_metrics(spark):
    rows = [{"job_location": "a"}, {"job_location": "b", "job_type": "", "company": ""}]
    postings = frame(spark, "job_postings", rows)
    assert collect_sorted_rows(
        build_location_cards(
            make_lookup_requests(spark, "location", ["a", "b", "A", ""]),
            compute_location_stats(postings),
        )
    ) == [
        (0, "ok", "1", "N/A", "0", "0", "UNKNOWN"),
        (1, "ok", "1", "N/A", "0", "1", "N/A"),
        (2, "not_found", None, None, None, None, None),
        (3, "bad_request", None, None, None, None, None),
    ]
