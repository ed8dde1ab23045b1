"""Tests for publishing and parsing feed messages. Addresses and malformed messages are synthetic test data."""

import json

import pytest

from jobtide.plans.publishing import (
    build_posting_messages,
    run_publish_feedback,
    run_publish_postings,
)
from jobtide.schemas import FEED_SCHEMA, FLAG_COLUMNS
from jobtide.sources.datasets import read_table
from jobtide.sources.feeds import (
    extract_feedback_events,
    from_kafka_columns,
    parse_kafka_address,
    build_kafka_options,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import at, frame, make_feed_record, collect_sorted_rows


def test_every_posting_with_a_link_is_published_as_compact_json(spark, odd_data):
    def serialize_posting(posting: dict) -> str:
        flags = {
            name: {"t": "true", "f": "false"}.get(posting[name], posting[name])
            for name in FLAG_COLUMNS
        }
        return json.dumps(posting | flags, ensure_ascii=False, separators=(",", ":"))

    expected = [
        (row["job_link"], serialize_posting(row))
        for row in make_edge_case_tables()["job_postings"]
        if row["job_link"]
    ]
    assert collect_sorted_rows(run_publish_postings(spark, odd_data)) == sorted(
        expected
    )


def test_only_quotes_backslashes_and_control_characters_are_escaped(spark):
    postings = frame(spark, "job_postings", [{"job_link": 'a"\\/\n\x1f\x7fé🧰'}])
    assert (
        build_posting_messages(postings)
        .first()
        .msg_value.startswith('{"job_link":"a\\"\\\\/\\n\\u001F\x7fé🧰",')
    )


def test_published_feedback_round_trips(spark, odd_data):
    messages = run_publish_feedback(spark, odd_data).selectExpr(
        "*", "current_timestamp() AS msg_time"
    )
    assert collect_sorted_rows(
        extract_feedback_events(messages)
    ) == collect_sorted_rows(read_table(spark, odd_data, "feedback_events"))


def test_feedback_requires_event_id_and_event_time(spark):
    values = [
        {"event_id": 1, "event_time": "2024-12-01T00:00:00Z"},
        {"event_id": 2},
        "cut {",
        None,
    ]
    feed = frame(
        spark,
        "live_feed",
        [
            make_feed_record(offset, value, minute=9)
            for offset, value in enumerate(values)
        ],
    )
    assert collect_sorted_rows(extract_feedback_events(feed)) == [
        (1, None, None, None, at(0), at(9))
    ]


def test_kafka_records_are_mapped_to_feed_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    feed = from_kafka_columns(
        spark.createDataFrame([(None, "é".encode(), "jobs", 2, 5, at(1))], schema)
    )
    assert feed.schema == FEED_SCHEMA
    assert collect_sorted_rows(feed) == [(None, "é", 2, 5, at(1))]


def test_parse_kafka_address():
    assert parse_kafka_address("kafka://a.example:9092,b.example:9092/jobs") == (
        "a.example:9092,b.example:9092",
        "jobs",
    )
    assert parse_kafka_address("/data/feed") is None
    with pytest.raises(ValueError):
        parse_kafka_address("kafka://a.example:9092")


def test_kafka_options_size_batches_by_core_count():
    assert build_kafka_options("kafka://a.example:9092/jobs", "latest", cores=4) == {
        "kafka.bootstrap.servers": "a.example:9092",
        "subscribe": "jobs",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000000",
    }
