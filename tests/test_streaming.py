"""Streaming job tests: out-of-order data, redelivery, restarts, and failure recovery."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobtide.definitions import load_statements
from jobtide.schemas import POSTINGS_SCHEMA
from jobtide.sources.datasets import read_table, stream_folder
from jobtide.sources.feeds import read_feed_stream
from jobtide.sources.files import Folder
from jobtide.sources.tables import Table
from jobtide.streaming import feedback, market, monitoring, speed_layer
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    at,
    event,
    make_feed_record,
    collect_sorted_rows,
    query_arrow_table,
)

FEED, FEEDBACK = "live_feed", "feedback_events"

# Reference SQL statement name -> (job class, streaming input tables, static lookup tables).
JOBS = {
    "live_postings_upsert": (speed_layer.LivePostings, [FEED], []),
    "live_cell_store": (speed_layer.LiveCells, [FEED], []),
    "live_upsert_restart": (speed_layer.LiveLedger, [FEED], []),
    "live_feed_rejects": (speed_layer.FeedRejects, [FEED], []),
    "stream_new_postings": (speed_layer.NewPostings, [FEED], ["job_postings"]),
    "feed_replay_log": (monitoring.ReplayLog, [FEED], []),
    "stream_hourly_feed_volume": (monitoring.HourlyVolume, [FEED], []),
    "stream_location_stats": (market.LiveLocationStats, [FEED], []),
    "stream_top_skills_by_level": (market.LiveTopSkills, [FEED], ["job_skills"]),
    "feedback_latest_reactions": (feedback.LatestReactions, [FEEDBACK], []),
    "stream_feedback_sessions": (feedback.BrowsingSessions, [FEEDBACK], []),
    "stream_trending_postings": (feedback.TrendingPostings, [FEEDBACK], []),
    "stream_early_reactions": (feedback.EarlyReactions, [FEED, FEEDBACK], []),
}


def append_to_topic(base_dir: Path, table: str, rows: list[dict]) -> str:
    topic_dir = base_dir / table
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
    )
    return str(topic_dir)


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, tmp_path, odd_data, name
):
    job_class, streaming_tables, static_tables = JOBS[name]
    tables = make_edge_case_tables()
    output_dir = tmp_path / "output"
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    for batch_index in range(3):
        streams = [
            stream_folder(
                spark,
                append_to_topic(tmp_path, table, tables[table][batch_index::3]),
                table,
            )
            for table in streaming_tables
        ]
        result = job_class(
            spark,
            str(output_dir),
            *[read_table(spark, odd_data, table) for table in static_tables],
        ).catch_up(*streams)
        if batch_index == 1:
            remove_last_commit(output_dir)
    assert_same_table(result, query_arrow_table(odd_data, load_statements()[name]))


@pytest.mark.parametrize("failing_table", ["employers", "postings"])
def test_restart_recovers_from_partial_multi_table_write(
    spark, tmp_path, odd_data, monkeypatch, failing_table
):
    feed = make_edge_case_tables()[FEED]
    original_touch = Folder.touch

    def catch_up(rows):
        job = market.LiveLocationStats(spark, str(tmp_path / "output"))
        return job.catch_up(
            read_feed_stream(spark, append_to_topic(tmp_path, FEED, rows))
        )

    def touch_or_fail(folder, name):
        if folder.path.endswith(failing_table):
            raise OSError("storage is gone")
        original_touch(folder, name)

    catch_up(feed[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is gone"
    ):
        patch.setattr(Folder, "touch", touch_or_fail)
        catch_up(feed[1::2])
    assert_same_table(
        catch_up([]),
        query_arrow_table(odd_data, load_statements()["stream_location_stats"]),
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*events):
        stream = stream_folder(
            spark, append_to_topic(tmp_path, FEEDBACK, list(events)), FEEDBACK
        )
        return collect_sorted_rows(
            feedback.BrowsingSessions(spark, str(tmp_path / "output")).catch_up(stream)
        )

    assert (
        len(
            ingest_and_get_sessions(
                event(1, 7, "a", "like", 0), event(2, 7, "a", "skip", 60)
            )
        )
        == 2
    )
    assert ingest_and_get_sessions(event(3, 7, None, None, 30)) == [
        (7, at(0), at(60), 3, 1, 1)
    ]


def test_speed_layer_upserts_per_field_on_trigger_interval(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    job = speed_layer.LivePostings(spark, output_dir)
    query = speed_layer.start_speed_layer(
        spark, append_to_topic(tmp_path, FEED, []), 0.1, output_dir
    )
    try:
        query.processAllAvailable()
        assert not job.postings.exists()
    finally:
        query.stop()
    newer = make_feed_record(
        2, {"job_link": "a", "company": "", "job_type": None, "job_level": 3}
    )
    older = make_feed_record(
        1, {"job_link": "a", "company": "Acme", "job_type": "Remote"}, minute=5
    )
    # The truncated message is synthetic test data.
    query = speed_layer.start_speed_layer(
        spark,
        append_to_topic(tmp_path, FEED, [newer, older, make_feed_record(3, "{")]),
        0.1,
        output_dir,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.result().select("company", "job_type", "job_level", "job_title")
    ) == [("", "Remote", "3", None)]
    assert collect_sorted_rows(job.quarantine.result()) == [
        (0, 3, None, "{", "not_object")
    ]


def test_batch_interval_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError, match="positive"):
        speed_layer.start_speed_layer(
            spark, append_to_topic(tmp_path, FEED, []), 0, str(tmp_path / "output")
        )


def test_tail_emits_all_records_from_earliest_offset(spark, tmp_path):
    output_lines = []
    feed = append_to_topic(
        tmp_path, FEED, [make_feed_record(offset, None) for offset in range(200)]
    )
    query = monitoring.tail(read_feed_stream(spark, feed), output_lines.append)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert output_lines == [
        f"Offset = {offset}, Key = null, Value = null" for offset in range(200)
    ]


def test_malformed_feedback_messages_are_quarantined(spark, tmp_path):
    # The malformed messages are synthetic test data.
    values = [
        {"event_id": 1, "event_time": "2024-12-01T00:00:00Z"},
        {"event_id": 2},
        "cut {",
        None,
    ]
    stream = read_feed_stream(
        spark,
        append_to_topic(
            tmp_path,
            FEED,
            [
                make_feed_record(*offset_and_value)
                for offset_and_value in enumerate(values)
            ],
        ),
    )
    rejects = speed_layer.FeedbackRejects(spark, str(tmp_path / "output")).catch_up(
        stream
    )
    reasons = collect_sorted_rows(rejects.select("msg_offset", "reason"))
    assert reasons == [(1, "no_event_time"), (2, "no_event_id"), (3, "no_value")]
