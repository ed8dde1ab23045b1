"""Tests for bucket pruning: point lookups and small batches scan only a fraction of a large table."""

import pytest

from jobtide.sources import tables
from jobtide.sources.datasets import stream_folder
from jobtide.sources.tables import KeyedTable, Table
from tests.support import (
    event,
    frame,
    make_feed_record,
    collect_sorted_rows,
    make_skill_rows,
)
from tests.test_streaming import FEED, FEEDBACK, JOBS, append_to_topic

LINKS = [f"link-{number * 7919 % 10_007}" for number in range(4000)]


@pytest.fixture
def opened_shares(monkeypatch) -> list[float]:
    """Shrink buckets to a few kilobytes and record the fraction scanned by each read of a multi-bucket commit."""
    scan_fractions, original_load = [], Table._load

    def load_and_record(table, commit, buckets=None):
        df = original_load(table, commit, buckets)
        if commit.buckets > 1:
            scan_fractions.append(
                len({file.rpartition("/")[0] for file in df.inputFiles()})
                / commit.buckets
            )
        return df

    monkeypatch.setattr(tables, "BUCKET_BYTES", 6_000)
    monkeypatch.setattr(Table, "_load", load_and_record)
    return scan_fractions


def test_point_lookup_scans_one_bucket(spark, tmp_path, opened_shares):
    KeyedTable(spark, tmp_path, ["id"]).upsert(
        spark.range(2000).selectExpr("id", "md5(string(id)) AS value")
    )
    table = KeyedTable(spark, tmp_path, ["id"]).upsert(
        spark.range(7, 8).selectExpr("id", "'new' AS value")
    )
    assert collect_sorted_rows(table.get(7)) == [(7, "new")]
    assert (table.get(8).count(), table.get(-1).count()) == (1, 0)
    assert 0 < max(opened_shares) <= 1 / 16
    assert (
        spark.read.parquet(table.plain_folder()).count() == table.read().count() == 2000
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_location_stats",
        "stream_top_skills_by_level",
        "stream_new_postings",
        "stream_early_reactions",
    ],
)
def test_single_link_batch_prunes_buckets_and_matches_full_recompute(
    spark, tmp_path, opened_shares, name
):
    def make_posting(offset: int, link: str) -> dict:
        return make_feed_record(
            offset,
            {
                "job_link": link,
                "job_location": f"at-{offset}",
                "job_level": f"level-{offset % 500}",
            },
        )

    def make_streams(rows: dict) -> list:
        return [
            stream_folder(spark, append_to_topic(tmp_path, table, rows[table]), table)
            for table in stream_tables
        ]

    job_factory, stream_tables, static_tables = JOBS[name]
    static_rows = {
        "job_skills": make_skill_rows({link: [f"skill of {link}"] for link in LINKS}),
        "job_postings": [{"job_link": link} for link in LINKS[9:]],
    }
    static_dfs = [frame(spark, table, static_rows[table]) for table in static_tables]
    job = job_factory(spark, str(tmp_path / "output"), *static_dfs)
    likes = [event(event_id, 1, link, "like", 1) for event_id, link in enumerate(LINKS)]
    job.catch_up(
        *make_streams(
            {
                FEED: [
                    make_posting(*indexed_link) for indexed_link in enumerate(LINKS)
                ],
                FEEDBACK: likes,
            }
        )
    )
    streams = make_streams(
        {
            FEED: [make_posting(9001, LINKS[10])],
            FEEDBACK: [event(-1, 2, LINKS[10], "skip", 2)],
        }
    )
    opened_shares.clear()
    job._start(streams, availableNow=True).awaitTermination()
    assert 0 < max(opened_shares) <= 1 / 4
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        job_factory(spark, str(tmp_path / "at_once"), *static_dfs).catch_up(*streams)
    )
