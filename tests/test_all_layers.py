"""End-to-end test of the batch layer, speed layer and reports."""

import pytest

from jobtide.definitions import load_statements
from jobtide.plans import all_layers
from jobtide.plans.geography import run_country_stats
from jobtide.sources.datasets import read_table, stream_table
from jobtide.sources.deliveries import restore_files
from tests.support import assert_same_table, query_arrow_table


def test_failed_run_recovers_and_rerun_writes_no_new_files(
    spark, tmp_path, odd_data, monkeypatch
):
    csv_dir = restore_files(
        read_table(spark, odd_data, "posting_csv_lines"), f"{tmp_path}/csv"
    )
    output = tmp_path / "output"
    postings, requests = (
        read_table(spark, odd_data, name)
        for name in ("job_postings", "lookup_requests")
    )

    def run_pipeline():
        feed = stream_table(spark, odd_data, "live_feed")
        return all_layers.build_all_layers(
            postings, csv_dir, feed, requests, str(output)
        )

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(all_layers, "serve", raise_storage_error)
        run_pipeline()
    files_per_run = []
    for _ in range(2):
        assert_same_table(
            run_pipeline(), query_arrow_table(odd_data, load_statements()["all_layers"])
        )
        files_per_run.append(set(output.rglob("part-*")))
    assert files_per_run[0] == files_per_run[1]
    assert_same_table(
        spark.read.parquet(f"{output}/tail/log"),
        query_arrow_table(odd_data, load_statements()["feed_replay_log"]),
    )
    assert not run_country_stats(spark, str(output)).isEmpty()
