"""Tests for result tables: upserts, atomic commits, idempotent writes and compaction."""

import pytest
from pyspark.sql import functions as F

from jobtide.sources.files import Folder
from jobtide.sources.tables import (
    MAX_LIVE_COMMITS,
    CounterTable,
    KeyedTable,
    MergingTable,
    Table,
)
from tests.support import collect_sorted_rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_upsert_replaces_matching_keys_and_preserves_other_rows(spark, tmp_path, rows):
    KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("a", 1), ("a", 2), ("b", 1)))
    KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("a", None), ("c", 3), (None, 4)))
    table = KeyedTable(spark, tmp_path, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 1), ("c", 3)]
    assert collect_sorted_rows(table.get("a")) == [("a", None)]
    assert collect_sorted_rows(table.overwrite(rows(("d", 1))).read()) == [("d", 1)]
    assert (
        table.superseded_folders()
        == sorted(map(str, (tmp_path / "data").iterdir()))[:-1]
    )


def test_write_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, tmp_path).overwrite(rows(("old", 1)))

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "touch", raise_storage_error)
        table.overwrite(rows(("new", 1)))
    assert collect_sorted_rows(table.read()) == [("old", 1)]
    assert collect_sorted_rows(table.overwrite(rows(("new", 1))).read()) == [("new", 1)]
    assert len(table.superseded_folders()) == 2


def test_identical_writes_are_deduplicated_but_single_value_change_is_written(
    spark, tmp_path, rows
):
    for write in [KeyedTable.overwrite] * 6 + [KeyedTable.upsert] * 5:
        table = write(KeyedTable(spark, tmp_path, ["key"]), rows(("a", 1), ("b", None)))
    assert len(list((tmp_path / "data").iterdir())) == 1
    table.upsert(rows(("a", 1), ("b", 0)))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(spark.read.parquet(table.plain_folder())) == [
        ("a", 1),
        ("b", 0),
    ]


def test_upsert_with_same_label_is_idempotent(spark, tmp_path, rows):
    for label in ("run_1.0", "run_1.1", "run_1.1"):
        table = CounterTable(spark, tmp_path, {"key": "string"}, ["value"]).upsert(
            rows(("a", 1), ("b", 2)), label
        )
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4)]
    assert collect_sorted_rows(table.upsert(rows(("a", -2))).read()) == [("b", 4)]


def test_empty_partitioned_table_can_be_overwritten(spark, tmp_path, rows):
    for _ in range(2):
        assert (
            Table(spark, tmp_path, partition_by=["key"])
            .overwrite(rows())
            .read()
            .collect()
            == []
        )


def test_reading_missing_table_returns_empty_with_schema_and_raises_without(
    spark, tmp_path
):
    assert Table(spark, tmp_path, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_compaction_bounds_file_count_and_deletes_only_current_writer_folders(
    spark, tmp_path, rows
):
    def open_table() -> MergingTable:
        return MergingTable(spark, tmp_path, ["key"], {"value": F.sum})

    open_table().upsert(rows(("first", 1)))
    initial_folders = set((tmp_path / "data").iterdir())
    table = open_table()
    num_writes = 2 * MAX_LIVE_COMMITS + 2
    for batch_id in range(num_writes):
        table.upsert(rows(("a", 1)), f"batch{batch_id}")
    open_table().upsert(rows(("a", 1)), f"batch{num_writes - 1}")
    assert collect_sorted_rows(open_table().read()) == [("a", num_writes), ("first", 1)]
    assert len(open_table().read().inputFiles()) <= MAX_LIVE_COMMITS
    remaining_folders = set((tmp_path / "data").iterdir())
    assert initial_folders < remaining_folders and len(remaining_folders) < num_writes
