"""Tests for CSV ingestion and incremental table refreshes. The malformed lines are synthetic."""

import pytest

from jobtide.definitions import load_statements
from jobtide.plans import batch_layer, refresh
from jobtide.plans.geography import city_stats
from jobtide.plans.results import get_result_table, store_result
from jobtide.plans.staging import exploded_skills, load_csv, store_typed_postings
from jobtide.plans.timelines import compute_year_month_durations
from jobtide.schemas import POSTINGS_SCHEMA, SKILLS_SCHEMA
from jobtide.sources.datasets import read_table
from jobtide.sources.deliveries import (
    parse_accepted_records,
    extract_archived_lines,
    read_lines,
    restore_files,
)
from jobtide.sources.tables import KeyedTable, Table
from tests.support import (
    assert_same_table,
    frame,
    collect_sorted_rows,
    settings,
    query_arrow_table,
    make_dataframe,
)


def test_load_csv_skips_headers_and_quarantines_invalid_lines(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "unix.csv").write_bytes(
        b'job_link,job_skills\na,"x, y"\n\nb,"cut\njob_link,job_skills\nc'
    )
    (csv_dir / "windows.csv").write_bytes(b"anything\r\nd,\r\ne,x,surplus\r\n")
    (csv_dir / "header.csv").write_bytes(b"job_link,job_skills\n")
    for _ in range(2):
        table = load_csv(spark, str(csv_dir), SKILLS_SCHEMA, str(tmp_path / "skills"))
    assert collect_sorted_rows(table.read()) == [
        ("a", "x, y"),
        ("c", None),
        ("d", ""),
        ("e", "x"),
        ("job_link", "job_skills"),
    ]
    assert all(file.endswith(".orc") for file in table.read().inputFiles())
    rejects = Table(spark, tmp_path / "skills_rejects").read()
    assert collect_sorted_rows(rejects) == [
        ("unix.csv", "", "empty"),
        ("unix.csv", 'b,"cut', "malformed"),
    ]


def test_file_read_in_multiple_splits_has_one_header(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"line {number}\n" for number in range(2000))
    )
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": 4000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, small_split_config):
        lines = read_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        assert [row.line_text for row in lines.filter("is_header").collect()] == [
            "line 0"
        ]


def test_multipart_restore_preserves_lines_and_file_names(spark, tmp_path, odd_data):
    archive = read_table(spark, odd_data, "skill_csv_lines")
    restored = read_lines(
        spark, restore_files(archive, str(tmp_path / "csv"), lines_per_part=15)
    )
    assert collect_sorted_rows(restored.filter("NOT is_header")) == collect_sorted_rows(
        extract_archived_lines(archive).filter("NOT is_header")
    )


def test_batch_rerun_recovers_from_partial_failure(
    spark, tmp_path, odd_data, monkeypatch
):
    delivery_dir = str(tmp_path / "csv")
    tables_dir = str(tmp_path / "tables")
    restore_files(
        read_table(spark, odd_data, "posting_csv_lines"), f"{delivery_dir}/postings"
    )
    restore_files(
        read_table(spark, odd_data, "skill_csv_lines"), f"{delivery_dir}/skills"
    )

    def fail_on_cities_write(df, name, output_dir):
        if name == "cities":
            raise OSError("storage is gone")
        return store_result(df, name, output_dir)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch_layer, "store_result", fail_on_cities_write)
        batch_layer.build_batch_layer(spark, delivery_dir, tables_dir)
    summary = batch_layer.build_batch_layer(spark, delivery_dir, tables_dir)
    assert_same_table(
        summary, query_arrow_table(odd_data, load_statements()["batch_layer"])
    )
    assert (
        get_result_table(spark, tables_dir, "years")
        .read()
        .filter("year IS NULL")
        .isEmpty()
    )


def test_skill_counts_with_colliding_ids_are_stored_separately(spark, tmp_path):
    counts = [("a_b_c", "a", "b_c", 1), ("a_b_c", "a_b", "c", 2)]
    for row in counts:
        df = make_dataframe(
            spark,
            [row],
            "table_id string, job_level string, skill string, skill_count bigint",
        )
        table = store_result(df, "level_skills", str(tmp_path))
    assert collect_sorted_rows(table.read()) == counts


def test_typed_table_is_partitioned_by_month_and_keeps_null_dates(spark, tmp_path):
    postings = frame(
        spark,
        "job_postings",
        [{"job_link": "a", "first_seen": "2024-03-05"}, {"job_link": "b"}],
    )
    for _ in range(2):
        table = store_typed_postings(postings, str(tmp_path))
    assert collect_sorted_rows(
        table.read().select("job_link", *table.partition_by)
    ) == [("a", 2024, 3), ("b", None, None)]
    assert any(
        "/first_seen_year=2024/first_seen_month=3/" in file
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(
    ("key", "starting_rows", "apply"),
    [
        ("search_city", city_stats, refresh.refresh_city_stats),
        ("year", compute_year_month_durations, refresh.refresh_year_durations),
        ("job_link", refresh.get_latest_postings, refresh.merge_postings),
    ],
)
def test_postings_refresh_is_idempotent(
    spark, tmp_path, odd_data, key, starting_rows, apply
):
    table = KeyedTable(spark, tmp_path, [key]).upsert(
        starting_rows(read_table(spark, odd_data, "job_postings"))
    )
    delivery = parse_accepted_records(
        extract_archived_lines(read_table(spark, odd_data, "posting_csv_lines")),
        POSTINGS_SCHEMA,
    )
    snapshots = [collect_sorted_rows(table.read())]
    for _ in range(2):
        apply(table, delivery)
        snapshots.append(collect_sorted_rows(table.read()))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_skills_refresh_is_idempotent(spark, tmp_path):
    def make_skills_df(**skills):
        return frame(
            spark,
            "job_skills",
            [{"job_link": link, "job_skills": text} for link, text in skills.items()],
        )

    existing_df = exploded_skills(make_skills_df(a="x,y", b="x")).selectExpr(
        "*", "'stored' AS origin"
    )
    table = KeyedTable(spark, tmp_path, ["job_link"]).overwrite(existing_df)
    for _ in range(2):
        result = refresh.replace_exploded_skills(table, make_skills_df(a="z,z", b=None))
        assert collect_sorted_rows(result) == [
            ("a", "z", "delivered"),
            ("a", "z", "delivered"),
            ("b", "x", "stored"),
        ]
