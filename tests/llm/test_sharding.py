import zlib

import pyarrow.parquet as pq

from jobtide.llm import jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_document_rows,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, group_by_first_column, make_dataframe


def validated_shard_sizes(assignments: list, rows: list[tuple]) -> dict[int, int]:
    """Assert that every row is assigned a unique slot, then return the size of each shard."""
    encoded_texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_texts
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )
    shards = group_by_first_column(
        (row.shard, row.slot, row.size) for row in assignments
    )
    assert all(
        sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(size for _, size in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_data):
    docs = read_corpus(spark, sample_data, "documents").collect()
    assignments = jobs.run_sharding(spark, sample_data).collect()
    shard_sizes = validated_shard_sizes(assignments, docs)
    max_row_size = max(row.size for row in assignments)
    assert sorted(shard_sizes) == list(range(40))
    assert all(
        abs(size - sum(shard_sizes.values()) / 40) <= max_row_size
        for size in shard_sizes.values()
    )
    rows_by_id = {row.doc_id: row for row in assignments}
    for duplicates in group_by_first_column(
        (doc.text, rows_by_id[doc.doc_id].shard, rows_by_id[doc.doc_id].size)
        for doc in docs
    ).values():
        assert (
            len(set(duplicates)) == 1
            or sum(size for _, size in duplicates) > max_row_size
        )


def test_splits_on_widest_dimension_until_shards_reach_target_size(spark):
    rows = [(i, f"{i:04}", "ab"[i % 2], "xy"[i // 2 % 2], 4) for i in range(200)]
    assignments = assign_shards(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        ["n_chars", "lang", "source"],
        1000,
    ).collect()
    assert validated_shard_sizes(assignments, rows) == dict.fromkeys(range(4), 1000)
    assert len({(row.shard, rows[row.doc_id][2:4]) for row in assignments}) == 4


def test_hot_key_is_split_across_shards_regardless_of_input_partitioning(spark):
    rows = [(0, "same", "en", "hot", 4)] * 200 + [
        (i, f"{i:04}", "en", "hot", 4) for i in range(1, 101)
    ]
    docs = make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    first_df, second_df = (
        assign_shards(docs.repartition(num_partitions), ["source"], shards=3).drop(
            "row_key"
        )
        for num_partitions in (1, 5)
    )
    assert validated_shard_sizes(first_df.collect(), rows) == dict.fromkeys(
        range(3), 2000
    )
    assert_same_rows(first_df.collect(), second_df.collect())


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    assignments_df = assign_shards(
        make_edge_case_documents(spark), jobs.SHARD_DIMENSIONS, shards=4
    )
    assignments = sorted(assignments_df.collect(), key=lambda row: row.slot)
    write_shards(
        make_edge_case_documents(spark), assignments_df, str(tmp_path / "shards")
    )
    for shard in validated_shard_sizes(assignments, make_edge_case_rows()):
        (shard_file,) = (tmp_path / f"shards/shard_={shard}").glob("*.parquet")
        stored_ids = pq.ParquetFile(shard_file).read()["doc_id"].to_pylist()
        assert stored_ids == [row.doc_id for row in assignments if row.shard == shard]
    assert_same_rows(
        collect_document_rows(
            spark.read.parquet(str(tmp_path / "shards")).drop("shard_")
        ),
        make_edge_case_rows(),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert assign_shards(make_empty_corpus(spark), ["lang"], shards=2).collect() == []
