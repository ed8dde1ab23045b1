from collections import Counter

import corpus_pipeline
from jobtide.workspace import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_document_rows,
    make_empty_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe


def write_documents(spark, tmp_path, docs) -> str:
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(
        spark, [(0, generate_text(77, 20))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_edge_case_rows(spark, tmp_path):
    # Synthetic cases: low-quality text, a near-duplicate and benchmark contamination.
    bad_texts = {
        40: generate_text(40).replace(" ", " | "),
        41: generate_text(23, 150_000) + " more",
        42: generate_text(42) + generate_text(77, 20),
    }
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, text, "en", "site0", None) for doc_id, text in bad_texts.items()],
    ]
    docs = with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    data_dir = write_documents(spark, tmp_path, docs)
    ids_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert set(collect_document_rows(docs)) <= set(rows)
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    input_ids, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        ids_by_stage
    )
    assert input_ids - filtered_ids == Counter([20, 21, 22, 25, None, 40])
    assert filtered_ids - deduplicated_ids == Counter([24, None, 30, 30, 41])
    assert deduplicated_ids - decontaminated_ids == Counter([42])
    assert (
        mixed_ids != decontaminated_ids
        and mixed_ids <= decontaminated_ids + decontaminated_ids
    )
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in sharded_rows) == mixed_ids
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents(spark, tmp_path, make_empty_corpus(spark))
        ).collect()
        == []
    )
