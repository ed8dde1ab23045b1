import pyarrow.parquet as pq

from jobtide.llm.__main__ import main
from tests.llm.corpora import documents, generate_text


def test_job_writes_report(spark, tmp_path):
    documents(spark, [generate_text(0), "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_rules", str(tmp_path), f"{tmp_path}/report"])
    assert pq.read_table(tmp_path / "report").sort_by("doc_id")["kept"].to_pylist() == [
        True,
        False,
    ]
