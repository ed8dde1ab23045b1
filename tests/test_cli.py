"""End-to-end CLI tests, from CSV ingestion to reports."""

import json

import pyarrow.parquet as pq
import pytest

from jobtide.cli import main
from jobtide.schemas import POSTING_COLUMNS
from tests.support import make_arrow_table, make_feed_record

CSV_HEADER = ",".join(POSTING_COLUMNS)
POSTING_CSV_LINE = (
    'a,2024-03-11,t,t,t,Cook,Acme,"Aby, AB",2024-03-01,Aby,North,Cook,Senior,Remote'
)


@pytest.fixture
def jobtide(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table rows."""

    def run_command(*args) -> list[list[str]]:
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]

    return run_command


def test_batch_report_and_stream_commands_end_to_end(jobtide, tmp_path):
    files = {
        "postings": f"{CSV_HEADER}\n{POSTING_CSV_LINE}\n",
        "skills": 'job_link,job_skills\na,"x,y,x"\n',
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.csv").write_text(text)
    (tmp_path / "feed").mkdir()
    feed = make_arrow_table(
        "live_feed", [make_feed_record(1, {"job_link": "a", "job_level": "Manager"})]
    )
    pq.write_table(feed, tmp_path / "feed" / "1.parquet")
    tables_dir = tmp_path / "tables"

    assert ["level_skills", "2", "3"] in jobtide("batch", tmp_path, tables_dir)
    assert jobtide("lookup", tables_dir, "location", "Aby, AB") == [
        ["ok", "1", "10.00", "1", "1", "Remote"]
    ]
    assert jobtide("lookup", tables_dir, "city", "Nowhere")[0][0] == "not_found"
    assert jobtide("lookup", tables_dir, "year", "2024")[2] == [
        "ok",
        "3",
        "March",
        "10.0",
    ]
    assert jobtide("top-skills", tables_dir, "Senior", "-k", 1) == [
        ["Senior", "x", "2"]
    ]
    assert jobtide("top-companies", tables_dir) == [["Senior", "Acme", "1", "1"]]
    ranking = jobtide(
        "stream",
        "top-skills",
        tmp_path / "feed",
        tmp_path / "live",
        "--tables-dir",
        tables_dir,
    )
    assert ranking == [["Manager", "x", "1", "1"], ["Manager", "y", "1", "2"]]
    countries = jobtide(
        "stream",
        "deliveries",
        tmp_path / "postings",
        tmp_path / "intake",
        "--tables-dir",
        tables_dir,
    )
    assert countries == [["North", "2", "1", "2", "10.0"]]


def test_reports_run_on_staged_tables_and_lookups_include_live_postings(
    jobtide, spark, tmp_path, capsys
):
    for name, text in {
        "postings": f"{CSV_HEADER}\n{POSTING_CSV_LINE}\n",
        "skills": "job_link,job_skills\n",
        "feed": None,
    }.items():
        (tmp_path / name).mkdir()
        if text:
            (tmp_path / name / "1.csv").write_text(text)
    feed = make_arrow_table(
        "live_feed",
        [
            make_feed_record(
                1, {"job_link": "new", "job_location": "Aby, AB", "company": "Zeta"}
            )
        ],
    )
    pq.write_table(feed, tmp_path / "feed" / "1.parquet")
    tables_dir, live_dir, serving_dir = (
        tmp_path / name for name in ("tables", "live", "served")
    )

    jobtide("batch", tmp_path, tables_dir)
    jobtide("speed", tmp_path / "feed", 0.1, live_dir, "--catch-up")
    assert jobtide("run", "city_stats", tables_dir) == [["Aby", "1", "1", "10.0"]]
    jobtide("merge", tables_dir, live_dir, serving_dir)
    assert jobtide("lookup", serving_dir, "location", "Aby, AB") == [
        ["ok", "2", "10.00", "1", "2", "Remote"]
    ]
    for command in (
        ["typed", tables_dir, tmp_path / "typed"],
        ["files", serving_dir, "locations"],
        ["files", live_dir, "live"],
    ):
        main(list(map(str, command)))
        assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 1


def test_run_prints_or_writes_job_output(jobtide, tmp_path, odd_data):
    printed_rows = jobtide("run", "job_level_distribution", odd_data)
    assert (
        jobtide(
            "run", "job_level_distribution", odd_data, "--output", tmp_path / "levels"
        )
        == []
    )
    assert pq.read_table(tmp_path / "levels").num_rows == len(printed_rows) == 4


def test_publish_writes_postings_to_directory(jobtide, tmp_path, odd_data):
    jobtide("publish", "postings", odd_data, tmp_path)
    messages = pq.read_table(tmp_path).to_pylist()
    assert messages and all(
        json.loads(row["msg_value"])["job_link"] == row["msg_key"] for row in messages
    )


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "Build the location heat map" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "speed feed",
        "run no_such_job data",
        "stream early-reactions feed out",
        "stream top-skills feed out",
    ],
)
def test_rejects_missing_or_invalid_arguments(jobtide, arguments):
    with pytest.raises(SystemExit):
        jobtide(*arguments.split())
