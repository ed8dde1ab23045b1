import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from jobtide.llm import jobs, warc
from jobtide.llm.capture_index import build_capture_index, url_key
from jobtide.llm.corpus import read_corpus
from tests.llm.corpora import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, at, make_dataframe

EDGE_CASE_PAGES = [
    (7, "http://a.example/", "<p>é😀"),
    (3, "http://b.example/", "<p>é😀"),
    (None, "http://c.example/", "<p>é😀"),
    *[(4, "http://d.example/", "\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    (5, None, None),
    (6, "", ""),
    (-8, "http://e.example/ü", generate_text(0, 300_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_test_archive(spark, tmp_path, rows, **options) -> str:
    warc.write_archive(
        with_conflicting_columns(make_dataframe(spark, rows, PAGES_SCHEMA)),
        f"{tmp_path}/archive",
        **options,
    )
    return f"{tmp_path}/archive"


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    archive_dir = write_test_archive(spark, tmp_path, EDGE_CASE_PAGES, file_bytes=700)
    restored = warc.restore_pages(spark, archive_dir).drop("date").collect()
    expected = [
        (page_id, "about:blank" if url is None else url, html or "")
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(restored, expected)
    records = warc.read_archive(spark, archive_dir).collect()
    revisits = [
        (row.page_id, row.refers_to, row.payload_bytes)
        for row in records
        if row.record_type == "revisit"
    ]
    assert_same_rows(revisits, [(7, 3, 9), (None, 3, 9), (4, 4, 16), (6, 5, 0)])
    assert len({row.record_id for row in records}) == len(EDGE_CASE_PAGES)
    for row in records:
        record = gzip.decompress(
            (tmp_path / "archive" / row.file).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        if row.record_type == "revisit":
            assert record.endswith(
                b"Content-Length: %d\r\n\r\n\r\n\r\n" % row.payload_bytes
            )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [*EDGE_CASE_PAGES[:7], (9, "x\r\nWARC-Type: revisit", "")]
    records = warc.read_archive(
        spark, write_test_archive(spark, tmp_path, rows, min_revisit_bytes=10)
    ).collect()
    assert [row.page_id for row in records if row.record_type == "revisit"] == [4]
    assert len({row.record_id for row in records}) == len(rows)


def test_ignores_orphaned_files_and_raises_on_truncation(spark, tmp_path):
    archive_dir = write_test_archive(spark, tmp_path, EDGE_CASE_PAGES[:1])
    (warc_file,) = (tmp_path / "archive").glob("*.warc.gz")
    warc_file.with_name("lost-attempt.warc.gz").write_bytes(warc_file.read_bytes())
    assert warc.read_archive(spark, archive_dir).count() == 1
    # Truncate the file to simulate corruption.
    warc_file.write_bytes(warc_file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archive(spark, archive_dir).collect()


def test_url_key_reverses_domain_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://user@www.Blog.Example.com:443/A?y=2&x=1#top": "com,example,blog)/a?x=1&y=2",
        "http://example.com": "com,example)/",
        "example.com:8080/a b?": "com,example:8080)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_dataframe(spark, zip(expected_keys), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_merged_index_matches_global_sort_when_url_spans_partitions(spark, tmp_path):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 20 + [
        f"http://s{i % 7}.example/{'p' * i}" for i in range(20)
    ]
    rows = [
        (i - 300, rng.choice(urls), str(i % 50), at(rng.randrange(9)))
        for i in range(600)
    ]
    warc.write_archive(
        make_dataframe(spark, rows, f"{PAGES_SCHEMA}, fetched timestamp"),
        f"{tmp_path}/archive",
        "fetched",
    )
    index_rows = build_capture_index(
        warc.read_archive(spark, f"{tmp_path}/archive"), captures_per_run=40
    ).collect()
    assert_same_rows(
        [(row.page_id, row.date) for row in index_rows],
        [(row[0], f"{row[3]:%FT%TZ}") for row in rows],
    )
    running_counts = Counter()
    total_counts = Counter(row[1] for row in rows)
    for position, row in enumerate(
        sorted(index_rows, key=lambda row: (row.url_key, row.date, row.page_id))
    ):
        running_counts[row.url] += 1
        assert (row.position, row.capture_no, row.n_captures) == (
            position,
            running_counts[row.url],
            total_counts[row.url],
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        build_capture_index(
            warc.read_archive(spark, write_test_archive(spark, tmp_path, []))
        ).collect()
        == []
    )


def test_sample_pages_round_trip_with_expected_digests(spark, sample_data):
    pages = read_corpus(spark, sample_data, "pages").collect()
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html), "response", None)
        for page in pages
    ]
    assert_same_rows(
        [row[:5] for row in jobs.run_web_archive(spark, sample_data).collect()],
        expected,
    )
