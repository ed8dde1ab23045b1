"""Tests for row-level column functions. The malformed dates, lines and messages are synthetic."""

import datetime

from pyspark.sql import functions as F

from jobtide.functions.csv import is_fully_parsed, field_value, extract_raw_fields
from jobtide.functions.json import parse_json_object
from jobtide.functions.postings import to_boolean_flag, is_remote, extract_date
from jobtide.functions.text import normalize_text, words
from jobtide.sources.feeds import parse_records
from tests.support import frame, make_feed_record


def apply_to_texts(spark, column_func, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_func("text")).collect())


def test_extract_date_requires_valid_iso_date_prefix(spark):
    leap_days = [
        "2024-02-29",
        "2024-02-29 23:59:59.9+00",
        "2024-02-29T00:00:00-11:00",
        "2024-02-299",
    ]
    expected = {
        **dict.fromkeys(leap_days, datetime.date(2024, 2, 29)),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "2024-2-9",
                "2024-2-9 1",
                " 2024-02-29",
                "29/02/2024",
                "",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, extract_date, expected) == expected


def test_to_boolean_flag_accepts_short_and_long_forms(spark):
    expected = {
        "t": True,
        "TRUE": True,
        "F": False,
        "false": False,
        "yes": None,
        " t": None,
        None: None,
    }
    assert apply_to_texts(spark, to_boolean_flag, expected) == expected


def test_is_remote_matches_either_column_but_not_across_columns(spark):
    rows = [
        (None, "Remote", True),
        ("x (REMOTE)", None, True),
        (None, None, False),
        ("re", "mote", False),
    ]
    postings = spark.createDataFrame(
        rows, "job_location string, job_type string, expected boolean"
    )
    assert postings.filter(~is_remote().eqNullSafe(F.col("expected"))).collect() == []


def test_text_normalization_and_tokenization(spark):
    expected = {
        " Résumé-Screening! ": "resume screening",
        "C++/C#": "c++ c#",
        "顧客対応": "顧客対応",
        "--": "",
    }
    assert apply_to_texts(spark, normalize_text, expected) == expected
    assert apply_to_texts(spark, words, ["b a B", "", None]) == {
        "b a B": ["b", "a"],
        "": [],
        None: [],
    }


def test_csv_lines_are_parsed_strictly(spark):
    long_value = 'x"' * 50_000
    expected = {
        "a,,c": ["a", "", "c"],
        '"a,b","","q""q"': ["a,b", "", 'q"q'],
        " a ,b\\": [" a ", "b\\", None],
        "a,b,c,d": ["a", "b", "c"],
        '"' + long_value.replace('"', '""') + '"': [long_value, None, None],
        **dict.fromkeys(['"open,b', '"a"b,c', 'a"b,c', 'a, "b"', 'a,b,c,"d']),
    }
    lines = spark.createDataFrame(
        [(line,) for line in expected], "line string"
    ).withColumn("cut", extract_raw_fields("line"))
    values = F.when(
        is_fully_parsed("cut", "line"),
        F.array(*[field_value("cut", position) for position in range(3)]),
    )
    assert dict(lines.select("line", values).collect()) == expected


def test_parse_json_object_requires_single_well_formed_object(spark):
    expected = {
        ' {"a": "x", "b": null, "A": ""} ': {"a": "x", "b": None, "A": ""},
        '{"n": 3, "t": true, "o": {"k": [1, 2]}}': {
            "n": "3",
            "t": "true",
            "o": '{"k":[1,2]}',
        },
        '{"a": "first", "b": "1", "a": "last"}': {"a": "last", "b": "1"},
        r'{"a": "é\"\n"}': {"a": 'é"\n'},
        **dict.fromkeys(
            [
                "{'a': 'x'}",
                '{"a": NaN}',
                '{"a": 1,}',
                '{"a": 1} x',
                '{"a": 1},{"b": 2}',
                '{"a": 1}]',
            ]
        ),
        **dict.fromkeys(['[{"a": 1}]', '"text"', "null", "", None]),
    }
    assert apply_to_texts(spark, parse_json_object, expected) == expected


def test_parse_json_object_preserves_numbers_that_do_not_fit_a_double(spark):
    long_number = "12345678901234567890.123"
    text = f'{{"a": 1, "text": "\\": {long_number}", "a": {long_number}, "b": -1e400, "c": [0.5], "d": null, "e": 2.5}}'
    fields = {
        "a": long_number,
        "text": f'": {long_number}',
        "b": "-1e400",
        "c": "[0.5]",
        "d": None,
        "e": "2.5",
    }
    assert apply_to_texts(spark, parse_json_object, [text]) == {text: fields}


def test_job_link_must_be_non_empty_json_string(spark):
    links = ["7", 7, "true", True, "[1]", [1], "", None]
    feed = frame(
        spark,
        "live_feed",
        [
            make_feed_record(offset, {"job_link": link})
            for offset, link in enumerate(links)
        ],
    )
    parsed = parse_records(feed).orderBy("msg_offset").collect()
    assert [row.job_link for row in parsed] == [
        "7",
        None,
        "true",
        None,
        "[1]",
        None,
        None,
        None,
    ]
    assert {row.reason for row in parsed if row.job_link is None} == {"bad_link"}
