"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.identifiers import scan_identifiers
from jobtide.llm.pii import KINDS, BootstrapConfig, find_personal_data
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_empty_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    ")",
    "1",
    "0255.",
    "256",
    "1.2.3.4",
    "4111 1111",
    "1111 1111",
    "é",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card_number(match: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_fixed_formats_match_reference_regexes(text):
    assert [span[:3] for span in scan_identifiers(text)[0]] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "a@", "1.", "a-", "+1 ", "(at)", "a/"]
)
def test_scans_long_text_in_linear_time(piece):
    start_time = time.process_time()
    scan_identifiers(piece * 200_000 + "@")
    assert time.process_time() - start_time < 10


def detected_pii_values(
    spark, texts: list[str], bootstrap: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, texts), bootstrap).collect()
    spans = [
        (texts[row.doc_id], span) for row in rows for span in row.spans if span.inferred
    ]
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


@pytest.fixture
def chain() -> list[str]:
    """Texts that need two bootstrap passes: seeds yield the context 'please ring', whose matches yield 'my mobile' (never next to a seed)."""
    return [
        *[f"Please ring +1 202 555 010{i} today." for i in range(16)],
        *[f"Please ring 555-012{i} today. My mobile: (555) 012{i}" for i in range(6)],
        "My mobile: 0555/0199",
        *[f"Write to user{i}@mail.example now" for i in range(6)],
        "Write to mira [at] mail [dot] example now",
        "Please ring 2024-03-17 today, or please ring 42 times.",
        *[f"Invoice 900012{i} is due" for i in range(9)],
        *["Invoice +1 202 555 0199 is due"] * 50,
    ]


def test_bootstrapping_finds_unseen_formats_across_passes(spark, chain):
    first_pass_matches = {
        ("phone", template.format(i))
        for i in range(6)
        for template in ("555-012{}", "(555) 012{}")
    }
    first_pass_matches.add(("email", "mira [at] mail [dot] example"))
    assert (
        detected_pii_values(spark, chain, BootstrapConfig(passes=1))
        == first_pass_matches
    )
    assert detected_pii_values(spark, chain) == first_pass_matches | {
        ("phone", "0555/0199")
    }


def test_ipv4_contexts_detect_ipv6_and_mac_addresses(spark):
    unseen_addresses = [
        "2001:db8:85a3::8a2e:370:7334",
        "fe80::1ff:fe23:4567",
        "00:00:5E:00:53:AF",
    ]
    values = [
        *(f"192.0.2.{i}" for i in range(12)),
        *unseen_addresses,
        "12:30:45",
        "face::added",
    ]
    assert detected_pii_values(
        spark, [f"Login from {value} refused" for value in values]
    ) == {("ip", address) for address in unseen_addresses}


def test_custom_seeds_bootstrap_pii_kind_without_fixed_format(spark):
    badges = [f"QX-70031{i}" for i in range(8)]
    texts = [
        *(f"Staff badge {badge} expired" for badge in badges),
        "Invoice QX-900001 is due",
    ]
    texts[0] += ", says mira@mail.example"
    seeds = {"badge": [badge.lower() for badge in badges[:6]]}
    rows = find_personal_data(
        documents(spark, texts), BootstrapConfig(seeds=seeds)
    ).collect()
    matches_by_doc = {
        row.doc_id: [
            (span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans
        ]
        for row in rows
    }
    assert matches_by_doc.pop(0) == [
        ("email", "mira@mail.example"),
        ("badge", badges[0]),
    ]
    assert matches_by_doc == {
        **{doc_id: [("badge", badges[doc_id])] for doc_id in range(1, 8)},
        8: [],
    }


def test_small_seed_set_detects_thousands_of_unseen_identifiers(spark):
    badges = [f"QX-7{i:05}" for i in range(3000)]
    local_phones = [f"555-{i:04}" for i in range(1000)]
    international_phones = [f"+1 202 555 {i:04}" for i in range(1000)]
    texts = [
        *[f"Staff badge {badge} expired" for badge in badges],
        *[
            f"Please ring {phone} today"
            for phone in international_phones + local_phones
        ],
        *[
            f"Invoice {value} is due"
            for value in [*international_phones[:5], *range(9_000_000, 9_000_500)]
        ],
    ]
    expected = {("badge", badge) for badge in badges} | {
        ("phone", phone) for phone in local_phones
    }
    assert (
        detected_pii_values(spark, texts, BootstrapConfig(seeds={"badge": badges[:6]}))
        == expected
    )


def test_reports_each_edge_case_row_once(spark):
    text = f"😀{generate_text(1, 50_000)} 192.0.2.1 mira@mail.example"
    docs = with_conflicting_columns(
        make_dataframe(
            spark,
            [*make_edge_case_rows(), *[(None, text, None, None, None)] * 2],
            DOCUMENTS_SCHEMA,
        )
    )
    actual = [
        (row.doc_id, [span[:3] for span in row.spans])
        for row in find_personal_data(docs).collect()
    ]
    expected_spans = [
        ("email", len(text) - 17, len(text)),
        ("ip", len(text) - 27, len(text) - 18),
    ]
    assert_same_rows(
        actual,
        [
            *[(row[0], []) for row in make_edge_case_rows()],
            *[(None, expected_spans)] * 2,
        ],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_personal_data(make_empty_corpus(spark)).collect() == []


def test_sample_report_matches_reference_regexes(spark, sample_data):
    texts = dict(
        read_corpus(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    for row in jobs.run_personal_data(spark, sample_data).collect():
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_pii_spans(texts.pop(row.doc_id))
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(expected_spans)
    assert not texts
