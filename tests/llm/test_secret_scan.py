"""All credentials in this module are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import jobs
from jobtide.llm.corpus import read_corpus
from jobtide.llm.secret_scan import find_secrets, find_secret_spans
from jobtide.llm.spans import redact
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_document_rows,
    make_empty_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    " ",
    "=",
    ":",
    '"',
    "AKIA",
    "0123456789",
    "abcdef",
    "XYZ",
    "😀",
    "\n",
]


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def inferred(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _, is_inferred in find_secret_spans(text)
        if is_inferred
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_fixed_formats_match_reference_regexes(text):
    assert [
        span[:3] for span in find_secret_spans(text) if not span[4]
    ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    "source",
    [
        'dbPassphrase = "{}"',
        "const signingKey: string = '{}';",
        "pwd := `{}`",
        "'client_secret' => '{}',",
        '{{"user": "mira", "auth_token": "{}"}}',
        "database:\n  password: {}  # rotate",
        "export DB_PASS={}",
        "tool --verbose --api-key={} file",
        "<settings><Password>{}</Password></settings>",
        'link = "Server=db;Pwd={};Port=1"',
        "https://host.example/a?user=mira&access_token={}&page=2",
        'settings["SECRET"] = os.getenv("SECRET", "{}")',
        'token = given or "{}"',
        'PRIVATE_KEY = """{}"""',
        "FROM base\nENV DB_PASS {}",
        '#define API_KEY "{}"',
        'env:\n- name: DB_PASSWORD\n  value: "{}"',
        '<add key="PaymentGatewayClientApiKey" value="{}"/>',
        '{{"name":"DB_PASSWORD","value":"{}"}}',
        "tls:\n  private_key: |\n    {}\n  port: 443",
        "settings: |\n  user=mira\n  password={}",
        'user, password = "admin1", "{}"',
        'password = token = "{}"',
        'char password[] = "{}";',
        'var password string = "{}"',
        'settings.setProperty("db.password", "{}");',
        "define('DB_PASSWORD', '{}');",
        'String password =\n    "{}";',
        'url = "postgres://mira:{}@db.example:5432/jobs"',
    ],
)
def test_detects_literal_assigned_to_sensitive_name_across_syntaxes(source):
    assert inferred(source.format("made!up9Value")) == [("literal", "made!up9Value")]


@pytest.mark.parametrize(
    "source",
    [
        'a = "made9"\nb = "Up7value"\nc = a + b\nd = c\nlogin(password=d)',
        "A=made9\nB=Up7value\nAPI_TOKEN=${A}$B",
        'a = "made9"; b = "Up7value"; secret = f"{a}{b}"',
        'a = "made9"\na += "Up7value"\nself.password = a',
        "$a = 'made9'; $b = 'Up7value'; $passwd = $a . $b;",
        'a = "earlier1"\na = ("made9"\n  + "Up7value")\ntoken = a\na = "later2value"',
    ],
)
def test_constants_propagate_to_sensitive_names(source):
    assert inferred(source) == [("propagated", "made9"), ("propagated", "Up7value")]


@pytest.mark.parametrize(
    "source",
    [
        'a = b = "{}"\npassword = a',
        'a = b = "{}"\npassword = b',
        'class Config:\n    K = "{}"\npassword = Config.K',
        'a = "{}"\npassword = a.strip()',
        'shared: &first "{}"\npassword: *first',
    ],
)
def test_constants_propagate_through_aliases_and_conversions(source):
    assert inferred(source.format("made!up9Value")) == [("propagated", "made!up9Value")]


@pytest.mark.parametrize(
    ("source", "literals"),
    [
        ('script = """token = \'ab9\' + \'Up7value\'"""', ["ab9", "Up7value"]),
        (
            "a = '''b = \"token = 'ab9' + 'Up7value'\" + 'other'\n'''",
            ["ab9", "Up7value"],
        ),
        ("script = \"token = 'made9Up7value'\" + rest", ["made9Up7value"]),
        ("a = token = 'ab9' + 'Up7value'", ["ab9", "Up7value"]),
        ("DB_URL=jdbc:mysql://db/app?pwd=made9Up7value", ["made9Up7value"]),
        ('DB_URL="jdbc:mysql://db/app?pwd=made9Up7value"', ["made9Up7value"]),
        ("OPTIONS=a=b=c=pwd=made9:Up7:value", ["made9:", "Up7:value"]),
    ],
)
def test_nested_assignments_are_fully_parsed(source, literals):
    assert [literal for _, literal in inferred(source)] == literals


@pytest.mark.parametrize(
    "piece",
    ["pwd=", "a=$b:", "a=b + ", "\"a='b' + 'c'\" + ", '"a=" ', "'a=\"' + ", '"a=+"+'],
)
def test_scans_nested_assignments_in_linear_time(piece):
    start_time = time.process_time()
    find_secret_spans("x = " + piece * 30_000)
    assert time.process_time() - start_time < 10


def test_unquoted_word_is_a_literal_only_in_env_file_syntax():
    assert inferred("DB_PASS=madeupplainwords\nTOKEN=OTHER_NAME\npwd = variable") == [
        ("literal", "madeupplainwords")
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "a = ",
        "a, ",
        "a, b = 1, ",
        "://a:",
        "key=value ",
        "set('a', ",
        "a: |\n ",
        ": &a ",
    ],
)
def test_scans_each_syntax_in_linear_time(piece):
    start_time = time.process_time()
    find_secret_spans(piece * 30_000 + " = ")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "source",
    [
        'greeting = "made!up9Value"',
        'password_file = "/etc/app/secret9"',
        'tokenizer = "byte-pairs-50k"',
        "password = read_password(prompt)",
        "token = request.token",
        'password = "changeme"',
        'api_key = "<your key here>"',
        "secret: ${FROM_ENVIRONMENT}",
        'password = "********"',
        'if token == "made!up9Value":',
        "The secret: nobody knew.",
        'sort_key = "created"',
    ],
)
def test_harmless_assignments_are_not_flagged(source):
    assert inferred(source) == []


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a",
        'x = "',
        "a = a + a\n",
        'token += "ab1"\n',
        "<a>",
        "token ",
        "k=(",
        "a:b ",
        '"a="',
        ":a'",
    ],
)
def test_scans_long_text_in_linear_time(piece):
    start_time = time.process_time()
    find_secret_spans(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_reports_each_edge_case_row_once_and_redacts_only_secrets(spark):
    row_with_secrets = (
        None,
        f'{generate_text(1, 50_000)} 😀 x = "made!up9Value"; token = x; secret={"0a1b" * 8}',
        None,
        None,
        None,
    )
    redacted_row = (
        None,
        f'{generate_text(1, 50_000)} 😀 x = "[PROPAGATED]"; token = x; [ASSIGN]',
        None,
        None,
        None,
    )
    docs = with_conflicting_columns(
        make_dataframe(
            spark,
            [*make_edge_case_rows(), row_with_secrets, row_with_secrets],
            DOCUMENTS_SCHEMA,
        )
    )
    findings_df = find_secrets(docs)
    assert sorted(len(row.spans) for row in findings_df.collect()) == [0] * len(
        make_edge_case_rows()
    ) + [4, 4]
    assert_same_rows(
        collect_document_rows(redact(docs, findings_df)),
        [*make_edge_case_rows(), redacted_row, redacted_row],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        redact(
            make_empty_corpus(spark), find_secrets(make_empty_corpus(spark))
        ).collect()
        == []
    )


def test_sample_report_matches_reference_regexes(spark, sample_data):
    texts = dict(
        read_corpus(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    for row in jobs.run_secret_scan(spark, sample_data).collect():
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_secret_spans(texts.pop(row.doc_id))
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not texts
