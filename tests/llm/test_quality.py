import random
import re
from collections import Counter

from pyspark.sql import functions as F

from jobtide.llm import jobs, quality
from jobtide.llm.corpus import read_corpus
from jobtide.llm.quality import QualityRule
from tests.llm.corpora import (
    collect_document_rows,
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, executed_plan

BASIC_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_basic_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "😀", "#", "\n", "\r", "\xa0", "\x0b", "a b\n"]
    texts = [
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)),
    ]
    texts += [row[1] for row in make_edge_case_rows()]
    metrics_df = quality.evaluate_rules(
        documents(spark, texts), rules=[], report=BASIC_METRIC_COLUMNS
    ).drop("rejected_by")
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *reference_basic_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic text built to fail each rule. The None entry passes them all.
    texts_by_rule = {
        None: generate_text(0),
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join([generate_text(2, 12)] * 5),
        "repeated_lines": "".join(
            f"{generate_text(seed, 1)}\nmore\n{generate_text(seed % 2, 1)}\n"
            for seed in range(3)
        )
        + "ok\n" * 9,
        "odd_word_length": " ".join(word * 4 for word in generate_text(4).split()),
        "many_symbols": generate_text(5).replace(" ", "## "),
        "few_letters": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(generate_text(6).split())
        ),
        "shouting": generate_text(7).upper(),
    }
    texts_by_rule["repeated_lines"] += generate_text(3).replace("\n", " ")
    assert_same_rows(
        quality.evaluate_rules(documents(spark, texts_by_rule.values())).collect(),
        enumerate(texts_by_rule),
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejection_counts = {
        frozenset({0, 1}): 50,
        frozenset({2}): 10,
        frozenset({3}): 60,
        frozenset(): 900,
    }
    assert quality.order_rules_by_efficiency(
        [2.0, 1.0, 1.0, 30.0, 0.5], rejection_counts
    ) == [1, 2, 3, 4, 0]


def test_rule_with_no_sample_rejections_is_ordered_last(spark):
    rules = [quality.REPEATED_PHRASES, quality.TOO_SHORT]
    assert (
        quality.order_rules(
            documents(spark, ["short"] * 20 + [generate_text(0)]), rules
        )
        == rules[::-1]
    )


def test_rule_evaluation_short_circuits_on_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules, sample_rows: rules)
    raising_rule = QualityRule(
        "trap", lambda doc: F.assert_true(doc["n_words"] >= 50).isNotNull()
    )
    filtered_df = quality.filter_by_rules(
        documents(spark, ["short", generate_text(1)]), [quality.TOO_SHORT, raising_rule]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_filter_preserves_valid_edge_case_rows(spark):
    expected = [row for row in make_edge_case_rows() if len(row[1] or "") > 100]
    assert_same_rows(
        collect_document_rows(quality.filter_by_rules(make_edge_case_documents(spark))),
        expected,
    )


def test_empty_corpus_returns_no_rows(spark):
    assert quality.filter_by_rules(make_empty_corpus(spark)).collect() == []


def test_sample_report_matches_reference_metrics_and_labels(spark, sample_data):
    report_df = jobs.run_quality_rules(spark, sample_data)
    assert not re.search("Python|Arrow|Exchange", executed_plan(report_df))
    texts = dict(
        read_corpus(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        read_corpus(spark, sample_data, "labels").select("doc_id", "quality").collect()
    )
    for row in report_df.collect():
        assert row[1:6] == reference_basic_metrics(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
    assert not texts
