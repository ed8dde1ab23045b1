"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failed rule.

Rules are profiled on a sample, then ordered by rejections per unit cost. The order affects run time but never
whether a document is rejected. Only built-in Spark expressions are used, and no text is shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import (
    WHITE_SPACE,
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    word_count,
)
from jobtide.workspace import materialize, release_materialized

SAMPLE_ROWS = 1_000

# Lower bound on a rule's cost. Sample timings below this are too noisy to compare.
_MIN_COST_SECONDS = 0.005


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _is_out_of_range(value: Column, low: Column, high: Column) -> Column:
    return evaluate_once(value, lambda evaluated: ~evaluated.between(low, high))


def _find_duplicate_items(items: Column, value: Callable[[Column], Column]) -> Column:
    """Return the items whose ``value`` occurs more than once. Sorting ``items`` must make equal values adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: value(item).isin(
                value(F.get(sorted_items, i - 1)), value(F.get(sorted_items, i + 1))
            ),
        )

    return evaluate_once(F.sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits. Sorting these
    finds a small set of candidates, whose text is then compared to rule out hash collisions.
    """
    position_mask = 2**31 - 1

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 31).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    packed_trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = _find_duplicate_items(
        packed_trigrams, lambda packed: F.shiftright(packed, 31)
    )
    duplicates = _find_duplicate_items(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["window"]
    )
    positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


# Text measures available to rules. Line counts only include lines that contain a word.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: F.length(
        F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")
    ),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_letterless_words": _make_match_counter(
        rf"(?:^|[{WHITE_SPACE}])[^{WHITE_SPACE}\p{{L}}]++(?!\p{{L}})"
    ),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_dup_lines": lambda text: evaluate_once(
        _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ),
    "n_repeat_words": lambda text: evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _count_repeated_words
    ),
}


class DocumentMeasures:
    """A text column and its measures, looked up by name. Measures not in ``precomputed`` are computed on demand."""

    def __init__(self, text: Column, precomputed: Mapping[str, Column]):
        self.text = text
        self._known = precomputed

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else MEASURES[name](self.text).cast("long")
        )


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[DocumentMeasures], Column]


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]
)

# These rules apply to any language that separates words with spaces.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    QualityRule(
        "odd_word_length",
        lambda doc: _is_out_of_range(
            doc["word_chars"], 3 * doc["n_words"], 12 * doc["n_words"]
        ),
    ),
    QualityRule("many_symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    QualityRule(
        "few_letters", lambda doc: 10 * doc["n_letterless_words"] > 3 * doc["n_words"]
    ),
    QualityRule("shouting", lambda doc: 2 * doc["n_capitals"] > F.length(doc.text)),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, the measures named in ``report``, and ``rejected_by`` (null if all rules pass).

    ``rejected_by`` is the first failed rule in the cascade, so it can vary between runs if a row fails several rules.
    All measures are 0 for null or empty text. Rows are evaluated independently, including duplicates.
    """
    ordered_rules = order_rules(docs, rules, sample_rows)
    measures = [
        DocumentMeasures(null_to_empty("text"), {})[name].alias(name) for name in report
    ]
    measured = docs.select("doc_id", "text", *measures)
    failed_rule = _first_failed_rule(
        ordered_rules, null_to_empty("text"), {name: F.col(name) for name in report}
    )
    return measured.select("doc_id", *report, failed_rule.alias("rejected_by"))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass all rules. The default rules reject null and empty texts as too short."""
    return docs.filter(
        _first_failed_rule(
            order_rules(docs, rules, sample_rows), null_to_empty("text"), {}
        ).isNull()
    )


def _first_failed_rule(
    rules: Sequence[QualityRule], text: Column, precomputed: Mapping[str, Column]
) -> Column:
    def find_first_failure(n_words: Column) -> Column:
        doc = DocumentMeasures(text, {**precomputed, "n_words": n_words})
        return F.coalesce(
            *[F.when(rule.rejects(doc), rule.name) for rule in rules],
            F.lit(None).cast("string"),
        )

    return evaluate_once(
        DocumentMeasures(text, precomputed)["n_words"], find_first_failure
    )


def order_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[QualityRule]:
    """Order the rules for fast evaluation by profiling them on at most ``sample_rows`` documents."""
    texts = docs.select(null_to_empty("text").alias("text"))
    sampled_texts = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).limit(sample_rows)
    sample = materialize(sampled_texts.withColumn("n_words", word_count("text")))
    doc = DocumentMeasures(F.col("text"), {"n_words": F.col("n_words")})
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.rejects(doc), i) for i, rule in enumerate(rules)])
    )
    rejections = {
        frozenset(indices): count
        for indices, count in sample.groupBy(failed_rules).count().collect()
    }
    scan_seconds = _time_expression(sample, F.octet_length("text"))
    costs = [
        max(
            _time_expression(sample, rule.rejects(doc)) - scan_seconds,
            _MIN_COST_SECONDS,
        )
        for rule in rules
    ]
    release_materialized(sample)
    return [rules[i] for i in order_rules_by_efficiency(costs, rejections)]


def _time_expression(sample: DataFrame, value: Column) -> float:
    writer = sample.select(value.alias("value")).write.format("noop").mode("overwrite")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def order_rules_by_efficiency(
    costs: Sequence[float], rejections: Mapping[frozenset[int], int]
) -> list[int]:
    """Return rule indices ordered greedily by rejections per unit cost.

    ``rejections`` maps each set of failed rules to its document count. A rule is credited only with documents that
    pass all earlier rules.
    """
    order: list[int] = []

    def score_rule(rule: int) -> tuple[float, float]:
        rejected = sum(
            count
            for failed, count in rejections.items()
            if rule in failed and failed.isdisjoint(order)
        )
        return rejected / costs[rule], -costs[rule]

    for _ in costs:
        order.append(
            max(
                (rule for rule in range(len(costs)) if rule not in order),
                key=score_rule,
            )
        )
    return order
