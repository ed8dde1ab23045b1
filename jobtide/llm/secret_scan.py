"""Detect credentials using known formats and data-flow analysis of assignments.

Assignments are lexed into names and terms, and constants are propagated through variables, concatenation and
interpolation. A literal is scored by the most sensitive name it flows into, so a key is reported where it is defined
even if only a later assignment identifies it as a secret. Each text is scanned independently, with no shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from jobtide.llm.assignments import Assignment, parse_assignments
from jobtide.llm.corpus import document_key, map_texts, null_to_empty
from jobtide.llm.spans import SPANS_SCHEMA

MIN_SCORE = 0.55

# Known secret formats: a regex and the minimum length of its ``value`` group.
FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}

# Variable name patterns, mapped to the confidence that the assigned value is a secret.
SENSITIVE_NAMES = {
    r"pass(word|wd|phrase|code)|(^|_)(pass|pwd?)(_|$)|secret(?!ar)|token(?!i[sz])|credential|bearer": 1.0,
    r"(api|access|private|signing|encryption|master|license|account|auth)_?key|authorization": 1.0,
    r"(^|_)(key|auth|salt|dsn|cookie|session|signature)(_|$)": 0.6,
}

# Name suffixes that indicate metadata about a secret rather than the secret itself.
_DESCRIPTIVE_SUFFIX_PATTERN = re.compile(
    r"_(file|path|dir|url|uri|endpoint|name|label|field|header|prompt|hint|type|format|length|size|count|ttl|env)s?$"
)

# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"change_?me|placeholder|redacted|required|optional|undefined|example|password|secret|string|your\b.*|your_.*"
    r"|<.*>|\{.*\}|%.*[%s]",
    re.IGNORECASE,
)

_COMPILED_FORMATS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in FORMATS.items()
}
_WORD_BREAK_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.:-]")
_MIN_SECRET_LENGTH = 6
_KEY_ENTROPY_BITS = 96


@dataclass(eq=False)
class _Value:
    """Summary of an assigned value: its literal spans, the values it references, its length and its character set."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Value"] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    own_score: float = 0.0
    score: float = 0.0

    def secrecy(self) -> float:
        """Score the value: 0 if it cannot be a secret, just over 0.5 for a short word, and up to 1 for high entropy."""
        if self.length < _MIN_SECRET_LENGTH or len(self.characters) < 3:
            return 0.0
        entropy_ratio = min(
            1.0, self.length * math.log2(len(self.characters)) / _KEY_ENTROPY_BITS
        )
        is_prose = " " in self.characters and not any(map(str.isdigit, self.characters))
        return (1 + entropy_ratio) / (4 if is_prose else 2)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id``, ``document_key`` and ``spans``, with spans sorted by start offset.

    Null and empty texts have no spans. Matches of ``FORMATS`` are always reported. Inferred spans have kind
    ``literal`` if their own assignment reaches ``min_score``, or ``propagated`` if only a downstream assignment does.
    """
    texts = docs.select("doc_id", document_key(), null_to_empty("text").alias("text"))
    return map_texts(
        texts,
        ["text"],
        lambda text: (find_secret_spans(text, min_score),),
        SPANS_SCHEMA,
    )


def find_secret_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int, float, bool]]:
    format_spans = [
        (kind, *match.span(), 1.0, False)
        for kind, (pattern, min_length) in _COMPILED_FORMATS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    # Deduplicate literals assigned to several names at once, keeping the highest score.
    inferred = {
        span[1:3]: span
        for span in sorted(
            _find_assigned_secrets(text, min_score), key=lambda span: span[3]
        )
    }
    return sorted([*format_spans, *inferred.values()], key=lambda span: span[1])


def score_name_sensitivity(name: str) -> float:
    snake_name = _WORD_BREAK_PATTERN.sub("_", name).lower()
    if _DESCRIPTIVE_SUFFIX_PATTERN.search(snake_name):
        return 0.0
    return max(
        (
            weight
            for pattern, weight in SENSITIVE_NAMES.items()
            if re.search(pattern, snake_name)
        ),
        default=0.0,
    )


def _find_assigned_secrets(
    text: str, min_score: float
) -> Iterator[tuple[str, int, int, float, bool]]:
    """Yield secret spans by propagating values forward through assignments and scores back to the source literals."""
    bindings: dict[str, _Value] = {}
    values = []
    for assignment in parse_assignments(text):
        value = bindings[assignment.name] = _evaluate_assignment(
            text, assignment, bindings
        )
        value.score = value.own_score = (
            value.secrecy()
            and value.secrecy() * score_name_sensitivity(assignment.name)
        )
        values.append(value)
    for value in reversed(values):
        for source in value.sources:
            source.score = max(source.score, value.score)
        if value.score >= min_score:
            kind = "literal" if value.own_score >= min_score else "propagated"
            yield from (
                (kind, start, end, value.score, True) for start, end in value.literals
            )


def _evaluate_assignment(
    text: str, assignment: Assignment, bindings: dict[str, _Value]
) -> _Value:
    value = _Value()
    for start, end, is_literal, reference in assignment.terms:
        if source := reference and (
            bindings.get(reference) or bindings.get(reference.rpartition(".")[2])
        ):
            value.sources.append(source)
            value.length += min(source.length, _KEY_ENTROPY_BITS)
            value.characters |= source.characters
        elif is_literal and not _PLACEHOLDER_PATTERN.fullmatch(text, start, end):
            value.length += end - start
            value.characters.update(text[start:end])
            if value.literals and value.literals[-1][1] == start:
                start, _ = value.literals.pop()
            value.literals.append((start, end))
    return value
