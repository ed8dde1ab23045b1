"""A lexer for assignment syntax common to programming and configuration languages.

It recognizes ``name = value`` with the operators ``=``, ``:``, ``:=``, ``=>`` and ``+=``, quoted and typed names,
options such as ``--name=value``, and the other forms listed in ``_ASSIGNMENT_SYNTAXES``. A value is a sequence
of strings, unquoted tokens and variable references.
"""

import heapq
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

# Patterns that capture a target ``name``, most specific first. The value is the ``content`` group if present,
# and otherwise follows the match. A pattern runs only if the text contains one of the substrings in its key.
_ASSIGNMENT_SYNTAXES = {
    # <Password>...</Password>
    (
        "</",
    ): r"<(?P<name>[A-Za-z_][\w.:-]*+)>\s*+(?P<content>[^<>\s]++)\s*+</(?P=name)>",
    # scheme://user:...@host
    ("://",): r"(?P<name>://)[^\s:/@]*+:(?P<content>[^\s/@]++)@",
    # <add key="NAME" value="..."/> and similar key-value pairs in YAML and JSON
    (
        "value",
    ): r"""\b(?:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<name>[A-Za-z_][\w.:-]*+)["']?(?:,\s*+|\s++)
        ["']?value["']?[ \t]*+[:=][ \t]*+""",
    # C preprocessor, Dockerfile and shell directives
    (
        "#define",
        "ENV",
        "setenv",
    ): r"^[ \t]*+(?:\#define|ENV|setenv)[ \t]++(?P<name>[A-Za-z_]\w*+)[ \t]++(?!=)",
    # setProperty("NAME", ...)
    (
        '("',
        "('",
    ): r"""\b(?:[Ss]et|[Pp]ut|[Aa]dd|define|config|option)\w*+\(["'](?P<name>[\w.-]++)["'],\s*+""",
    # YAML block scalar, which may contain nested assignments
    (": |", ": >"): r"""^(?P<indent>\ *+)(?P<name>[\w.-]++):\ [|>][+-]?\r?\n
        (?=(?P=indent)\ ++(?P<content>[^\r\n]++(?:\r?\n(?P=indent)\ [^\r\n]*+)*+))""",
    # YAML anchor
    (": &",): r"(?<=:\ )&(?P<name>\w++)\ ++",
    # var NAME string = ...
    ("string =",): r"\b(?:var|const)\ ++(?P<name>\w++)\ ++string\ =\ *+",
    # user, password = ..., ...
    (
        " = ",
        " := ",
    ): r"^[ \t]*+(?P<name>[A-Za-z_][\w.]*+(?:,\ *+[A-Za-z_][\w.]*+)++)\ :?=\ ++",
    # .env file entry, where an unquoted word is a literal rather than a variable
    (
        "=",
    ): r"^(?:export\ ++)?(?P<name>[A-Z][A-Z0-9_]*+)=(?P<content>[A-Z]*+[a-z][A-Za-z]*+)\r?$",
    (
        "=",
        ":",
    ): r"""(?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)(?:["']|\[\d*+(?=\]))?\]?[ \t]*+
        (?::[ \t]*+&?[A-Za-z_][\w.<>\[\]?]*+[ \t]++(?==))?
        (?::=|=>|(?P<appends>\+=)|=(?!=)(?:[ \t]*+\r?\n[ \t]++(?=["']))?|:(?![:/]))[ \t]*+""",
}
_TARGET_PATTERNS = {
    triggers: re.compile(pattern, re.VERBOSE | re.ASCII | re.MULTILINE)
    for triggers, pattern in _ASSIGNMENT_SYNTAXES.items()
}

# Matches chained targets (``a = b = ...``) and an optional YAML anchor. Each is also matched as a separate target.
_ALIASES_PATTERN = re.compile(r"(?:[A-Za-z_][\w.]*+ = ){0,8}+(?:&\w++ ++)?")
_COMMA_PATTERN = re.compile(r"[ \t]*+,\s*+")
_CONVERSION_PATTERN = re.compile(
    r"([\w.]+)\.(?:strip|trim|encode|decode|toString|toCharArray|getBytes)"
)
_TERM_PATTERN = re.compile(
    r"""
    (?:\(\s*+)?
    (?:[\w.]++\(["']\w++["'],[ \t]*+)?  # a lookup with a default, as in getenv("NAME", "default")
    (?:
        (?P<prefix>[bfru]{1,2}|[@$])?(?P<quote>"{3}|'{3})(?P<lines>.*?)(?P=quote)
        | (?P<short_prefix>[bfru]{1,2}|[@$])?(?P<mark>["'`])(?P<line>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
        | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&(){}\[\]<>])++)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE | re.DOTALL,
)
_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+(?:(?:\n[ \t]*+)?\+|\.{1,2}|\|\||\?\?|or\b)\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
_REFERENCE_PATTERN = re.compile(r"\$\{([\w.]++)\}|\$([A-Za-z_]\w*+)")
_FORMAT_FIELD_PATTERN = re.compile(r"\{([\w.]++)\}")
_VARIABLE_PATTERN = re.compile(r"\*?[A-Za-z_][\w.]*")


class Term(NamedTuple):
    """A span of a value. Resolves to the variable ``reference`` if known; otherwise it is text if ``literal`` is set."""

    start: int
    end: int
    literal: bool
    reference: str | None = None


class Assignment(NamedTuple):
    name: str
    terms: list[Term]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield each assignment in the text, followed by any nested in its value, as in a connection string or script."""
    targets = deque(_find_targets(text))
    # Stack of parsed terms that may contain nested targets, with the next, innermost term on top.
    term_stack: list[re.Match] = []
    value_start = enclosing_end = max_value_end = 0
    while targets:
        target = targets.popleft()
        while term_stack and term_stack[-1].end() <= target.end():
            term_stack.pop()
        groups = target.groupdict()
        if groups.get("content"):
            yield _parse_content_assignment(text, target)
        elif term_stack and term_stack[-1].start("bare") < target.end() < term_stack[
            -1
        ].end("bare"):
            nested_targets = [target]
            while targets and targets[0].end() < term_stack[-1].end("bare"):
                nested_targets.append(targets.popleft())
            yield from _parse_word_assignments(text, nested_targets, term_stack[-1])
        else:
            position = _ALIASES_PATTERN.match(text, target.end()).end()
            if position != value_start:
                value_start = position
                enclosing_end = term_stack[-1].end() if term_stack else len(text)
            outer_range = range(enclosing_end - 1, max_value_end)
            matched_terms = []
            for name in map(str.strip, target["name"].split(",")):
                terms = (
                    [Term(*target.span("name"), False, name)]
                    if groups.get("appends")
                    else []
                )
                for term in _match_chained_terms(text, position, outer_range):
                    terms += _parse_terms(text, term)
                    position = term.end()
                    matched_terms.append(term)
                yield Assignment(name, terms)
                if not (comma := _COMMA_PATTERN.match(text, position)):
                    break
                position = comma.end()
            term_stack += reversed(matched_terms)
            max_value_end = max(max_value_end, position)


def _parse_content_assignment(text: str, target: re.Match) -> Assignment:
    name = "url:password" if target["name"] == "://" else target["name"]
    return Assignment(
        name,
        list(
            _split_interpolated_string(
                text, *target.span("content"), _REFERENCE_PATTERN
            )
        ),
    )


def _parse_word_assignments(
    text: str, targets: list[re.Match], token: re.Match
) -> Iterator[Assignment]:
    """Yield the assignments nested in an unquoted ``token``, from right to left.

    Every value extends to the end of the token. Each references the next for their shared suffix, keeping parsing linear.
    """
    end = token.end("bare")
    shared_suffix = []
    is_rightmost = True
    for target in reversed(targets):
        if target.groupdict().get("content"):
            yield _parse_content_assignment(text, target)
        elif is_rightmost:
            term = _TERM_PATTERN.match(text, target.end(), token.end())
            is_rightmost = False
            yield Assignment(
                target["name"], list(_parse_terms(text, term)) if term else []
            )
        else:
            yield Assignment(
                target["name"],
                [
                    *_split_interpolated_string(
                        text, target.end(), end, _REFERENCE_PATTERN
                    ),
                    *shared_suffix,
                ],
            )
            end = target.end()
            shared_suffix = [
                Term(target.end(), token.end("bare"), False, target["name"])
            ]


def _find_targets(text: str) -> Iterator[re.Match]:
    """Yield assignment target matches from left to right, keeping the first when matches overlap."""
    match_iterators = [
        pattern.finditer(text)
        for triggers, pattern in _TARGET_PATTERNS.items()
        if any(trigger in text for trigger in triggers)
    ]
    previous_end = 0
    for target in heapq.merge(*match_iterators, key=lambda match: match.start()):
        if target.start() >= previous_end:
            previous_end = target.end()
            yield target


def _match_chained_terms(
    text: str, position: int, outer_range: range
) -> Iterator[re.Match]:
    """Yield a value's chained terms. A value nested in a string stops before the outer terms in ``outer_range``."""
    while term := _TERM_PATTERN.match(text, position):
        yield term
        if (
            not (operator := _OPERATOR_PATTERN.match(text, term.end()))
            or term["bare"]
            and not operator.group().strip()
        ):
            return
        if (position := operator.end()) in outer_range:
            return


def _parse_terms(text: str, term: re.Match) -> Iterator[Term]:
    if term["call"]:
        if conversion := _CONVERSION_PATTERN.fullmatch(term["bare"]):
            yield Term(*term.span("bare"), False, conversion[1])
        return
    if term["bare"] and _VARIABLE_PATTERN.fullmatch(term["bare"]):
        # An unquoted identifier is a variable in code but a literal in config files. A digit suggests a literal.
        yield Term(
            *term.span("bare"),
            any(map(str.isdigit, term["bare"])),
            term["bare"].lstrip("*"),
        )
        return
    format_prefixes = set(term["prefix"] or term["short_prefix"] or "") & set("f$")
    body_group = "bare" if term["bare"] else "lines" if term["quote"] else "line"
    yield from _split_interpolated_string(
        text,
        *term.span(body_group),
        _FORMAT_FIELD_PATTERN if format_prefixes else _REFERENCE_PATTERN,
    )


def _split_interpolated_string(
    text: str, start: int, end: int, placeholder_pattern: re.Pattern
) -> Iterator[Term]:
    """Split a string into literals and placeholders. An unresolved ``$word`` mid-string is treated as literal text."""
    for placeholder in placeholder_pattern.finditer(text, start, end):
        if has_literal_prefix := placeholder.start() > start:
            yield Term(start, placeholder.start(), True)
        yield Term(
            *placeholder.span(),
            has_literal_prefix and "{" not in placeholder.group(),
            placeholder[placeholder.lastindex],
        )
        start = placeholder.end()
    if end > start:
        yield Term(start, end, True)
