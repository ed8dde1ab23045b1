"""Detect personal identifiers in a single text: format-validated matches, and candidates with their contexts."""

import re
import string
from collections.abc import Callable, Iterator

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PREFILTER_PATTERN = re.compile(r"[0-9@(\[]")
_CANDIDATE_PATTERN = re.compile(
    r"""
    (?<![\w.%+-])
    (?:
        (?P<address>[\w.%+-]++(?:@|\ ?[(\[]at[)\]]\ ?)[\w-]++(?:(?:\.|\ ?[(\[]dot[)\]]\ ?)[\w-]++)*+)
        | (?P<network>[0-9A-Fa-f]{1,4}+(?=:)(?=(?::[0-9A-Fa-f]{1,4}+){5}|[0-9A-Fa-f:]{0,30}::)  # unlike a time
            (?:::?[0-9A-Fa-f]{1,4}+){1,7}+(?!\w))
        | (?:[+(]|[A-Za-z][A-Za-z_-]*+)?[0-9](?:(?:[ ./-]|\ ?\(|\)[ -]?)?[0-9])*+\w*+(?:-\w++)*+
    )
    """,
    re.VERBOSE,
)
_DATE_PATTERN = re.compile(
    r"\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{2}(\d{2})?|[12]\d{3} ?- ?[12]\d{3}"
)
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 60
_MIN_IDENTIFIER_LENGTH = 6

Span = tuple[int, int]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each domain. A single regex would take quadratic time on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            search_start = domain.end()
            yield start, domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _make_span_finder(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match.group())
    )


FORMAT_DETECTORS = {
    "email": _find_emails,
    "ip": _make_span_finder(_IP_PATTERN, _is_ip),
    "card": _make_span_finder(_CARD_PATTERN, _is_card),
    "phone": _make_span_finder(_PHONE_PATTERN, _is_phone),
}


def scan_identifiers(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return the ``FORMAT_DETECTORS`` spans, ordered by kind and start, and a mention for every possible identifier.

    A mention holds its start, end, normalized value, format-validated kind (if any) and context patterns. Each
    pattern combines the mention's coarse shape with the one or two preceding words, or with the words on either side.
    """
    if not _PREFILTER_PATTERN.search(text):
        return [], []
    validated_spans = [
        (kind, *span, 1.0, False)
        for kind, detector in FORMAT_DETECTORS.items()
        for span in detector(text)
    ]
    mentions, matched_mask = [], bytearray(len(text))
    for kind, start, end, _, _ in validated_spans:
        matched_mask[start:end] = b"\1" * (end - start)
        mentions.append(
            _build_mention(
                text, start, end, "address" if kind == "email" else "number", kind
            )
        )
    for match in _CANDIDATE_PATTERN.finditer(text):
        if matched_mask.find(1, *match.span()) < 0 and _is_identifier(match):
            mentions.append(
                _build_mention(
                    text,
                    *match.span(),
                    "address" if match["address"] else "number",
                    None,
                )
            )
    return validated_spans, mentions


def _is_identifier(candidate: re.Match) -> bool:
    is_hex = any(map(str.isdigit, candidate["network"] or ""))
    is_significant_char = str.isalnum if candidate["address"] or is_hex else str.isdigit
    return sum(
        map(is_significant_char, candidate.group())
    ) >= _MIN_IDENTIFIER_LENGTH and not _DATE_PATTERN.fullmatch(candidate.group())


def normalize_identifier(identifier: str) -> str:
    """Reduce an identifier to lowercase letters and digits so that formatting variants compare equal."""
    return "".join(filter(str.isalnum, identifier.lower()))


def _build_mention(
    text: str, start: int, end: int, shape: str, kind: str | None
) -> tuple:
    words_before = _CONTEXT_WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )[-2:]
    words_after = _CONTEXT_WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].lower()
    )[:1]
    placeholder = f"<{shape}>"
    contexts = (
        [*words_before[-1:], placeholder],
        [*words_before, placeholder],
        [*words_before[-1:], placeholder, *words_after],
    )
    patterns = sorted({" ".join(context) for context in contexts} - {placeholder})
    return start, end, normalize_identifier(text[start:end]), kind, patterns
