"""Strict parsing of JSON objects whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches numbers that may not fit in a double: more than 15 digits, or an exponent of three or more digits.
_LONG_NUMBER_PATTERN = r"-?(?=[\d.]{16}|[\d.]++[eE][-+]?\d{3})[\d.]++(?:[eE][-+]?\d++)?"
_UP_TO_LONG_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_PATTERN})[^"])*+)({_LONG_NUMBER_PATTERN})'


def _parse_with_sentinel(text: Column | str, sentinel: Column) -> Column:
    json_array = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    return F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def _deduplicate_keys(entries: Column) -> Column:
    def to_map(entries: Column) -> Column:
        reversed_keys = F.reverse(entries["key"])
        deduplicated = F.filter(
            F.reverse(entries),
            lambda entry, index: F.array_position(reversed_keys, entry["key"])
            == index + 1,
        )
        has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
        return F.map_from_entries(
            F.when(has_unique_keys, entries).otherwise(deduplicated)
        )

    return F.transform(F.array(entries), to_map)[0]


def _get_lossless_entries(fields: Column, text: Column | str) -> Column:
    """Return map entries, reparsing with long numbers quoted where needed, since ``from_json`` reads them as doubles."""
    quoted_fields = F.from_json(
        F.regexp_replace(text, _UP_TO_LONG_NUMBER_PATTERN, '$1"$2"'),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    entries = F.zip_with(
        F.map_entries(fields),
        F.map_entries(quoted_fields),
        lambda original, lossless: F.when(
            original["value"].rlike(r"^[\[{]"), original
        ).otherwise(lossless),
    )
    return F.when(
        F.regexp_like(text, F.lit(rf'"\s*+:\s*+{_LONG_NUMBER_PATTERN}')), entries
    ).otherwise(F.map_entries(fields))


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a map. Return null unless the text is exactly one valid object.

    Non-string values are serialized as compact JSON, and duplicate keys keep their last value.
    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an array and followed
    by a sentinel, which parses as the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")

    def extract_valid_object(values: Column) -> Column:
        return F.when(
            F.get(values, 1)["seal"] == sentinel,
            _deduplicate_keys(_get_lossless_entries(F.get(values, 0), text)),
        )

    return F.transform(
        F.array(_parse_with_sentinel(text, sentinel)), extract_valid_object
    )[0]


def is_string_field(text: Column | str, field_name: str, value: Column) -> Column:
    """Check whether ``value``, extracted from ``field_name`` by ``parse_json_object``, was a JSON string.

    The text is reparsed only for values that could also be a number, boolean, array or object.
    """
    variant = F.from_json(text, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    is_ambiguous = value.rlike(r"^(?:[-0-9\[{]|true$|false$|\"?-?Infinity)")
    return F.when(
        is_ambiguous, F.schema_of_variant(variant).eqNullSafe("STRING")
    ).otherwise(value.isNotNull())
