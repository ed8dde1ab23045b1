"""Strict RFC 4180 parsing of single CSV lines.

Spark's CSV reader silently repairs malformed quoting and cannot distinguish an empty field from a missing one.
Delivery ingestion needs to detect both cases, so it parses lines with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one quoted or unquoted field and its comma, anchored to the previous match. Possessive quantifiers
# keep matching time linear and stack depth constant for lines of any length.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def extract_raw_fields(line: Column | str) -> Column:
    """Split a line into fields with quotes intact, stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def is_fully_parsed(fields: Column | str, line: Column | str) -> Column:
    """Check whether ``extract_raw_fields`` consumed the whole line, meaning its quoting is valid."""
    return F.octet_length(F.array_join(fields, ",")) == F.octet_length(line)


def field_value(fields_col: str, index: int) -> Column:
    """Return the unquoted value at a zero-based index of an ``extract_raw_fields`` column, or null if out of range."""
    field_expr = f"get(`{fields_col}`, {index})"
    unquoted_expr = f"substring({field_expr}, 2, length({field_expr}) - 2)"
    return F.expr(
        f"""if(startswith({field_expr}, '"'), replace({unquoted_expr}, '""', '"'), {field_expr})"""
    )
