"""Text column helpers. A space always means U+0020; tabs and other whitespace are treated as ordinary characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty."""
    return as_column(text) != ""


def is_non_blank(text: Column | str) -> Column:
    """Check whether the text contains at least one non-space character."""
    return F.trim(text) != ""


def trim_to_null(text: Column | str) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and collapse punctuation and whitespace into single spaces.

    ``+``, ``#`` and ``&`` are preserved to distinguish names such as C, C++ and C#.
    """
    unaccented = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}+#&]+", " "))


def words(text: Column | str) -> Column:
    """Return the distinct words in the normalized text, or an empty array for null input."""
    return F.coalesce(
        F.array_distinct(F.array_remove(F.split(normalize_text(text), " "), "")),
        F.array(),
    )
