"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
row document_key row_key size spans bytes fingerprint component n_words draw origin copies target weight shard slot
_shard _key_hash _block template position host winners payload sha1 date a.b
""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random words, twelve per line. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdfgklmnprstéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate texts, IDs and rows."""
    return [
        *[
            (doc_id, generate_text(doc_id), "en", f"site{doc_id % 3}", 700)
            for doc_id in range(12)
        ],
        (20, None, "en", "site0", None),
        (21, "", None, "site1", 0),
        (22, " \t\n\x0b\x0c\r", "de", None, 6),
        (23, generate_text(23, 150_000), "en", "site2", 1_000_000),
        (24, generate_text(1), "fr", None, 700),
        (25, "😀 二 \x00\xa0x", "zh", "", 7),
        (None, generate_text(26), "en", "site0", 700),
        (None, generate_text(27), "en", None, 700),
        (None, generate_text(2), "en", "site1", 700),
        (5, generate_text(28), "en", "site2", 700),
        *[(30, generate_text(30), "en", "site1", 700)] * 3,
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    ).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, [], DOCUMENTS_SCHEMA)


def collect_document_rows(result: DataFrame) -> list[tuple]:
    """Collect document rows from filtered ``make_edge_case_documents`` output, asserting the extra columns are unchanged."""
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    rows = result.collect()
    assert all(set(row[5:]) == {"mine"} for row in rows)
    return [row[:5] for row in rows]
