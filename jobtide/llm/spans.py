"""Schema, formatting and redaction for spans detected in text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import document_key, map_texts, row_struct
from jobtide.operators.joins import lookup

# Offsets are in code points, end-exclusive. A span is marked as inferred unless it matches a fixed format.
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double, inferred: boolean>>"


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each text span listed in ``findings`` with ``[KIND]``. Overlapping spans share one placeholder.

    Texts without findings, including null texts, are left unchanged.
    """
    doc_spans = (
        findings.filter(F.size("spans") > 0)
        .select("document_key", "spans")
        .dropDuplicates(["document_key"])
    )
    rows = docs.select(document_key(), "text", row_struct()).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    masked = map_texts(
        lookup(rows, doc_spans, ["document_key"], "left"),
        ["text", "spans"],
        _mask_spans,
        "text string",
    )
    return masked.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _mask_spans(text: str | None, spans: list[dict] | None) -> tuple[str | None]:
    if not spans:
        return (text,)
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            segments += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return ("".join(segments) + text[cursor:],)
