"""Jobs that run each operator on a full table from a data directory and report one row per document or page."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    capture_index,
    decontamination,
    html_extraction,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    spans,
    suffix_dedup,
    warc,
)
from jobtide.llm.corpus import read_corpus
from jobtide.workspace import new_output_path

MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2
)
NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted numbers, names and units."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials found in each document."""
    return _build_span_report(
        secret_scan.find_secrets(read_corpus(spark, data_dir, "documents")),
        secret_scan.FORMATS,
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) found in each document."""
    return _build_span_report(
        pii.find_personal_data(read_corpus(spark, data_dir, "documents")), pii.KINDS
    )


def _build_span_report(findings: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Report per-kind counts and a digest of the fixed-format spans, a list of all spans, and the inferred count."""
    fixed_format_spans = F.filter("spans", lambda span: ~span["inferred"])
    counts = {
        kind: F.size(fixed_format_spans)
        - F.size(F.array_remove(fixed_format_spans["kind"], kind))
        for kind in kinds
    }
    return findings.select(
        "doc_id",
        *[count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()],
        F.sha2(spans.listed(fixed_format_spans), 256).alias("base_sha256"),
        spans.listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(fixed_format_spans)).cast("long").alias("n_inferred"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more, reporting the bytes removed and a digest of the rest."""
    return suffix_dedup.remove_repeats(
        read_corpus(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_rules(
        read_corpus(spark, data_dir, "documents"), report=metric_columns
    )
    base_failed = quality.TOO_SHORT.rejects(
        evaluated
    ) | quality.REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix_plan = mixing.plan_mix(read_corpus(spark, data_dir, "documents"), MIX_CONFIG)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards of roughly equal byte size."""
    return build_shard_report(read_corpus(spark, data_dir, "documents"))


def build_shard_report(docs: DataFrame) -> DataFrame:
    """Report each document's shard and slot.

    ``grown_shard`` is always null: shards are balanced by bytes, so adding a leaf to the tree changes the split points.
    """
    return sharding.assign_shards(docs, SHARD_DIMENSIONS, shards=NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def run_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return their capture index."""
    archive_dir = new_output_path(spark, "web-archive")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    return capture_index.build_capture_index(
        warc.read_archive(spark, archive_dir)
    ).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "position",
        "capture_no",
        "n_captures",
    )
