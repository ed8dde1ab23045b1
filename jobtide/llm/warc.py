"""Write pages to WARC archives with payload deduplication, and read them back.

Each task attempt writes uniquely named files, and only files from the attempt that Spark commits are listed in the
archive's manifest. Readers use the manifest, so a lost executor can leave an orphaned file but never causes
duplicate or missing records.
"""

import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import warc_files
from jobtide.llm.corpus import (
    ddl_to_arrow_schema,
    to_record_batch,
    null_to_empty,
    slice_batches,
)
from jobtide.operators.joins import lookup
from jobtide.operators.ranking import top_k_per_group
from jobtide.workspace import materialize, release_materialized

FILE_BYTES = 2**30
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

# Maps capture columns to WARC header fields. The last three are extension fields, which the format allows.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
    "refers_to": "Refers-To-Page-ID",
    "payload_bytes": "Payload-Length",
}
_NUMERIC_FIELDS = ("page_id", "refers_to", "payload_bytes")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = "file string, records long, bytes long"
_BATCH_BYTES = 2**21


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    timestamp_col: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row to a new ``archive_dir``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last)
    becomes the response record, and all others, including duplicates of that row, become revisit records.
    Null ``html`` is written as an empty payload, a null ``url`` as ``about:blank``, and a missing timestamp in
    ``timestamp_col`` as ``UNKNOWN_TIME``.
    """
    payload = null_to_empty("html").cast("binary")
    utc_time = (
        F.convert_timezone(None, F.lit("UTC"), pages[timestamp_col])
        if timestamp_col
        else F.lit(None).cast("timestamp")
    )
    captures = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce(
            F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME)
        ).alias("date"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    should_deduplicate = F.col("payload_bytes") >= min_revisit_bytes
    sort_keys = [F.isnull("page_id"), "page_id", "date", "url"]
    indexed = materialize(
        captures.filter(should_deduplicate)
        .drop("payload")
        .withColumn("row", F.monotonically_increasing_id())
    )
    originals = indexed.groupBy("sha1").agg(
        F.min(F.struct(*sort_keys, "row")).alias("original")
    )
    revisits = (
        lookup(indexed, originals, ["sha1"]).filter("row != original.row").drop("row")
    )
    responses = top_k_per_group(
        captures.filter(should_deduplicate), ["sha1"], sort_keys, 1
    ).withColumn("shared", F.lit(True))
    records = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes > 0:
        records = records.unionByName(
            captures.filter(~should_deduplicate), allowMissingColumns=True
        )
    manifest_schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_records = (
            _encode_row(row)
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first in encoded_records:
            yield to_record_batch(
                [
                    _write_file(
                        archive_dir,
                        itertools.chain([first], encoded_records),
                        file_bytes,
                    )
                ],
                manifest_schema,
            )

    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{archive_dir}/manifest"
    )
    release_materialized(indexed)


def _make_record_id(sha1: bytes | None = None) -> str:
    """Return the deterministic ID of the response with payload hash ``sha1``, or a random ID if no hash is given."""
    return f"<{(uuid.UUID(bytes=sha1[:16], version=5) if sha1 else uuid.uuid4()).urn}>"


def _encode_row(row: dict) -> bytes:
    original = row["original"]
    row["record_type"] = "revisit" if original else "response"
    row["record_id"] = _make_record_id(row["sha1"] if row["shared"] else None)
    row["payload_digest"] = warc_files.format_digest(row["sha1"])
    if original:
        row["refers_to"], row["refers_to_record"] = original[
            "page_id"
        ], _make_record_id(row["sha1"])
        row["refers_to_url"], row["refers_to_date"] = original["url"], original["date"]
    fields = {field: row.get(column) for column, field in _HEADER_FIELDS.items()}
    fields |= {
        "WARC-Profile": original and _REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
    }
    return warc_files.encode_record(
        fields,
        warc_files.build_http_response(row["payload"] or b"", row["payload_bytes"]),
    )


def _write_file(
    archive_dir: str, encoded_records: Iterator[bytes], file_bytes: int
) -> tuple[str, int, int]:
    """Write records until the file reaches ``file_bytes`` or the input is exhausted, and return its manifest entry."""
    filesystem, path = warc_files.resolve_filesystem(archive_dir)
    filesystem.create_dir(path)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    count = 0
    size = 0
    with filesystem.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        while size < file_bytes and (record := next(encoded_records, None)):
            stream.write(record)
            count, size = count + 1, size + len(record)
    return file_name, count, size


def read_archive(
    spark: SparkSession, archive_dir: str, payloads: bool = False
) -> DataFrame:
    """Return one row per record with its ``file``, ``offset``, ``length``, header fields and optional ``payload``.

    Each response is verified against its digest and each file against the manifest. Corruption fails the job.
    """
    schema_ddl = ", ".join(
        [
            "file string, offset long, length long, payload binary",
            *(f"{c} string" for c in _HEADER_FIELDS),
        ]
    )
    schema = ddl_to_arrow_schema(schema_ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for record in _read_verified_records(
                archive_dir, entry["file"], entry["records"]
            ):
                payload = (
                    record.payload
                    if payloads and record.fields["WARC-Type"] == "response"
                    else None
                )
                fields = map(record.fields.get, _HEADER_FIELDS.values())
                rows.append(
                    (entry["file"], record.offset, record.length, payload, *fields)
                )
                buffered_bytes += record.length + len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    records = manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema_ddl
    )
    typed_records = records.withColumns(
        {name: F.col(name).cast("long") for name in _NUMERIC_FIELDS}
    )
    return typed_records if payloads else typed_records.drop("payload")


def _read_verified_records(
    archive_dir: str, file_name: str, expected_count: int
) -> Iterator[warc_files.Record]:
    filesystem, path = warc_files.resolve_filesystem(archive_dir)
    with filesystem.open_input_stream(
        f"{path}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for record in warc_files.decode_records(stream):
            is_response = record.fields["WARC-Type"] == "response"
            if (
                is_response
                and warc_files.payload_digest(record.payload)
                != record.fields["WARC-Payload-Digest"]
            ):
                raise ValueError(
                    f"The payload at offset {record.offset} of {file_name} does not match its digest"
                )
            expected_count -= 1
            yield record
    if expected_count:
        raise ValueError(
            f"{file_name} does not hold as many records as the manifest says"
        )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``date`` and ``html``, resolving revisits to their response's HTML."""
    records = read_archive(spark, archive_dir, payloads=True)
    bodies = records.filter(F.isnotnull("payload")).selectExpr(
        "record_id AS holder", "string(payload) AS html"
    )
    captures = read_archive(spark, archive_dir).withColumn(
        "holder", F.coalesce("refers_to_record", "record_id")
    )
    return lookup(captures, bodies, ["holder"]).select("page_id", "url", "date", "html")
