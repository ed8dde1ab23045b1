"""Read and parse CSV deliveries: files with a header line followed by one record per line.

All readers return one row per line, with columns ``file_name``, ``is_header`` and ``line_text``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from jobtide.functions.csv import is_fully_parsed, field_value, extract_raw_fields
from jobtide.operators.joins import lookup

LINES_PER_PART = 500_000


def _is_first_row_in_split(split_id: Column) -> Column:
    """Flag the first row of each file split. The text source has no line numbers, but reads rows in order.

    Only the split ID is serialized to Python, and no second scan or shuffle is needed.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            ids = batch.to_numpy()
            first_differs = pa.array(ids[:1] != previous_id, pa.bool_())
            yield pa.concat_arrays([first_differs, pa.array(ids[1:] != ids[:-1])])
            previous_id = ids[-1] if len(ids) else previous_id

    return F.arrow_udf(differs_from_previous, BooleanType()).asNondeterministic()(
        split_id
    )


def _source_file_name() -> Column:
    """Return the file name, or the ``file_name=...`` partition value for a large file stored in parts."""
    partition_value = F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/", 1)
    # Decode twice: the name was escaped as a partition directory and again as a URI. Neither escapes a plus sign.
    decoded_name = F.try_url_decode(
        F.try_url_decode(F.replace(partition_value, F.lit("+"), F.lit("%252B")))
    )
    return F.coalesce(F.nullif(decoded_name, F.lit("")), "_metadata.file_name")


def _to_line_records(raw_lines: DataFrame) -> DataFrame:
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return raw_lines.select(
        _source_file_name().alias("file_name"),
        (
            _is_first_row_in_split(split_id)
            & (F.col("_metadata.file_block_start") == 0)
        ).alias("is_header"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line_text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from all files under ``folder``. Lines may end in LF or CRLF; large files are read in splits."""
    return _to_line_records(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from existing and new files in a landing directory, reading each file once."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_line_records(reader.text(folder, lineSep="\n", recursiveFileLookup=True))


def extract_archived_lines(archive: DataFrame) -> DataFrame:
    """Extract lines from a delivery archived as a table of ``file_name``, ``line_no`` and ``line_text``."""
    headers = archive.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    return lookup(archive, headers, ["file_name"]).select(
        "file_name",
        (F.col("line_no") == F.col("header_no")).alias("is_header"),
        "line_text",
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write an archived delivery back to CSV files in a new directory and return its path.

    Each file is split into parts that all start with its header, so no single task has to write the whole file.
    """
    lines = archive.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
    first_lines = lines.groupBy("file_name", "part").agg(
        F.min(F.struct("line_no", "line_text")).alias("opening")
    )
    repeated_headers = (
        first_lines.withColumn(
            "header", F.min("opening").over(Window.partitionBy("file_name"))
        )
        .filter(F.col("opening") != F.col("header"))
        .select("file_name", "header.*", "part")
    )
    (
        lines.unionByName(repeated_headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.partitionBy("file_name", "part")
        .text(folder, lineSep="\r\n")
    )
    return folder


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add each line's raw ``fields`` (quotes preserved) and its ``defect``: 'empty', 'malformed' or null."""
    parse_error = F.when(F.col("line_text") == "", "empty").when(
        ~is_fully_parsed("fields", "line_text"), "malformed"
    )
    # Use explode so each line is parsed once; otherwise every downstream filter would re-evaluate the expression.
    fields = F.explode(F.array(extract_raw_fields("line_text")))
    return lines.withColumn("fields", fields).withColumn("defect", parse_error)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into the columns of ``schema``, with a ``rejection`` (file, text and reason) for invalid lines.

    Empty fields become '', missing fields null, and extra fields are dropped. Empty or badly quoted lines are rejected.
    """
    rejection = F.struct("file_name", "line_text", F.col("defect").alias("reason"))
    return with_csv_fields(lines.filter(~F.col("is_header"))).select(
        *[
            field_value("fields", index).alias(name)
            for index, name in enumerate(schema.fieldNames())
        ],
        F.when(F.col("defect").isNotNull(), rejection).alias("rejection"),
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejection").isNull()).drop("rejection")


def extract_rejections(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("rejection").isNotNull()).select("rejection.*")


def parse_accepted_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per valid data line, for jobs that do not need the rejected lines."""
    return filter_accepted(parse_lines(lines, schema))
