"""Build a web archive index, globally sorted by URL key and capture time, with an external merge sort.

Each task sorts its captures into bounded-size runs. The runs are range-partitioned at sampled splitters, and a loser
tree merges each partition. One URL's captures can span partitions, so hot URLs do not cause partition skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.corpus import ddl_to_arrow_schema, to_record_batch, null_to_empty
from jobtide.llm.sorted_runs import (
    SAMPLES_PER_PARTITION,
    choose_splitters,
    partition_runs,
    shuffle_runs,
    merge_runs,
    compute_partition_count,
    sorted_chunks,
)
from jobtide.operators.joins import lookup
from jobtide.workspace import materialize, release_materialized

CAPTURES_PER_RUN = 50_000

# Capture groups: host, port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?"
    r"([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """A URL in the sort-friendly form of web archives, such as ``com,example,blog)/a?x=1&y=2``.

    Case, scheme, user, ``www``, a default port, the fragment and the order of parameters make no difference.
    """
    normalized_url = F.lower(
        F.regexp_replace(F.trim(null_to_empty(url)), r"[\x00-\x20]", "%20")
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    base_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )
    return F.concat_ws("?", base_key, F.nullif(sorted_query, F.lit("")))


def build_capture_index(
    captures: DataFrame, captures_per_run: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Add a ``url_key`` and a zero-based global ``position`` to the rows returned by ``read_archive``.

    ``capture_no`` numbers each URL key's captures from 1 to ``n_captures``, oldest first. Ties within the same
    second are broken by ``page_id`` (nulls last), then by archive file and offset.
    """
    keyed_captures = materialize(captures.withColumn("url_key", url_key("url")))
    sorted_captures = materialize(
        _merge_sort_captures(keyed_captures, captures_per_run)
    )
    release_materialized(keyed_captures)
    # The global window is safe: it sees one row per partition, and there are at most a million partitions.
    start_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        sorted_captures.groupBy("part")
        .count()
        .select("part", start_offset.alias("start"))
    )
    index = lookup(sorted_captures, partition_offsets, ["part"]).select(
        "capture.*", (F.col("start") + F.col("rank")).alias("position")
    )
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    index_with_stats = lookup(index, url_stats, ["url_key"])
    return index_with_stats.withColumn(
        "capture_no", F.col("position") - F.col("first") + 1
    ).drop("first")


def _merge_sort_captures(captures: DataFrame, captures_per_run: int) -> DataFrame:
    """Sort the captures, returning each ``capture`` with its partition ID (``part``) and ``rank`` in that partition."""

    def to_sortable_hex(col_name: str) -> Column:
        return F.coalesce(
            F.lpad(F.hex(F.col(col_name).bitwiseXOR(-(2**63))), 16, "0"), F.lit("~")
        )

    sort_key = F.concat_ws(
        " ",
        "url_key",
        "date",
        to_sortable_hex("page_id"),
        "file",
        to_sortable_hex("offset"),
    ).cast("binary")
    serialized = captures.select(
        sort_key.alias("key"), F.to_json(F.struct("*")).cast("binary").alias("line")
    )
    row_count = max(captures.count(), 1)
    sample_size = (
        compute_partition_count(captures.sparkSession, row_count, captures_per_run)
        * SAMPLES_PER_PARTITION
    )
    splitters = choose_splitters(
        captures.sample(min(1.0, sample_size / row_count), seed=0).select(
            sort_key.alias("key")
        )
    )
    run_ddl = "part int, run binary"
    line_ddl = "part int, rank long, line binary"
    run_schema = ddl_to_arrow_schema(run_ddl)
    line_schema = ddl_to_arrow_schema(line_ddl)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(batch["key"].to_pylist(), batch["line"].to_pylist())
        )
        for chunk in sorted_chunks(entries, captures_per_run):
            yield to_record_batch(
                list(partition_runs(chunk, splitters.value)), run_schema
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if runs := [run for batch in batches for run in batch.to_pylist()]:
            sorted_entries = merge_runs([run["run"] for run in runs])
            yield to_record_batch(
                [
                    (runs[0]["part"], rank, line)
                    for rank, (_, _, line) in enumerate(sorted_entries)
                ],
                line_schema,
            )

    merged = shuffle_runs(
        serialized.mapInArrow(build_sorted_runs, run_ddl), splitters
    ).mapInArrow(merge_partition, line_ddl)
    return merged.select(
        "part",
        "rank",
        F.from_json(F.col("line").cast("string"), captures.schema).alias("capture"),
    )
