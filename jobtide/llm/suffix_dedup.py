"""Exact substring deduplication using a distributed sparse suffix array.

Each task sorts the anchored suffixes of its texts and emits them as front-coded runs. Loser trees merge the runs
into consecutive partitions of the suffix array and also produce the longest common prefix (LCP) array used to
detect repeats. All matching compares bytes; hashes are used only to select anchors.

Even a passage that appears in a third of all documents causes no partition skew. Its copies are deduplicated
map-side, so only one per run is shuffled. The windows that cross its boundaries, which all differ, avoid using its
n-grams as anchors.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.corpus import (
    ddl_to_arrow_schema,
    to_record_batch,
    document_key,
    map_texts,
    null_to_empty,
    slice_batches,
)
from jobtide.llm.sorted_runs import (
    SAMPLES_PER_PARTITION,
    Entry,
    common_prefix_lengths,
    choose_splitters,
    partition_runs,
    shuffle_runs,
    merge_runs,
    compute_partition_count,
    sorted_chunks,
)
from jobtide.llm.suffixes import (
    FREQUENT_TABLE_BITS,
    AnchorSelector,
    find_repeats,
    frequent_slots,
)
from jobtide.operators.joins import lookup
from jobtide.operators.ordered import with_session_number
from jobtide.workspace import materialize, release_materialized

# About 25 MB of suffixes for 400-byte windows.
SUFFIXES_PER_RUN = 40_000

_FREQUENT_GRAMS = 2**19
_SPAN_SCHEMA = "document_key binary, start long, end long"
_RUN_OR_SPAN_SCHEMA = f"part int, run binary, {_SPAN_SCHEMA}"

# A suffix's value holds its document key and anchor offset, followed by the bytes before the anchor.
_ORIGIN_FORMAT = "<16sI"
_ORIGIN_BYTES = struct.calcsize(_ORIGIN_FORMAT)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, suffixes_per_run: int = SUFFIXES_PER_RUN
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (byte offsets, end-exclusive) and ``kept``
    bytes, which may end mid-character. All occurrences are removed, including the first. Occurrences may be in the
    same text and may overlap, but never cross text boundaries. A duplicate row counts as a repeat of its entire
    text. Nothing is removed from texts that are null, empty or shorter than ``min_bytes``.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        "doc_id", document_key(), null_to_empty("text").cast("binary").alias("bytes")
    )
    repeated_spans = _find_repeated_spans(
        texts.drop("doc_id"), min_bytes, suffixes_per_run
    )
    spans = (
        with_session_number(repeated_spans, ["document_key"], "start", "end", 0, "span")
        .groupBy("document_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    with_spans = lookup(texts, spans, ["document_key"], "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduped = _remove_spans(F.col("bytes"), F.col("spans"))
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        deduped.alias("kept"),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", segments).cast("binary")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, suffixes_per_run: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    selector, splitters = _plan_partitions(
        texts, AnchorSelector(min_bytes), suffixes_per_run
    )
    shuffle_schema = ddl_to_arrow_schema(_RUN_OR_SPAN_SCHEMA)
    output_schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def partition_chunk(entries: list[Entry]) -> pa.RecordBatch:
        """Build per-partition runs, and spread the repeated spans found in this chunk evenly across partitions."""
        suffixes, values = zip(*entries)
        spans, contained = _spans_from_suffixes(
            suffixes, common_prefix_lengths(suffixes), values, selector
        )
        remaining_entries = [
            entry for entry, is_contained in zip(entries, contained) if not is_contained
        ]
        runs = [
            (*run, None, None, None)
            for run in partition_runs(remaining_entries, splitters.value)
        ]
        num_partitions = len(splitters.value) + 1
        return to_record_batch(
            runs
            + [(zlib.crc32(span[0]) % num_partitions, None, *span) for span in spans],
            shuffle_schema,
        )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            partition_chunk,
            sorted_chunks(_extract_suffixes(batches, selector), suffixes_per_run),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for batch in batches:
            runs += batch["run"].drop_null().to_pylist()
            yield batch.select(output_schema.names).drop_null()
        if runs:
            lcps, suffixes, values = zip(*merge_runs(runs))
            yield to_record_batch(
                _spans_from_suffixes(suffixes, lcps, values, selector)[0], output_schema
            )

    # A retried task must produce the same runs regardless of input row order.
    runs = texts.sortWithinPartitions("document_key").mapInArrow(
        build_sorted_runs, _RUN_OR_SPAN_SCHEMA
    )
    return shuffle_runs(runs, splitters).mapInArrow(merge_partition, _SPAN_SCHEMA)


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], selector: AnchorSelector
) -> Iterator[Entry]:
    """Yield an entry for the suffix at each anchor, truncated at the end of the anchor's last window."""
    for batch in slice_batches(batches, "bytes"):
        for key, text in zip(
            batch["document_key"].to_pylist(), batch["bytes"].to_pylist()
        ):
            for start, anchor, end in selector.stretches(text):
                yield text[anchor:end], struct.pack(_ORIGIN_FORMAT, key, anchor) + text[
                    start:anchor
                ]


def _spans_from_suffixes(
    suffixes: Sequence[bytes],
    lcps: Sequence[int],
    values: Sequence[bytes],
    selector: AnchorSelector,
) -> tuple[list[tuple], np.ndarray]:
    """Return the repeated spans among sorted suffixes and a mask of redundant suffixes contained in another."""
    repeats = find_repeats(
        suffixes, lcps, [value[_ORIGIN_BYTES:][::-1] for value in values], selector
    )
    spans = []
    for value, before, after in zip(
        values, repeats.before.tolist(), repeats.after.tolist()
    ):
        if after:
            key, anchor = struct.unpack_from(_ORIGIN_FORMAT, value)
            spans.append((key, anchor - before, anchor + after))
    return _joined(spans), repeats.contained


def _joined(spans: list[tuple]) -> list[tuple]:
    merged: list[tuple] = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and merged[-1][2] >= start:
            _, start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((key, start, end))
    return merged


def _plan_partitions(
    texts: DataFrame, base_selector: AnchorSelector, suffixes_per_partition: int
) -> tuple[AnchorSelector, Broadcast]:
    """Choose an anchor selector and splitters from a sample to balance partitions. Neither affects the results."""
    spark = texts.sparkSession
    estimated_suffixes = (
        texts.agg(F.sum(F.length("bytes"))).first()[0] or 1
    ) / base_selector.bytes_per_anchor
    num_partitions = compute_partition_count(
        spark, estimated_suffixes, suffixes_per_partition
    )
    sample = materialize(
        _sample_text_chunks(
            texts,
            base_selector.length,
            num_partitions * SAMPLES_PER_PARTITION / estimated_suffixes,
        )
    )
    selector = AnchorSelector(
        base_selector.length,
        _find_frequent_grams(sample, base_selector, num_partitions),
    )

    def extract_anchor_grams(chunk: bytes) -> tuple:
        return (
            [
                chunk[anchor : anchor + base_selector.gram]
                for _, anchor, _ in selector.stretches(chunk)
            ][1:],
        )

    grams = map_texts(sample, ["piece"], extract_anchor_grams, "keys array<binary>")
    splitters = choose_splitters(grams.select(F.explode("keys").alias("key")))
    release_materialized(sample)
    return selector, splitters


def _sample_text_chunks(
    texts: DataFrame, window_size: int, fraction: float
) -> DataFrame:
    """Sample chunks of ``window_size`` windows each. Sampling whole texts would let one long text dominate."""
    starts = F.sequence(
        F.lit(1), F.length("bytes") - window_size + 1, F.lit(window_size)
    )
    sampled_starts = F.filter(
        starts,
        lambda start: F.xxhash64("document_key", start) / 2.0**64 + 0.5 <= fraction,
    )
    chunks = F.transform(
        sampled_starts, lambda start: F.substring("bytes", start, 2 * window_size - 1)
    )
    return texts.filter(F.length("bytes") >= window_size).select(
        F.explode(chunks).alias("piece")
    )


def _find_frequent_grams(
    sample: DataFrame, selector: AnchorSelector, num_partitions: int
) -> np.ndarray | None:
    """Build a fixed-size lookup table of n-grams frequent enough to fill half a partition if used as anchors.

    Each task pre-aggregates its n-gram counts and shuffles them in blocks, about one per partition.
    """
    block_bits = num_partitions.bit_length()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "piece"):
            hashes = np.concatenate(
                [selector.gram_hashes(chunk) for chunk in batch["piece"].to_pylist()]
            )
            grams, counts = np.unique(hashes.view(np.int64), return_counts=True)
            blocks, starts = np.unique(grams >> (64 - block_bits), return_index=True)
            list_arrays = [
                pa.ListArray.from_arrays([*starts, len(grams)], values)
                for values in (grams, counts)
            ]
            yield pa.record_batch([blocks, *list_arrays], ["block", "grams", "counts"])

    def sum_and_filter_counts(block: pa.Table) -> pa.Table:
        gram_counts = pa.table(
            [pc.list_flatten(block["grams"]), pc.list_flatten(block["counts"])],
            ["gram", "count"],
        )
        totals = gram_counts.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.filter(
            pc.greater_equal(totals["count_sum"], SAMPLES_PER_PARTITION)
        )

    partial_counts = sample.mapInArrow(
        count_grams, "block long, grams array<long>, counts array<long>"
    )
    frequent = partial_counts.groupBy("block").applyInArrow(
        sum_and_filter_counts, "gram long, count_sum long"
    )
    top_grams = (
        frequent.orderBy(F.desc("count_sum"), "gram")
        .limit(_FREQUENT_GRAMS)
        .toArrow()["gram"]
        .to_numpy()
    )
    table = np.zeros(2**FREQUENT_TABLE_BITS, bool)
    table[frequent_slots(top_grams.view(np.uint64))] = True
    return table if len(top_grams) else None
