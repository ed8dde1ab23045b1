"""Detect benchmark items in a corpus, either verbatim or with substituted numbers, names and units.

Items and documents are converted to templates, and their token windows are joined by hash. Aligned windows form
an occurrence of an item, which is then validated slot by slot: a re-parameterised question substitutes each value
consistently, whereas a question that only shares the wording does not.

Every occurrence needs an anchor: a window with enough words, or else with the item's exact numbers. Templates of
mostly placeholders (fillers) would match any numeric table, so they count only when aligned with an anchor.

A fixed-size Bloom filter drops nearly all corpus windows before the join. Stock phrases, which many items share,
are joined in a second pass and only for document-item pairs that already have another match.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.llm.corpus import document_key, null_to_empty, slice_batches, row_struct
from jobtide.llm.templates import NAME, NUMBER, PRONOUN, UNIT, Tokens
from jobtide.operators.joins import lookup
from jobtide.workspace import materialize, release_materialized

# Caps the Bloom filter at 16 MB. Beyond ten million windows false positives rise, but there are no false negatives.
_MAX_BLOOM_FILTER_WORDS = 2**21
_BLOOM_FILTER_SHIFTS = (58, 52, 46, 40)

_WINDOW_SCHEMA = (
    "template long, position int, length int, tokens array<long>, kinds array<byte>"
)

# Selects windows from tokenized text, yielding (width, start positions, template hashes).
_WindowSelector = Callable[[Tokens], Iterator[tuple[int, np.ndarray, np.ndarray]]]


class LeakCriteria(NamedTuple):
    """Thresholds for classifying a benchmark item as leaked.

    Matching uses windows of ``window`` tokens, or the whole item if shorter. An occurrence is a leak if it matches
    ``verbatim_tokens`` consecutive tokens exactly, or all of a shorter item. It is also a leak if its template covers
    the fraction ``coverage`` of the item with at most ``max_conflicts``, and retains ``min_words`` original tokens.
    A window shared by at least ``stock_items`` items is a stock phrase. This threshold is an optimization and does
    not affect which documents are flagged.
    """

    window: int = 8
    min_words: int = 4
    verbatim_tokens: int = 13
    coverage: float = 0.6
    max_conflicts: int = 0
    stock_items: int = 16


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Find leaked occurrences of the items in ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``document_key``, ``doc_id``, ``item_id``, the item's ``coverage`` and the number of ``changed_slots``.
    Duplicate rows are reported once. Null texts and items shorter than ``min_words`` tokens never match.
    A leak made up only of stock phrases is attributed to just one of the items with the same length and phrases.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    anchors, fillers = (
        _extract_windows(items, _make_item_selector(criteria, is_anchor)).withColumn(
            "anchor", F.lit(is_anchor)
        )
        for is_anchor in (True, False)
    )
    benchmark_windows = materialize(anchors.union(fillers))
    doc_windows = (
        _extract_windows(docs, _make_document_selector(benchmark_windows))
        .drop("length", "kinds")
        .distinct()
    )
    item_columns = [
        "item_key",
        "item_id",
        "template",
        "item_position",
        "length",
        "item_tokens",
        "kinds",
        "anchor",
    ]
    item_windows = benchmark_windows.toDF(*item_columns)
    anchors = item_windows.filter("anchor")
    fillers = item_windows.filter("NOT anchor")
    deferred = materialize(_select_deferred_windows(anchors, fillers, criteria))
    has_deferred = not deferred.isEmpty()
    has_fillers = not fillers.isEmpty()
    if has_deferred or has_fillers:
        doc_windows = materialize(doc_windows)
    anchor_matches = (
        _match_in_two_passes(doc_windows, anchors, deferred)
        if has_deferred
        else lookup(doc_windows, anchors, ["template"])
    )
    matches = (
        anchor_matches.unionByName(
            _find_aligned_matches(doc_windows, fillers, anchor_matches)
        )
        if has_fillers
        else anchor_matches
    )
    is_verbatim = _is_verbatim_match(F.col("unchanged"), criteria)
    is_template_match = (F.col("coverage") >= criteria.coverage) & (
        F.col("conflicts") <= criteria.max_conflicts
    )
    is_template_match &= F.col("words") >= criteria.min_words
    output_columns = ["document_key", "doc_id", "item_id", "coverage", "changed_slots"]
    leaks = materialize(
        _occurrences(matches)
        .filter(is_verbatim | is_template_match)
        .select(output_columns)
    )
    release_materialized(benchmark_windows, deferred, doc_windows)
    return leaks


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count ``n_items`` and maximum ``coverage``."""
    leaks_by_doc = find_leaks(docs, benchmark, criteria).groupBy("document_key")
    summary = leaks_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
    )
    joined = lookup(
        docs.select("doc_id", document_key()), summary, ["document_key"], "left"
    )
    flagged = joined.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), "n_items", "coverage"
    )
    return flagged.fillna(0, ["n_items", "coverage"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows that contain a leak. Null and empty texts are kept, and an empty benchmark removes nothing."""
    leaks = find_leaks(docs, benchmark, criteria).select("document_key")
    return lookup(
        docs.select(document_key(), row_struct()), leaks, ["document_key"], "left_anti"
    ).select("row.*")


def _extract_windows(docs: DataFrame, selector: _WindowSelector) -> DataFrame:
    """Extract the selected windows that fit within a single text, with their tokens and the text's ``length``."""
    texts = docs.select(document_key(), "doc_id", null_to_empty("text").alias("text"))
    schema = StructType(
        texts.drop("text").schema.fields + StructType.fromDDL(_WINDOW_SCHEMA).fields
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = Tokens.of(batch["text"].to_pylist())
            for width, starts, templates in selector(tokens):
                row_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
                in_bounds = starts + width <= tokens.bounds[row_indices + 1]
                row_indices = row_indices[in_bounds]
                starts = starts[in_bounds]
                token_indices = (starts[:, None] + np.arange(width)).ravel()
                offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
                columns = [
                    *batch.drop_columns("text").take(row_indices).columns,
                    templates[in_bounds].view(np.int64),
                    (starts - tokens.bounds[row_indices]).astype(np.int32),
                    np.diff(tokens.bounds)[row_indices].astype(np.int32),
                    pa.ListArray.from_arrays(
                        offsets, tokens.hashes[token_indices].view(np.int64)
                    ),
                    pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
                ]
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(extract, schema)


def _make_item_selector(
    criteria: LeakCriteria, select_anchors: bool
) -> _WindowSelector:
    """Build a selector for anchors if ``select_anchors``, otherwise for fillers (templates with too few words).

    An anchor template needs ``min_words`` words. If an item has that many but no single window does, the windows
    with the most words are used. Each window below the threshold is also an anchor in its literal form.
    """

    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        lengths = np.diff(tokens.bounds)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        widths = np.minimum(lengths, criteria.window)[row_indices]
        in_bounds = (
            np.arange(len(row_indices)) + widths <= tokens.bounds[row_indices + 1]
        )
        for width in np.unique(widths[widths >= criteria.min_words]).tolist():
            starts = np.flatnonzero(in_bounds & (widths == width))
            *template_variants, (literals, _) = tokens.windows(width)
            has_min_words = np.zeros(len(starts), bool)
            for templates, is_word in template_variants:
                cumulative_words = np.append(0, np.cumsum(is_word))
                word_counts = np.minimum(
                    cumulative_words[starts + width] - cumulative_words[starts],
                    criteria.min_words,
                )
                required_words = np.where(
                    np.diff(cumulative_words[tokens.bounds]) < criteria.min_words,
                    criteria.min_words,
                    0,
                )
                np.maximum.at(required_words, row_indices[starts], word_counts)
                selected_starts = starts[
                    (word_counts >= required_words[row_indices[starts]])
                    == select_anchors
                ]
                yield width, selected_starts, templates[selected_starts]
                has_min_words |= word_counts == criteria.min_words
            if select_anchors:
                yield width, starts[~has_min_words], literals[starts[~has_min_words]]

    return select_windows


def _make_document_selector(benchmark_windows: DataFrame) -> _WindowSelector:
    """Build a selector from a blocked Bloom filter of ``benchmark_windows``. Each sets a few bits of one word."""
    num_windows, widths = benchmark_windows.agg(
        F.count("*"), F.collect_set(F.size("tokens"))
    ).first()
    bloom_filter = np.zeros(
        min(_MAX_BLOOM_FILTER_WORDS, 4 << num_windows.bit_length()), np.uint64
    )
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright(template, {shift}) & 63))")
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    word_index = (
        F.shiftright("template", 19).bitwiseAND(len(bloom_filter) - 1).alias("word")
    )
    bits_by_word = (
        benchmark_windows.select(word_index, F.explode(F.array(*bit_masks)))
        .groupBy("word")
        .agg(F.bit_or("col").alias("bits"))
        .toArrow()
    )
    bloom_filter[bits_by_word["word"].to_numpy()] = (
        bits_by_word["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = benchmark_windows.sparkSession.sparkContext.broadcast(
        bloom_filter
    )

    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for width in widths:
            for templates, _ in tokens.windows(width):
                filter_words = broadcast_filter.value.take(
                    (templates >> 19).view(np.int64) & (len(broadcast_filter.value) - 1)
                )
                might_match = np.ones_like(filter_words)
                for shift in _BLOOM_FILTER_SHIFTS:
                    might_match &= filter_words >> ((templates >> shift) & 63)
                starts = np.flatnonzero(might_match)
                yield width, starts, templates[starts]

    return select_windows


def _select_deferred_windows(
    anchors: DataFrame, fillers: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Select the stock phrases that can be deferred to the second pass without missing a contaminated document.

    An item's stock phrases are usually too few to form a leak, so any leak must also contain a rarer window. Where
    they are sufficient, one representative item stays in the first pass for all items with the same phrases at the
    same positions, as these give the same result.
    An item's ``fillers`` count among its phrases here, since a stock phrase may be their only anchor.
    """
    item_counts = anchors.groupBy("template").agg(
        F.count_distinct("item_key").alias("items")
    )
    stock_windows = lookup(
        anchors,
        item_counts.filter(F.col("items") >= criteria.stock_items),
        ["template"],
        "left_semi",
    )
    phrases = F.sort_array(
        F.collect_set(F.struct("item_position", "template", "item_tokens", "kinds"))
    )
    positions = F.collect_set(
        F.sequence("item_position", F.col("item_position") + F.size("item_tokens") - 1)
    )
    candidate_windows = stock_windows.unionByName(
        fillers.join(stock_windows.select("item_key"), "item_key", "left_semi")
    )
    items = candidate_windows.groupBy("item_key", "length").agg(
        phrases.alias("phrases"),
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("covered"),
    )
    can_form_leak = _is_verbatim_match(F.col("covered"), criteria) | (
        F.size("covered") / F.col("length") >= criteria.coverage
    )
    representatives = (
        items.filter(can_form_leak)
        .groupBy("length", "phrases")
        .agg(F.min("item_key").alias("item_key"))
    )
    return stock_windows.join(representatives, "item_key", "left_anti")


def _match_in_two_passes(
    doc_windows: DataFrame, anchors: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Match the non-deferred ``anchors``, then match the ``deferred`` ones for the resulting document-item pairs."""
    first_pass = lookup(
        doc_windows,
        anchors.join(deferred, ["item_key", "template"], "left_anti"),
        ["template"],
    )
    candidates = lookup(
        first_pass.select("document_key", "item_key").distinct(), deferred, ["item_key"]
    )
    return first_pass.unionByName(
        lookup(candidates, doc_windows, ["document_key", "template"])
    )


def _find_aligned_matches(
    doc_windows: DataFrame, fillers: DataFrame, anchor_matches: DataFrame
) -> DataFrame:
    """Find matches of ``fillers`` at the same document-to-item offset as one of the ``anchor_matches``."""
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    alignments = lookup(
        anchor_matches.select("document_key", "item_key", offset).distinct(),
        fillers,
        ["item_key"],
    )
    candidates = alignments.withColumn(
        "position", F.col("item_position") + F.col("offset")
    ).drop("offset")
    return lookup(candidates, doc_windows, ["document_key", "template", "position"])


def _is_verbatim_match(positions: Column, criteria: LeakCriteria) -> Column:
    """Check whether an item's sorted, distinct ``positions`` contain a long enough consecutive run."""
    run_length = F.least("length", F.lit(criteria.verbatim_tokens))
    return (
        F.size(
            F.filter(
                positions,
                lambda start, index: F.get(positions, index + run_length - 1)
                == start + run_length - 1,
            )
        )
        > 0
    )


def _occurrences(matches: DataFrame) -> DataFrame:
    """Group matched windows into occurrences, each with the item's ``unchanged`` positions and its ``conflicts``.

    Windows stay in one occurrence while successive document-to-item offsets differ by at most half the item length,
    which tolerates insertions and deletions. A conflict is a second replacement for one value, or two names mapped
    to the same name. Pronouns never conflict, since "her" can correctly map to both "his" and "him".
    """
    pair_keys = ["document_key", "item_key"]
    offset = F.col("position") - F.col("item_position")
    offset_window = Window.partitionBy(*pair_keys).orderBy(offset, "position")
    offset_delta = offset - F.lag(offset).over(offset_window)
    position_delta = F.col("position") - F.lag("position").over(offset_window)
    overlap = F.when(
        offset_delta == 0, F.greatest(F.size("tokens") - position_delta, F.lit(0))
    ).otherwise(0)
    aligned_tokens = (
        matches.withColumns(
            {"apart": 2 * offset_delta > F.col("length"), "seen": overlap}
        )
        .withColumn("occurrence", F.count_if("apart").over(offset_window))
        .select(
            "*",
            F.posexplode(F.arrays_zip("item_tokens", "tokens", "kinds")).alias(
                "place", "token"
            ),
        )
        .filter(F.col("place") >= F.col("seen"))
    )
    token_position = F.col("item_position") + F.col("place")
    item_token = F.col("token.item_tokens")
    doc_token = F.col("token.tokens")
    kind = F.col("token.kinds")

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, value)))

    is_value = kind.isin(NUMBER, UNIT, NAME)
    value_conflicts = count_distinct_if(
        F.struct(item_token, doc_token), is_value
    ) - count_distinct_if(item_token, is_value)
    name_conflicts = count_distinct_if(
        F.struct(item_token, doc_token), kind == NAME
    ) - count_distinct_if(doc_token, kind == NAME)
    return aligned_tokens.groupBy(
        *pair_keys, "occurrence", "doc_id", "item_id", "length"
    ).agg(
        (F.size(F.collect_set(token_position)) / F.col("length")).alias("coverage"),
        F.sort_array(
            F.collect_set(F.when(item_token == doc_token, token_position))
        ).alias("unchanged"),
        count_distinct_if(
            token_position, (item_token == doc_token) | (kind == PRONOUN)
        ).alias("words"),
        count_distinct_if(token_position, item_token != doc_token).alias(
            "changed_slots"
        ),
        (value_conflicts + name_conflicts).alias("conflicts"),
    )
