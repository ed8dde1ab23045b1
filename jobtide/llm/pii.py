"""Detect PII by bootstrapping (Riloff and Jones, 1999; Agichtein and Gravano, 2000).

Seeds are format-validated identifiers plus any examples supplied by the caller. Their surrounding words are context
patterns, and patterns and identifiers form a bipartite graph over the corpus. Each pass scores patterns by the
identifiers they match, then scores identifiers by the high-confidence patterns that match them. This discovers
identifiers in unlisted formats and, through them, contexts that contain no seed.

The graph stores only hashes, so no PII is written to the shared folder.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm import identifiers
from jobtide.llm.corpus import document_key, map_texts, null_to_empty
from jobtide.llm.spans import SPANS_SCHEMA
from jobtide.operators.joins import lookup
from jobtide.workspace import materialize, release_materialized

KINDS = tuple(identifiers.FORMAT_DETECTORS)

_MENTIONS_SCHEMA = "mentions array<struct<start: long, end: long, value: string, seed: string, patterns: array<string>>>"


class BootstrapConfig(NamedTuple):
    """Settings for PII bootstrapping.

    A pattern must match ``min_support`` distinct trusted identifiers. Both patterns and identifiers must reach
    ``min_confidence``. Trust is multiplied by ``decay`` each time a pattern propagates it, to limit semantic drift.
    ``seeds`` maps kinds, including custom ones, to known identifiers. Their case and punctuation are ignored.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    decay: float = 0.95
    seeds: Mapping[str, Sequence[str]] | None = None

    @property
    def kinds(self) -> list[str]:
        return list(dict.fromkeys([*KINDS, *(self.seeds or ())]))


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``document_key`` and ``spans``, with spans sorted by ``config.kinds``, then start.

    Null and empty texts have no spans. An identifier is counted once regardless of how many rows contain it, and all
    mentions of a trusted identifier are reported. Ties between kinds go to the one listed first.
    """
    texts = docs.select("doc_id", document_key(), null_to_empty("text").alias("text"))
    detections = map_texts(
        texts,
        ["text"],
        identifiers.scan_identifiers,
        f"{SPANS_SCHEMA}, {_MENTIONS_SCHEMA}",
    )
    scanned = materialize(
        detections.withColumn("mentions", F.transform("mentions", _hash_mention))
    )
    mentions = scanned.select("document_key", F.inline("mentions"))
    discovered = lookup(
        mentions.filter(F.isnull("seed")),
        _propagate_trust(mentions, config),
        ["instance"],
    )
    span = F.struct(
        "kind",
        "start",
        "end",
        F.col("trust").alias("score"),
        F.lit(True).alias("inferred"),
    )
    inferred = discovered.groupBy("document_key").agg(
        F.collect_set(span).alias("inferred")
    )
    spans = _sort_spans(
        F.concat("spans", F.coalesce("inferred", F.array())), config.kinds
    )
    return lookup(scanned, inferred, ["document_key"], "left").select(
        "doc_id", "document_key", spans.alias("spans")
    )


def _hash_mention(mention: Column) -> Column:
    patterns = F.transform(mention["patterns"], lambda pattern: F.xxhash64(pattern))
    return (
        mention.withField("patterns", patterns)
        .withField("instance", F.xxhash64(mention.value))
        .dropFields("value")
    )


def _sort_spans(spans: Column, kinds: list[str]) -> Column:
    ranked = F.transform(
        spans,
        lambda span: F.struct(
            _kind_rank(span["kind"], kinds).alias("rank"), span.alias("span")
        ),
    )
    return F.sort_array(ranked)["span"]


def _kind_rank(kind: Column, kinds: list[str]) -> Column:
    return F.array_position(F.lit(kinds), kind)


def _select_seed_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each format-validated or caller-supplied ``instance`` with its ``kind`` and a ``trust`` of 1.0."""
    seeds = mentions.filter(F.isnotnull("seed")).select("instance", "seed")
    if config.seeds:
        seed_rows = [
            (identifiers.normalize_identifier(value), kind)
            for kind, values in config.seeds.items()
            for value in values
        ]
        custom_seeds = mentions.sparkSession.createDataFrame(
            seed_rows, "value string, seed string"
        )
        seeds = seeds.union(custom_seeds.select(F.xxhash64("value"), "seed"))
    kind = F.min_by("seed", _kind_rank(F.col("seed"), config.kinds))
    return seeds.groupBy("instance").agg(kind.alias("kind"), F.lit(1.0).alias("trust"))


def _propagate_trust(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Run the bootstrapping passes and return each trusted ``instance`` with its ``kind`` and ``trust``."""
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = materialize(_select_seed_instances(mentions, config))
    trusted, intermediates = seeds, [edges]
    for _ in range(config.passes):
        support_counts = materialize(
            _count_pattern_support(lookup(edges, trusted, ["instance"], "left"), config)
        )
        patterns = _score_patterns(support_counts, config)
        instances = _score_instances(lookup(edges, patterns, ["pattern"]), config)
        intermediates.append(trusted)
        trusted = materialize(
            seeds.union(instances.join(seeds, "instance", "left_anti"))
        )
        release_materialized(support_counts)
        if trusted.count() == intermediates[-1].count():
            break
    release_materialized(*intermediates)
    return trusted


def _count_pattern_support(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``pattern`` and ``kind`` pairs that meet the minimum ``support``.

    ``found`` counts all identifiers that the pattern matches, and ``known`` counts the trusted ones.
    """

    def aggregate_kind(kind: str) -> Column:
        trust = F.when(F.col("kind") == kind, F.col("trust"))
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count(trust).alias("support"),
            F.sum(trust).alias("trust"),
        )

    kind_stats = F.array(*map(aggregate_kind, config.kinds)).alias("kinds")
    totals = edges.groupBy("pattern").agg(
        F.count("*").alias("found"), F.count("kind").alias("known"), kind_stats
    )
    support_counts = totals.select("pattern", "found", "known", F.inline("kinds"))
    return support_counts.filter(F.col("support") >= max(config.min_support, 1))


def _score_patterns(support_counts: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score each pattern as its total trust for a kind, divided by the total expected if it matched only that kind.

    Unlabelled identifiers are not treated as negatives: only a fraction of each kind is labelled, and that label
    frequency is estimated from the contexts of its known identifiers (Elkan and Noto, 2008). A pattern is penalised
    for falling below that frequency or for matching other kinds. If a kind's contexts mostly fail to distinguish it
    from other kinds, its frequency defaults to 1. One extra negative is added as smoothing against chance matches.
    """
    support = F.col("support")

    def weighted_ratio(total_col: str) -> Column:
        return F.round(
            F.sum(support * (support / F.col(total_col))) / F.sum(support), 12
        )

    label_frequency = F.when(
        weighted_ratio("known") >= config.min_confidence, weighted_ratio("found")
    ).otherwise(1.0)
    pattern_stats = lookup(
        support_counts,
        support_counts.groupBy("kind").agg(label_frequency.alias("rate")),
        ["kind"],
    )
    confidence = F.col("trust") / (
        F.greatest("known", F.col("rate") * F.col("found")) + 1
    )
    scores = [F.max(F.when(F.col("kind") == kind, confidence)) for kind in config.kinds]
    return _select_best_kind(pattern_stats, "pattern", scores, config)


def _score_instances(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score each instance per kind by noisy-OR: the probability that any matching pattern is right, times ``decay``."""

    def combine_trust(is_kind: Column) -> Column:
        return config.decay * (1 - F.product(F.when(is_kind, 1 - F.col("trust"))))

    return _select_best_kind(
        edges,
        "instance",
        [combine_trust(F.col("kind") == kind) for kind in config.kinds],
        config,
    )


def _select_best_kind(
    edges: DataFrame, node_col: str, scores: list[Column], config: BootstrapConfig
) -> DataFrame:
    """Select each node's highest-scoring kind, dropping nodes below ``min_confidence``.

    Scores are rounded so that floating-point aggregation order across tasks does not affect the result.
    """
    scored = edges.groupBy(node_col).agg(
        F.array(*[F.round(score, 9) for score in scores]).alias("scores")
    )
    max_score = F.array_max("scores")
    kind = F.element_at(
        F.lit(config.kinds), F.array_position("scores", max_score).cast("int")
    )
    return scored.filter(max_score >= config.min_confidence).select(
        node_col, kind.alias("kind"), max_score.alias("trust")
    )
